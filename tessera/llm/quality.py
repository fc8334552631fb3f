"""Quality rules for documents: a ledger of measurements and failure bits, and policies applied to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

WINDOW_WORDS = 3
#: Up to so many repeated windows, a text is searched for them one by one; beyond, its windows are sorted.
FEW_REPEATS = 64

#: Rules in bit order: the condition under which a document fails.  Integer arithmetic only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "100 * n_upper > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}

#: Rules that each policy version applies.  A published version stays as it is; add a new one instead.
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(BITS[rule] for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the measurements of every row's whole text (``doc_id, text``).

    Words are runs of characters other than ASCII white space.  ``word_chars``: code
    points in words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_upper``: capitals A-Z; ``n_lines``: lines with a word; ``n_dup_lines``:
    those equal to an earlier one; ``n_repeat_words``: words inside a window of three
    words that occurs twice or more in the text.  A null text has no words.
    Each text is read where it lies: no rows are exploded or shuffled.  Windows are
    compared by their 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    split = docs.select(
        "doc_id",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_upper"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "").alias("lines"),
    )
    windows = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_upper",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(
            f"transform(slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0)), "
            "(w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
        ).alias("windows"),
    )
    # Only texts in which a window repeats go on to the costlier steps.
    repeats = windows.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array("windows"))
    ).withColumn("repeated", F.expr("array_distinct(filter(ordered, (x, i) -> i > 0 and x = get(ordered, i - 1)))"))
    by_search = "filter(transform(windows, (x, i) -> if(array_contains(repeated, x), i, null)), i -> i is not null)"
    by_order = (
        "transform(array(array_sort(transform(windows, (x, i) -> struct(x as x, i as i)))), s -> array_sort(transform("
        "filter(s, (w, j) -> w.x = get(s, j - 1).x or w.x = get(s, j + 1).x), w -> w.i)))[0]"
    )
    found = repeats.withColumn(
        "starts",
        F.expr(f"case when repeated is null then null when size(repeated) <= {FEW_REPEATS} then {by_search} else {by_order} end"),
    )
    covered = (
        f"coalesce(aggregate(transform(starts, (p, i) -> least({WINDOW_WORDS}, coalesce(get(starts, i + 1) - p, {WINDOW_WORDS}))), "
        "0, (a, n) -> a + n), 0)"
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines"]
    return found.select("doc_id", *(F.col(c).cast("bigint") for c in counts), F.expr(covered).cast("bigint").alias("n_repeat_words"))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document and ``failures``: a bit for each rule that it fails.

    Each rule is evaluated once; policies and ablations read the bits.
    Repeated rows and null ids are judged like others; other columns are ignored.
    """
    measured = measure(docs)
    bits = (F.when(F.expr(rule), F.lit(BITS[name])).otherwise(F.lit(0)) for name, rule in RULES.items())
    return measured.withColumn("failures", sum(bits, F.lit(0)))


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that no other rule removes.

    ``rule, n_failed, n_removed_alone``: dropping the rule from the policy would
    bring the latter back.
    """
    mask = policy_mask(policy)
    active = F.col("failures").bitwiseAND(F.lit(mask))
    totals = ledger.groupBy(active.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit")) for r in POLICIES[policy])))
    return (
        totals.select("bits", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_removed_alone"),
        )
    )


def keep_quality(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """Rows of ``docs`` that pass a policy, with all their columns."""
    # The measurements carry the whole row along in place of its id.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc_id"), "text")
    kept = F.when(passes(F.col("failures"), policy), F.array("doc_id"))
    # A filter would be pushed below the measurements and repeat them within each other; a generator isn't.
    return quality_ledger(rows).select(F.inline(kept))


def document_quality(spark: SparkSession, data_dir: str, policy: str = "prose-1") -> DataFrame:
    """Measurements and verdict of every document."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    base_failed = ~passes(F.col("failures"), "base-1")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(F.col("failures"), policy)).alias("kept"), "failures",
    )
