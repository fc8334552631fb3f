"""Document rates that bring the domains of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Mapping
from math import log, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table

#: Word features: hash buckets, each with a weight for each domain.
BUCKETS = 1 << 16
#: Labelled documents that train the classifier, at most about so many.
TRAINING_DOCUMENTS = 20_000
#: Factor and standard errors by which a word's share of documents must differ between two domains to count.
LEAST_FACTOR = 20.0
LEAST_ERRORS = 5.0
#: The fit ends when no domain's total is off by more than this share of it, or after MAX_STEPS.
TOLERANCE = 1e-4
MAX_STEPS = 40

#: Shares of words for each language's domain.
TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}


#: Hash bucket of a word ``w``.
_BUCKET = f"cast(pmod(xxhash64(w), {BUCKETS}) as int)"


def _words(text: Column) -> Column:
    """Words of a text: what lies between ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def word_weights(labelled: DataFrame, domains: list[str]) -> tuple[list[float], list[list[float]]]:
    """Naive Bayes weights of word buckets, from ``text, domain`` rows.

    For each domain after the first: the log ratio of its documents to the first one's,
    and for each bucket the log ratio of the shares of documents that have it.  Equal
    texts count once.  Buckets whose shares don't differ by LEAST_FACTOR and
    LEAST_ERRORS weigh nothing, so long texts do not add up noise.  The driver
    receives one count for each bucket and domain.
    """
    texts = labelled.dropDuplicates(["domain", "text"]).select("domain", _words(F.col("text")).alias("words"))
    distinct = texts.select("domain", F.expr(f"array_distinct(transform(words, w -> {_BUCKET}))").alias("buckets"))
    # The bucket -1 stands for the document itself.
    found = distinct.select("domain", F.explode(F.array_append("buckets", F.lit(-1))).alias("bucket"))
    counts = {d: [0] * (BUCKETS + 1) for d in domains}
    for domain, bucket, n in found.groupBy("domain", "bucket").count().toLocalIterator():
        counts[domain][bucket] = n
    first = counts[domains[0]]

    def weight(own: list[int], i: int) -> float:
        p, q = (own[i] + 0.5) / (own[-1] + 1), (first[i] + 0.5) / (first[-1] + 1)
        error = sqrt(p * (1 - p) / (own[-1] + 1) + q * (1 - q) / (first[-1] + 1)) if p < 1 and q < 1 else 0.0
        ratio = log(p / q)
        return ratio if abs(ratio) > log(LEAST_FACTOR) and abs(p - q) > LEAST_ERRORS * error else 0.0

    others = [counts[d] for d in domains[1:]]
    priors = [log((own[-1] + 0.5) / (first[-1] + 0.5)) for own in others]
    return priors, [[weight(own, i) for i in range(BUCKETS)] for own in others]


def with_posteriors(docs: DataFrame, model: tuple[list[float], list[list[float]]]) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``posteriors``: the probability of each domain, in the order of the model."""
    priors, weights = model
    telling = [i for i in range(BUCKETS) if any(table[i] for table in weights)]
    places = {bucket: i for i, bucket in enumerate(telling)}

    def literal(numbers: list, kind: str) -> str:
        # A string, since an array literal would be an expression for each number.
        return f"cast(split('{' '.join(map(str, numbers))}', ' ') as array<{kind}>)"

    # A word's place among the telling ones, or -1: most words end here.
    place = f"get({literal([places.get(i, -1) for i in range(BUCKETS)], 'int')}, {_BUCKET})"
    scores = [F.lit(0.0)]
    for prior, table in zip(priors, weights):
        weight = f"get({literal([round(table[i], 3) for i in telling] or [0], 'double')}, t)"
        scores.append(F.expr(f"aggregate(telling, double({prior}), (a, t) -> a + {weight})"))
    places_of = docs.withColumn("words", _words(F.col("text"))).withColumn("places", F.expr(f"transform(words, w -> {place})"))
    counted = places_of.withColumns(
        {"n_tokens": F.size("places").cast("bigint"), "telling": F.array_remove(F.array_distinct("places"), -1)}
    )
    scored = counted.withColumn("scores", F.array(*scores)).drop("words", "places", "telling")
    shifted = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, x: a + x)
    return scored.withColumn("posteriors", F.transform(shifted, lambda x: x / total)).drop("scores")


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps from one, never below zero."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum((F.lit(g) * F.get("posteriors", F.lit(k)) for k, g in enumerate(step)), F.lit(0.0)))
    return rate


def fit_rates(scored: DataFrame, targets: list[float]) -> Column:
    """The rate of a row of ``scored`` (``n_tokens, posteriors``), as a column.

    Least squares by projected gradient steps: the expected tokens of each domain,
    summed over documents as rate x tokens x posterior, approach their totals.  The
    totals are the smallest in the ratio of the targets that leave no domain with less
    than it has, so scarce domains are repeated and no text is given up.  Each step is one distributed sum that returns a number for each domain; a
    document's own state is a function of its posteriors and the steps so far.
    """
    expected = lambda rate: [
        F.coalesce(F.sum(rate * F.col("n_tokens") * F.get("posteriors", F.lit(k))), F.lit(0.0)) for k in range(len(targets))
    ]
    now = current = list(scored.agg(*(c.alias(f"d{i}") for i, c in enumerate(expected(F.lit(1.0))))).first())
    total = max(c / t for c, t in zip(current, targets))
    wanted = [t * total if c else 0.0 for c, t in zip(current, targets)]
    steps: list[list[float]] = []
    # In units of each domain's present tokens the curvature is one at most, so a full step never overshoots.
    while len(steps) < MAX_STEPS and any(abs(n - w) > TOLERANCE * c for n, w, c in zip(now, wanted, current)):
        steps.append([(n - w) / c if c else 0.0 for n, w, c in zip(now, wanted, current)])
        now = list(scored.agg(*(c.alias(f"d{i}") for i, c in enumerate(expected(_rate(steps))))).first())
    return _rate(steps)


def _mixed_rows(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], keep_text: bool) -> DataFrame:
    """``row`` (the columns of ``docs``), ``n_tokens, posteriors, rate``: no column of ``docs`` can clash."""
    domains = list(targets)
    usable = labelled.where(F.col("domain").isin(domains))
    columns = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"]
    packed = docs.select(F.struct(*columns).alias("row"), "text")
    scored = with_posteriors(packed, word_weights(usable, domains)).drop("text")
    stored = Scratch(docs.sparkSession, "mixing").keep(scored, "scored")
    return stored.withColumn("rate", F.round(fit_rates(stored, list(targets.values())), 2))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], keep_text: bool = True) -> DataFrame:
    """``docs`` (with ``text``) and how often each row should be used to meet ``targets``.

    ``labelled`` (``text, domain``) trains the classifier; domains without a target are
    ignored.  Adds ``n_tokens``, ``posteriors`` (one for each target, in its order) and
    ``rate``, a number from zero up, to two decimals.  Membership is soft: a document counts
    towards each domain by its posterior.  Texts without words, and all texts if
    nothing is labelled, get the posteriors of the labels' shares.  Repeated rows have
    equal rates; an empty table gives no rows.  Columns of ``docs`` with the added
    names are replaced.
    """
    added = ["n_tokens", "posteriors", "rate"]
    kept = [c for c in docs.columns if c not in added and (keep_text or c != "text")]
    return _mixed_rows(docs, labelled, targets, keep_text).select(*(F.col("row")[c].alias(c) for c in kept), *added)


def repeat_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Rows of ``docs`` (with ``doc_id, text``), each as often as its rate in the mix says.

    A fraction is taken by a hash of ``doc_id`` and ``text``.  All columns stay as they are.
    """
    mixed = _mixed_rows(docs, labelled, targets, keep_text=True)
    chance = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("rate") + chance).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")


def labelled_documents(spark: SparkSession, data_dir: str, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, domain`` of documents that the labels table calls good, about ``documents`` of them.

    The domain is the language noted for the document.  Documents are chosen by a hash of their id.
    """
    labels = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    share = max(1, labels.count() // documents)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select(F.col("doc_id").alias("labelled_id"))
    docs = read_table(spark, data_dir, "documents")
    return docs.join(chosen, docs["doc_id"] == F.col("labelled_id")).select("text", F.col("lang").alias("domain"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, domain posteriors and rate in a mix of TARGETS."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    # Only ids and numbers are stored between the steps.
    mixed = mix_to_targets(docs, labelled_documents(spark, data_dir), TARGETS, keep_text=False)
    posteriors = [F.get("posteriors", F.lit(i)).alias(f"p_{domain}") for i, domain in enumerate(TARGETS)]
    return mixed.select("doc_id", "source", "n_tokens", *posteriors, "rate")
