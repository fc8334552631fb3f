"""Secrets in documents: known formats by pattern, others by how random their characters are."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: Known formats, in the order in which equal starts are listed: pattern, group that holds the secret, its least
#: length, and a cheap test that every text with a match passes.
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        "(contains({text}, '=') or contains({text}, ':')) and lower({text}) rlike 'passw|secret|token|api_?key'",
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18, "contains({text}, 'AKIA')"),
    "hex": ("[0-9a-f]{16,}", 0, 16, "{text} rlike '[0-9a-f]{16}'"),
}
#: Strings that may be secrets of no known format.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
RANDOM = "random"
#: Shorter candidates are often identifiers that end in a number, or numbers.
LONG = 20
#: First digits and lengths of payment cards.
CARD = "^(4[0-9]{15}([0-9]{3})?|5[0-9]{15}|2[2-7][0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12}|35[0-9]{14}|6[0-9]{15,18})$"

#: Matches in a block whose places are summed up together.
BLOCK = 64

#: Characters that the models tell apart; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-"
SIZE = len(ALPHABET) + 1
#: Log-likelihood ratio, in nats for each pair of characters, from which a string counts as random.
LEAST_RATIO = 0.7
#: Least ratio of a whole string, which asks more of each pair in a short one.
LEAST_EVIDENCE = 10
#: Share of a uniform choice of characters in the model of random strings, since the known secrets are of few
#: alphabets, and in that of identifiers, so that a single rare pair does not decide.
UNIFORM = {True: 0.5, False: 0.01}
#: Sightings that the overall share of a character counts for, beside those after another character.
PRIOR = 10
#: Documents that serve as labelled samples, at most about so many.
SAMPLE_DOCUMENTS = 10_000


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` is ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _spans(text: str, kind: str, pattern: str, group: int, least: int, test: str) -> str:
    """SQL for the array of ``start, rank, end, kind, value`` of one format's matches in ``text``.

    The text is cut at the matches; the lengths of what lies between and of the matches
    add up to their places.  They are summed up by blocks first, since a list that
    grows with each match would be copied each time.
    """
    rank = [*FORMATS, RANDOM].index(kind)
    quoted = "r'" + pattern.replace("'", r"\x27") + "'"
    pieces = f"arrays_zip(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0), regexp_extract_all({text}, {quoted}, {group}))"
    lengths = "transform(pieces, x -> length(x.`0`) + coalesce(length(x.`1`), 0))"
    total = lambda numbers: f"aggregate({numbers}, 0, (a, n) -> a + n)"
    block = lambda array: f"slice({array}, b * {BLOCK} + 1, {BLOCK})"
    sums = f"transform(sequence(0, (size(lengths) - 1) div {BLOCK}), b -> {total(block('lengths'))})"
    placed = f"transform({block('pieces')}, (x, i) -> struct(before + {total('slice(own, 1, i)')} + length(x.`0`) as start, x))"
    of_block = _let("own", block("lengths"), _let("before", total("slice(sums, 1, b)"), placed))
    starts = f"flatten(transform(sequence(0, size(sums) - 1), b -> {of_block}))"
    found = _let("pieces", pieces, _let("lengths", lengths, _let("sums", sums, starts)))
    return f"""
        case when {test.replace("{text}", text)} then transform(
            filter({found}, s -> coalesce(length(s.x.`2`) >= {least}, false)),
            s -> named_struct('start', s.start, 'rank', {rank}, 'end', s.start + length(s.x.`1`), 'kind', '{kind}', 'value', s.x.`2`))
        else cast(array() as array<struct<start: int, rank: int, end: int, kind: string, value: string>>) end"""


def known_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, text, known``: the spans of the known formats, leftmost and not overlapping within a kind."""
    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = (_spans("text", kind, *form) for kind, form in FORMATS.items())
    return body.withColumn("known", F.expr(f"concat({', '.join(spans)})"))


def labelled_samples(known: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value, is_random`` strings of ``known``'s documents: secrets of the known formats, and ordinary identifiers.

    Identifiers are the words of at least six characters, of letters alone, in
    documents without a secret.  Documents are chosen by a hash of their text, about
    ``documents`` of them at any size of the corpus.
    """
    share = max(1, known.count() // documents)
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    secrets = chosen.select(F.explode("known.value").alias("value"), F.lit(True).alias("is_random"))
    words = chosen.where(F.size("known") == 0).select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{6,}"), F.lit(0))), F.lit(False))
    return secrets.union(words)


def _pair(value: str, at: str) -> str:
    """SQL for the index of the pair of characters that begins at ``at`` (from 1)."""
    return f"instr('{ALPHABET}', substr({value}, {at}, 1)) * {SIZE} + instr('{ALPHABET}', substr({value}, {at} + 1, 1))"


def character_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of each character pair's probability in random strings and in identifiers.

    Two first-order Markov models over ALPHABET, from ``value, is_random`` rows, each mixed with a uniform choice.
    Pairs with a separator count for neither.  The driver gets one count for each pair and class.
    """
    pairs = samples.where("length(value) > 1").select(
        "is_random", F.explode(F.expr(f"transform(sequence(1, length(value) - 1), i -> {_pair('value', 'i')})")).alias("pair")
    )
    counts = {True: [0] * SIZE**2, False: [0] * SIZE**2}
    for is_random, pair, n in pairs.groupBy("is_random", "pair").count().collect():
        counts[is_random][pair] += n

    def probabilities(is_random: bool) -> list[float]:
        found, uniform = counts[is_random], UNIFORM[is_random]
        # What follows a rare character is taken from how common each character is at all.
        after = [sum(found[j::SIZE]) + 0.5 for j in range(SIZE)]
        share = [n / sum(after) for n in after]
        before = [sum(found[i : i + SIZE]) for i in range(0, SIZE**2, SIZE)]
        seen = [(found[i] + PRIOR * share[i % SIZE]) / (before[i // SIZE] + PRIOR) for i in range(SIZE**2)]
        return [uniform / SIZE + (1 - uniform) * p for p in seen]

    plain = [character.isalnum() for character in " " + ALPHABET]
    ratios = [log(p / q) for p, q in zip(probabilities(True), probabilities(False))]
    return [ratio if plain[i // SIZE] and plain[i % SIZE] else 0.0 for i, ratio in enumerate(ratios)]


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Secrets in every row's whole text: ``doc_id, spans``, ordered by start.

    A span has ``start, end`` (code points, end exclusive), ``kind`` and ``value``.  Kinds
    are those of FORMATS, and ``random`` for other strings of 12 characters or more
    whose characters follow the model of random strings rather than that of
    identifiers; these do not overlap the others.  The models cannot tell a short number from
    another, so one without letters is ``random`` if it is a valid number of a payment card.
    ``samples`` (``value, is_random``)
    train the models; by default the documents' own known secrets and words do.  Null
    texts have no secrets, repeated rows come out each time, other columns are ignored.
    """
    known = known_secrets(docs)
    ratios = character_ratios(labelled_samples(known) if samples is None else samples)
    # A string, since an array literal of thousands of numbers would be as many expressions.
    table = "cast(split('" + " ".join(f"{x:.4f}" for x in ratios) + "', ' ') as array<double>)"
    ratio = f"aggregate(sequence(1, length(v) - 1), 0D, (a, i) -> a + get({table}, {_pair('v', 'i')}))"
    # In short strings a run of digits counts as one: identifiers end in numbers, and dates are made of them.
    scored = f"if(length(c.value) < {LONG}, regexp_replace(c.value, '[0-9]+', '0'), c.value)"
    is_random = f"exists(array({scored}), v -> {ratio} >= greatest({LEAST_EVIDENCE}, {LEAST_RATIO} * (length(c.value) - 1)))"
    digits = "regexp_replace(c.value, '[^0-9]', '')"
    is_card = f"({digits} rlike '{CARD}' and luhn_check({digits}))"
    lettered = f"(c.value rlike '[A-Za-z]' or length(c.value) >= {LONG} and c.value rlike '[0-9]')"
    test = "{text} rlike " + f"r'{CANDIDATE}'"
    others = known.withColumn("candidates", F.expr(_spans("text", RANDOM, CANDIDATE, 0, 12, test)))
    # Keys and hexadecimal strings lie within a candidate; only assignments must be looked up by their place.
    within = f"c.value rlike r'{FORMATS['access'][0]}|{FORMATS['hex'][0]}'"
    apart = f"""element_at(transform(array(filter(known, k -> k.kind = 'assign')), assigned -> filter(candidates,
        c -> not {within} and not exists(assigned, k -> k.start < c.end and c.start < k.end)
        and if({lettered}, {is_random}, {is_card}))), 1)"""
    return others.select("doc_id", F.expr(f"array_sort(concat(known, {apart}))").alias("spans"))


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
