"""Language of documents by a conditional random field over their words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table

#: Documents that train the model, at most so many or one for each language, each with one chain of words.
TRAINING_DOCUMENTS = 2_500
#: Words to a chain.  A text is labelled chain by chain, every word in one of them.
CHAIN = 64
#: Hashed weights for each kind of feature.
BUCKETS = 1 << 16
STEPS = 25
LEARNING_RATE = 0.3
#: Characters labelled at once; longer texts are taken in parts that end between words.
PART = 1_000_000
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Lower-case words with a letter; signs such as a raised two are not letters."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


_SPREAD = np.random.default_rng(7).integers(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of lower-case words: ``(grams, starts, lexicon)``.

    ``grams`` are the buckets of all runs of three and four bytes, blanks around the word
    included, so that those at its ends are its affixes; word ``i`` has those from
    ``starts[i]`` to ``starts[i + 1]``.  ``lexicon`` has a bucket for each whole word.
    """
    data = np.frombuffer((" " + " ".join(words) + "   ").encode("utf-8", "replace"), np.uint8)
    blanks = np.flatnonzero(data == 32)[: len(words) + 1]
    code = data.astype(np.uint32)
    three = code[:-3] * 961 + code[1:-2] * 31_393 + code[2:-1] * 1_009_091
    four = three * 31 + code[3:] * 7_368_787 + 11
    end, mask = blanks[-1], np.uint32(BUCKETS - 1)
    grams = np.stack([three[:end], four[:end]], axis=1).reshape(-1)
    place = np.arange(end) - np.repeat(blanks[:-1], np.diff(blanks))
    whole = np.add.reduceat(data[:end] * _SPREAD[place % 64], blanks[:-1]) if len(words) else np.zeros(0, np.uint64)
    return (grams ^ (grams >> np.uint32(15))) & mask, blanks[:-1] * 2, (whole >> np.uint64(40)).astype(np.uint32) & mask


def _potentials(model: dict, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    grams, starts, lexicon = features
    scores = np.add.reduceat(model["grams"][grams], starts, axis=0) + model["lexicon"][lexicon]
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(potentials: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word posteriors of all chains at once, and the forward messages.

    ``potentials`` is words x chains x labels, so that a step of all chains lies
    together; ``mask`` marks the words that exist, which come first in their chain.
    """
    ones = np.ones(transitions.shape[0], potentials.dtype)  # times this: a sum over labels, repeated for each
    total = np.outer(ones, ones)
    forward = np.empty_like(potentials)
    forward[0] = potentials[0] / (potentials[0] @ total)
    for t in range(1, len(potentials)):
        step = forward[t - 1] @ transitions
        step *= potentials[t]
        forward[t] = step / (step @ total)
    posteriors, backward = np.empty_like(potentials), np.ones_like(potentials[0])
    for t in range(len(potentials) - 1, -1, -1):
        both = forward[t] * backward
        posteriors[t] = both / (both @ total)
        backward = (potentials[t] * backward) @ transitions.T
        backward /= backward @ total
        backward[~mask[t]] = 1.0  # nothing follows the last word of a chain
    return posteriors, forward


def expected_transitions(potentials: np.ndarray, forward: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of each transition in full chains, given their forward messages."""
    expected, backward = np.zeros(transitions.shape), np.ones_like(potentials[0])
    for t in range(len(potentials) - 1, 0, -1):
        after = potentials[t] * backward
        weight = 1 / ((forward[t - 1] @ transitions) * after).sum(1, keepdims=True)
        expected += transitions * ((forward[t - 1] * weight).T @ after)
        backward = after @ transitions.T
        backward /= backward.sum(1, keepdims=True)
    return expected


def train(texts: list[tuple[list[str], str]]) -> dict:
    """Fit the model to ``(words, language)`` examples of one chain each.

    Examples are cut and joined across languages, so the chains switch between them
    and the transitions can be learned with the weights.  Gradients come from the
    forward-backward posteriors; steps are scaled by each weight's past gradients.
    """
    languages = sorted({language for _, language in texts})
    if not languages:
        return {"languages": []}
    random = np.random.default_rng(11)
    by_language = [[words for words, other in texts if other == language] for language in languages]
    words, labels = [], []
    for _ in range(len(texts)):
        chain: list[str] = []
        while len(chain) < CHAIN:
            label = int(random.integers(len(languages)))
            source = by_language[label][int(random.integers(len(by_language[label])))]
            start = int(random.integers(len(source)))
            run = source[start : start + int(random.integers(4, CHAIN + 1))][: CHAIN - len(chain)]
            chain += run
            labels += [label] * len(run)
        words += chain
        size = len(languages)
    model = {
        "languages": languages,
        "grams": np.zeros((BUCKETS, size), np.float32),
        "lexicon": np.zeros((BUCKETS, size), np.float32),
        "transitions": np.zeros((size, size)),
    }
    past = {k: np.full_like(v, 1e-3) for k, v in model.items() if k != "languages"}
    features = grams, starts, lexicon = word_features(words)
    per_word = np.diff(np.append(starts, len(grams)))
    truth = np.eye(size)[labels]
    switched = np.zeros((size, size))
    chains = np.array(labels).reshape(-1, CHAIN)
    np.add.at(switched, (chains[:, :-1], chains[:, 1:]), 1)
    mask = np.ones(chains.T.shape, bool)
    for _ in range(STEPS):
        potentials = _potentials(model, features).reshape(*chains.shape, size).transpose(1, 0, 2)
        weights = np.exp(model["transitions"])
        posteriors, forward = forward_backward(potentials, mask, weights)
        expected = expected_transitions(potentials, forward, weights)
        missing = truth - posteriors.transpose(1, 0, 2).reshape(-1, size)
        spread = np.repeat(missing, per_word, axis=0)
        gradients = {
            "grams": np.stack([np.bincount(grams, spread[:, k], BUCKETS) for k in range(size)], 1),
            "lexicon": np.stack([np.bincount(lexicon, missing[:, k], BUCKETS) for k in range(size)], 1),
            "transitions": switched - expected,
        }
        for name, gradient in gradients.items():
            gradient = gradient / len(chains) - 1e-5 * model[name]
            past[name] += gradient**2
            model[name] += (LEARNING_RATE * gradient / np.sqrt(past[name])).astype(model[name].dtype)
    return model


def _parts(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + PART
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[start:end]
        start = end


def label_words(model: dict, texts: list[list[str]]) -> list[np.ndarray]:
    """Posteriors (words x languages) of each list of lower-case words."""
    counts = np.array([len(words) for words in texts])
    words = [word for part in texts for word in part]
    if not words:
        return [np.zeros((0, len(model["languages"])))] * len(texts)
    potentials = _potentials(model, word_features(words))
    # Row of each text's chains, and the place of each word in them.
    chains = -(-counts // CHAIN)
    first = np.repeat(np.cumsum(chains) - chains, counts)
    within = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    row, column = first + within // CHAIN, within % CHAIN
    table = np.ones((CHAIN, chains.sum(), potentials.shape[1]), np.float32)
    mask = np.zeros(table.shape[:2], bool)
    table[column, row], mask[column, row] = potentials, True
    posteriors, _ = forward_backward(table, mask, np.exp(model["transitions"]).astype(np.float32))
    return np.split(posteriors[column, row], np.cumsum(counts)[:-1])


def predict_language(text: Column, model: dict) -> Column:
    """``struct<lang_pred, score>`` of a text column: the language with the most words, and their share.

    The share is the mean of the words' posteriors.  A text without letters, or a null
    one, is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        totals = np.zeros((len(texts), len(model["languages"]) + 1))
        held: list[tuple[int, list[str]]] = []
        size = 0

        def flush() -> None:
            for (i, words), found in zip(held, label_words(model, [words for _, words in held])):
                totals[i, :-1] += found.sum(0)
                totals[i, -1] += len(words)
            held.clear()

        for i, text in enumerate(texts):
            for part in _parts(text or ""):
                held.append((i, _words(part)))
                size += len(part)
                if size >= PART:
                    flush()
                    size = 0
        if held:
            flush()
        known = (totals[:, -1] > 0) & bool(model["languages"])
        shares = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
        best = shares.argmax(1) if model["languages"] else np.zeros(len(texts), int)
        names = np.array([*model["languages"], UNDETERMINED], object)
        return pd.DataFrame(
            {
                "lang_pred": names[np.where(known, best, -1)],
                "score": np.where(known, np.clip(shares.max(1, initial=0), 0, 1), 0.0),
            }
        )

    return predict(text)


def training_examples(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[tuple[list[str], str]]:
    """One run of CHAIN words from each of at most ``documents`` different texts of ``docs`` (``text, lang``).

    Each language has an equal part of them, one text at least, or all its texts if they
    are fewer.  Texts are chosen by a hash; copies count once.
    """
    usable = docs.where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not sizes:
        return []
    most = max(1, documents // len(sizes))
    # Somewhat more than needed, so that chance leaves no language short; the rest is cut off below.
    wanted = most + int(6 * most**0.5) + 16
    shares = docs.sparkSession.createDataFrame([(r.lang, max(1, r.n // wanted)) for r in sizes], "lang string, share long")
    chosen = usable.join(F.broadcast(shares), "lang").where("pmod(hash, share) = 0")
    words = chosen.select("lang", "hash", F.split("text", r"\s+").alias("words"), F.xxhash64("text", F.lit(1)).alias("chance"))
    start = "1 + cast(pmod(chance, greatest(size(words) - 64, 1)) as int)".replace("64", str(CHAIN))
    runs = words.select("lang", "hash", F.expr(f"array_join(slice(words, {start}, {CHAIN}), ' ')").alias("run"))
    texts = runs.where(r"run rlike r'\p{L}'").groupBy("lang", "hash").agg(F.min("run").alias("run"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("hash"), "hash"))
    kept = texts.withColumn("place", place).where(F.col("place") <= most).select("run", "lang").toLocalIterator()
    found = ((_words(row.run)[:CHAIN], row.lang) for row in kept)
    return sorted((words, language) for words, language in found if words)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred, score``, learned from ``labelled`` (``text, lang``).

    The driver trains on one short run of words from each of TRAINING_DOCUMENTS
    documents, shared evenly among the languages, at any size of the corpus; every word of every row is then labelled
    where the row lies.  Without usable examples all texts are ``und``.  Columns of
    ``docs`` with the added names are replaced.
    """
    model = train(training_examples(labelled))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    # Otherwise the columns would be taken from two calls of the function.
    found = docs.select(F.struct(*columns).alias("row"), predict_language(F.col("text"), model).alias("found"))
    return found.select("row.*", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    split = docs.withColumn("held_out", fold == 1)
    found = identify_languages(split.drop("lang"), split.where("not held_out").select("text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
