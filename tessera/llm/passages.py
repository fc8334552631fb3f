"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table

#: Consecutive words that make a passage.
WINDOW_WORDS = 50
#: Words of the groups that stand for a window in the sketch; a power of two.
GROUP_WORDS = 16
#: The sketch has two rows of 2**SKETCH_BITS counters; each task holds one bit of each, 32 MB in all.
SKETCH_BITS = 27
#: Bytes of a text that are hashed at once.
PIECE_BYTES = 1 << 20

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODES = np.where(_BLANK, 0, np.random.default_rng(50).integers(1, 2**63, 256, np.uint64)).astype(np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
#: Bits in one row of Spark's bitmap functions.
_BITMAP_BITS = 32768


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, factor, np.uint64)))


@lru_cache(maxsize=4)
def _factor_pairs(n: int) -> np.ndarray:
    """Odd factors of two sums that do not depend on each other."""
    return np.random.default_rng(51).integers(1, 2**63, (n, 2), np.uint64) | np.uint64(1)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a UTF-8 text, and the byte after it."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_BLANK[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; long texts are hashed in pieces that end between words."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE_BYTES, side="right")))
        begin, end = starts[first], ends[last - 1]
        places = starts[first:last] - begin
        size = max(PIECE_BYTES, 1 << int(end - begin).bit_length())
        # A sum of codes times powers of the place in the piece, then divided by the power of the word's own place.
        sums = np.add.reduceat(_BYTE_CODES[data[begin:end]] * _powers(_FACTOR, size)[: end - begin], places)
        sums *= _powers(pow(_FACTOR, -1, 2**64), size)[places]
        hashes[first:last] = _mixed(sums + (ends[first:last] - starts[first:last]).astype(np.uint64))
        first = last
    return hashes


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, a power of two, from runs of half the length."""
    length = 1
    while length < n:
        words = words[:-length] * np.uint64(pow(_FACTOR, length, 2**64)) + words[length:]
        length *= 2
    return _mixed(words)


def _least_of_next(numbers: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive numbers."""
    length = 1
    while 2 * length <= n:
        numbers = np.minimum(numbers[:-length], numbers[length:])
        length *= 2
    return np.minimum(numbers[: len(numbers) - (n - length)], numbers[n - length :])


def group_words(window: int) -> int:
    """Words in the groups that windows of ``window`` words are made of."""
    return min(GROUP_WORDS, 1 << (window.bit_length() - 1))


def stand_ins(groups: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the hash of one of the ``groups`` of words in it.

    It is the smallest hash, so equal windows have equal ones, and neighbouring
    windows mostly share theirs: a text has about one for every eighteen
    windows.  A group's count is never below that of a window it stands for.
    """
    return _mixed(_least_of_next(groups, window - group_words(window) + 1))


def window_hashes(groups: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the windows at ``starts``, from the groups that cover them."""
    size = group_words(window)
    offsets = np.array([*range(0, window - size, size), window - size])
    hashes = _mixed(groups[starts[:, None] + offsets] @ _factor_pairs(len(offsets))).view(np.int64)
    return hashes[:, 0], hashes[:, 1]


def _words_of(text: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    return data, starts, ends, word_hashes(data, starts, ends)


def _whole_key(words: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for all words of a text."""
    digest = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
    return tuple(np.frombuffer(digest, np.int64).tolist())


def repeated_slots(docs: DataFrame, window: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``slot`` of every counter that two different texts or more have raised.

    Each text raises a counter in both rows of a count-min sketch for each of its
    windows' stand-ins.  Partitions count first, then their counters are added up.
    Copies of a text count once: they are found as a whole.
    """
    fields = [pa.field("high", pa.int64()), pa.field("low", pa.int64()), pa.field("groups", pa.list_(pa.int64()))]

    @F.arrow_udf("high bigint, low bigint, groups array<bigint>")
    def raised(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = _words_of(value.as_buffer())[3]
            if len(words) < window:
                rows.append((0, 0, np.zeros(0, np.int64)))
            else:
                rows.append((*_whole_key(words), np.unique(stand_ins(run_hashes(words, group_words(window)), window)).view(np.int64)))
        columns = list(zip(*rows)) or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    each = docs.where("doc_id is not null").select(raised(F.coalesce("text", F.lit(""))).alias("own")).select("own.*")
    texts = each.where(F.size("groups") > 0).groupBy("high", "low").agg(F.any_value("groups").alias("groups"))
    low_slot = F.col("group").bitwiseAND((1 << sketch_bits) - 1)
    high_slot = F.shiftrightunsigned("group", 64 - sketch_bits) + (1 << sketch_bits)
    slots = texts.select(F.explode("groups").alias("group")).select(F.explode(F.array(low_slot, high_slot)).alias("slot"))
    return slots.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1").select("slot")


def _as_bits(slots: DataFrame, sketch_bits: int) -> np.ndarray:
    """``slots`` as one bit for each counter; its size depends on ``sketch_bits`` alone."""
    place = F.col("slot") + 1
    parts = slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    n_parts = -(-(2 << sketch_bits) // _BITMAP_BITS)
    bits = np.zeros((n_parts, _BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def suspected_windows(
    docs: DataFrame, slots: DataFrame, window: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """``high, low, doc_id, text_code, start`` of every window that the sketch takes for repeated.

    ``high`` and ``low`` are a 128-bit hash of the window's words.  Every text of a
    window or more also gets a row for all of its words, with start -1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_as_bits(slots, sketch_bits))
    fields = [pa.field("high", pa.int64()), pa.field("low", pa.int64()), pa.field("start", pa.int32())]

    def repeated(slot: np.ndarray) -> np.ndarray:
        return (shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        groups = run_hashes(words, group_words(window))
        chosen = stand_ins(groups, window)
        heads = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        width = np.uint64(1 << sketch_bits)
        found = repeated(chosen[heads] & (width - np.uint64(1)))
        found &= repeated((chosen[heads] >> np.uint64(64 - sketch_bits)) + width)
        starts = np.flatnonzero(np.repeat(found, np.diff(heads, append=len(chosen))))
        of_windows, of_text = (*window_hashes(groups, starts, window), starts), (*_whole_key(words), -1)
        return tuple(np.append(*both) for both in zip(of_windows, of_text))

    @F.arrow_udf("array<struct<high:bigint,low:bigint,start:int>>")
    def suspects(texts: pa.Array) -> pa.Array:
        columns, edges = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]), [0]
        for value in texts:
            words = _words_of(value.as_buffer())[3]
            found = windows(words) if len(words) >= window else ()
            for column, numbers in zip(columns, found):
                column.append(numbers)
            edges.append(edges[-1] + (len(found[0]) if found else 0))
        arrays = [pa.array(np.concatenate(c), f.type) for c, f in zip(columns, fields)]
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(arrays, fields=fields))

    text = F.coalesce("text", F.lit(""))
    found = docs.where("doc_id is not null").select("doc_id", F.hash(text).alias("text_code"), suspects(text).alias("found"))
    return found.select("doc_id", "text_code", F.explode("found").alias("w")).select("w.high", "w.low", "doc_id", "text_code", "w.start")


def _kept_words(text: pa.Buffer, starts: list[int] | None, window: int) -> tuple[int, int, bytes]:
    """Words, removed words, and the others joined by single spaces."""
    data = np.frombuffer(text, np.uint8)
    first, after = word_bounds(data)
    kept = np.ones(len(first), bool)
    if starts and -1 in starts:
        kept[:] = False
    elif starts:
        steps = np.zeros(len(first) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, np.add(starts, window), -1)
        kept = steps.cumsum()[:-1] == 0
    # A kept word's bytes and the one after it, which becomes a space.
    edges = np.zeros(len(data) + 2, np.int8)
    edges[first[kept]] = 1
    edges[after[kept] + 1] -= 1
    spaced = np.append(data, np.uint8(32))
    spaced[after] = 32
    return len(first), int((~kept).sum()), spaced[edges[:-1].cumsum(dtype=np.int8) > 0].tobytes()[:-1]


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    Removed is each word in a run of ``window`` words that also starts in a document
    with a smaller ``doc_id``; ``kept`` joins the other words by single spaces.  Words end
    at ASCII blanks and are compared as they stand.  A count-min sketch of all texts first names
    the windows that may be repeated; only those are then grouped by a 128-bit
    hash of their words.  The sketch may name too many windows, never too few:
    for much more than a billion words, raise ``sketch_bits`` to keep that second step small.

    A null text counts as empty.  Rows without a ``doc_id`` keep all words and take none from
    others; so do rows with the same ``doc_id`` among each other.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select("doc_id", "text")
    slots = scratch.keep(repeated_slots(docs, window, sketch_bits), "slots")
    suspects = scratch.keep(suspected_windows(docs, slots, window, sketch_bits), "suspects")
    scratch.drop("slots")
    owners = suspects.groupBy("high", "low").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    # Stored, so that the join below can split the rows of a window that very many documents have.
    owners = scratch.keep(owners.where("owner < last").drop("last"), "owners")
    repeats = (
        suspects.join(owners, ["high", "low"])
        .where("doc_id > owner")
        .groupBy(F.col("doc_id").alias("of"), F.col("text_code").alias("code"))
        .agg(F.collect_set("start").alias("starts"))
    )
    repeats = scratch.keep(repeats, "repeats")
    scratch.drop("suspects")
    scratch.drop("owners")

    fields = [pa.field("n_words", pa.int64()), pa.field("n_removed", pa.int64()), pa.field("kept", pa.string())]

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cleaned(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = [_kept_words(value.as_buffer(), own.as_py(), window) for value, own in zip(texts, starts)]
        columns = list(zip(*rows)) or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    text = F.coalesce("text", F.lit(""))
    # Sorted and merged at any size: what is repeated grows with the documents.
    joined = docs.join(repeats.hint("merge"), (F.col("doc_id") == F.col("of")) & (F.hash(text) == F.col("code")), "left")
    return joined.select("doc_id", cleaned(text, F.col("starts")).alias("own")).select("doc_id", "own.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many of them an earlier document has in a passage, and a digest of the others."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
