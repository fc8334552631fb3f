"""Fill-in-the-middle training texts: a document's middle moved behind its ends."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of documents that are rearranged, and of those, that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
#: UTF-8 bytes in a block of the text index.
BLOCK_BYTES = 1024

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class TextIndex:
    """Finds the place in a UTF-8 text after its first ``k`` units.

    A unit is a run of blanks and the word after it, or the blanks that end the
    text.  A Fenwick tree over blocks of ``block`` bytes holds how many units end and
    how many code points start in each.  A search steps down the tree by
    halving powers of two to the block with the cut, and reads only that block.
    """

    def __init__(self, text: bytes | pa.Buffer, block: int = BLOCK_BYTES):
        self.block = block
        self.data = np.frombuffer(text, np.uint8)
        size = len(self.data)
        self.ends = ~_BLANK[self.data]
        self.ends[:-1] &= _BLANK[self.data[1:]]
        if size:
            self.ends[-1] = True
        self.starts = (self.data & 0xC0) != 0x80  # all bytes but those that continue a code point
        edges = np.arange(0, size, block)
        self.tree = np.zeros((len(edges) + 1, 2), np.int64)
        if size:
            self.tree[1:, 0] = np.add.reduceat(self.ends, edges, dtype=np.int64)
            self.tree[1:, 1] = np.add.reduceat(self.starts, edges, dtype=np.int64)
        self.n_units = int(self.tree[:, 0].sum())
        step = 1
        while 2 * step < len(self.tree):
            parents = self.tree[2 * step :: 2 * step]
            parents += self.tree[step :: 2 * step][: len(parents)]
            step *= 2
        self.top = step

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the end of unit number ``units``."""
        if not units:
            return 0, 0
        place, step, points = 0, self.top, 0
        while step:
            if place + step < len(self.tree) and self.tree[place + step, 0] < units:
                place += step
                units -= int(self.tree[place, 0])
                points += int(self.tree[place, 1])
            step //= 2
        start = place * self.block
        end = start + int(np.flatnonzero(self.ends[start : start + self.block])[units - 1]) + 1
        return end, points + int(self.starts[start:end].sum())


def _rearranged(text: pa.Buffer, doc_id: int | None, seed: int, rearranged: int, suffix_first: int) -> tuple:
    index = TextIndex(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    whole = text.to_pybytes()
    if not whole or chance % 100 >= rearranged or any(m.encode() in whole for m in (PREFIX, SUFFIX, MIDDLE)):
        return index.n_units, "plain", None, None, whole
    low, high = sorted((first % (index.n_units + 1), second % (index.n_units + 1)))
    (start, before), (end, until) = index.cut(low), index.cut(high)
    parts = {PREFIX: whole[:start], MIDDLE: whole[start:end], SUFFIX: whole[end:]}
    form = "spm" if order % 100 < suffix_first else "psm"
    markers = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
    output = b"".join(m.encode() + parts[m] for m in markers)
    return index.n_units, form, before, until - before, output


def fill_in_middle(
    text: Column, doc_id: Column, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> Column:
    """A struct ``n, form, prefix_chars, middle_chars, output`` for each whole text.

    The text is cut in three at two units drawn by ``seed`` and ``doc_id``.  ``form`` is
    ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix ``<P>``
    prefix ``<M>`` middle) or ``plain``: the text as it is, for the share that is not
    rearranged, for empty texts and for texts that hold a marker.  ``n`` counts units;
    the lengths are in code points, null where plain.  A null text counts as
    empty, a null id as an empty one, and equal rows get equal results.
    """
    fields = [
        pa.field("n", pa.int64()), pa.field("form", pa.string()), pa.field("prefix_chars", pa.int64()),
        pa.field("middle_chars", pa.int64()), pa.field("output", pa.string()),
    ]

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def transform(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = (
            _rearranged(value.as_buffer(), doc_id, seed, rearranged, suffix_first)
            for value, doc_id in zip(texts, ids.to_pylist())
        )
        columns = list(zip(*rows)) or [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    return transform(F.coalesce(text, F.lit("")), doc_id.cast("bigint"))


def restored(output: Column, form: Column) -> Column:
    """The original text of what ``fill_in_middle`` returned."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged, with digests of the output and of the text rebuilt from it."""
    docs = read_table(spark, data_dir, "documents")
    made = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"),
    )
