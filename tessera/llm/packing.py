"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tessera.session import read_table

SEQUENCE_TOKENS = 2048
#: Id put after each document's own ids.
END_ID = 1
#: Strings of the vocabulary that are one token wherever they stand in a text.
WHOLE_STRINGS = {"<|endoftext|>": 50256}
#: Partly filled windows that a task holds, 8 KB each; only beyond so many are they poured together early.
OPEN_WINDOWS = 8192

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=1)
def byte_bpe(tokenizer_dir: str) -> tiktoken.Encoding:
    """The 50k byte-level BPE vocabulary."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=WHOLE_STRINGS)


@lru_cache(maxsize=1)
def _patient_tokenizer(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """Ids of a whole text, with END_ID after them.

    The fast encoder gives up on runs of about a million blanks; the slower one, with
    the same vocabulary, takes any text.
    """
    try:
        ids = byte_bpe(tokenizer_dir).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids = _patient_tokenizer(tokenizer_dir).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


class SumOfSquaresPacker:
    """Places pieces one by one so that partly filled windows stay spread over the fill levels.

    ``levels[h]`` is the number of open windows that hold ``h`` tokens.  A piece goes
    into the level (or a new window) that leaves the smallest sum of squared counts;
    ties go to the fullest.  Pieces are ``(doc_id, start, ids, doc_tokens)``.  Finished
    windows are yielded as lists of pieces.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS):
        self.size, self.open_windows = size, open_windows
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[list[tuple]]] = [[] for _ in range(size + 1)]
        self.n_open = 0

    def _best_level(self, n: int) -> int:
        """Level to put ``n`` tokens on top of; 0 opens a window."""
        counts = self.levels
        # Growth of the sum of squares when one window moves from level h to h + n.
        growth = 2 * (counts[n : self.size + 1] - counts[: self.size + 1 - n]) + 2
        growth[-1] = 1 - 2 * counts[self.size - n]  # a full window leaves the count
        growth[0] = 2 * counts[n] + 1
        usable = counts[: self.size + 1 - n] > 0
        usable[0] = True
        growth[~usable] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def place(self, piece: tuple) -> Iterator[list[tuple]]:
        n = len(piece[2])
        if n == self.size:
            yield [piece]
            return
        level = self._best_level(n)
        window = self.windows[level].pop() if level else []
        self.levels[level] -= bool(level)
        self.n_open += not level
        window.append(piece)
        if level + n == self.size:
            self.n_open -= 1
            yield window
        else:
            self.levels[level + n] += 1
            self.windows[level + n].append(window)
        if self.n_open > self.open_windows:
            yield from self.pour()

    def pour(self) -> Iterator[list[tuple]]:
        """Fill the open windows from one another, cutting documents, until one at most is left open."""
        pieces = [piece for level in reversed(self.windows) for window in level for piece in window]
        self.levels[:] = 0
        self.windows = [[] for _ in range(self.size + 1)]
        window, room = [], self.size
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids) >= room:
                yield [*window, (doc_id, start, ids[:room], doc_tokens)]
                start, ids, window, room = start + room, ids[room:], [], self.size
            if len(ids):
                window.append((doc_id, start, ids, doc_tokens))
                room -= len(ids)
        self.n_open = int(bool(window))
        if window:
            self.levels[self.size - room] = 1
            self.windows[self.size - room].append(window)

    def close(self) -> Iterator[list[tuple]]:
        """The last windows; one at most is not full."""
        yield from self.pour()
        yield from (window for level in self.windows for window in level)


def _pieces(doc_id: int | None, ids: np.ndarray, size: int) -> Iterator[tuple]:
    for start in range(0, len(ids), size):
        yield doc_id, start, ids[start : start + size], len(ids)


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of every row of ``docs`` (``doc_id, text``) into sequences of ``size`` tokens.

    Returns a row for each piece of a document: its first token's position in the
    document, its length, the CRC-32 of its ids (as little-endian unsigned 32-bit
    numbers), the document's tokens, and the sequence and offset that hold it.  A
    document's ids end with END_ID, which is all that a null or empty text has.
    Documents longer than a sequence fill whole sequences first; what is left is
    placed by the sum-of-squares rule.  Each Spark partition packs its own documents
    without a shuffle and leaves one sequence at most short of ``size``.  Repeated rows and
    null ids are packed like others; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 32

        def rows(windows: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, ids, doc_tokens in window:
                    yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, sequence, offset
                    offset += len(ids)
                sequence += 1

        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else [[]] * 7
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for part in batches:
            found: list[tuple] = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                for piece in _pieces(doc_id, token_ids(text.as_py() or "", tokenizer_dir), size):
                    found.extend(rows(packer.place(piece)))
            yield batch(found)
        yield batch(list(rows(packer.close())))

    ids_and_texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    return ids_and_texts.mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
