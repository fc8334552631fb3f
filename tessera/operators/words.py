"""Word statistics over a table of text lines.

Every step is a native expression or aggregate: tokens come from ``split`` and
``posexplode``, counting is a partial + final hash aggregate (so a very common
word is pre-counted inside each task before the shuffle), and rankings use a
range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalize_word, normalized_words, raw_tokens
from tessera.operators.ranking import small_top_positions, with_position


def frequency_order():
    """Count descending, then word ascending."""
    return [F.desc("n"), F.asc("word")]


def split_words(lines: DataFrame, text: str = "line", key: str = "line_id") -> DataFrame:
    """One row per non-empty piece of each line: ``key, position (1-based), token``."""
    return (
        lines.where(F.col(text).isNotNull())
        .select(key, F.posexplode(raw_tokens(F.col(text))).alias("pos", "token"))
        .select(key, (F.col("pos") + 1).cast("int").alias("position"), "token")
    )


def normalize_tokens(tokens: DataFrame, key: str = "line_id") -> DataFrame:
    """Normalise tokens to ``[a-z]+`` words, dropping those that become empty."""
    return (
        tokens.select(key, "position", normalize_word(F.col("token")).alias("word"))
        .where(F.col("word") != "")
    )


def words_of(lines: DataFrame, text: str = "line") -> DataFrame:
    """Just the normalised words (one row per occurrence), for counting."""
    return lines.select(F.explode(normalized_words(F.col(text))).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each distinct word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def total_words(words: DataFrame) -> DataFrame:
    return words.agg(F.count(F.lit(1)).alias("n"))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    return counts.agg(F.count(F.lit(1)).alias("n"))


def hapax_count(counts: DataFrame) -> DataFrame:
    return counts.agg(F.count_if(F.col("n") == 1).alias("n"))


def word_totals(counts: DataFrame) -> DataFrame:
    """One row: ``total_words, vocabulary_size, hapax_count`` from the counts."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_words"),
        F.count(F.lit(1)).alias("vocabulary_size"),
        F.count_if(F.col("n") == 1).alias("hapax_count"),
    )


def sorted_words(counts: DataFrame) -> DataFrame:
    """Every word ranked by count descending, then word; ``position`` bigint."""
    return with_position(counts, frequency_order())


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with an int ``position``."""
    return small_top_positions(counts, frequency_order(), k)


def word_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, line_nos``: how often each file holds a word, and on which lines.

    ``lines`` has ``file_name, line_no, line``.  Tasks count and list their own lines before the
    shuffle, so a common word arrives as one list from each task.
    """
    words = lines.select("file_name", "line_no", F.explode(normalized_words(F.col("line"))).alias("word"))
    return words.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("line_no")).alias("line_nos")
    )


def find_word(index: DataFrame, word: str) -> DataFrame:
    """``file_name, n, line_nos`` of the files that hold ``word``, in any case and with any punctuation."""
    wanted = normalize_word(F.lit(word))
    return index.where(F.col("word") == wanted).select("file_name", "n", "line_nos")
