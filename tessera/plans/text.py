"""Word-statistics queries over the ``text_lines`` table.

Words are the pieces of each line cut at space, CR and LF, lower-cased with
everything but a-z deleted, empties dropped.  The ``*_SQL`` constants state the
same results in plain SQL over a view named ``text_lines``; the tests compare
each query with its statement.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import normalized_words as words_in
from tessera.operators import words as W
from tessera.session import output_dir, read_lines, read_table, write_and_read


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "text_lines").select("line_id", "line")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens of every line with their 1-based position."""
    return W.split_words(_lines(spark, data_dir))


def normalized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised words with the position of the token they came from."""
    return W.normalize_tokens(W.split_words(_lines(spark, data_dir)))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct normalised word over all lines: ``word, n``."""
    return W.word_counts(W.words_of(_lines(spark, data_dir)))


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n``: normalised word occurrences, repeats counted; null and empty lines add nothing."""
    return W.total_words(W.words_of(_lines(spark, data_dir)))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n``: exact number of distinct normalised words."""
    return W.vocabulary_size(word_counts(spark, data_dir))


def hapax_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n``: number of distinct words that occur exactly once in the whole collection."""
    return W.hapax_count(word_counts(spark, data_dir))


def sorted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word ranked by count descending, then word: ``position, word, n``."""
    return W.sorted_words(word_counts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words (count descending, then word) with positions 1..k."""
    return W.top_words(word_counts(spark, data_dir), k)


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size (relative std. dev. ``rsd``).

    The sketch is merged partially inside each task, so no word list is ever
    shuffled; with ``rsd=0.01`` the error stays well inside 5%.
    """
    words = W.words_of(_lines(spark, data_dir))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def word_index(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """For every word, the books (files) and lines that hold it, as a stored table.

    The table is ordered by word, so that ``operators.words.find_word`` reads only the parts that may hold its word.
    """
    lines = read_lines(spark, data_dir, "text_lines").select("file_name", "line_no", "line")
    ordered = W.word_index(lines).repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
    return write_and_read(ordered, report_dir or output_dir(spark, "word_index"))


def word_statistics(
    spark: SparkSession, data_dir: str, k: int = 10, report_dir: str | None = None
) -> DataFrame:
    """Whole word-statistics job.

    Counts every word once, then derives the three totals and the top ``k``
    from the (much smaller) per-word counts, writes the report table and
    returns it read back.
    """
    counts = word_counts(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    totals = W.word_totals(counts).first()
    report = W.top_words(counts, k).select(
        "position",
        "word",
        "n",
        F.lit(totals["total_words"]).cast("bigint").alias("total_words"),
        F.lit(totals["vocabulary_size"]).cast("bigint").alias("vocabulary_size"),
        F.lit(totals["hapax_count"]).cast("bigint").alias("hapax_count"),
    )
    path = report_dir or output_dir(spark, "word_statistics")
    result = write_and_read(report.coalesce(1), path)
    counts.unpersist()
    return result


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each book (file) apart: frequent in it, and in few others.

    Lines are counted into one row per book and word before anything is ranked.
    """
    lines = read_lines(spark, data_dir, "text_lines")
    words = lines.select("file_name", F.explode(words_in(F.col("line"))).alias("word"))
    counts = write_and_read(
        words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")), output_dir(spark, "book_keywords")
    )
    books = counts.select("file_name").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(F.lit(books) / F.col("n_books")), 6))
    position = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word")))
    return scored.withColumn("position", position).where(F.col("position") <= k).select(
        "file_name", "position", "word", "n", "n_books", "score"
    )


# Plain-SQL statements of the same results over a view ``text_lines``.
WORDS_CTE = r"""
WITH pieces AS (
    SELECT line_id, [t FOR t IN string_split_regex(line, '[ \r\n]') IF t <> ''] AS toks
    FROM text_lines WHERE line IS NOT NULL
), tokens AS (
    SELECT line_id, unnest(generate_series(1, len(toks))) AS position, unnest(toks) AS token
    FROM pieces
), words AS (
    SELECT line_id, position, regexp_replace(lower(token), '[^a-z]', '', 'g') AS word
    FROM tokens
), kept AS (
    SELECT * FROM words WHERE word <> ''
), counts AS (
    SELECT word, count(*)::BIGINT AS n FROM kept GROUP BY word
)
"""

SPLIT_WORDS_SQL = WORDS_CTE + "SELECT line_id, CAST(position AS INTEGER) AS position, token FROM tokens"
NORMALIZED_WORDS_SQL = WORDS_CTE + "SELECT line_id, CAST(position AS INTEGER) AS position, word FROM kept"
WORD_COUNTS_SQL = WORDS_CTE + "SELECT word, n FROM counts"
TOTAL_WORDS_SQL = WORDS_CTE + "SELECT count(*)::BIGINT AS n FROM kept"
VOCABULARY_SIZE_SQL = WORDS_CTE + "SELECT count(*)::BIGINT AS n FROM counts"
HAPAX_COUNT_SQL = WORDS_CTE + "SELECT count(*) FILTER (WHERE n = 1)::BIGINT AS n FROM counts"
SORTED_WORDS_SQL = WORDS_CTE + (
    "SELECT row_number() OVER (ORDER BY n DESC, word)::BIGINT AS position, word, n FROM counts"
)
TOP_WORDS_SQL = WORDS_CTE + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS position, word, n "
    "FROM counts) WHERE position <= 10"
)
WORD_STATISTICS_SQL = WORDS_CTE + """
, totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS total_words, count(*)::BIGINT AS vocabulary_size,
           count(*) FILTER (WHERE n = 1)::BIGINT AS hapax_count
    FROM counts
), ranked AS (
    SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS position, word, n FROM counts
)
SELECT r.position, r.word, r.n, t.total_words, t.vocabulary_size, t.hapax_count
FROM ranked r, totals t WHERE r.position <= 10
"""
BOOK_KEYWORDS_SQL = r"""
WITH words AS (
    SELECT file_name, regexp_replace(lower(unnest(string_split_regex(line, '[ \r\n]'))), '[^a-z]', '', 'g') AS word FROM text_lines
), counts AS (
    SELECT file_name, word, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY file_name, word
), spread AS (
    SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS n_books, (SELECT count(DISTINCT file_name) FROM counts) AS books
    FROM counts
), scored AS (
    SELECT file_name, word, n, n_books, round(n * ln(books / n_books), 6) AS score FROM spread
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INTEGER AS position FROM scored
)
SELECT file_name, position, word, n, n_books, score FROM ranked WHERE position <= 10
"""
WORD_INDEX_SQL = r"""
WITH words AS (
    SELECT file_name, line_no, regexp_replace(lower(unnest(string_split_regex(line, '[ \r\n]'))), '[^a-z]', '', 'g') AS word
    FROM text_lines
)
SELECT word, file_name, count(*)::BIGINT AS n, list_sort(list(DISTINCT line_no::BIGINT)) AS line_nos
FROM words WHERE word <> '' GROUP BY word, file_name
"""
