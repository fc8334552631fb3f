import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import words as W
from tessera.plans import text as T
from tests.oracle import assert_matches, connect


@pytest.fixture(scope="module")
def con(medium_dir):
    return connect(medium_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (T.split_words, T.SPLIT_WORDS_SQL),
        (T.normalized_words, T.NORMALIZED_WORDS_SQL),
        (T.word_counts, T.WORD_COUNTS_SQL),
        (T.total_words, T.TOTAL_WORDS_SQL),
        (T.vocabulary_size, T.VOCABULARY_SIZE_SQL),
        (T.hapax_count, T.HAPAX_COUNT_SQL),
        (T.sorted_words, T.SORTED_WORDS_SQL),
        (T.top_words, T.TOP_WORDS_SQL),
        (T.word_statistics, T.WORD_STATISTICS_SQL),
        (T.book_keywords, T.BOOK_KEYWORDS_SQL),
        (T.word_index, T.WORD_INDEX_SQL),
    ],
)
def test_text_queries_match_sql(spark, medium_dir, con, query, sql):
    assert_matches(query(spark, medium_dir), con, sql)


def test_small_cases(spark):
    lines = spark.createDataFrame(
        [
            Row(line_id=1, line="The cat's hat."),
            Row(line_id=2, line="the CAT\tsat 42"),
            Row(line_id=3, line="café well-known"),
            Row(line_id=4, line=""),
            Row(line_id=5, line=None),
            Row(line_id=6, line="  a\r\nb  "),
        ],
        "line_id long, line string",
    )
    tokens = W.split_words(lines)
    got = {(r.line_id, r.position): r.token for r in tokens.collect()}
    assert got[(2, 2)] == "CAT\tsat" and got[(6, 1)] == "a" and got[(6, 2)] == "b"
    assert not [k for k in got if k[0] in (4, 5)]
    words = W.normalize_tokens(tokens)
    w = sorted((r.line_id, r.position, r.word) for r in words.collect())
    assert (2, 2, "catsat") in w and (3, 1, "caf") in w and (3, 2, "wellknown") in w
    assert (2, 3) not in {(a, b) for a, b, _ in w}  # "42" vanishes, leaving a gap
    counts = W.word_counts(W.words_of(lines))
    totals = W.word_totals(counts).first()
    assert (totals.total_words, totals.vocabulary_size, totals.hapax_count) == (9, 8, 7)


def test_sorted_positions_are_dense(spark, small_dir):
    df = T.sorted_words(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in df] == list(range(1, len(df) + 1))
    assert all((a.n, b.word) >= (b.n, a.word) or a.n > b.n for a, b in zip(df, df[1:]))


def test_approx_vocabulary_within_five_percent(spark, medium_dir):
    est = T.approx_vocabulary_size(spark, medium_dir).first().estimate
    exact = T.vocabulary_size(spark, medium_dir).first().n
    assert abs(est - exact) <= 0.05 * exact


def test_word_lookup_in_the_stored_index(spark, scratch):
    rows = [("a", 1, "The cat, the CAT"), ("a", 1, "cat"), ("a", 3, "Cat's"), ("b", 9, "ca-t"), ("b", 10, None), ("b", 2, "a cat")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    W.word_index(lines).write.parquet(f"{scratch}/index")
    stored = spark.read.parquet(f"{scratch}/index")
    assert {tuple(r) for r in W.find_word(stored, "Cat!").select("file_name", "n", F.concat_ws(" ", "line_nos")).collect()} == {
        ("a", 3, "1"), ("b", 2, "2 9")
    }
    assert W.find_word(stored, "dog").count() == 0
    plan = W.find_word(stored, "cat")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,cat)" in plan
