import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import flight_tables as FT
from tessera.plans import streams as ST
from tessera.sources.flight_tables import merge_delivery
from tessera.sources.merged_tables import MergedTable
from tessera.streaming import jobs
from tests.oracle import assert_matches, connect


@pytest.fixture(scope="module")
def con(medium_dir):
    return connect(medium_dir)


def test_load_flights_table_matches_sql_and_reruns(spark, medium_dir, con, scratch):
    first = FT.load_flights_table(spark, medium_dir, table_dir=scratch)
    assert_matches(first, con, FT.LOAD_FLIGHTS_TABLE_SQL)
    again = FT.load_flights_table(spark, medium_dir, table_dir=scratch)
    assert_matches(again, con, FT.LOAD_FLIGHTS_TABLE_SQL)
    stored = spark.read.parquet(f"{scratch}/flights")
    assert len(stored.columns) == 31
    assert spark.read.parquet(f"{scratch}/quarantine").columns == ["line_id", "line", "reason"]


def test_upsert_matches_sql(spark, medium_dir, con, scratch):
    assert_matches(FT.upsert_flights(spark, medium_dir, table_dir=scratch), con, FT.UPSERT_FLIGHTS_SQL)


def test_upsert_file_by_file_and_redelivery(spark, medium_dir):
    from tessera.plans.flights import flights
    rows = flights(spark, medium_dir, keep=("file_name", "line_no"))
    files = sorted(r.file_name for r in rows.select("file_name").distinct().collect())[:4]
    stored = None
    for f in files:
        stored = merge_delivery(stored, rows.where(F.col("file_name") == f))
    once = merge_delivery(None, rows.where(F.col("file_name").isin(files)))
    redelivered = merge_delivery(stored, rows.where(F.col("file_name") == files[1]))
    key = sorted(once.columns)
    a = sorted(tuple(r[c] for c in key) for r in once.collect())
    b = sorted(tuple(r[c] for c in key) for r in stored.collect())
    c = sorted(tuple(r[c] for c in key) for r in redelivered.collect())
    assert a == b == c


def _split_source(spark, medium_dir, name, folder, parts):
    lines = spark.read.parquet(os.path.join(medium_dir, f"{name}.parquet"))
    lines.repartition(parts, "line_id").write.mode("overwrite").parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def _move_in(src_folder, dst_folder, names):
    os.makedirs(dst_folder, exist_ok=True)
    for n in names:
        os.link(os.path.join(src_folder, n), os.path.join(dst_folder, n))


def test_word_count_stream_survives_restart(spark, medium_dir, con, scratch):
    staged = f"{scratch}/staged"
    files = _split_source(spark, medium_dir, "text_lines", staged, 4)
    source, out = f"{scratch}/incoming", f"{scratch}/state"
    _move_in(staged, source, files[:2])
    jobs.word_counts_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
    _move_in(staged, source, files[2:])
    jobs.word_counts_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
    jobs.word_counts_stream(spark, source, out).awaitTermination()
    assert_matches(jobs.current_word_counts(spark, out), con, ST.STREAMING_WORD_COUNTS_SQL)


def test_flight_streams_survive_restart(spark, medium_dir, con, scratch):
    staged = f"{scratch}/staged"
    files = _split_source(spark, medium_dir, "flight_lines", staged, 3)
    source = f"{scratch}/incoming"
    _move_in(staged, source, files[:1])
    jobs.flight_ingest_stream(spark, source, f"{scratch}/ingest").awaitTermination()
    jobs.daily_delay_stream(spark, source, f"{scratch}/delays").awaitTermination()
    _move_in(staged, source, files[1:])
    jobs.flight_ingest_stream(spark, source, f"{scratch}/ingest", max_files_per_trigger=1).awaitTermination()
    jobs.daily_delay_stream(spark, source, f"{scratch}/delays", max_files_per_trigger=1).awaitTermination()
    ingest = spark.read.parquet(f"{scratch}/ingest/flights").select(*ST.INGEST_COLUMNS)
    assert_matches(ingest, con, ST.STREAMING_FLIGHT_INGEST_SQL)
    assert_matches(jobs.current_daily_delays(spark, f"{scratch}/delays"), con, ST.DAILY_DELAY_STREAM_SQL)


def test_stream_queries_on_table_file(spark, small_dir, scratch):
    counts = ST.streaming_word_counts(spark, small_dir, state_dir=f"{scratch}/w")
    again = ST.streaming_word_counts(spark, small_dir, state_dir=f"{scratch}/w")
    assert sorted(counts.collect()) == sorted(again.collect())
    assert ST.streaming_flight_ingest(spark, small_dir, state_dir=f"{scratch}/f").count() > 0


def test_flight_table_layout_and_quarantine(spark, small_dir, scratch):
    FT.load_flights_table(spark, small_dir, table_dir=scratch)
    years = [d for d in os.listdir(f"{scratch}/flights") if d.startswith("year=")]
    assert years and all(
        any(m.startswith("month=") for m in os.listdir(f"{scratch}/flights/{y}")) for y in years
    )
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    lines = spark.read.parquet(os.path.join(small_dir, "flight_lines.parquet"))
    joined = quarantine.join(lines.select("line_id", F.col("line").alias("original")), "line_id")
    assert joined.where(F.col("line") != F.col("original")).count() == 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"too_few_fields", "bad_integer"}


def _feed(spark, rows):
    """Made-up feed lines: ``(line_id, file_name, flight number, tail number or None for a broken line)``."""
    line = "2008,{month},3,4,1955,1955,2211,2225,WN,{number},{tail},128,150,116,{late},8,IAD,TPA,810,4,8,0,,0,{late},0,0,0,0"
    lines = [
        (i, file, i, "broken" if tail is None else line.format(month=month, number=number, tail=tail, late=20))
        for i, file, month, number, tail in rows
    ]
    return spark.createDataFrame(lines, "line_id bigint, file_name string, line_no bigint, line string")


def test_deliveries_merge_into_the_stored_table(spark, scratch):
    for i, rows in enumerate([[(1, "a", 1, 7, "N1"), (2, "a", 1, 8, "N2")], [(3, "b", 1, 8, "N3")], [(3, "b", 1, 8, "N3")]]):
        _feed(spark, rows).write.parquet(f"{scratch}/{i}/flight_lines.parquet")
        table = FT.upsert_flights(spark, f"{scratch}/{i}", table_dir=f"{scratch}/table")
        assert {r.flight_num: r.tail_num for r in table.collect()} == ({7: "N1", 8: "N2"} if i == 0 else {7: "N1", 8: "N3"})


def test_reload_leaves_each_line_once(spark, scratch):
    for i, month in enumerate((1, 2)):
        _feed(spark, [(1, "a", month, 7, "N1")]).write.parquet(f"{scratch}/{i}/flight_lines.parquet")
        table = FT.load_flights_table(spark, f"{scratch}/{i}", table_dir=f"{scratch}/table")
        assert [(r.line_id, r.month) for r in table.collect()] == [(1, month)]


def test_feed_of_refused_lines_gives_empty_tables(spark, scratch):
    _feed(spark, [(1, "a", 1, 7, None)]).write.parquet(f"{scratch}/in/flight_lines.parquet")
    assert FT.load_flights_table(spark, f"{scratch}/in", table_dir=f"{scratch}/table").count() == 0
    assert ST.streaming_flight_ingest(spark, f"{scratch}/in", state_dir=f"{scratch}/state").count() == 0


def test_stream_reads_a_table_folder_by_uri(spark, scratch):
    _feed(spark, [(1, "a", 1, 7, "N1"), (2, "a", 1, 8, "N2")]).repartition(2).write.parquet(f"{scratch}/in/flight_lines.parquet")
    assert ST.streaming_flight_ingest(spark, f"file://{scratch}/in", state_dir=f"{scratch}/state").count() == 2


def _stored_files(folder):
    found = {}
    for place, _, names in os.walk(folder):
        found |= {os.path.join(place, n): os.stat(os.path.join(place, n)).st_mtime_ns for n in names if n.startswith("part-")}
    return found


def test_merge_rewrites_only_touched_months(spark, scratch):
    table = MergedTable(spark, f"{scratch}/t", "month int, code string, n bigint", ["month"])

    def merged(rows, version=None):
        new = spark.createDataFrame(rows, "month int, code string, n bigint")
        table.merge(new, lambda both: both.groupBy("month", "code").agg(F.sum("n").alias("n")), version)
        return sorted(tuple(r) for r in table.read().collect())

    assert table.read().count() == 0
    assert merged([]) == []
    assert merged([(1, "a", 1), (2, "a", 5)]) == [(1, "a", 1), (2, "a", 5)]
    before = _stored_files(f"{scratch}/t/rows")
    assert merged([(2, "a", 1), (3, "b", 2)]) == [(1, "a", 1), (2, "a", 6), (3, "b", 2)]
    after = _stored_files(f"{scratch}/t/rows")
    assert before.items() <= after.items()  # the former month 2 stays until its slot is needed
    for i in range(4):
        merged([(2, "a", 1)])
    assert len({os.path.dirname(f) for f in _stored_files(f"{scratch}/t/rows")}) == 4
    assert merged([(2, "a", 1)], version=99)[1] == (2, "a", 11)
    assert merged([(2, "a", 1)], version=99)[1] == (2, "a", 11)  # a batch that runs again


def test_stopped_merge_leaves_the_last_version(spark, scratch):
    table = MergedTable(spark, f"{scratch}/t", "month int, n bigint", ["month"])
    table.merge(spark.createDataFrame([(1, 1)], "month int, n bigint"), lambda rows: rows)
    stop = F.raise_error(F.lit("stopped")).cast("bigint")
    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.createDataFrame([(1, 2)], "month int, n bigint"), lambda rows: rows.withColumn("n", stop))
    assert [tuple(r) for r in table.read().collect()] == [(1, 1)]
    # Rows that were written for a merge whose manifest is missing are not read.
    spark.createDataFrame([(9,)], "n bigint").write.parquet(f"{scratch}/t/rows/slot=1/month=1")
    assert [tuple(r) for r in table.read().collect()] == [(1, 1)]
