import gzip
import os

from tessera.sources import airports, connections, files, flights
from tessera.sources.flight_tables import upsert_flights_table


GOOD = "2008,1,3,4,1141,1100,1341,1300,AO,7351,N13,120,120,100,41,41,A21,A37,1193,8,12,0,,0,10,5,0,5,40"


def test_feed_files_parse_like_tables(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "ontime_200801_000.csv"), "w") as fh:
        fh.write("Year,Month\n" + GOOD + "\n" + "junk line\n")
    with gzip.open(os.path.join(folder, "ontime_200802_000.csv.gz"), "wt") as fh:
        fh.write(GOOD.replace("2008,1,3", "2008,2,3") + "\n")
    lines = files.read_text_files(spark, folder)
    assert lines.count() == 4
    got = flights.read_flights(lines.select("line_id", "line")).select("month").collect()
    assert sorted(r.month for r in got) == [1, 2]
    assert flights.rejected_flight_lines(lines.select("line_id", "line")).count() == 1
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert names == {"ontime_200801_000.csv", "ontime_200802_000.csv.gz"}


def test_connection_files_get_their_split(spark, scratch):
    folder = os.path.join(scratch, "conn")
    os.makedirs(folder)
    record = ",".join(["0", "tcp", "http", "SF"] + ["1"] * 37 + ["smurf."])
    for name in ("conn_train_000.csv", "conn_test_000.csv"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(record + "\n")
    rows = connections.read_connections(files.read_text_files(spark, folder)).select("split").collect()
    assert sorted(r.split for r in rows) == ["test", "train"]


def test_write_report_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "a", 0.5), (2, "b", None)], "k int, s string, v double")
    for fmt in ("parquet", "json", "csv", "orc"):
        back = files.write_report(df, os.path.join(scratch, fmt), fmt)
        assert sorted(back.collect()) == sorted(df.collect()), fmt


def test_lines_are_numbered_alike_however_files_are_divided(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    texts = {"b+ é%20.txt": "".join(f"line {i}" + ("\n", "\r\n", "\n\n")[i % 3] for i in range(3000)), "a.txt": "one\rtwo", "none.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sorted(files.read_text_files(spark, folder).collect())
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        assert sorted(files.read_text_files(spark, folder).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, text in texts.items():
        assert [(r.line_no, r.line) for r in whole if r.file_name == name] == list(enumerate(text.splitlines(), 1))
    assert sorted(r.line_id for r in whole) == list(range(1, len(whole) + 1))


def test_delivered_feed_and_airport_files_are_parsed(spark, scratch):
    for name, text in (("feed", GOOD + "\n"), ("airports", 'iata,airport,city,state,country,lat,long\n"00M","Thigpen","Bay Springs","MS","USA",31.95,-89.23\n')):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.csv"), "w") as fh:
            fh.write(text)
    assert upsert_flights_table(files.read_text_files(spark, f"{scratch}/feed"), f"{scratch}/table").count() == 1
    assert [r.iata for r in airports.read_airports(files.read_text_files(spark, f"{scratch}/airports")).collect()] == ["00M"]
