"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "flight_lines", "airport_lines", "conn_lines", "digit_lines", "point_lines",
    "text_lines", "image_features", "captions", "embeddings",
]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), places) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def sql_columns(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def assert_matches(df, con, sql, places=6):
    assert df.columns == sql_columns(con, sql)
    got = spark_rows(df, places)
    want = sql_rows(con, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatch, mismatch[:5]
