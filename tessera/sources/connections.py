"""Network connection records: headerless CSV lines to typed columns.

A record has exactly 42 comma-separated fields: 38 numeric features, three
categorical fields (1-3) and the raw label (41).  All numeric fields are
recognised in one array transform so the generated code stays compact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_PATTERN
from tessera.operators.rows import keep_rows

# The 42 fields of a connection record, in order.
CONNECTION_FIELDS = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land", "wrong_fragment",
    "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted",
    "num_root", "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate", "srv_serror_rate",
    "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate", "raw_label",
]
CATEGORICAL_FIELDS = ["protocol_type", "service", "flag"]
TEXT_POSITIONS = {1, 2, 3, 41}
NUMERIC_FIELDS = [n for i, n in enumerate(CONNECTION_FIELDS) if i not in TEXT_POSITIONS]
N_FIELDS = len(CONNECTION_FIELDS)


def split_of(file_name):
    """``train`` for connection training files, ``test`` for test files."""
    return (
        F.when(file_name.startswith("conn_train"), F.lit("train"))
        .when(file_name.startswith("conn_test"), F.lit("test"))
    )


def parse_connection_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``status``: ok, field_count or bad_number."""
    fields = F.split(F.coalesce(F.col("line"), F.lit("")), ",")
    staged = lines.select("line_id", "file_name", "line", fields.alias("_f"))
    numeric_pos = [i for i in range(N_FIELDS) if i not in TEXT_POSITIONS]
    nums = F.transform(
        F.array(*[F.get(F.col("_f"), i) for i in numeric_pos]),
        lambda t: F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")),
    )
    typed = staged.select(
        "line_id", "file_name", "line", "_f", F.size("_f").alias("_n"), nums.alias("_v")
    )
    cols = []
    k = 0
    for i, name in enumerate(CONNECTION_FIELDS):
        if i in TEXT_POSITIONS:
            cols.append(F.get(F.col("_f"), i).alias(name))
        else:
            cols.append(F.get(F.col("_v"), k).alias(name))
            k += 1
    status = (
        F.when(F.col("_n") != N_FIELDS, "field_count")
        .when(~F.forall("_v", lambda v: v.isNotNull()), "bad_number")
        .otherwise("ok")
    )
    return typed.select(
        "line_id", split_of(F.col("file_name")).alias("split"), "line", *cols, status.alias("status")
    )


def read_connections(lines: DataFrame) -> DataFrame:
    """One typed row per accepted line: ``line_id, split``, the 42 fields."""
    parsed = parse_connection_lines(lines).drop("line")
    return keep_rows(parsed, lambda r: r["status"] == "ok").drop("status")


def rejected_connection_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_connection_lines(lines).select("line_id", "line", "status")
    refused = keep_rows(parsed, lambda r: r["status"] != "ok")
    return refused.select("line_id", "line", F.col("status").alias("reason"))
