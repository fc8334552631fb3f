"""Stored tables that are kept current by merging new rows into the partitions they touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

MANIFEST_SCHEMA = "version bigint, turn int, place string, slot int"


class MergedTable:
    """A Parquet table whose merges rewrite only the partitions that new rows belong to.

    Every partition has two slots.  A merge writes the slot that readers don't use, then a
    manifest that names the current slot of each partition.  A merge that stops
    midway therefore changes nothing, and a table takes twice its size at most.
    There are two manifests, written in turn; the finished one with the
    greater version counts.  ``partition_by`` are integer columns of ``schema``.  One merge
    runs at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: list[str]):
        self.spark, self.path, self.partition_by = spark, path, partition_by
        self.empty = spark.createDataFrame([], schema)

    def _manifest(self) -> tuple[int, int, dict[str, int]]:
        """Version of the table (-1 if there is none yet), which manifest has it, and each partition's current slot."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifest-*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        manifests = [status.getPath().getParent().toString() for status in found]
        if not manifests:
            return -1, 1, {}
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(*manifests).collect()  # a row for each partition
        version, turn = max((row.version, row.turn) for row in rows)
        return version, turn, {row.place: row.slot for row in rows if row.turn == turn and row.place is not None}

    def _rows_at(self, slots: dict[str, int]) -> DataFrame:
        if not slots:
            return self.empty
        paths = [f"{self.path}/rows/slot={slot}/{place}" for place, slot in sorted(slots.items())]
        reader = self.spark.read.schema(StructType([*self.empty.schema, StructField("slot", IntegerType())])).option("basePath", f"{self.path}/rows")
        return reader.parquet(*paths).select(*self.empty.columns)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows_at(self._manifest()[2])

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace the touched partitions by ``combine`` of their stored rows and the new ones.

        With a ``version``, such as the number of a stream's batch, a merge that is not newer
        than the table does nothing, so that a batch can be run again.
        """
        held, turn, slots = self._manifest()
        if version is not None and version <= held:
            return
        rows = rows.select(*self.empty.columns).persist(StorageLevel.MEMORY_AND_DISK)
        place = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in self.partition_by))
        touched = [r.place for r in rows.select(place.alias("place")).distinct().collect()]  # a row for each partition
        if touched:
            stored = self._rows_at({p: slots[p] for p in touched if p in slots})
            second = [p for p in touched if slots.get(p) == 0]
            merged = combine(stored.unionByName(rows)).withColumn("slot", F.when(place.isin(second), 1).otherwise(0))
            (
                merged.hint("rebalance", *self.partition_by)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("slot", *self.partition_by)
                .parquet(f"{self.path}/rows")
            )
            slots |= {p: int(p in second) for p in touched}
        rows.unpersist()
        version = held + 1 if version is None else version
        turn = 1 - turn
        manifest = [(version, turn, p, slot) for p, slot in slots.items()] or [(version, turn, None, None)]
        self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/manifest-{turn}"
        )
