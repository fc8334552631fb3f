"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Training rows to a partition.
ROWS_PER_PARTITION = 10_000
#: Partitions after which short rows are dealt in larger ones instead of more.
FEW_PARTITIONS = 48


def settled(df: DataFrame, key: str, most_rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in partitions, and in an order, that depend on its rows alone.

    Tree fitting takes its split candidates from a sample drawn partition by
    partition.  With these, neither the files nor the cluster change the model.

    For each level of its trees, fitting sends the statistics of every node from every partition.
    Where rows are short enough for ``most_rows`` in a partition, there are no more
    partitions than ``FEW_PARTITIONS`` until these are full.
    """
    n = df.count()
    partitions = max(min(n // ROWS_PER_PARTITION, FEW_PARTITIONS - 1), n // most_rows) + 1
    return df.repartition(partitions, key).sortWithinPartitions(key)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    A small table stored as one file with a few row groups is read by a few tasks
    while the parsing and model work that follows is CPU-bound.  A large table
    already has more partitions than cores and is returned unchanged, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
