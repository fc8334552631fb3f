import pytest

from tessera.operators.partitioning import settled


@pytest.mark.parametrize("rows, partitions", [(9_999, 1), (25_000, 3), (1_000_000, 48), (30_000_000, 61)])
def test_short_rows_have_few_partitions(spark, rows, partitions):
    assert settled(spark.range(rows), "id", most_rows=500_000).rdd.getNumPartitions() == partitions
