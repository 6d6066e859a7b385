"""Parquet tables hash-partitioned by key, so that a lookup reads only the partitions containing its keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMN = "shelf"


def partition_for_keys(n_partitions: int, *keys: Column | str) -> Column:
    """Return the hash partition ID for ``keys``."""
    return (
        F.pmod(F.xxhash64(*keys), F.lit(n_partitions))
        .cast("int")
        .alias(PARTITION_COLUMN)
    )


def write_shelved(
    df: DataFrame, shelf: Column, sort_by: Sequence[str], path: str
) -> None:
    """Write ``df`` partitioned by ``shelf`` and sorted for data skipping. Skewed partitions are split across tasks."""
    rebalanced = df.withColumn(PARTITION_COLUMN, shelf).hint(
        "rebalance", PARTITION_COLUMN
    )
    rebalanced.sortWithinPartitions(PARTITION_COLUMN, *sort_by).write.partitionBy(
        PARTITION_COLUMN
    ).parquet(path)


def prune_partitions(
    table: DataFrame, lookup_keys: DataFrame, shelf: Column
) -> DataFrame:
    """Filter ``table`` to the partitions ``shelf`` assigns to ``lookup_keys``. Collects at most one ID per partition."""
    return table.filter(
        F.col(PARTITION_COLUMN).isin(
            [
                partition_id
                for (partition_id,) in lookup_keys.select(shelf).distinct().collect()
            ]
        )
    )
