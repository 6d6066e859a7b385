"""Repartitioning helpers for cases where Spark's default partitioning would leave cores idle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.schema import ROW_ORDER


def n_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def n_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def has_low_parallelism(scan: DataFrame, min_splits: int = 1) -> bool:
    """Return whether a scan has at least ``min_splits`` splits but produces rows on at most half the cores.

    A Parquet row group is read by one task however many splits it spans, so the split count can overstate
    parallelism. A scan with more splits than cores is assumed to be parallel enough and is not read.
    """
    cores = n_cores(scan.sparkSession)
    partition_ids = scan.select(F.spark_partition_id())
    n_splits = partition_ids.rdd.getNumPartitions()
    if not min_splits <= n_splits <= cores:
        return False
    return (
        2 * n_splits <= cores
        or 2 * len(partition_ids.distinct().take(n_splits)) <= cores
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly across cores, hashing on row number if present to avoid the round-robin sort."""
    return df.repartition(
        n_cores(df.sparkSession), *{ROW_ORDER}.intersection(df.columns)
    )


def repartition_if_needed(scan: DataFrame, min_splits: int = 1) -> DataFrame:
    """Apply ``repartition_evenly`` before expensive per-row work, but only if the scan ``has_low_parallelism``."""
    return repartition_evenly(scan) if has_low_parallelism(scan, min_splits) else scan


def repartition_for_fan_out(df: DataFrame) -> DataFrame:
    """Repartition ahead of a fan-out, where sizing partitions by input bytes would give too few tasks."""
    return df.repartition(
        max(n_cores(df.sparkSession), n_shuffle_partitions(df.sparkSession))
    )
