"""Test that skew joins spread a hot key (a third of all rows) across partitions without changing the result."""

import pytest
from pyspark.sql import functions as F

from tests.support import rows, settings, run_reference_sql
from trialweave.jobs import all_jobs
from trialweave.operators.skew import (
    estimate_frequent_values,
    join_to_aggregate,
    skew_join,
    aqe_handles_skew,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale the AQE size thresholds down to match the test data.
ADAPTIVE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
SALTED_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}

N_ROWS = 90_000


def skewed_tables(spark, key_type):
    join_key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") % 100 != 1, F.col("id") % 5000)
        .cast(key_type)
    )
    fact_df = spark.range(N_ROWS, numPartitions=16).select(
        F.col("id").alias("row_ord"), join_key.alias("key")
    )
    # This side is aggregated by the join key, which would normally prevent AQE from splitting skewed partitions.
    dim_df = (
        spark.range(8000)
        .groupBy((F.col("id") % 4000).cast(key_type).alias("key"))
        .count()
    )
    return fact_df, dim_df


@pytest.mark.parametrize("key_type", ["string", "long"])
@pytest.mark.parametrize(
    "mode", [ADAPTIVE_CONF, SALTED_CONF], ids=["adaptive", "salted"]
)
def test_hot_key_is_split_across_partitions(spark, mode, key_type):
    with settings(spark, mode):
        joined_df = skew_join(*skewed_tables(spark, key_type), "key", "left")
        grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "key", "task"
        )
        partition_stats = grouped.agg(
            F.count("*").alias("n"), F.sum("row_ord"), F.sum("count")
        ).collect()
    assert sum(row.n for row in partition_stats) == N_ROWS
    assert max(row.n for row in partition_stats) < N_ROWS / 15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "mode", [ADAPTIVE_CONF, SALTED_CONF], ids=["adaptive", "salted"]
)
def test_skew_join_matches_plain_join(spark, mode, how):
    fact_df, dim_df = skewed_tables(spark, "long")
    fact_df = fact_df.filter("row_ord < 9000")
    dim_df = dim_df.union(dim_df.filter("key = 7"))
    expected_df = fact_df.join(dim_df, "key", how)
    with settings(spark, mode):
        assert rows(
            skew_join(fact_df, dim_df, "key", how), *expected_df.columns
        ) == rows(expected_df)


def test_join_to_aggregate_splits_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("trialweave.operators.skew.TASK_ROWS", 10_000)
    fact_df, dim_df = skewed_tables(spark, "string")
    with settings(spark, ADAPTIVE_CONF):
        joined = (
            join_to_aggregate(fact_df, dim_df, "key")
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert max(joined["task"].value_counts().field("counts").to_pylist()) < N_ROWS / 15
    expected = fact_df.join(dim_df, "key", "left").toArrow()
    assert (
        joined.drop_columns("task").sort_by("row_ord").to_pydict()
        == expected.sort_by("row_ord").to_pydict()
    )


@pytest.mark.parametrize("key_type", ["string", "long"])
@pytest.mark.parametrize("fan_in", [1, 3, 1000])
def test_frequent_values_are_detected_for_any_merge_fan_in(spark, key_type, fan_in):
    fact_df = skewed_tables(spark, key_type)[0]
    n_counters = 200
    # Add partitions that contain only null keys.
    fact_df = fact_df.union(fact_df.withColumn("key", F.lit(None)))
    null_row, (item, count, n_total) = estimate_frequent_values(
        fact_df, F.col("key"), 2, n_counters, fan_in
    ).collect()
    assert null_row == (None, fact_df.filter("key IS NULL").count(), 2 * N_ROWS)
    assert (str(item), n_total) == ("7", 2 * N_ROWS)
    assert count == pytest.approx(N_ROWS / 3, abs=3.5 / n_counters * N_ROWS)
    assert (
        estimate_frequent_values(
            fact_df.filter("hash(row_ord) = 0"), F.col("key"), 1, n_counters, fan_in
        ).collect()
        == []
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(*skewed_tables(spark, "long"), "key", "full")


def test_high_shuffle_partition_count_falls_back_to_salting(spark):
    assert aqe_handles_skew(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert not aqe_handles_skew(spark)


@pytest.mark.parametrize(
    "name",
    ["refresh_catalog", "missing_report", "resolve_aliases", "stream_weekly_mentions"],
)
def test_jobs_match_reference_sql_without_auto_broadcast_or_aqe(
    spark, awkward_dir, name
):
    job = all_jobs()[name]
    with settings(spark, {**SALTED_CONF, "spark.sql.shuffle.partitions": "4"}):
        assert rows(job(spark, awkward_dir)) == run_reference_sql(job, awkward_dir)
