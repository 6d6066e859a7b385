"""Test that scans are repartitioned only when they would otherwise leave cores idle."""

import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import arrow_table, rows, settings, run_reference_sql
from trialweave.jobs import all_jobs
from trialweave.operators.partitioning import has_low_parallelism, n_cores
from trialweave.sources.tables import Tables
from trialweave.workspace import run_concurrently

# A low open cost gives even a tiny file one split per core, like a mid-sized file.
SMALL_SPLITS_CONF = {"spark.sql.files.openCostInBytes": "64"}


def write_feed_row_groups(spark, data_dir, n_groups):
    table = arrow_table("trials", [{"title": f"{i**3:x}" * 9} for i in range(6400)])
    pq.write_table(
        table,
        data_dir / "trials.parquet",
        row_group_size=len(table) // n_groups,
        compression="none",
    )
    return Tables(spark, data_dir)


def test_feed_with_one_row_group_is_repartitioned_across_all_cores(spark, tmp_path):
    with settings(spark, SMALL_SPLITS_CONF):
        tables = write_feed_row_groups(spark, tmp_path, 1)
        assert len(rows(tables.scan("trials"), F.spark_partition_id())) == 1
        assert len(rows(tables.trials, F.spark_partition_id())) == n_cores(spark)


def test_feed_with_many_row_groups_is_not_repartitioned(spark, tmp_path):
    with settings(spark, SMALL_SPLITS_CONF):
        assert not has_low_parallelism(
            write_feed_row_groups(spark, tmp_path, 64).scan("trials")
        )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_catalog",
        "missing_report",
        "stream_catalog_status",
        "stream_interventions",
    ],
)
def test_repartitioning_preserves_results(spark, awkward_dir, name):
    job = all_jobs()[name]
    with settings(spark, SMALL_SPLITS_CONF):
        assert rows(job(spark, awkward_dir)) == run_reference_sql(job, awkward_dir)


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_step(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    ) == ["first", "second"]
