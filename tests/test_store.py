"""Tests for ``TableStore`` and the merge jobs that write to it."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    to_multiset,
    collect_as_dict,
    rows,
    run_reference_sql,
    write_tables,
)
from trialweave.plans.curation.names import extend_ignore_list
from trialweave.plans.intake.merges import (
    merge_feed_files,
    merge_sheet_exports,
    merge_study_records,
)
from trialweave.sources.store import TableStore


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    store = TableStore(spark, tmp_path, keys={"current": ["id"]}, compact_every=3)
    expected = {}
    for step in range(6):
        updates_df = spark.range(2 * step, 2 * step + 5, numPartitions=1).withColumn(
            "step", F.lit(step)
        )
        store.commit(f"step-{step}", {"current": updates_df, "history": updates_df})
        expected |= dict.fromkeys(range(2 * step, 2 * step + 5), step)
        assert rows(store.read("current")) == to_multiset(*expected.items())
    reopened_store = TableStore(spark, tmp_path, keys={"current": ["id"]})
    assert collect_as_dict(reopened_store.read("current"), "id", "step") == expected
    assert reopened_store.read("history").count() == 30
    assert not any(
        "step-0" in path for path in reopened_store.read("current").inputFiles()
    )


def test_small_batch_prunes_buckets_and_does_not_rewrite_bulk_load(spark, tmp_path):
    store = TableStore(spark, tmp_path, keys={"current": ["id"]}, compact_every=3)
    store.commit(
        "bulk", {"current": spark.range(100_000).withColumn("step", F.lit(-1))}
    )
    for step in range(4):
        store.commit(
            f"step-{step}",
            {
                "current": spark.range(step % 2, step % 2 + 1).withColumn(
                    "step", F.lit(step)
                )
            },
        )
    candidates_df = store.with_stored(
        "current", spark.range(1).withColumn("step", F.lit(9))
    )
    assert rows(candidates_df) == to_multiset((0, 9, False), (0, 2, True))
    assert len({Path(file).parent.name for file in candidates_df.inputFiles()}) == 1
    assert (
        len(
            {
                Path(file).parent.name
                for file in store.read("current").inputFiles()
                if "~bulk~" in file
            }
        )
        == 8
    )
    assert rows(store.read("current").groupBy("step").count()) == to_multiset(
        (-1, 99_998), (2, 1), (3, 1)
    )


def test_read_prunes_to_requested_partitions(spark, tmp_path):
    store = TableStore(
        spark, tmp_path, partition_by={"events": F.floor(F.col("id") / 10)}
    )
    store.commit("all", {"events": spark.range(-20, 50)})
    recent_df = store.read("events", spark.range(4, 9))
    assert (rows(recent_df), len(recent_df.inputFiles())) == (
        rows(spark.range(40, 50)),
        1,
    )
    assert store.read("events", spark.range(7, 9)).isEmpty()


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit("first", {"a": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            "second",
            {
                "a": spark.range(3),
                "b": spark.range(3).filter(F.raise_error("stopped").isNull()),
            },
        )
    assert (
        store.read("a").count(),
        store.has_commit("first"),
        store.has_commit("second"),
    ) == (1, True, False)
    with pytest.raises(FileNotFoundError):
        store.read("b")


@pytest.mark.parametrize(
    ("job", "table", "n_quarantined"),
    [
        (merge_feed_files, "feed_files", 9),
        (merge_sheet_exports, "sheet_files", 10),
        (merge_study_records, "study_records", 5),
    ],
)
def test_merges_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, job, table, n_quarantined
):
    input_rows = awkward.TABLES[table]
    for run, batch in enumerate([input_rows[::2], input_rows[1::2], input_rows]):
        data_dir = write_tables(
            tmp_path / f"run{run}", **{**awkward.TABLES, table: batch}
        )
        merged_df = job(spark, data_dir, tmp_path / "store")
    assert rows(merged_df) == run_reference_sql(job, awkward_dir)
    assert (
        TableStore(spark, tmp_path / "store").read("quarantine").count()
        == n_quarantined
    )


def test_extend_ignore_list_rerun_leaves_entries_unchanged(
    spark, awkward_dir, tmp_path
):
    initial_rows = rows(extend_ignore_list(spark, awkward_dir, tmp_path / "store"))
    edited_dir = write_tables(
        tmp_path / "in",
        **{**awkward.TABLES, "ignored_names": [(1, "Plasma", "new reason")]},
    )
    assert (
        rows(extend_ignore_list(spark, edited_dir, tmp_path / "store")) == initial_rows
    )
