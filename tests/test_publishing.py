"""Test atomic publishing: readers always see the complete outputs of exactly one run."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import published
from trialweave.plans.publishing.refresh import (
    refresh_catalog,
    refresh_catalog_in_blocks,
)
from trialweave.sources.filesystem import FileSystem
from trialweave.sources.sinks import (
    get_current_run,
    publish,
    publish_table,
    list_published_runs,
    restore_run,
)


def publish_both(spark, folder, size):
    return publish(
        spark,
        folder,
        {name: spark.range(size, numPartitions=2).write.parquet for name in ("a", "b")},
    )


def sizes(run):
    return [pq.read_table(path).num_rows for path in sorted(Path(run).iterdir())]


def test_reader_sees_consistent_snapshot_during_concurrent_publishes(spark, tmp_path):
    publish_both(spark, tmp_path, 1)
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(publish_both, spark, tmp_path, size) for size in range(2, 10)
        ]
        row_counts = []
        while not all(future.done() for future in futures):
            row_counts.append(sizes(get_current_run(spark, tmp_path)))
    assert (
        all(first == second for first, second in row_counts)
        and len({first for first, _ in row_counts}) > 1
    )
    assert {future.result() for future in futures} == set(
        list_published_runs(spark, tmp_path)[1:]
    )


def test_published_run_stays_unchanged_and_readable_after_next_publish(spark, tmp_path):
    def get_mtimes(run):
        return {path: path.stat().st_mtime_ns for path in Path(run).rglob("*")}

    old_df = publish_table(tmp_path, "a", spark.range(3))
    mtimes_before = get_mtimes(old_run := get_current_run(spark, tmp_path))
    publish_both(spark, tmp_path, 5)
    assert (old_df.count(), get_mtimes(old_run), sizes(published(tmp_path))) == (
        3,
        mtimes_before,
        [5, 5],
    )


def test_failed_run_preserves_previous_outputs(spark, tmp_path):
    publish_both(spark, tmp_path, 1)
    with pytest.raises(Exception, match="stopped"):
        publish_table(
            tmp_path,
            "a",
            spark.range(5),
            b=spark.range(5).filter(F.raise_error("stopped").isNull()),
        )
    assert sizes(published(tmp_path)) == [1, 1]


def test_run_interrupted_before_pointer_update_is_not_published(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    publish_both(spark, tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "touch", interrupt)
        publish_both(spark, tmp_path, 2)
    publish_both(spark, tmp_path, 3)
    assert list(map(sizes, list_published_runs(spark, tmp_path))) == [[1, 1], [3, 3]]


def test_only_previously_published_runs_can_be_restored(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        get_current_run(spark, tmp_path)
    first_run, _ = (publish_both(spark, tmp_path, size) for size in (1, 2))
    restore_run(spark, tmp_path, first_run)
    assert get_current_run(spark, tmp_path) == str(published(tmp_path)) == first_run
    with pytest.raises(ValueError, match="never published"):
        restore_run(spark, tmp_path, f"{tmp_path}/runs/unfinished")


def test_new_catalog_run_excludes_stale_trial_links(spark, awkward_dir, tmp_path):
    refresh_catalog_in_blocks(spark, awkward_dir, tmp_path)
    assert {path.name for path in published(tmp_path).iterdir()} == {
        "catalog",
        "trial_links",
    }
    refresh_catalog(spark, awkward_dir, tmp_path)
    assert {path.name for path in published(tmp_path).iterdir()} == {"catalog"}
