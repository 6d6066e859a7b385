"""Tests that streaming jobs match the batch results regardless of batching, arrival order and mid-commit failures."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests import awkward
from tests.support import (
    SCHEMAS,
    arrow_table,
    to_multiset,
    link,
    rows,
    run_reference_sql,
    utc,
    write_tables,
)
from trialweave.plans.intake.loads import load_feed_files
from trialweave.sources.store import TableStore
from trialweave.streaming import feed, records
from trialweave.streaming.runner import commit_available_batches, source_options
from trialweave.streaming.state import (
    JOIN_SETTINGS,
    STATE_SETTINGS,
    dedupe_stream,
    create_stateful_session,
    dedupe_locally,
)

STREAMED_TABLES = ("trials", "study_records")
N_INPUT_BATCHES = 3
STATEFUL_JOBS = (
    feed.stream_feed_files,
    feed.stream_missing_names,
    feed.stream_latest_trials,
    records.stream_interventions,
    records.stream_match_records,
)


def write_input_batch(data_dir, batch_index):
    """Write one batch of shuffled table rows and of feed files. Later batches get older modification times."""
    for name in STREAMED_TABLES:
        table = arrow_table(name, awkward.TABLES[name])
        row_indices = random.Random(name).sample(range(len(table)), len(table))[
            batch_index::N_INPUT_BATCHES
        ]
        path = data_dir / f"{name}.parquet" / f"{batch_index}.parquet"
        pq.write_table(table.take(row_indices + [1] * (name == "study_records")), path)
        os.utime(path, (1e9 - batch_index * 1e8,) * 2)
    for name, _, content in awkward.FEED_FILES[batch_index::N_INPUT_BATCHES]:
        path = data_dir / "landing" / Path(name).name
        path.write_bytes(content)
        os.utime(path, (1e9 - batch_index * 1e8,) * 2)


def run_until_injected_failure(run_job, monkeypatch, after_commit):
    """Fail the first micro-batch either before its store commit, or after it but before Spark checkpoints it."""
    original_commit = TableStore.commit

    def failing_commit(store, label, tables):
        if after_commit or not label.startswith("batch"):
            original_commit(store, label, tables)
        if label.startswith("batch"):
            raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        run_job()


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "in"
    for subdir in (*(f"{name}.parquet" for name in STREAMED_TABLES), "landing"):
        (data_dir / subdir).mkdir(parents=True)
    for name in SCHEMAS.keys() - STREAMED_TABLES:
        pq.write_table(
            arrow_table(name, awkward.TABLES[name]), data_dir / f"{name}.parquet"
        )

    def run_scenario(job, **options):
        def run_job():
            return job(
                spark,
                str(data_dir),
                str(tmp_path / "store"),
                files_per_batch=1,
                **options,
            )

        original_read, read_calls = TableStore.read, []
        monkeypatch.setattr(
            TableStore,
            "read",
            lambda *args: read_calls.append(args) or original_read(*args),
        )
        for batch_index, after_commit in enumerate([True, False]):
            write_input_batch(data_dir, batch_index)
            run_until_injected_failure(run_job, monkeypatch, after_commit)
        write_input_batch(data_dir, 2)
        result_df = run_job()
        if job in STATEFUL_JOBS:
            # Micro-batches must not read stored history; the only read is for the final result.
            assert len(read_calls) == 1 and any(
                (tmp_path / "store/progress/state").rglob("*.changelog")
            )
        return result_df, TableStore(spark, tmp_path / "store")

    return run_scenario


@pytest.mark.parametrize(
    ("job", "side_tables"),
    [
        (feed.stream_catalog_status, {}),
        (feed.stream_missing_names, {}),
        (feed.stream_weekly_mentions, {}),
        (feed.stream_latest_trials, {"unidentified": 1}),
        (records.stream_interventions, {"quarantine": 5}),
        (records.stream_match_records, {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_writes_rows_exactly_once(
    run_with_stops, awkward_dir, job, side_tables
):
    result_df, store = run_with_stops(job)
    assert rows(result_df) == run_reference_sql(job, awkward_dir)
    assert {name: store.read(name).count() for name in side_tables} == side_tables


def test_each_landed_file_is_ingested_once(run_with_stops, awkward_dir, tmp_path):
    def drop_file_path(ledger_rows):
        return sorted((row[1:] for row in ledger_rows.elements()), key=repr)

    ledger_df, store = run_with_stops(
        feed.stream_feed_files, landing_dir=str(tmp_path / "in/landing")
    )
    assert drop_file_path(rows(ledger_df)) == drop_file_path(
        run_reference_sql(feed.stream_feed_files, awkward_dir)
    )
    assert (
        store.read("trials").count()
        == run_reference_sql(load_feed_files, awkward_dir).total()
    )
    assert store.read("quarantine").count() == 9


def test_single_empty_file_is_recorded_in_ledger_once(spark, empty_dir, tmp_path):
    def run_ingestion():
        ledger_df = feed.stream_feed_files(
            spark, empty_dir, str(tmp_path / "store"), str(tmp_path / "landing")
        )
        return rows(ledger_df, "file_path", "accepted")

    (tmp_path / "landing").mkdir()
    assert run_ingestion() == to_multiset()
    (tmp_path / "landing/empty.txt").touch()
    assert run_ingestion() == run_ingestion() == to_multiset(("empty.txt", False))


def test_archive_replay_is_idempotent(spark, awkward_dir, tmp_path):
    feed.stream_feed_files(spark, awkward_dir, str(tmp_path))
    ledger_df = feed.stream_feed_files(spark, awkward_dir, str(tmp_path))
    assert rows(ledger_df) == run_reference_sql(feed.stream_feed_files, awkward_dir)
    assert (
        TableStore(spark, tmp_path).read("trials").count()
        == run_reference_sql(load_feed_files, awkward_dir).total()
    )


def test_accepts_quoted_header_and_rejects_header_with_bom(spark, empty_dir, tmp_path):
    # Synthetic feed files.
    common_suffix = b"\tDrugs\tType\tCtl\tMA\nT1\tAlphavir\n"
    (tmp_path / "landing").mkdir()
    for name, id_header in {
        "quoted": b'"ID"',
        "marked": b"\xef\xbb\xbfID",
        "_x": b"ID",
    }.items():
        (tmp_path / "landing" / name).write_bytes(id_header + common_suffix)
    ledger_df = feed.stream_feed_files(
        spark, empty_dir, str(tmp_path / "store"), str(tmp_path / "landing")
    )
    assert rows(ledger_df.drop("read_as")) == to_multiset(
        ("quoted", True, 1, 0), ("marked", False, 0, 1), ("_x", True, 1, 0)
    )


@pytest.mark.parametrize(
    "job", [feed.stream_catalog_status, feed.stream_weekly_mentions]
)
def test_aggregate_jobs_do_not_use_state_store(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "progress/commits").exists() and not (
        tmp_path / "progress/state"
    ).exists()


def test_state_store_io_per_batch_does_not_grow_with_state_size(
    spark, tmp_path, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or original_stop(query),
    )
    session = create_stateful_session(spark)
    store = TableStore(spark, tmp_path / "store")
    # The last batch repeats 50 keys from the first batch.
    for keys_df in (spark.range(100), spark.range(100, 200_000), spark.range(-50, 50)):
        keys_df.write.mode("append").parquet(str(tmp_path / "in"))
        stream_df = (
            session.readStream.schema("id long")
            .options(**source_options(None))
            .parquet(str(tmp_path / "in"))
        )
        commit_available_batches(
            dedupe_stream(stream_df, ["id"]), store, lambda batch_df: {"seen": batch_df}
        )
    assert rows(
        store.read("seen").agg(F.count("*"), F.count_distinct("id"))
    ) == to_multiset((200_050, 200_050))

    first_metrics, _, last_metrics = (batch["stateOperators"][0] for batch in progress)
    assert (last_metrics["numRowsTotal"], last_metrics["numRowsUpdated"]) == (
        200_050,
        50,
    )
    assert (
        last_metrics["customMetrics"]["rocksdbGetCount"]
        <= first_metrics["customMetrics"]["rocksdbGetCount"]
    )
    changelog_bytes = [
        sum(path.stat().st_size for path in tmp_path.rglob(f"{version}*.changelog"))
        for version in (1, 2, 3)
    ]
    assert changelog_bytes[2] <= changelog_bytes[0] < changelog_bytes[1] / 100
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_stream_join_uses_one_state_store_per_partition_and_one_lookup_per_side(
    spark, tmp_path, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or original_stop(query),
    )
    trials = [{"raw_id": f"T{i}", "posted_at": utc("2020-03-01")} for i in range(1000)]
    data_dir = write_tables(
        tmp_path, trials=trials, study_records=[(1, "T7", utc("2020-03-02"), None)]
    )
    assert rows(records.stream_match_records(spark, data_dir)) == to_multiset(
        (8, 1, "T7", 86_400)
    )

    (join_metrics,) = (
        state
        for state in progress[0]["stateOperators"]
        if state["operatorName"] == "symmetricHashJoin"
    )
    assert (
        join_metrics["numStateStoreInstances"] == join_metrics["numShufflePartitions"]
    )
    assert join_metrics["customMetrics"]["rocksdbGetCount"] < 2.1 * len(trials)
    assert all(spark.conf.get(key, None) is None for key in JOIN_SETTINGS)


@pytest.mark.parametrize(
    "first_run",
    [
        {},
        {
            "join.stateFormatVersion": "2",
            "stateStore.rocksdb.trackTotalNumberOfRows": "true",
        },
        {
            "stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        },
    ],
    ids=["by default", "in four stores", "on the heap"],
)
def test_stream_join_resumes_with_edge_case_rows_for_any_initial_state_config(
    spark, tmp_path, first_run
):
    def ingest_batch(session, file_name, **tables):
        for table, table_rows in tables.items():
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(table, table_rows),
                tmp_path / f"{table}.parquet" / file_name,
            )
        return rows(
            records.stream_match_records(
                session, str(tmp_path), str(tmp_path / "store")
            )
        )

    def make_trial(row_ord, raw_id, posted_at=utc("2020-03-01")):
        return {"row_ord": row_ord, "raw_id": raw_id, "posted_at": posted_at}

    session = spark.newSession()
    for key, value in first_run.items():
        session.conf.set(f"spark.sql.streaming.{key}", value)
    trials = [
        make_trial(1, link("T1")),
        make_trial(1, link("T1")),
        make_trial(2, None),
        make_trial(3, "T2", None),
        make_trial(4, ""),
    ]
    study_records = [
        (1, "T2", utc("2020-03-08"), None),
        (2, None, utc("2020-03-02"), None),
        (3, "T1", None, None),
    ]
    assert (
        ingest_batch(
            session, "early.parquet", trials=trials, study_records=study_records * 2
        )
        == to_multiset()
    )
    study_records += [
        (4, "T1", utc("2020-03-01"), None),
        (5, "", utc("2020-03-01 00:01"), None),
    ]
    matches = ingest_batch(
        spark, "late.parquet", trials=[make_trial(5, "T2")], study_records=study_records
    )
    assert matches == to_multiset(
        (1, 4, "T1", 0), (1, 4, "T1", 0), (4, 5, "", 60), (5, 1, "T2", 604_800)
    )


def test_revision_is_upserted_without_reading_stored_trials(spark, tmp_path):
    def ingest_batch(file_name, trials):
        pq.write_table(
            arrow_table("trials", trials), tmp_path / "trials.parquet" / file_name
        )
        return feed.stream_latest_trials(spark, str(tmp_path), str(tmp_path / "store"))

    def make_trial(row_ord, raw_id, month):
        return {
            "row_ord": row_ord,
            "raw_id": raw_id,
            "posted_at": month and utc(f"2020-{month:02d}-01"),
        }

    (tmp_path / "trials.parquet").mkdir()
    ingest_batch("history.parquet", [make_trial(i, f"T{i}", 6) for i in range(5000)])
    stored_files = {
        path: path.read_bytes()
        for path in (tmp_path / "store/commits").rglob("part-*.parquet")
    }
    # Temporarily corrupt the stored files so that any batch that reads one fails.
    for path, content in stored_files.items():
        path.write_bytes(b"?" * len(content))
    latest_df = ingest_batch(
        "late.parquet",
        [
            make_trial(9001, "T1", 7),
            make_trial(9002, "T2", 5),
            make_trial(9003, "T3", None),
        ],
    )
    for path, content in stored_files.items():
        path.write_bytes(content)
    assert rows(
        latest_df.filter("n_versions = 2"), "trial_id", "row_ord"
    ) == to_multiset(("T1", 9001), ("T2", 2), ("T3", 3))
    assert stored_files and latest_df.count() == 5000


def test_dedupe_locally_reduces_hot_keys_before_shuffle_without_losing_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    key_counts = rows(
        dedupe_locally(
            spark.range(90_000, numPartitions=3).withColumn("key", key), ["key"]
        ),
        "key",
    )
    assert len(key_counts) == 30_002 and max(key_counts[-1,], key_counts[None,]) <= 9


def test_single_week_batch_reads_only_its_counts_partition(
    spark, tmp_path, monkeypatch
):
    def ingest_batch(file_name, months):
        trials = [
            {"drugs": "Alphavir", "posted_at": utc(f"2020-{month:02d}-15")}
            for month in months
        ]
        pq.write_table(
            arrow_table("trials", trials), tmp_path / "trials.parquet" / file_name
        )
        return feed.stream_weekly_mentions(
            spark, str(tmp_path), str(tmp_path / "store")
        )

    (tmp_path / "trials.parquet").mkdir()
    pq.write_table(arrow_table("corrections", []), tmp_path / "corrections.parquet")
    assert len(ingest_batch("year.parquet", range(1, 13)).inputFiles()) == 12
    original_read, read_dfs = TableStore.read, []
    monkeypatch.setattr(
        TableStore,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    assert rows(ingest_batch("late.parquet", [3]), "n_mentions") == to_multiset(
        *[(1,)] * 11, (2,)
    )
    assert len(read_dfs[0].inputFiles()) == 1
