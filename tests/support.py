"""Helpers for building small test datasets and comparing results."""

import csv
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trialweave.jobs import load_reference_sql
from trialweave.schema import FEED_COLUMNS, SHEET_COLUMNS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "row_ord": pa.int64(),
    "fetch_id": pa.int64(),
    "hit_rank": pa.int32(),
    "posted_at": _TIMESTAMP_TYPE,
    "fetched_at": _TIMESTAMP_TYPE,
    "landed_at": _TIMESTAMP_TYPE,
}


def _build_schema(*names, **types):
    return pa.schema(
        {**{name: _COLUMN_TYPES.get(name, pa.string()) for name in names}, **types}
    )


SCHEMAS = {
    "trials": _build_schema("row_ord", *FEED_COLUMNS, "unnamed"),
    "compounds": _build_schema("row_ord", *SHEET_COLUMNS),
    "corrections": _build_schema("wrong_name", "right_name"),
    "ignored_names": _build_schema("row_ord", "drug", "reason"),
    "name_registry": _build_schema("lookup_name", "cid", "hit_rank"),
    "trial_codes": _build_schema("row_ord", "trial_code", "drug"),
    "study_records": _build_schema("fetch_id", "trial_code", "fetched_at", "doc"),
    "feed_files": _build_schema("file_path", "landed_at", content=pa.binary()),
    "sheet_files": _build_schema("file_path", "landed_at", "content"),
    "list_files": _build_schema("file_path", "list_kind", "content"),
}


def utc(text):
    """Parse a timestamp such as ``2020-03-01 10:00`` as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def link(code):
    """Format a trial code as the HTML link used in the feed."""
    return f'<a href="https://t.example/{code}">{code}</a>'


def arrow_table(name, records):
    """Build an Arrow table from full-row tuples or partial dicts; ``row_ord`` defaults to the 1-based position."""
    schema = SCHEMAS[name]
    row_dicts = [
        (
            {"row_ord": position, **record}
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for position, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def rows(df, *columns):
    """Collect the DataFrame's rows as a multiset of tuples."""
    return _table_to_multiset((df.select(*columns) if columns else df).toArrow())


def to_multiset(*tuples):
    """Build a multiset of expected tuples to compare with ``rows``."""
    return Counter(tuples)


def collect_as_dict(df, key, value):
    """Collect a dict mapping the ``key`` column to the ``value`` column."""
    return {row[0]: row[1] for row in df.select(key, value).collect()}


def get_physical_plan(df):
    """Return the physical plan as text; once ``df`` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_io_bytes(spark, action):
    """Run ``action`` and return the total shuffle write, disk spill and output bytes of its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    known_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = map(jvm_sc.statusStore().lastStageAttempt, known_stage_ids)
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


def run_sql(folder, query):
    """Run a DuckDB query over the tables in ``folder`` and return the column names and a multiset of rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        table = conn.sql(query).to_arrow_table()
    return table.column_names, _table_to_multiset(table)


def run_reference_sql(job, folder):
    """Run the job's reference SQL and return a multiset of rows."""
    return run_sql(folder, load_reference_sql(job))[1]


def published(folder):
    """Resolve the current run's directory the way a non-Spark consumer would."""
    return (
        Path(folder)
        / "runs"
        / max(Path(folder).glob("_current/[0-9]*")).name.partition("~")[2]
    )


def read_delimited(folder, delimiter="\t"):
    """Return the records of each part file, in filename order, parsed independently of Spark."""
    parts = []
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as part_file:
            parts.append(list(csv.reader(part_file, delimiter=delimiter)))
    return parts


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _table_to_multiset(table):
    return Counter(
        tuple(_to_hashable(value) for value in row.values())
        for row in table.to_pylist()
    )


def _to_hashable(value):
    if isinstance(value, (list, dict)):
        return tuple(
            map(_to_hashable, value.values() if isinstance(value, dict) else value)
        )
    return round(value, 12) if isinstance(value, float) else value
