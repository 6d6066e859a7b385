"""Output writers and atomic publishing of immutable runs, tracked by a pointer to the current run."""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import named
from trialweave.sources.filesystem import FileSystem
from trialweave.workspace import new_shared_path, run_concurrently

# A function that writes one output to the given path, such as ``df.write.parquet``.
Writer = Callable[[str], None]

# The pointer is a folder of empty marker files named ``<number>~<run>``; the highest number is the current run.
# Creating a file is atomic on every file system and object store, whereas overwriting one is not.
_CURRENT_RUN_POINTER = "_current"

# By default Spark's writer trims values, escapes with backslashes and writes '' as two quotes.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = True
) -> None:
    """Write UTF-8 delimited text with RFC 4180 quoting. Null and ``''`` both become an empty field."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path, sep=sep, header=header)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated text with a header line in every file."""
    write_delimited(df, path, sep="\t")


def write_sorted_report(df: DataFrame, path: str, key: str, list_col: str) -> None:
    """Write ``key`` and the comma-joined ``list_col`` as TSV, globally sorted by ``key``."""
    report_df = df.select(
        named(key), F.array_join(named(list_col), ",").alias(list_col)
    )
    write_tsv(report_df.orderBy(named(key)), path)


def write_nested_csv(df: DataFrame, path: str, key: str, nested_col: str) -> None:
    """Write ``key`` and the JSON-encoded ``nested_col`` as headerless CSV, preserving row order."""
    json_col = F.to_json(named(nested_col), {"ignoreNullFields": "false"}).alias(
        nested_col
    )
    write_delimited(df.select(named(key), json_col), path, header=False)


def write_all(spark: SparkSession, folder: str, outputs: Mapping[str, Writer]) -> None:
    """Write each output to ``folder/<name>``, running the Spark jobs concurrently."""
    run_concurrently(
        spark, *(partial(write, f"{folder}/{name}") for name, write in outputs.items())
    )


def publish(
    spark: SparkSession, folder: str | None, outputs: Mapping[str, Writer]
) -> str:
    """Atomically replace everything published in ``folder`` with ``outputs`` and return the new run's path.

    If ``folder`` is None, a new shared folder is used. Outputs are written to a new, immutable folder under
    ``folder/runs``, and the pointer is updated only after all writes succeed. Readers that use ``get_current_run``
    therefore see a complete, consistent snapshot of one run and never see a failed run. Outputs missing from the new
    run are not carried over. Nothing is renamed, copied or deleted. If runs overlap, the last to finish becomes current.
    """
    folder = str(folder or new_shared_path(spark, "output")).rstrip("/")
    run_path = f"{folder}/runs/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_all(spark, run_path, outputs)
    _set_current_run(spark, folder, run_path)
    return run_path


def publish_table(
    folder: str | None, name: str, table: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    """Publish ``table`` and ``extra_tables`` as Parquet in one run, and return ``table`` read back from storage."""
    spark = table.sparkSession
    outputs = {
        output_name: df.write.parquet
        for output_name, df in {name: table, **extra_tables}.items()
    }
    return spark.read.schema(table.schema).parquet(
        f"{publish(spark, folder, outputs)}/{name}"
    )


def list_published_runs(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the runs published in ``folder``, in publication order. The last is the current run."""
    folder = str(folder).rstrip("/")
    return [
        f"{folder}/runs/{run_id}" for _, run_id in _list_pointer_entries(spark, folder)
    ]


def get_current_run(spark: SparkSession, folder: str) -> str:
    """Return the path of the current run in ``folder``. For consistent reads, resolve it once for all outputs."""
    if not (run_paths := list_published_runs(spark, folder)):
        raise FileNotFoundError(f"nothing is published in {folder}")
    return run_paths[-1]


def restore_run(spark: SparkSession, folder: str, run_path: str) -> None:
    """Make a run from ``list_published_runs`` current again, e.g. to roll back a refresh that used bad inputs."""
    if run_path not in list_published_runs(spark, folder):
        raise ValueError(f"{run_path} was never published in {folder}")
    _set_current_run(spark, str(folder).rstrip("/"), run_path)


def _list_pointer_entries(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    fs = FileSystem(spark, folder)
    pointer_path = f"{folder}/{_CURRENT_RUN_POINTER}"
    entries = (
        entry.partition("~")
        for entry in (fs.entries(pointer_path) if fs.exists(pointer_path) else ())
    )
    return sorted(
        (int(version), run_id) for version, _, run_id in entries if version.isdecimal()
    )


def _set_current_run(spark: SparkSession, folder: str, run_path: str) -> None:
    last_version, _ = max(_list_pointer_entries(spark, folder), default=(0, None))
    FileSystem(spark, folder).touch(
        f"{folder}/{_CURRENT_RUN_POINTER}/{last_version + 1:09d}~{run_path.rpartition('/')[2]}"
    )
    logging.getLogger("trialweave").info("published %s", run_path)
