"""Batch and streaming readers for the Parquet tables in a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trialweave.operators.partitioning import (
    repartition_evenly,
    has_low_parallelism,
    repartition_if_needed,
)

# For a table that fits in one input split, parsing its list columns is cheaper than a shuffle.
_REPARTITION_SPLIT_THRESHOLD = 2


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda self: self.scan(name))


def _lazy_repartitioned_table(name: str) -> cached_property:
    return cached_property(
        lambda self: repartition_if_needed(
            self.scan(name), _REPARTITION_SPLIT_THRESHOLD
        )
    )


class Tables:
    """Lazily loads tables from ``<folder>/<name>.parquet``, which may be a file or a folder of files.

    Nearly every job starts by splitting the list columns of ``trials`` and ``compounds``, so these two are
    repartitioned for parallelism if they are stored in too few row groups.
    """

    trials = _lazy_repartitioned_table("trials")
    compounds = _lazy_repartitioned_table("compounds")
    corrections = _lazy_table("corrections")
    ignored_names = _lazy_table("ignored_names")
    name_registry = _lazy_table("name_registry")
    trial_codes = _lazy_table("trial_codes")
    study_records = _lazy_table("study_records")
    feed_files = _lazy_table("feed_files")
    sheet_files = _lazy_table("sheet_files")
    list_files = _lazy_table("list_files")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def scan(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read a table as a stream, passing ``options`` to the file source."""
        static_df = self.scan(name)
        reader = self.spark.readStream.schema(static_df.schema).options(**options)
        # The file source requires a folder or a glob; the braces turn a single file's name into a glob.
        stream_df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return (
            repartition_evenly(stream_df)
            if has_low_parallelism(static_df, _REPARTITION_SPLIT_THRESHOLD)
            else stream_df
        )
