"""Restore landing files from archive tables, which store one file per row."""

import sys
import uuid
from collections.abc import Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.operators.partitioning import repartition_if_needed
from trialweave.operators.skew import skew_join
from trialweave.sources.filesystem import FileSystem, storage_in_task
from trialweave.sources.landing import LandingFolder, ListedFiles, Workload
from trialweave.workspace import materialize, new_shared_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RestoredArchive(LandingFolder):
    """An archive table extracted into a new shared folder. Files keep their archived paths and timestamps.

    Executors write each file under a hash of its path, so a path taken from the data is never accessed.
    """

    def __init__(self, archive: DataFrame):
        super().__init__(
            archive.sparkSession, new_shared_path(archive.sparkSession, "landing")
        )
        fs = FileSystem(self.spark, self.path)
        fs.make_folder(self.path)
        entries = repartition_if_needed(archive).select(
            F.sha2("file_path", 256).alias("file_name"),
            "file_path",
            landing_time(archive),
            F.octet_length("content").alias("length"),
            F.col("content").cast("binary"),
        )
        manifest = entries.mapInArrow(
            partial(_write_files, fs.uri(self.path)), entries.drop("content").schema
        )
        self._manifest = materialize(manifest)

    @cached_property
    def workload(self) -> Workload:
        """The distribution of files across tasks, based on the file sizes recorded during extraction."""
        return Workload.of(self._manifest)

    @cached_property
    def unscanned(self) -> ListedFiles:
        """The empty files. A scan skips no others, since all files were written with plain hash names."""
        empty_files = self._manifest.filter("length = 0").select(
            "file_path", "landed_at", F.col("length").cast("long")
        )
        return ListedFiles(
            empty_files.withColumns(
                dict.fromkeys(("folder", "name"), F.lit(None).cast("string"))
            )
        )

    def _unscanned_files(self, up_to_bytes: int | None) -> DataFrame:
        return self.unscanned.entries.select(
            "file_path", "landed_at", F.lit(b"").alias("content")
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        by_name = df.withColumn(
            "file_name", F.substring_index("file_path", "/", -1)
        ).drop("file_path", "landed_at")
        return skew_join(
            by_name, self._manifest.drop("length"), "file_name", "left"
        ).select(*df.columns)


def landing_time(archive: DataFrame) -> Column:
    """Return the archive's ``landed_at`` column, or a null timestamp if the column is missing."""
    return (
        F.col("landed_at")
        if "landed_at" in archive.columns
        else F.lit(None).cast("timestamp").alias("landed_at")
    )


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = storage_in_task(folder_uri)
    partition_dir = f"{root}/{TaskContext.get().partitionId()}"
    for batch in batches:
        fs.create_dir(partition_dir)
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            # Readers skip dot-prefixed names, so a failed task leaves no partial file visible.
            temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_py())
            fs.move(temp_path, f"{partition_dir}/{name}")
        yield batch.drop_columns("content")
