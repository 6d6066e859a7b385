"""Readers for raw files in landing folders. Each file is read as ``file_path``, ``landed_at`` and ``content``."""

import posixpath
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators.partitioning import repartition_for_fan_out, n_cores
from trialweave.sources.entries import read_chunks, read_splits, read_whole_files
from trialweave.sources.filesystem import FileSystem, storage_in_task
from trialweave.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marker files, checksums and in-progress uploads that tools leave alongside data files.
IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\.DS_Store|.*\._COPYING_|[_.].*\.(?:crc|tmp|part|partial)",
    re.DOTALL,
)

# Bounds on the split threshold: files up to the first size are never split, and files above the second always are.
WHOLE_FILE_BYTES = (2**20, 64 * 2**20)

# Target task size and per-file open cost for packing small files. With Spark's defaults, each task (and
# therefore each output file) would get only 32 of them.
_TASK_BYTES = 64 * 2**20
_OPEN_COST_BYTES = 64 * 2**10

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_SCHEMA = "file_path string, length long, location string"
_UNSCANNED_SCHEMA = "file_path string, landed_at long, length long"


@dataclass(frozen=True)
class Workload:
    """Partitioning plan: read with ``n_tasks`` tasks, splitting files larger than ``outsized_above`` if it is set."""

    n_tasks: int
    outsized_above: int | None
    n_bytes: int
    largest: int

    @classmethod
    def of(cls, file_sizes: DataFrame) -> "Workload":
        """Build a plan from each file's ``length``. A file is oversized if it exceeds one core's share of the bytes."""
        n_files, total_bytes, largest_bytes = (
            file_sizes.agg(F.count("*"), F.sum("length"), F.max("length"))
            .fillna(0)
            .first()
        )
        cores, (min_bytes, max_bytes) = (
            n_cores(file_sizes.sparkSession),
            WHOLE_FILE_BYTES,
        )
        split_threshold = min(max(total_bytes // cores, min_bytes), max_bytes)
        n_tasks = max(cores, (total_bytes + n_files * _OPEN_COST_BYTES) // _TASK_BYTES)
        return cls(
            n_tasks,
            split_threshold if largest_bytes > split_threshold else None,
            total_bytes,
            largest_bytes,
        )


class ListedFiles:
    """Reader for the files listed in a materialized ``entries`` table, with the same output as ``LandingFolder``."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @cached_property
    def workload(self) -> Workload:
        """The partitioning plan, computed without reading file contents."""
        return Workload.of(self.entries)

    def files(self, max_bytes: int | None = None) -> DataFrame:
        """Read whole files, skipping those larger than ``max_bytes``, which ``split_lines`` handles."""
        small_files = (
            self.entries
            if max_bytes is None
            else self.entries.filter(F.col("length") <= max_bytes)
        )
        return read_whole_files(small_files.repartition(self.workload.n_tasks))

    def split_lines(self, threshold_bytes: int) -> DataFrame:
        """Read large files in splits, returning the same schema as ``LandingFolder.split_lines``."""
        return read_splits(
            self.entries.filter(F.col("length") > threshold_bytes),
            threshold_bytes,
            self.workload.n_tasks,
        )


class LandingFolder:
    """Recursive reader for a landing folder. Files must be delivered atomically, e.g. by a rename.

    Each file is identified by its relative path, and its landing time is its modification time. All files are
    read unless their name or a parent directory's name matches ``IGNORED_FILE_PATTERN``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def workload(self) -> Workload:
        """The partitioning plan, computed without reading file contents."""
        scanned_sizes = self._scan.select("length").coalesce(n_cores(self.spark))
        return Workload.of(scanned_sizes.union(self.unscanned.entries.select("length")))

    def files(self, max_bytes: int | None = None) -> DataFrame:
        """Read whole files, skipping those larger than ``max_bytes``, which ``split_lines`` handles."""
        scan_df = (
            self._scan
            if max_bytes is None
            else self._scan.filter(F.col("_metadata.file_size") <= max_bytes)
        )
        return self._whole(scan_df).unionByName(self._unscanned_files(max_bytes))

    def listing(self) -> DataFrame:
        """List each file's ``file_path``, ``length`` and the ``location`` that tasks use to open it.

        Subdirectories are listed in parallel on executors. If the path is a single file, only that file is
        returned, with its base name as ``file_path``.
        """
        if not FileSystem(self.spark, self.path).exists(self.path):
            raise FileNotFoundError(f"{self.path} does not exist")
        return self._folders().mapInArrow(
            partial(_list_files, self._uri), _LISTING_SCHEMA
        )

    @cached_property
    def unscanned(self) -> ListedFiles:
        """The files Spark scans always skip: empty files and those with a path component starting with ``_`` or ``.``.

        Subdirectories are listed in parallel on executors. ``landed_at`` is null for empty files.
        """
        listing_df = self._folders().mapInArrow(
            partial(_list_unscanned, self._uri), _UNSCANNED_SCHEMA
        )
        entries = listing_df.withColumn("landed_at", F.timestamp_millis("landed_at"))
        return ListedFiles(
            materialize(
                entries.withColumns(
                    {"folder": F.lit(self._uri), "name": F.col("file_path")}
                )
            )
        )

    def split_lines(self, threshold_bytes: int) -> DataFrame:
        """Read large files in splits, one row per line: ``content``, ``split`` and a ``serial`` increasing within it.

        The reader strips a leading BOM and does not report whether the file ends with a newline. Both can be
        inferred from the difference between ``file_size`` and the bytes returned.
        """
        lines = self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        lines = lines.filter(F.col("_metadata.file_size") > threshold_bytes).select(
            *self._identity(),
            F.col("value").cast("binary").alias("content"),
            F.col("_metadata.file_size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
        )
        return self._labelled(lines).unionByName(
            self.unscanned.split_lines(threshold_bytes)
        )

    def pieces(self, threshold_bytes: int) -> DataFrame:
        """Read large files in parallel as newline-aligned chunks: ``file_path``, ``offset`` and ``content``."""
        entries = self._entries_of(self._scan).unionByName(self.unscanned.entries)
        return read_chunks(
            entries.filter(F.col("length") > threshold_bytes),
            threshold_bytes,
            self.workload.n_tasks,
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Stream the metadata of arriving files, except ``unscanned`` ones, passing ``options`` to the file source.

        No files are opened; use ``ListedFiles`` to read the files in each micro-batch.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return self._entries_of(
            reader.options(recursiveFileLookup=True, **options).load(self.path)
        )

    @cached_property
    def _scan(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )

    @cached_property
    def _uri(self) -> str:
        return FileSystem(self.spark, self.path).uri(self.path)

    @cached_property
    def _folder_pattern(self) -> str:
        """Regex that matches the folder prefix of a file URI by its number of path components."""
        depth = len(re.findall("/+", self._uri + "/"))
        return rf"\A(?:[^/]*/+){{{depth}}}"

    def _unscanned_files(self, max_bytes: int | None) -> DataFrame:
        return self.unscanned.files(max_bytes)

    def _folders(self) -> DataFrame:
        folders = self.spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_folders, self._uri), "folder string"
        )
        return repartition_for_fan_out(folders)

    def _identity(self) -> list[Column]:
        relative_path = F.regexp_replace(
            "_metadata.file_path", self._folder_pattern, ""
        )
        file_path = F.url_decode(
            F.replace(relative_path, F.lit("+"), F.lit("%2B"))
        ).alias("file_path")
        return [file_path, F.col("_metadata.file_modification_time").alias("landed_at")]

    def _entries_of(self, scan_df: DataFrame) -> DataFrame:
        folder = F.regexp_extract("_metadata.file_path", self._folder_pattern, 0).alias(
            "folder"
        )
        entries = scan_df.select(*self._identity(), "length", folder).withColumn(
            "name", F.col("file_path")
        )
        return self._labelled(entries.coalesce(n_cores(self.spark)))

    def _whole(self, scan_df: DataFrame) -> DataFrame:
        return self._labelled(
            scan_df.select(*self._identity(), "content").coalesce(self.workload.n_tasks)
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Subclasses can override this to adjust ``file_path`` and ``landed_at``."""
        return df


def _list_entries(fs: pa.fs.FileSystem, path: str, recursive: bool) -> list[FileInfo]:
    info = fs.get_file_info(path)
    return (
        [info]
        if info.is_file
        else fs.get_file_info(FileSelector(path, recursive=recursive))
    )


def _list_folders(uri: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = storage_in_task(uri)
    subfolders = [
        entry.path
        for entry in _list_entries(fs, root, recursive=False)
        if entry.type == FileType.Directory
    ]
    yield pa.record_batch({"folder": [root, *subfolders]})


def _iter_data_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, FileInfo]]:
    """Yield the root-relative path and ``FileInfo`` of each file in the given folders, skipping ignored files."""
    fs, root = storage_in_task(uri)
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        for entry in _list_entries(fs, folder, recursive=folder != root):
            path = (
                entry.base_name
                if entry.path == root
                else posixpath.relpath(entry.path, root)
            )
            if entry.is_file and not any(
                map(IGNORED_FILE_PATTERN.fullmatch, path.split("/"))
            ):
                yield path, entry


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = [
        {"file_path": path, "length": info.size, "location": info.path}
        for path, info in _iter_data_files(uri, batches)
    ]
    yield from pa.Table.from_pylist(files).to_batches()


def _list_unscanned(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = [
        {
            "file_path": path,
            "landed_at": info.mtime_ns // 10**6 if info.size else None,
            "length": info.size,
        }
        for path, info in _iter_data_files(uri, batches)
        if info.size == 0 or re.search(r"(?:\A|/)[_.]", path)
    ]
    schema = pa.schema(
        {"file_path": pa.string(), "landed_at": pa.int64(), "length": pa.int64()}
    )
    yield from pa.Table.from_pylist(files, schema).to_batches()
