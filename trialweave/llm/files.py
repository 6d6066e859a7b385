"""Read and write binary files from tasks, on any shared storage that PyArrow supports.

An ``address`` is a fully qualified path in Spark's format: it includes the scheme and is not percent-encoded.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from trialweave.sources.filesystem import FileSystem, storage_in_task


def create_new_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must not already exist, and return its fully qualified URI for use on executors."""
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    filesystem.make_folder(folder)
    return resolve_uri(spark, folder)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an unencoded URI using the session's default file system and working directory."""
    return unquote(FileSystem(spark, path).uri(path))


def repartition_per_file(files: DataFrame) -> DataFrame:
    """Repartition a materialized file list by its row count, since its small rows would otherwise share one task."""
    return files.repartition(max(files.count(), 1))


@contextmanager
def creating(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    A failed task therefore leaves no visible partial file, and a task that runs twice produces a single file.
    """
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(address: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def load_array(address: str, dtype: str) -> np.ndarray:
    """Load a flat binary file as an array, memory-mapping it if locally mounted and reading it in full otherwise."""
    filesystem, path = _resolve_filesystem(address)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return storage_in_task(quote(address, safe="/:@"))
