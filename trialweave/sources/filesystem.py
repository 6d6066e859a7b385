"""File and directory operations missing from the DataFrame API, for any file system configured on the cluster."""

import re
import sys

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def subfolders_holding(self, folder: str, entry_name: str) -> list[str]:
        """Return the sorted names of the subdirectories of ``folder`` that contain ``entry_name``."""
        statuses = self._fs.globStatus(
            self._path(f"{escape_glob(folder)}/*/{escape_glob(entry_name)}")
        )
        return sorted(
            status.getPath().getParent().getName() for status in statuses or ()
        )

    def entries(self, folder: str) -> list[str]:
        """List the names of the files and directories in ``folder``."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]


def storage_in_task(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path, for use on executors where Python cannot call Hadoop."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
