"""Read the files listed in a manifest table, so that selecting files never shuffles their content.

Each entry has the ``file_path`` and ``landed_at`` that identify a file, its ``length``, and its location: a ``folder``
URI and a ``name`` relative to it. Empty files are never opened, so they need no location.
"""

import io
import posixpath
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.sources.filesystem import storage_in_task

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate amount of content a task buffers at once, unless a whole file or a single line is larger.
_BUFFER_BYTES = 8 * 2**20

_FILE_KEY_COLUMNS = ["file_path", "landed_at"]
_FILE_SCHEMA = "file_path string, landed_at timestamp, content binary"
_LINE_SCHEMA = f"{_FILE_SCHEMA}, file_size long, split long, serial long"
_CHUNK_SCHEMA = "file_path string, offset long, content binary"


def read_whole_files(entries: DataFrame) -> DataFrame:
    """Read each file in the task that holds its entry, returning ``file_path``, ``landed_at`` and ``content``."""
    return entries.mapInArrow(_read_files, _FILE_SCHEMA)


def read_splits(entries: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    """Read the listed files in ``n_tasks`` parallel tasks, returning one line per row as ``content``, without its LF.

    A line belongs to the ``split`` (at most ``split_bytes`` long) it starts in, and ``serial`` is its index there.
    """
    return _plan_splits(entries, split_bytes, n_tasks).mapInArrow(
        _read_lines, _LINE_SCHEMA
    )


def read_chunks(entries: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    """Read each split's lines, LFs included, as one ``content`` with its ``offset``. Each byte is in exactly one chunk."""
    return _plan_splits(entries, split_bytes, n_tasks).mapInArrow(
        _read_chunks, _CHUNK_SCHEMA
    )


def _plan_splits(entries: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    split_size = min(split_bytes, _BUFFER_BYTES)
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_size))
    ).alias("split")
    splits = entries.filter(F.col("length") > 0).select("*", start_offsets)
    return splits.withColumn("stop", F.col("split") + split_size).repartition(n_tasks)


def _iter_open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, io.BufferedIOBase]]:
    """Yield each row with its file handle, which stays open until the iterator advances."""
    get_filesystem = cache(storage_in_task)
    for batch in batches:
        for index, entry in enumerate(
            batch.select(["folder", "name", "length"]).to_pylist()
        ):
            if entry["length"] == 0:
                yield batch.slice(index, 1), io.BytesIO()
                continue
            fs, root = get_filesystem(entry["folder"])
            with io.BufferedReader(
                fs.open_input_file(posixpath.join(root, entry["name"]))
            ) as file:
                yield batch.slice(index, 1), file


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row, file in _iter_open_files(batches):
        buffer.append(
            row.select(_FILE_KEY_COLUMNS).append_column(
                "content", pa.array([file.read()], pa.binary())
            )
        )
        n_bytes += buffer[-1].nbytes
        if n_bytes >= _BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, offset, data in _iter_chunks(batches):
        yield pa.record_batch(
            {"file_path": row["file_path"], "offset": [offset], "content": [data]}
        )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, _, data in _iter_chunks(batches):
        lines = pc.split_pattern(
            pa.array([data.removesuffix(b"\n")], pa.binary()), b"\n"
        ).flatten()
        # Cap the batch size: every line repeats its file path, which can be far longer than the line itself.
        batch_size = max(_BUFFER_BYTES // row.nbytes, 1)
        for start in range(0, len(lines), batch_size):
            line_batch = lines.slice(start, batch_size)
            metadata = row.select([*_FILE_KEY_COLUMNS, "length", "split"]).take(
                np.zeros(len(line_batch), np.int64)
            )
            columns = [
                *metadata.columns[:2],
                line_batch,
                *metadata.columns[2:],
                pa.array(start + np.arange(len(line_batch))),
            ]
            yield pa.record_batch(
                columns, [*_FILE_KEY_COLUMNS, "content", "file_size", "split", "serial"]
            )


def _iter_chunks(
    splits: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, bytes]]:
    """Yield each split with the offset and bytes of the lines that start in it, skipping splits that have none.

    The byte before a split shows whether it begins on a line boundary. Its last line is read in full, past the split's end.
    """
    for row, file in _iter_open_files(splits):
        start = row["split"][0].as_py()
        stop = row["stop"][0].as_py()
        data = file.read(stop - file.seek(max(start - 1, 0)))
        if start:
            data = data.partition(b"\n")[2]
        if data and not data.endswith(b"\n"):
            data += file.readline()
        if data:
            yield row, file.tell() - len(data), data
