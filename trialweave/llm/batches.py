"""Utilities for running vectorized code on size-limited Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per batch. Vectorized code needs tens of bytes of memory per byte of text.
BATCH_BYTES = 2**20

# By default Spark sends Python 64 MB batches, and both sides buffer several copies outside the JVM heap.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 2**23

Columns = Mapping[str, object]


def make_text_udf(
    compute: Callable[..., Columns], schema: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and optional extra columns to a struct with the given ``schema``.

    ``compute`` receives one Arrow array per argument, limited to ``batch_bytes`` of text or a single oversized row.
    It returns a mapping of field names to values.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in bounded_slices(byte_lengths(arrays[0]), batch_bytes):
                yield _to_record_batch(
                    compute(*(array[rows] for array in arrays)), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not copy it into filters on its result and evaluate it twice.
    return F.arrow_udf(run, spark_schema).asNondeterministic()


def map_tasks(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition with ``mapInArrow``. It must yield arrays or lists keyed by column name."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Split ``df`` with ``split_text_batches`` and apply ``compute``, which may return any number of rows per batch."""
    return map_tasks(
        df,
        lambda batches: map(compute, split_text_batches(batches, batch_bytes)),
        schema,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches with at most ``batch_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), batch_bytes):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by numeric ``keys`` so no group spans batches. Yield each batch with one slice per group."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        starts = np.flatnonzero(
            run_starts(*(batch[key].to_numpy() for key in keys))
        ).tolist()
        if len(starts) > 1:
            yield batch[: starts[-1]], list(map(slice, starts, starts[1:]))
        carryover = batch[starts[-1] :] if starts else None
    if carryover is not None:
        yield carryover, [slice(0, carryover.num_rows)]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    prefix_sums = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], object]
) -> Callable[[], object]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with everything it references, so the caller must bound its size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]

    return get_or_create


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and ``offsets`` of string or binary values, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the byte offsets in ``bounds``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the distinct values in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is already configured. This does not affect results."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, data_type):
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )
