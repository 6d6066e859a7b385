"""A compact join for finding ids that share a hash, where each id has hundreds of hashes.

With one row per hash, each costs about 30 bytes of shuffle and as much again when a sort-merge join spills. Instead,
each task packs its hashes by bucket, at about five bytes each, and buckets are matched one at a time.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.operators.partitioning import n_cores

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task packs, matches or returns at a time.
CHUNK_ROWS = 2**21

_BUCKETS_PER_TASK = 4

# Join-side flags, stored in the low bits of a packed id.
_LEFT, _RIGHT, _SIDE_BITS = 1, 2, 2


def find_pairs_by_hash(
    hashed: DataFrame, n_rows: float, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return all distinct candidate pairs of ``left`` and ``right`` ids that share a hash, excluding self-pairs.

    ``hashed`` has a long ``id`` below 2 ** 61, a uniformly distributed long ``hash``, and the flags ``is_left`` and
    ``is_right``, which may both be true. ``n_rows`` is its estimated row count. Only a hash's bucket and low 32 bits
    are compared, so the caller must filter out false positives.
    """
    n_tasks = max(
        n_cores(hashed.sparkSession), math.ceil(n_rows / chunk_rows / _BUCKETS_PER_TASK)
    )
    side_flags = (
        F.col("is_left").cast("int") * _LEFT + F.col("is_right").cast("int") * _RIGHT
    )
    packed = hashed.select(
        (F.shiftleft("id", _SIDE_BITS) + side_flags).alias("id"), "hash"
    ).mapInArrow(
        partial(_pack_buckets, n_tasks * _BUCKETS_PER_TASK, chunk_rows),
        "bucket long, ids binary, hashes binary",
    )
    buckets = packed.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(_match_buckets, chunk_rows), "left long, right long"
    ).distinct()


def chunks(batches: Iterable[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``chunk_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def find_matching_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray, chunk_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of all equal values in ``probe_keys`` and ``sorted_keys``, ``chunk_rows`` at a time."""
    upper_bounds = np.searchsorted(sorted_keys, probe_keys, "right")
    match_counts = upper_bounds - np.searchsorted(sorted_keys, probe_keys, "left")
    end_offsets = np.cumsum(match_counts)
    n_pairs = match_counts.sum()
    for start in range(0, n_pairs, chunk_rows):
        pair_idx = np.arange(start, min(start + chunk_rows, n_pairs))
        probe_idx = np.searchsorted(end_offsets, pair_idx, "right")
        yield probe_idx, upper_bounds[probe_idx] - (end_offsets[probe_idx] - pair_idx)


def _pack_buckets(
    n_buckets: int, chunk_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk into one row per bucket. Adjacent rows have similar ids, so their deltas compress well."""
    for chunk in chunks(batches, chunk_rows):
        ids, hashes = chunk["id"].to_numpy(), chunk["hash"].to_numpy()
        bucket = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
        sizes = np.bincount(bucket)
        nonempty_buckets = np.flatnonzero(sizes)
        bucket_rows = np.split(
            np.argsort(bucket, kind="stable"), np.cumsum(sizes[nonempty_buckets])[:-1]
        )
        id_deltas = [
            pa.compress(np.diff(ids[idx], prepend=0).tobytes(), "zstd", asbytes=True)
            for idx in bucket_rows
        ]
        truncated_hashes = [
            hashes[idx].astype(np.uint32).tobytes() for idx in bucket_rows
        ]
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ids": id_deltas, "hashes": truncated_hashes}
        )


def _unpack_bucket(packed_rows: Iterable[dict]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Decode the ids and hashes of a bucket's left and right sides, sorted by hash."""
    ids, hashes = [], []
    for row in packed_rows:
        hashes.append(np.frombuffer(row["hashes"], np.uint32))
        ids.append(
            np.frombuffer(
                pa.decompress(row["ids"], 8 * len(hashes[-1]), "zstd"), np.int64
            ).cumsum()
        )
    ids, hashes = np.concatenate(ids), np.concatenate(hashes)
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    return [
        (ids[mask] >> _SIDE_BITS, hashes[mask])
        for mask in (ids & _LEFT > 0, ids & _RIGHT > 0)
    ]


def _match_buckets(
    chunk_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, packed_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    ):
        (left_ids, left_hashes), (right_ids, right_hashes) = _unpack_bucket(packed_rows)
        for left_idx, right_idx in find_matching_indices(
            left_hashes, right_hashes, chunk_rows
        ):
            left = left_ids[left_idx]
            right = right_ids[right_idx]
            yield pa.record_batch(
                {"left": left[left != right], "right": right[left != right]}
            )
