"""Fuzzy join of short strings within edit distance two, without shuffling the matched pairs.

A string's *deletion variants* result from deleting up to two characters, and similar strings share at least one.
Variants are bucketed by prefix. A string has around a hundred variants but at most 15 distinct prefixes, so its row
is replicated to those few buckets and the variants are generated there. Each pair is emitted by exactly one bucket
with all its columns, so the caller can aggregate the pairs, which far outnumber the strings in a dense vocabulary,
in the task that finds them.

A variant is identified by its two *gaps*: the position deleted from the string, and the same or a later position
deleted from the remainder. Deleting a position past the end is a no-op.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.operators.packed_join import chunks, find_matching_indices
from trialweave.operators.partitioning import n_cores

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_VARIANTS = 2**20

_BUCKETS_PER_TASK = 8

# Prefixes of this length are hashed to slots, and variants are counted per slot in a fixed-size histogram.
_PREFIX_LENGTH = 4
_SLOT_BITS = 16

# Chunk sizes within a task: rows serialized at a time, and variants hashed or compared at a time.
_PACK_CHUNK_ROWS = 2**18
_CHUNK_SIZE = 2**16

_NO_GAP = np.iinfo(np.int8).max
_HASH_COEFFICIENTS = np.random.default_rng(0).integers(
    2**64, size=_NO_GAP, dtype=np.uint64
)


def join_within_two_edits(
    df: DataFrame, n_left: int, bucket_variants: int = BUCKET_VARIANTS
) -> DataFrame:
    """Return each pair of a left and a right row within edit distance two exactly once, with the schema of ``df``.

    Left rows populate the first ``n_left`` columns and right rows the rest. Each side's first column is its join
    key, a string of under 127 characters. ``df`` is scanned twice, so it should be materialized.
    """
    counts = (
        df.mapInArrow(partial(_count_variants_per_slot, n_left), "slot long, size long")
        .groupBy("slot")
        .sum("size")
        .toArrow()
    )
    sizes = np.zeros(2**_SLOT_BITS, np.int64)
    sizes[counts[0].to_numpy()] = counts[1].to_numpy()
    bucket_of = partial(_assign_buckets, sizes.cumsum() - sizes, sizes, bucket_variants)

    n_buckets = int(sizes.sum()) // bucket_variants + 1
    n_tasks = min(
        n_buckets,
        max(n_cores(df.sparkSession), math.ceil(n_buckets / _BUCKETS_PER_TASK)),
    )
    packed = df.mapInArrow(
        partial(_pack_buckets, n_left, bucket_of), "bucket int, rows binary"
    )
    buckets = packed.repartitionById(
        n_tasks, F.col("bucket") % n_tasks
    ).sortWithinPartitions("bucket")
    return buckets.mapInArrow(partial(_match_buckets, n_left, bucket_of), df.schema)


def _assign_buckets(
    starts: np.ndarray,
    sizes: np.ndarray,
    capacity: int,
    slots: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Assign variants to buckets in slot order, spreading them by hash within a slot to split hot prefixes."""
    return (
        starts[slots] + ((hashes >> 40).view(np.int64) * sizes[slots] >> 24)
    ) // capacity


def _count_variants_per_slot(
    n_left: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(2**_SLOT_BITS, np.int64)
    for chunk in chunks(batches, _PACK_CHUNK_ROWS):
        for _, _, slots, _ in _generate_deletion_variants(_letters(chunk, n_left)):
            sizes += np.bincount(slots.ravel(), minlength=len(sizes))
    yield pa.record_batch({"slot": np.flatnonzero(sizes), "size": sizes[sizes > 0]})


def _pack_buckets(
    n_left: int, bucket_of: partial, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk and bucket, serialize the rows with a variant in that bucket into one compressed binary value."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in chunks(batches, _PACK_CHUNK_ROWS):
        chunk, assignments = chunk.combine_chunks(), []
        for row_ids, _, slots, hashes in _generate_deletion_variants(
            _letters(chunk, n_left)
        ):
            buckets = np.sort(bucket_of(slots, hashes))
            assignments.append(
                (buckets * len(chunk) + row_ids[:, None])[
                    np.diff(buckets, prepend=-1) > 0
                ]
            )
        buckets, row_ids = np.divmod(np.sort(np.concatenate(assignments)), len(chunk))
        offsets = np.flatnonzero(np.diff(buckets, prepend=-1))
        for bucket, bucket_row_ids in zip(
            buckets[offsets], np.split(row_ids, offsets[1:])
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_table(chunk.take(bucket_row_ids))
            yield pa.record_batch(
                {
                    "bucket": pa.array([bucket], pa.int32()),
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


def _match_buckets(
    n_left: int, bucket_of: partial, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, records in groupby(
        (record for batch in batches for record in batch.to_pylist()),
        itemgetter("bucket"),
    ):
        table = pa.concat_tables(
            pa.ipc.open_stream(record["rows"]).read_all() for record in records
        ).combine_chunks()
        chars = _letters(table, n_left)
        row_ids, gaps, hashes = map(
            np.concatenate, zip(*_iter_bucket_variants(bucket, bucket_of, chars))
        )
        order = np.argsort(hashes)
        is_left = table[0].is_valid().to_numpy()[row_ids[order]]
        left_variants = order[is_left]
        right_variants = order[~is_left]
        for left_idx, right_idx in find_matching_indices(
            hashes[left_variants], hashes[right_variants], _CHUNK_SIZE
        ):
            candidates = np.stack([left_variants[left_idx], right_variants[right_idx]])
            left, right = _select_canonical_matches(
                chars, row_ids[candidates], gaps[candidates]
            )
            columns = [
                column.take(left if index < n_left else right)
                for index, column in enumerate(table.columns)
            ]
            yield from pa.table(columns, schema=table.schema).to_batches()


def _letters(table: pa.Table, n_left: int) -> np.ndarray:
    """Encode each join key as a matrix row of code points offset by one, padded with at least two zeros."""
    encoded = pc.coalesce(table[0], table[n_left]).cast(pa.large_binary()).to_numpy()
    texts = [text.decode(errors="surrogateescape") for text in encoded]
    lengths = np.fromiter(map(len, texts), np.int64)
    width = lengths.max() + 2
    return np.array(texts, f"U{width}").view(np.uint32).reshape(-1, width) + (
        np.arange(width) < lengths[:, None]
    )


def _generate_deletion_variants(chars: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk of equal-length strings, yield the row indices, all gaps, and each variant's slot and hash."""
    lengths = np.count_nonzero(chars, axis=1)
    for length in np.unique(lengths):
        up_to_one_gap = ((pos, _NO_GAP) for pos in (*range(length), _NO_GAP))
        gaps = np.array(
            [*combinations_with_replacement(range(length - 1), 2), *up_to_one_gap],
            np.int8,
        )
        prefix_length = min(length, _PREFIX_LENGTH)
        prefix_gaps, prefix_idx = np.unique(
            np.minimum(gaps, prefix_length), axis=0, return_inverse=True
        )
        same_length_ids = np.flatnonzero(lengths == length)
        for row_ids in np.array_split(
            same_length_ids, math.ceil(len(same_length_ids) * len(gaps) / _CHUNK_SIZE)
        ):
            chunk_chars = chars[row_ids, : length + 2]
            slots = (
                _hash_variants(chunk_chars, prefix_gaps, prefix_length)
                >> (64 - _SLOT_BITS)
            ).astype(np.int32)
            yield row_ids, gaps, slots.take(prefix_idx.ravel(), axis=1), _hash_variants(
                chunk_chars, gaps, length
            )


def _iter_bucket_variants(
    bucket: int, bucket_of: partial, chars: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row index, gaps and hash of each variant assigned to ``bucket``, in chunks."""
    first_buckets = bucket_of(np.arange(2**_SLOT_BITS), np.zeros(1, np.uint64))
    start_slot, stop_slot = np.searchsorted(
        first_buckets, [bucket, bucket + 1]
    ).tolist()
    for row_ids, gaps, slots, hashes in _generate_deletion_variants(chars):
        # Include the preceding slot, which starts in an earlier bucket but may extend into this one.
        indices = np.flatnonzero((slots >= start_slot - 1) & (slots < stop_slot))
        indices = indices[
            bucket_of(slots.take(indices), hashes.take(indices)) == bucket
        ]
        row_idx, variant_idx = np.divmod(indices, len(gaps))
        yield row_ids[row_idx], gaps.take(variant_idx, axis=0), hashes.take(indices)


def _hash_variants(chars: np.ndarray, gaps: np.ndarray, length: int) -> np.ndarray:
    """Hash each variant as a position-weighted sum of its first ``length`` characters.

    Each gap shifts the subsequent characters left by one.
    """
    sums = np.zeros((3, len(chars), length + 1), np.uint64)
    for shift, prefix_sums in enumerate(sums):
        np.cumsum(
            chars[:, shift : shift + length] * _HASH_COEFFICIENTS[:length],
            axis=1,
            out=prefix_sums[:, 1:],
        )
    first, second = np.minimum(gaps, length).T
    return (sums[0] - sums[1]).take(first, axis=1) + (
        sums[1] - sums[2] + sums[2, :, -1:]
    ).take(second, axis=1)


def _select_canonical_matches(
    chars: np.ndarray, row_ids: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Verify and deduplicate candidate pairs, keeping those whose ``gaps`` match ``_find_alignment_gaps``.

    The first axis is the join side. A cheaper prefilter rejects most candidates: those whose gaps need more than
    two edits, or start at a position where the strings agree.
    """
    first_gap = gaps[..., 0].min(axis=0)
    left_char, right_char = chars[row_ids, np.minimum(first_gap, chars.shape[1] - 1)]
    within_two_edits = (gaps[..., 1] == _NO_GAP).any(axis=0) | (gaps[0] == gaps[1]).all(
        axis=1
    )
    passes_prefilter = within_two_edits & (
        (left_char != right_char) | (first_gap == _NO_GAP)
    )
    row_ids = row_ids[:, passes_prefilter]
    gaps = gaps[:, passes_prefilter]
    return row_ids[:, (_find_alignment_gaps(chars[row_ids]) == gaps).all(axis=(0, 2))]


def _find_alignment_gaps(pairs: np.ndarray) -> np.ndarray:
    """Return, per side and string pair, the canonical gaps that align the pair within two edits, or -1 if none do.

    At the first mismatch, delete a character from one string or both. At the next, delete from the longer string,
    or from both if their lengths are equal.
    """
    gaps = np.full((*pairs.shape[:2], 2), -1)
    for side_mask in ([[True], [False]], [[False], [True]], [[True], [True]]):
        first_gap, remaining = _delete_at_first_mismatch(pairs, np.array(side_mask))
        lengths = np.count_nonzero(remaining, axis=2)
        second_gap, remaining = _delete_at_first_mismatch(
            remaining, lengths >= lengths[::-1]
        )
        is_aligned = (remaining[0] == remaining[1]).all(axis=1)
        gaps[:, is_aligned] = np.sort(
            np.stack([first_gap, second_gap], axis=2)[:, is_aligned]
        )
    return gaps


def _delete_at_first_mismatch(
    pairs: np.ndarray, side_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Delete each pair's first mismatched character from the sides in ``side_mask``; return the gaps and remainders."""
    pos = (pairs[0] != pairs[1]).argmax(axis=1)
    chars_at_pos = pairs[:, np.arange(len(pos)), pos]
    gaps = np.where(
        side_mask & (chars_at_pos[0] != chars_at_pos[1]) & (chars_at_pos > 0),
        pos,
        _NO_GAP,
    )
    remaining = pairs.copy()
    np.copyto(
        remaining[..., :-1],
        pairs[..., 1:],
        where=np.arange(pairs.shape[2] - 1) >= gaps[..., None],
    )
    return gaps, remaining
