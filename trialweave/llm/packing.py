"""Packing of tokenized documents into fixed-length training sequences with balanced compute cost."""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.llm.batches import (
    Columns,
    split_bytes,
    flatten_bytes,
    map_tasks,
    map_texts,
    concat_ranges,
    rebatch_by_group,
)
from trialweave.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    ID_DTYPE,
    Encoder,
    broadcast_encoder,
)
from trialweave.workspace import materialize

SEQUENCE_TOKENS = 4096
MODEL_WIDTH = 2048

# Documents are packed in independent pools of about this much text. Each pool wastes less than one sequence.
POOL_BYTES = 2**22

# Per-row overhead added to the text size, so that empty documents also count towards a pool's size.
_ROW_BYTES = 64

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, input_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A span of ``length`` tokens from the input at index ``source``, beginning at token ``start``."""

    source: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    model_width: int = MODEL_WIDTH,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per sequence. Every document token appears exactly once.

    ``input_ids`` holds ``sequence_tokens`` little-endian uint32 token ids: ``n_tokens`` document tokens, padded with
    ``end_id``. ``pieces`` records the document and token span at each ``offset``, and ``cost`` is the sum of their
    ``attention_cost``. ``sequence_id`` is unique but not consecutive.

    Documents are split into chunks of at most one sequence and hash-partitioned into pools, so neither long documents
    nor frequent texts cause skew. Each pool is packed by ``pack_balanced_bins``. Token ids are shuffled once and text
    never is. The result is independent of the input partitioning unless the duplicates of a single row would fill a
    pool, in which case chunks are given unique ids, materialized and distributed by id.

    Every row is packed, including duplicates and null ids, and is terminated with ``end_id``; a null or empty text
    yields only that token. Other columns are ignored, and empty input returns no sequences.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_bytes, max_duplicate_bytes = _estimate_text_sizes(texts)
    n_pools = max(math.ceil(n_bytes / pool_bytes), 1)
    tokenize = partial(
        _tokenize_into_chunks,
        broadcast_encoder(docs.sparkSession, tokenizer_path, end_id),
        sequence_tokens,
    )
    chunks = map_texts(texts, tokenize, _CHUNK_SCHEMA, ENCODING_BATCH_BYTES)
    if max_duplicate_bytes > pool_bytes:
        # A retried task might assign ids in a different order, so materialize them before use.
        hashed = materialize(
            chunks.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
        )
    else:
        hashed = chunks.withColumn("draw", F.xxhash64("doc_id", "start", "ids"))
    pooled = hashed.withColumn("pool", F.pmod("draw", F.lit(n_pools))).drop("draw")
    pools = pooled.repartition("pool").sortWithinPartitions("pool", *chunks.columns)
    return map_tasks(
        pools,
        partial(_pack_pools, sequence_tokens, model_width, end_id),
        _SEQUENCE_SCHEMA,
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""
    bytes_per_id = ID_DTYPE.itemsize

    def with_token_ids(piece):
        return piece.withField(
            "token_ids",
            F.substring(
                "input_ids",
                piece.offset * bytes_per_id + 1,
                piece.length * bytes_per_id,
            ),
        )

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_token_ids))
    )


def attention_cost(length: int, model_width: int = MODEL_WIDTH) -> float:
    """Return the compute cost of a piece, relative to one token passing through the dense layers.

    In a transformer of width w, the dense layers take 24 w^2 operations per token. Causal attention within the piece
    adds 2 w operations per token pair.
    """
    return length + length * length / (12 * model_width)


def pack_balanced_bins(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> list[list[Piece]]:
    """Pack inputs into the fewest sequences, assigning them longest first to the lowest-cost sequence they fit in.

    An input that fits nowhere is split to fill the sequence with the most free space, and the remainder is requeued
    by length. Ties are broken by lowest input index and lowest sequence index.
    """
    n_sequences = math.ceil(sum(lengths) / capacity)
    sequences = [[] for _ in range(n_sequences)]
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    pending = sorted((-length, source, 0) for source, length in enumerate(lengths))
    # Lengths are non-increasing, so a sequence that fits one input fits all later ones until it is appended to.
    cost_heap = []
    space_heap = [(-capacity, seq_idx) for seq_idx in range(n_sequences)]
    while pending:
        neg_length, source, start = heapq.heappop(pending)
        while space_heap and space_heap[0][0] <= neg_length:
            seq_idx = heapq.heappop(space_heap)[1]
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        seq_idx = heapq.heappop(cost_heap or space_heap)[1]
        n_packed = min(-neg_length, free_space[seq_idx])
        sequences[seq_idx].append(Piece(source, start, n_packed))
        free_space[seq_idx] -= n_packed
        costs[seq_idx] += cost_fn(n_packed)
        heapq.heappush(space_heap, (-free_space[seq_idx], seq_idx))
        if n_packed < -neg_length:
            heapq.heappush(pending, (neg_length + n_packed, source, start + n_packed))
    return sequences


def _estimate_text_sizes(texts: DataFrame) -> tuple[int, int]:
    """Return the total bytes of all rows and the maximum bytes taken by the duplicates of any single row."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    sizes = texts.groupBy(F.xxhash64("doc_id", "text")).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("once")
    )
    return tuple(
        sizes.agg(F.sum("total"), F.max(F.col("total") - F.col("once")))
        .fillna(0)
        .first()
    )


def _tokenize_into_chunks(
    encoder: Callable[[], Encoder], capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, bounds = encoder().encode(batch["text"])
    doc_tokens = np.diff(bounds)
    n_chunks = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(batch.num_rows), n_chunks)
    starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
    chunk_bounds = np.append(bounds[doc_indices] + starts, len(ids))
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": np.diff(chunk_bounds),
        "doc_tokens": doc_tokens[doc_indices],
        "ids": split_bytes(ids, chunk_bounds * ids.itemsize),
    }


def _pack_pools(
    capacity: int, model_width: int, pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    cost_fn = partial(attention_cost, model_width=model_width)
    for batch, pools in rebatch_by_group(batches, ["pool"]):
        for rows in pools:
            yield _pack_pool(batch[rows], capacity, cost_fn, pad_id)


def _pack_pool(
    chunks: pa.RecordBatch, capacity: int, cost_fn: Callable[[int], float], pad_id: int
) -> Columns:
    metadata = chunks.select(["doc_id", "start", "length", "doc_tokens"])
    doc_ids, starts, lengths, doc_tokens = metadata.to_pydict().values()
    data, byte_bounds = flatten_bytes(chunks["ids"])
    bytes_per_id = len(data) // sum(lengths)
    ids = np.frombuffer(data, f"<u{bytes_per_id}")
    chunk_bounds = (byte_bounds // bytes_per_id).tolist()
    sequences = pack_balanced_bins(lengths, capacity, cost_fn)
    input_ids = np.full((len(sequences), capacity), pad_id, ID_DTYPE)
    layouts = []
    for row, pieces in zip(input_ids, sequences):
        layout, offset = [], 0
        for source, start, length in pieces:
            row[offset : offset + length] = ids[chunk_bounds[source] + start :][:length]
            layout.append(
                (
                    doc_ids[source],
                    starts[source] + start,
                    length,
                    doc_tokens[source],
                    offset,
                )
            )
            offset += length
        layouts.append(layout)
    return {
        "sequence_id": (chunks["pool"][0].as_py() << 32) + np.arange(len(sequences)),
        "n_tokens": [sum(piece.length for piece in pieces) for pieces in sequences],
        "cost": [
            sum(cost_fn(piece.length) for piece in pieces) for pieces in sequences
        ],
        "input_ids": split_bytes(
            input_ids, np.arange(len(sequences) + 1) * input_ids.strides[0]
        ),
        "pieces": layouts,
    }
