"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

Each shard in a folder consists of three little-endian files:

- ``NAME.tokens``: the concatenated token ids of its documents, as uint16 if the vocabulary fits, otherwise uint32;
- ``NAME.offsets``: the start offset of each document, followed by the end offset of the last one, as uint64;
- ``NAME.docs``: the ``doc_id`` of each document, as int64.

The Parquet table ``manifest`` lists the shards with ``base``, the total token count of all preceding shards.
It is written last, so its presence marks the folder as complete.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialweave.llm.batches import (
    Columns,
    bounded_slices,
    split_bytes,
    map_tasks,
    split_text_batches,
)
from trialweave.llm.files import (
    resolve_uri,
    create_new_folder,
    creating,
    load_array,
    repartition_per_file,
)
from trialweave.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    ID_DTYPE,
    Encoder,
    broadcast_encoder,
)
from trialweave.workspace import materialize

SHARD_TOKENS = 2**26

_SHARD_SCHEMA = "partition int, shard int, name string, dtype string, n_docs long, n_null_ids long, n_tokens long"
_PARTITIONS_PER_BLOCK = 1024
_READ_TOKENS = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize ``docs``, write them to a new ``folder`` in ascending ``doc_id`` order, and return the manifest.

    Each task writes one ``doc_id`` range and rolls over to a new shard on reaching ``shard_tokens``. Documents are
    never split across shards. Every row is written and terminated with ``end_id``, so null or empty text produces
    only that token. Null ids sort first, and ties on ``doc_id`` are broken by a hash of the text. Exact duplicate rows
    are distributed across tasks by input partition. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    folder = create_new_folder(spark, folder)
    sort_keys = "doc_id", F.xxhash64("text")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards,
        folder,
        broadcast_encoder(spark, tokenizer_path, end_id),
        shard_tokens,
    )
    _add_token_offsets(
        materialize(map_tasks(sorted_df, write_partition, _SHARD_SCHEMA))
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of packed little-endian uint32 values.
    """
    shards_df = repartition_per_file(spark.read.parquet(f"{folder}/manifest"))
    read_partition = partial(_read_shards, resolve_uri(spark, folder))
    return map_tasks(
        shards_df,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _add_token_offsets(shards_df: DataFrame) -> DataFrame:
    """Add ``base``, the exclusive prefix sum of ``n_tokens``, computed within and then across blocks of partitions."""
    shards_df = shards_df.withColumn(
        "block", F.floor(F.col("partition") / _PARTITIONS_PER_BLOCK)
    )
    totals_df = shards_df.groupBy("block").agg(F.sum("n_tokens").alias("total"))
    blocks_df = totals_df.select(
        "block",
        (F.sum("total").over(Window.orderBy("block")) - F.col("total")).alias("base"),
    )
    offset_in_block = F.sum("n_tokens").over(
        Window.partitionBy("block").orderBy("partition", "shard")
    ) - F.col("n_tokens")
    return (
        shards_df.join(blocks_df, "block")
        .withColumn("base", F.col("base") + offset_in_block)
        .drop("block")
    )


def _write_shards(
    folder: str,
    encoder: Callable[[], Encoder],
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    pending_batches = split_text_batches(
        batches, min(ENCODING_BATCH_BYTES, shard_tokens)
    )
    for shard_id, first_batch in enumerate(pending_batches):
        name = f"shard-{partition_id:07d}-{shard_id:04d}"
        stats = _write_shard(
            f"{folder}/{name}",
            encoder(),
            shard_tokens,
            chain([first_batch], pending_batches),
        )
        row = {
            "partition": partition_id,
            "shard": shard_id,
            "name": name,
            "dtype": encoder().dtype.str,
            **stats,
        }
        yield {column: [value] for column, value in row.items()}


def _write_shard(
    prefix: str, encoder: Encoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> dict[str, int]:
    """Write batches until the shard reaches ``shard_tokens`` or the input is exhausted, and return its counts."""
    n_docs = n_null_ids = n_tokens = 0
    with creating(f"{prefix}.tokens") as tokens_file, creating(
        f"{prefix}.offsets"
    ) as offsets_file, creating(f"{prefix}.docs") as docs_file:
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids, doc_offsets = encoder.encode(batch["text"])
            tokens_file.write(token_ids)
            offsets_file.write((n_tokens + doc_offsets[1:]).astype("<u8"))
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs += batch.num_rows
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break
    return {"n_docs": n_docs, "n_null_ids": n_null_ids, "n_tokens": n_tokens}


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        prefix = f"{folder}/{shard['name']}"
        token_ids = load_array(f"{prefix}.tokens", shard["dtype"])
        doc_ids = load_array(f"{prefix}.docs", "<i8")
        doc_offsets = load_array(f"{prefix}.offsets", "<u8").astype(np.int64)
        if (len(token_ids), len(doc_ids), len(doc_offsets) - 1) != (
            shard["n_tokens"],
            shard["n_docs"],
            shard["n_docs"],
        ):
            raise ValueError(
                f"{prefix} does not have the sizes that the manifest gives"
            )
        for rows in bounded_slices(np.diff(doc_offsets), _READ_TOKENS):
            batch_offsets = doc_offsets[rows.start : rows.stop + 1]
            yield {
                "doc_id": pa.array(
                    doc_ids[rows],
                    mask=np.arange(rows.start, rows.stop) < shard["n_null_ids"],
                ),
                "start": shard["base"] + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "token_ids": split_bytes(
                    token_ids[batch_offsets[0] : batch_offsets[-1]].astype(ID_DTYPE),
                    (batch_offsets - batch_offsets[0]) * ID_DTYPE.itemsize,
                ),
            }
