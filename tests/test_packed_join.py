"""Test that the packed hash join returns the same pairs as a regular join using far fewer bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import rows, settings
from trialweave.operators import packed_join


def test_pairs_match_regular_join_across_chunks_and_with_hot_key(spark):
    id_col = F.col("id")
    hashed = spark.range(3_000).select(
        (F.floor(id_col / 10) * 2**40).alias("id"),
        F.xxhash64(F.when(id_col % 30 == 0, -1).otherwise(id_col % 1_100)).alias(
            "hash"
        ),
        (id_col % 7 < 4).alias("is_left"),
        (id_col % 7 > 1).alias("is_right"),
    )
    left, right = (
        hashed.filter(f"is_{side}").select(id_col.alias(side), "hash")
        for side in ("left", "right")
    )
    expected = (
        left.join(right, "hash")
        .filter(F.col("left") != F.col("right"))
        .drop("hash")
        .distinct()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        assert rows(
            packed_join.find_pairs_by_hash(hashed, 3_000, chunk_rows=100)
        ) == rows(expected)


def test_packing_uses_under_six_bytes_per_hash():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 500_000)
    batch = pa.record_batch({"id": np.arange(len(hashes)) // 100, "hash": hashes})
    assert sum(
        packed.nbytes
        for packed in packed_join._pack_buckets(200, packed_join.CHUNK_ROWS, [batch])
    ) < 6 * len(hashes)
