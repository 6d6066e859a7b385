"""Tests that the edit-distance join emits each matching pair from exactly one bucket. All strings are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from trialweave.operators.edit_join import BUCKET_VARIANTS, join_within_two_edits


@pytest.mark.parametrize("bucket_variants", [BUCKET_VARIANTS, 300])
def test_pairs_match_brute_force_with_ambiguous_alignments(spark, bucket_variants):
    texts = {
        "".join(chars) for length in range(9) for chars in product("ab", repeat=length)
    }
    texts |= {
        "".join(chars)
        for length in range(5)
        for chars in product("aé💊\0", repeat=length)
    }
    left_df = spark.createDataFrame(
        [(text, len(text)) for text in texts], "name string, length int"
    )
    right_df = left_df.selectExpr("name AS match")
    matches_df = join_within_two_edits(
        left_df.unionByName(right_df, allowMissingColumns=True), 2, bucket_variants
    )
    assert rows(matches_df) == rows(
        left_df.crossJoin(right_df).filter(F.levenshtein("name", "match") <= 2)
    )


def test_common_prefix_does_not_skew_partitions(spark):
    suffix = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 12)
    left_df = spark.range(2_000).select(
        F.concat(F.lit("recombinant "), suffix).alias("name")
    )
    matches_df = join_within_two_edits(
        left_df.unionByName(left_df.toDF("match"), allowMissingColumns=True), 1, 15_000
    )
    rows_per_partition = rows(matches_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 2_000
    assert max(rows_per_partition.values()) < 400
