"""Test that order-dependent operators return the same results regardless of partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_as_dict, rows, settings
from trialweave.operators import ordering
from trialweave.operators.enrich import collect_trials


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def records():
    """Return randomly ordered rows with sparse ordinals spanning many blocks; about half share one hot key."""
    rng = random.Random(1)
    ordinals = rng.sample(range(-(2**18), 2**20), 3000)
    keys = [rng.choice(["hot", f"k{rng.randrange(40)}"]) for _ in ordinals]
    return [
        (n, key, None if n % 7 == 0 or key == "k3" else str(n))
        for n, key in zip(ordinals, keys)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return spark.createDataFrame(
        records, "row_ord long, key string, value string"
    ).cache()


def test_rows_are_numbered_across_partitions(table, records):
    numbered = ordering.number_rows(table, ["key", F.desc("row_ord")])
    assert numbered.rdd.getNumPartitions() > 1
    expected = sorted(records, key=lambda record: (record[1], -record[0]))
    assert collect_as_dict(numbered, "place", "row_ord") == {
        rank: record[0] for rank, record in enumerate(expected, 1)
    }


def test_group_row_number_matches_window_row_number(table):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("row_ord"))
    numbered = ordering.add_group_row_number(table, ["key"], ["row_ord"])
    assert rows(numbered, "row_ord", "place") == rows(
        table.select("row_ord", row_number)
    )


def test_previous_row_matches_window_lag(table):
    expected = table.select(
        "row_ord", F.lag("row_ord").over(Window.partitionBy("key").orderBy("row_ord"))
    ).dropna()
    result = ordering.with_previous_row(table, "key", ["row_ord"])
    assert rows(result, "row_ord", F.col("previous.row_ord").alias("before")) == rows(
        expected
    )


def test_collect_trials_preserves_values_and_order_across_blocks(table, records):
    expected = {
        key: ", ".join(
            value for _, row_key, value in sorted(records) if row_key == key and value
        )
        or None
        for key in {key for _, key, _ in records}
    }
    assert (
        collect_as_dict(collect_trials(table, "key", "value"), "key", "trials_html")
        == expected
    )


@pytest.mark.parametrize("page", [0, 1, 399, 400, 800, 801])
def test_pagination_matches_global_sort_at_small_and_large_offsets(spark, page):
    result = ordering.sorted_page(spark.range(20_010), [F.desc("id")], page)
    expected = list(enumerate(reversed(range(20_010)), 1))[page * 25 : (page + 1) * 25]
    assert collect_as_dict(result, "place", "id") == dict(expected)
