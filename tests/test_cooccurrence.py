"""Tests for pair counts, ranks and recommendations against brute-force pair enumeration."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    measure_io_bytes,
    link,
    collect_as_dict,
    rows,
    settings,
    write_tables,
)
from trialweave.operators.cooccurrence import Cooccurrence
from trialweave.plans.insights.networks import cotrial_pagerank, cotrial_pairs

ITEMS = [f"d{index:02d}" for index in range(70)]


@pytest.fixture(scope="module")
def groups():
    """Build small groups (with singletons and size ties), two large overlapping groups and one isolated item."""
    rng = random.Random(5)
    small_groups = {
        f"g{n}": {*rng.sample(ITEMS[:60], rng.randrange(1, 5)), *ITEMS[: n % 3 == 0]}
        for n in range(80)
    }
    return small_groups | {
        "": set(ITEMS[10:40]),
        "large": set(ITEMS[30:55]),
        "alone": {ITEMS[60]},
    }


@pytest.fixture(scope="module")
def weights(groups):
    return Counter(
        pair for members in groups.values() for pair in permutations(members, 2)
    )


@pytest.fixture(scope="module")
def network(spark, groups):
    memberships = [
        (item, group) for group, members in groups.items() for item in members
    ]
    return Cooccurrence(
        spark.createDataFrame(memberships * 2, "item string, group string"),
        tile_items=4,
    )


def test_repeated_pairs(network, groups, weights):
    n_groups = Counter(item for members in groups.values() for item in members)
    expected = [
        (a, b, shared, n_groups[a], n_groups[b])
        for (a, b), shared in weights.items()
        if a < b and shared > 1
    ]
    assert rows(network.repeated_pairs()) == to_multiset(*expected)


@pytest.mark.parametrize(
    ("task_rows", "most_common"),
    [(34, 60), (100_000, 1)],
    ids=["with hot keys", "without"],
)
def test_repeated_pairs_are_independent_of_skew_handling(
    spark, monkeypatch, task_rows, most_common
):
    monkeypatch.setattr("trialweave.operators.skew.TASK_ROWS", task_rows)
    monkeypatch.setattr("trialweave.operators.skew.MAX_COMMON_KEYS", most_common)
    rng = random.Random(7)
    groups = [
        rng.sample(ITEMS, size)
        for size in (1, 2, 3) * 20 + (15, 16, 16, 17, 17, 32, 33)
    ]
    memberships = [
        (item, f"g{index}") for index, members in enumerate(groups) for item in members
    ]
    n_groups = Counter(item for item, _ in memberships)
    weights = Counter(pair for members in groups for pair in permutations(members, 2))
    expected = [
        (a, b, shared, n_groups[a], n_groups[b])
        for (a, b), shared in weights.items()
        if a < b and shared > 1
    ]
    network = Cooccurrence(
        spark.createDataFrame(memberships * 2, "item string, group string"),
        tile_items=8,
    )
    assert rows(network.repeated_pairs()) == to_multiset(*expected)


def test_pairs_ignore_nulls_empty_names_and_duplicate_listings(spark, tmp_path):
    listings = [
        (link("T1"), "A, b, a,"),
        ("T1", "B, A"),
        ("", "Ay"),
        ("", "B, , ND:c"),
        ("T2", "A, ND:c"),
    ]
    trials = [
        {"raw_id": raw_id, "drugs": drugs}
        for raw_id, drugs in [*listings, ("T3", None), (None, "A, B")] * 2
    ]
    data_dir = write_tables(tmp_path, trials=trials, corrections=[("Ay", "A")])
    assert rows(cotrial_pairs(spark, data_dir)) == to_multiset(
        ("a", "b", 2, 3, 2, round(2 / 3, 12))
    )


def test_repeated_pairs_avoids_shuffling_names_per_membership(spark):
    def measure_pair_io(name_bytes):
        rng = random.Random(8)
        names = F.lit([rng.randbytes(name_bytes).hex() for _ in range(200)])
        # Each group contains one of 100 fixed item pairs.
        name_index = (
            2 * F.pmod(F.hash(F.floor(F.col("id") / 2)), F.lit(100)) + F.col("id") % 2
        )
        item = F.get(names, name_index.cast("int")).alias("item")
        group = F.floor(F.col("id") / 2).alias("group")
        network = Cooccurrence(spark.range(200_000).select(item, group))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return measure_io_bytes(spark, lambda: rows(network.repeated_pairs()))

    assert measure_pair_io(200) < 1.2 * measure_pair_io(4)


@pytest.mark.parametrize(
    "whole_group_items", [30, 29], ids=["groups fit a task", "a group is too large"]
)
def test_pagerank_job_matches_pairwise_reference(
    spark, tmp_path, monkeypatch, groups, weights, whole_group_items
):
    monkeypatch.setattr(
        "trialweave.operators.centrality.WHOLE_GROUP_ITEMS", whole_group_items
    )
    n_partners = Counter(a for a, _ in weights)
    weighted_degree = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(20):
        prev_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for (a, b), weight in weights.items():
            scores[a] += 0.85 * prev_scores[b] * weight / weighted_degree[b]

    trials = [
        {"raw_id": group, "drugs": f"{item}, {item.upper()},"}
        for group in groups
        for item in groups[group]
    ]
    ranked_df = cotrial_pagerank(
        spark, write_tables(tmp_path, trials=[*trials, {"drugs": "no, id"}])
    ).cache()
    assert collect_as_dict(ranked_df, "lower_name", "n_partners") == n_partners
    assert collect_as_dict(ranked_df, "lower_name", "score") == pytest.approx(
        scores, rel=1e-9
    )


def test_large_group_avoids_pair_explosion(spark):
    item = F.col("id").cast("string").alias("item")
    large_group_df = spark.range(100_000).select(item, F.lit("all").alias("group"))
    pair_groups_df = spark.range(100_000).select(
        item, F.floor(F.col("id") / 2).cast("string")
    )
    network = Cooccurrence(large_group_df.union(pair_groups_df))
    assert rows(network.repeated_pairs().groupBy("n_shared").count()) == to_multiset(
        (2, 50_000)
    )
    assert rows(network.partner_counts().groupBy("n_partners").count()) == to_multiset(
        (99_999, 100_000)
    )


def test_overlapping_large_groups_avoid_pair_explosion(spark):
    def build_group(name, start):
        return spark.range(start, start + 100_000).select(
            F.col("id").alias("item"), F.lit(name).alias("group")
        )

    counts_df = Cooccurrence(
        build_group("one", 0).union(build_group("other", 50_000))
    ).partner_counts()
    assert rows(counts_df.groupBy("n_partners").count()) == to_multiset(
        (99_999, 100_000), (149_999, 50_000)
    )


def test_partner_counts_with_wider_homes_match_brute_force(network, weights):
    assert not network.with_wider_homes().items.filter("home < 0").isEmpty()
    assert collect_as_dict(network.partner_counts(), "item", "n_partners") == Counter(
        a for a, _ in weights
    )
