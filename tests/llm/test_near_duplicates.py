"""Tests that LSH forest links and clusters match a brute-force all-pairs comparison."""

import logging
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    prose,
    split_words,
)
from tests.support import to_multiset, rows, settings
from trialweave.llm import lsh_forest
from trialweave.llm.lsh_forest import ForestConfig
from trialweave.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from trialweave.llm.shingles import consensus_similarity, minhash_labels


def shingles(text):
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    cluster_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            n_links[i] += 1
            n_links[j] += 1
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return Counter(
        (doc_id, label, cluster_ids.count(label), n_links[doc_id])
        for doc_id, label in enumerate(cluster_ids)
    )


def make_edited_text(seed, n_words, edit_seed, n_edits):
    words = random_words(seed, n_words)
    rng = random.Random(edit_seed)
    for _ in range(n_edits):
        words[rng.randrange(n_words)] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "forest",
    [ForestConfig(), ForestConfig(block_texts=16, block_words=3000)],
    ids=["nodes", "tiles"],
)
def test_links_and_clusters_match_brute_force(spark, forest):
    chain = random_words("chain", 400)
    texts = [make_edited_text("crowd", 120, seed, seed % 4) for seed in range(150)]
    texts += [
        make_edited_text(seed // 3, 60 + seed // 3, seed, seed % 3)
        for seed in range(150)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose('passage', 60)} {prose(f'own{seed}', 30)}" for seed in range(40)]
    texts += ["a b", "a\tb ", "b a", "a", "a a a a a", "a a a a a a", "", "", None]
    texts += [make_edited_text(0, 90_000, seed, 9) for seed in (1, 2)]
    random.Random(0).shuffle(texts)
    docs = documents(spark, list(enumerate(texts)))
    expected = reference_clusters(texts)
    assert rows(cluster_near_duplicates(docs, forest)) == expected
    assert rows(drop_near_duplicates(docs, forest), "doc_id") == to_multiset(
        *{(label,) for _, label, _, _ in expected}
    )


def test_deduplicating_large_cluster_avoids_all_pairs_comparison(spark, caplog):
    docs = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(prose(1, 60)), "id").alias("text")
    )
    with caplog.at_level(logging.INFO, "trialweave.llm.lsh_forest"):
        assert rows(drop_near_duplicates(docs), "doc_id") == to_multiset((0,))
    _, n_links_checked, _ = caplog.records[-1].args
    assert n_links_checked < 100_000


def test_large_cluster_links_are_counted_without_enumerating_pairs(spark, monkeypatch):
    # Each text has one unique word: all pairs are linked, but few are within half the distance threshold.
    words = F.lit(random_words(1, 120))
    edit_pos = F.col("id") % 120
    edited = F.transform(
        words,
        lambda word, i: F.when(i == edit_pos, F.col("id").cast("string")).otherwise(
            word
        ),
    )
    docs = spark.range(50_000).select(
        F.col("id").alias("doc_id"), F.array_join(edited, " ").alias("text")
    )
    real_tiles, captured = lsh_forest._tiles, []
    monkeypatch.setattr(
        lsh_forest,
        "_tiles",
        lambda *args: captured.append(real_tiles(*args)) or captured[-1],
    )
    clusters = (
        cluster_near_duplicates(docs)
        .groupBy("class_id", "class_size", "n_links")
        .count()
    )
    assert rows(clusters) == to_multiset((0, 50_000, 49_999, 50_000))
    assert captured and all(members.isEmpty() for members in captured)


def test_consensus_similarity_uses_majority_vote_shingles():
    texts = [make_edited_text("crowd", 40, seed, seed % 4) for seed in range(12)] + [
        "a b"
    ]
    shingle_sets = list(map(shingles, texts))
    consensus = {
        shingle
        for shingle, count in Counter(
            s for doc in shingle_sets[:5] for s in doc
        ).items()
        if count > 2
    }
    similarities = consensus_similarity(pa.array(texts), 5, np.arange(len(texts)) < 5)
    assert similarities.tolist() == [
        len(doc & consensus) / len(doc | consensus) for doc in shingle_sets
    ]


def test_many_pairs_at_threshold_shorten_prefix_until_target_recall_is_met(
    spark, caplog
):
    # Sharing 40 of 50 shingles gives a Jaccard similarity of exactly 0.8; 39 of 50 is below the threshold.
    records = [
        (2 * pair + is_long, prose(pair, 54 if is_long else 44 - pair % 2))
        for pair in range(600)
        for is_long in (0, 1)
    ]
    forest = ForestConfig(target_recall=0.98, n_trees=4)
    with caplog.at_level(logging.INFO, "trialweave.llm.lsh_forest"):
        linked = (
            cluster_near_duplicates(documents(spark, records), forest)
            .filter("n_links > 0")
            .collect()
        )
    assert len(caplog.records) > 1
    assert all(row.n_links == 1 and row.class_id % 4 == 0 for row in linked)
    assert len(linked) / 600 > forest.recall(forest.depths()[0]) > 0.98


def test_minhash_collision_rate_approximates_jaccard_similarity():
    labels = minhash_labels(5, 256, pa.array([prose(1, 1004), prose(1, 604)]))["labels"]
    left, right = labels.flatten().to_numpy().view(np.uint8).reshape(2, -1)
    assert (left == right).mean() == pytest.approx(0.6, abs=0.04)


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        ForestConfig(n_trees=2).depths()


def test_every_edge_case_row_is_assigned_a_cluster(spark):
    clusters = cluster_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert clusters.count() == len(EDGE_CASE_ROWS)
    duplicates = clusters.filter("class_size > 1 OR NOT class_id <=> doc_id")
    assert rows(duplicates) == to_multiset((9006, 9006, 2, 1), (9006, 9006, 2, 1))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_deduplication_keeps_one_full_row_per_cluster(spark, broadcast_bytes):
    text = prose(1, 200)
    records = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (4, text),
        *EDGE_CASE_ROWS,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        deduplicated = rows(drop_near_duplicates(documents(spark, records)))
    assert deduplicated == rows(
        documents(spark, [(3, f"{text} more"), *dict.fromkeys(EDGE_CASE_ROWS)])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
