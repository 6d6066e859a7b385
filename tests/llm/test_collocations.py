"""Tests that partitioned suffix-tree counts match a naive counter under any memory budget. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_job_matches_sql,
    prose,
)
from tests.support import to_multiset, rows
from trialweave.llm import queries
from trialweave.llm.collocations import mine_collocations, rank_collocations
from trialweave.llm.phrase_counts import count_phrases, plan_prefix_groups
from trialweave.llm.suffix_trees import Paths, SuffixTree


def make_corpus_df(spark, records, n_partitions=5):
    columns = [
        pa.array([row[index] for row in records], pa.string()) for index in (0, 1)
    ]
    extra_cols = {
        name: F.lit("extra")
        for name in (*CONFLICTING_COLUMNS, "language", "phrase", "count", "group")
    }
    return (
        spark.createDataFrame(pa.table(columns, ["lang", "text"]))
        .withColumns(extra_cols)
        .repartition(n_partitions)
    )


def reference_counts(records, min_count, max_words):
    counts = Counter()
    for lang, text in records:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return {
        (lang, words): count
        for (lang, words), count in counts.items()
        if count >= min_count or not words
    }


def reference_collocations(counts, fragment_percent):
    def is_fragment(lang, words, count):
        longer = (
            (other, n)
            for (other_lang, other), n in counts.items()
            if other_lang == lang and len(other) > len(words)
        )
        padded_phrase = f" {' '.join(words)} "
        return any(
            100 * n >= fragment_percent * count
            and padded_phrase in f" {' '.join(other)} "
            for other, n in longer
        )

    scored, ranks = [], Counter()
    for (lang, words), count in counts.items():
        if len(words) > 1 and not is_fragment(lang, words, count):
            total = counts[lang, ()]
            splits = (
                (split, counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            )
            score, _, left, right = min(
                (1000 * count * total // (a * b), split, a, b) for split, a, b in splits
            )
            scored.append((lang, " ".join(words), count, left, right, total, score))
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        yield lang, ranks[lang], *rest


def skewed_records():
    """Generate records heavily skewed toward one word, one passage and one text, with edge-case language labels."""
    rng = random.Random(7)
    words = ["the"] * 6 + [
        "The",
        "of",
        "É",
        "é",
        "😀",
        "\uffff",
        "a\x00",
        "a-b",
        "new york",
        "all rights are kept by us",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ", ",
        ".",
        "\r\n",
        "\x0b",
        "?!",
        "\N{NO-BREAK SPACE}",
    ]

    def generate_text():
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 40))
        )

    records = [
        (rng.choice(["en", "en", "en", "und", None, "", "a b"]), generate_text())
        for _ in range(200)
    ]
    return (
        records
        + [("en", "x x x x x x x")] * 100
        + [("odd", text) for _, text in EDGE_CASE_ROWS]
        + [("mute", "...")]
    )


@pytest.mark.parametrize(
    ("max_words", "budget"), [(5, 2**28), (5, 60_000), (1, 60_000), (7, 200_000)]
)
def test_counts_match_reference_under_any_memory_budget(spark, max_words, budget):
    records = skewed_records()
    expected = reference_counts(records, 3, max_words)
    counts_df = count_phrases(make_corpus_df(spark, records), 3, max_words, budget)
    assert rows(counts_df) == to_multiset(
        *(
            (lang, " ".join(words), len(words), n)
            for (lang, words), n in expected.items()
        )
    )


def test_merges_duplicate_leaves_exceeding_group_capacity(spark):
    counts_df = count_phrases(
        make_corpus_df(spark, [("en", "a b")] * 40, n_partitions=10),
        2,
        2,
        memory_budget_bytes=300,
    )
    assert rows(counts_df, "phrase", "count") == to_multiset(
        ("", 80), ("a", 40), ("b", 40), ("a b", 40)
    )


@pytest.mark.parametrize("fragment_percent", [100, 60])
def test_collocations_match_reference(spark, fragment_percent):
    records = skewed_records()
    result_df = mine_collocations(
        make_corpus_df(spark, records), min_count=4, fragment_percent=fragment_percent
    )
    assert rows(result_df) == to_multiset(
        *reference_collocations(reference_counts(records, 4, 5), fragment_percent)
    )


def test_prefix_groups_stay_within_capacity_under_skew(spark):
    texts = [
        " ".join(f"the {prose(100 * row + n, 2)}" for n in range(100))
        for row in range(100)
    ]
    table = pa.table({"language": ["#"] * len(texts), "text": texts})
    plan = plan_prefix_groups(spark.createDataFrame(table), depth=5, room=1000)
    groups = plan.route(
        Paths.of_texts(*table.to_batches()[0].columns, depth=5).prefix_hashes()
    )
    assert (
        len(groups) == 30_000
        and np.bincount(groups).max() <= 1000
        and plan.n_groups <= 50
    )


def test_subtree_serialization_round_trips_leaves():
    def decode_paths(paths):
        levels = (paths.spellings.take(symbols).to_pylist() for symbols in paths.levels)
        return sorted(zip(*levels, paths.counts.tolist()))

    texts = pa.array(
        [prose(row, 300, letters="ab").replace("aaa", ".") for row in range(9)]
    )
    paths = Paths.of_texts(pa.array(["#1", "#2", "#3"] * 3), texts, depth=4)
    tree = SuffixTree(paths, paths.levels[1] % 7)
    assert tree.leaves.counts.sum() == len(paths.counts) > len(tree.shared)
    assert decode_paths(
        Paths.unpack(pa.record_batch(tree.pack()), depth=4)
    ) == decode_paths(tree.leaves)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total, count = 10**16 + 1, 10**15 + 7
    counts = {
        "": total,
        "a": 3 * count,
        "b": 3 * count + 2,
        "c": 2 * count,
        "a b": 3 * count - 1,
        "b c": 2 * count,
    }
    records = [
        ("en", phrase, len(phrase.split()), n)
        for phrase, n in {**counts, "a b c": count}.items()
    ]
    ranked_df = rank_collocations(
        spark.createDataFrame(
            records, "lang string, phrase string, n_words int, count long"
        )
    )
    assert rows(ranked_df) == to_multiset(
        *reference_collocations(
            {("en", tuple(row[1].split())): row[3] for row in records}, 100
        )
    )
    assert ranked_df.filter("phrase = 'a b c'").first().left_count == 3 * count


def test_long_text_is_not_truncated(spark):
    records = [
        (
            "en",
            f"{prose(1, 800_000, letters='abcdefghijklmnopqrstuvwxyz0123456789')} {'Ω ψ. ' * 100}",
        )
    ]
    result_df = mine_collocations(make_corpus_df(spark, records))
    assert rows(result_df) == to_multiset(
        ("en", 1, "Ω ψ", 100, 100, 100, 800_200, 8_002_000)
    )


def test_input_without_words_returns_no_rows(spark):
    assert mine_collocations(make_corpus_df(spark, [])).isEmpty()
    assert count_phrases(
        make_corpus_df(spark, [(None, None), ("en", "")]), 1, 5
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_data):
    assert_job_matches_sql(spark, queries.list_collocations, sample_data / "sf0.01")
