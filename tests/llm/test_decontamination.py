"""Tests that suffix-automaton matching agrees with a brute-force sliding-window search in Python."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, assert_job_matches_sql, documents, prose
from tests.support import to_multiset, rows
from trialweave.llm import decontamination, queries
from trialweave.llm.decontamination import (
    GAP_MARKER,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from trialweave.llm.suffix_automaton import SuffixAutomaton

ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_result(text, items, thresholds):
    words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, normalize_words(item)) for item_id, item in items):
        size = thresholds.window(len(item))
        windows = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=20),
    st.integers(1, 20),
)
def test_match_lengths_equal_longest_matching_suffixes(sequences, stream, max_length):
    expected = [
        max(
            size
            for size in range(min(end, max_length) + 1)
            if stream[end - size : end] in "|".join(sequences)
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(sequences).follow(stream, max_length)
    ] == expected


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [
        (MatchThresholds(6), 10_000),
        (MatchThresholds(6), 250),
        (MatchThresholds(7, 0.7), 10_000),
    ],
)
def test_matches_reference_on_random_small_vocabulary_texts(spark, limits, shard_bytes):
    rng = random.Random(5)

    def generate_text(min_words, max_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice(" ,_\n")
            for _ in range(rng.randint(min_words, max_words))
        )

    items = [(item_id, generate_text(4, 14)) for item_id in range(25)]
    items += [
        items[0],
        (3, generate_text(5, 5)),
        (None, "row twice"),
        (30, None),
        (31, ""),
        (32, "?!"),
        (33, "456"),
    ]
    records = [
        *((doc_id, generate_text(0, 60)) for doc_id in range(80)),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_contamination(
        documents(spark, records),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        limits,
        shard_bytes,
    )
    expected = Counter(
        (doc_id, *reference_result(text, items, limits)) for doc_id, text in records
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_scans_corpus_twice_for_any_shard_count_without_materializing_clean_docs(
    spark, monkeypatch
):
    items = [
        (item_id, prose(f"item{item_id}", 4 + item_id % 30)) for item_id in range(300)
    ]
    leaks = [
        (doc_id, f"{prose(doc_id, 40)} {items[doc_id][1]} and {items[-doc_id][1]}")
        for doc_id in range(1, 21)
    ]
    records = leaks + [(doc_id, prose(doc_id, 300)) for doc_id in range(100, 600)]
    n_read = spark.sparkContext.accumulator(0)
    materialized = []
    materialize = decontamination.materialize

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    docs = (
        documents(spark, records)
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    actual = rows(
        find_contamination(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=8000
        ),
        "doc_id",
        "items",
    )
    expected_items = {
        doc_id: tuple(sorted(map(str, (doc_id, 300 - doc_id)))) for doc_id, _ in leaks
    }
    assert actual == to_multiset(
        *((doc_id, expected_items.get(doc_id, ())) for doc_id, _ in records)
    )
    (shard_counts,) = (
        rows(df, "shard") for df in materialized if "n_bytes" in df.columns
    )
    assert (
        len(shard_counts) >= 5
        and shard_counts.total() <= 2 * len(leaks)
        and n_read.value == 2 * len(records)
    )
    assert [df.count() for df in materialized if "doc" in df.columns] == [len(leaks)]


def test_splits_hot_shard_across_tasks_without_changing_results(spark, monkeypatch):
    preamble = prose("preamble", 12)
    benchmark_df = spark.createDataFrame(
        [(n, f"{preamble} {prose(f'item{n}', 30)}") for n in range(12)], ITEMS_SCHEMA
    )
    leaks = [
        (doc_id, f"{prose(doc_id, 20)} {prose('item3', 30)}") for doc_id in range(200)
    ]
    docs = documents(
        spark,
        [*leaks, *[(500, f"{preamble} {prose('item4', 5)}")] * 100, *EDGE_CASE_ROWS],
    )
    expected = rows(find_contamination(docs, benchmark_df))
    partition_sizes = []
    map_tasks = decontamination.map_tasks

    def record_partition_sizes(partitioned_df, *args):
        partition_sizes.extend(
            rows(
                partitioned_df.dropna(subset="digest"), F.spark_partition_id()
            ).values()
        )
        return map_tasks(partitioned_df, *args)

    monkeypatch.setattr(decontamination, "TASK_BYTES", 10_000)
    monkeypatch.setattr(decontamination, "map_tasks", record_partition_sizes)
    assert rows(find_contamination(docs, benchmark_df, shard_bytes=1000)) == expected
    assert max(partition_sizes) < 60 and 200 < sum(partition_sizes) <= 212
    for clean_df in (documents(spark, EDGE_CASE_ROWS), documents(spark, [])):
        assert rows(decontaminate(clean_df, benchmark_df, shard_bytes=1000)) == rows(
            clean_df
        )


def test_span_removal_does_not_create_new_match_across_gap(spark):
    benchmark_df = spark.createDataFrame([(1, "one two three four")], ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(spark, [(1, "é one two One, TWO three four! three")]),
        benchmark_df,
        MatchThresholds(3),
    )
    assert rows(result_df, "longest_match", "spans", "text") == to_multiset(
        (4, ((10, 29),), f"é one two {GAP_MARKER}! three")
    )
    assert (
        find_contamination(result_df, benchmark_df, MatchThresholds(3)).first().n_hit
        == 0
    )


def test_drops_mostly_contaminated_docs_and_preserves_clean_rows(spark):
    item = prose("item", 30)
    prefix = prose("long", 250_000)
    docs = documents(
        spark, [(1, f"{prefix} {item}"), (2, f"{item} and more"), *EDGE_CASE_ROWS]
    )
    cleaned_df = decontaminate(docs, spark.createDataFrame([(7, item)], ITEMS_SCHEMA))
    assert cleaned_df.columns == docs.columns
    assert rows(cleaned_df) == rows(
        documents(spark, [(1, f"{prefix} {GAP_MARKER}"), *EDGE_CASE_ROWS])
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert rows(decontaminate(docs, spark.createDataFrame([], ITEMS_SCHEMA))) == rows(
        docs
    )
    assert find_contamination(
        documents(spark, []), spark.createDataFrame([(1, "item")], ITEMS_SCHEMA)
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_data):
    assert_job_matches_sql(spark, queries.find_benchmark_leaks, sample_data / "sf0.001")
