"""Tests that repeated-passage removal matches a pure-Python reference that counts every n-gram."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_job_matches_sql,
    documents,
    prose,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, rows, settings
from trialweave.llm import queries, repeats


def reference_result(records, size):
    doc_words = [split_words(text) for _, text in records]
    doc_ngrams = [
        [
            " ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(records, doc_words, doc_ngrams):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        yield doc_id, len(words), len(removed), *(
            word for pos, word in enumerate(words) if pos not in removed
        )


def assert_matches_reference(spark, records, size, **options):
    result = repeats.remove_repeats(
        documents(spark, records), size, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in result
    )
    assert actual == Counter(reference_result(records, size))


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
@pytest.mark.parametrize(("size", "n_distinct"), [(1, 3000), (4, 12), (9, 3), (14, 2)])
def test_matches_reference_on_random_texts_with_small_vocabulary(
    spark, size, n_distinct, merge_partitions
):
    rng = random.Random(size)
    vocabulary = ["a", "aa", "é", *map(str, range(n_distinct))][:n_distinct]
    records = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 80))))
        for doc_id in range(60)
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions}
    ):
        assert_matches_reference(
            spark, [*records, *EDGE_CASE_ROWS], size, shard_bytes=300
        )


def test_matches_reference_on_shared_passages_duplicates_periodic_and_long_texts(spark):
    common = prose("common", 60)
    too_short = prose("short", 34)
    texts = [
        f"{prose(n, n % 50)} {common if n % 2 else too_short} {prose(n + 0.5, 9)}"
        for n in range(300)
    ]
    texts += [prose("copy", 200)] * 100 + [
        "x " * 35,
        "y " * 36,
        "p q r " * 500,
        common.replace(" ", "\n\t"),
    ]
    texts.append(f"{prose('ends', 35)} {prose('long', 120_000)} {prose('ends', 35)}")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_reference(spark, list(enumerate(texts)), 35)


def test_duplicate_rows_do_not_skew_partitions_and_still_match_other_texts(spark):
    hot_text = prose("hot", 40)
    records = [
        *[(None, hot_text)] * 3000,
        *[(7, None)] * 1000,
        (1, f"{prose(1, 9)} {hot_text}"),
        (2, prose(2, 50)),
    ]
    result = repeats.remove_repeats(documents(spark, records, n_partitions=8))
    result = result.withColumn("task", F.spark_partition_id()).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in result
    )
    assert actual == Counter(reference_result(records, 35))
    assert max(Counter(row.task for row in result).values()) < 1000


def test_remaining_whitespace_is_preserved_and_spans_use_code_point_offsets(spark):
    docs = documents(spark, [(1, "é😀\ta b  c\nend"), (2, "a b c"), (3, None)])
    expected = to_multiset(
        (1, "é😀\t\nend", ((3, 9),)), (2, "", ((0, 5),)), (3, None, ())
    )
    assert rows(repeats.remove_repeats(docs, 3), "doc_id", "text", "spans") == expected


def test_phrase_removal_requires_exact_whole_word_match_within_one_text():
    texts = pa.array(["xa b c", "a b", "c a b cx", "z a b c"])
    result = repeats._remove_repeats_batch(
        3, 1000, texts, pa.array([[b" a b c "]] * 4), pa.array([False] * 4)
    )
    assert result["n_removed"].tolist() == [0, 0, 0, 3]


def test_texts_are_shuffled_once(spark, sample_data):
    cleaned = repeats.remove_repeats(
        spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    )
    cleaned.collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[doc_id#\w+,text", get_physical_plan(cleaned)
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()


def test_job_matches_sql(spark, sample_data):
    assert_job_matches_sql(
        spark, queries.remove_repeated_passages, sample_data / "sf0.01"
    )


def test_row_hash_collisions_are_resolved(spark, monkeypatch):
    row_hash = repeats._row_hash
    monkeypatch.setattr(
        repeats,
        "_row_hash",
        lambda attempt: row_hash(attempt) % (2**40 if attempt else 1),
    )
    docs = documents(spark, [(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(3, 40))])
    assert dict(
        repeats.remove_repeats(docs).select("doc_id", "n_removed").collect()
    ) == {1: 50, 2: 50, 3: 0}
