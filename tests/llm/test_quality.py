"""Tests that text statistics match a pure-Python reference and that learned rules generalise to unseen documents."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support import collect_as_dict, rows
from trialweave.llm import quality, queries
from trialweave.llm.decision_lists import Condition, Rule, first_match, learn_rules

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_statistics_match_reference_and_only_fixed_thresholds_apply_without_labels(
    spark,
):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x\n \nx\n \nx\r\n<#>",
        prose(1, 49),
        prose(1, 50),
    ]
    half_repeated = f"{prose(3, 25)} {prose(4, 50)} {prose(3, 25)}"
    records = [
        *enumerate([*texts, half_repeated, prose(2, 300_000, letters="ab")]),
        *EDGE_CASE_ROWS,
    ]
    result = quality.assess_quality(
        documents(spark, records), spark.createDataFrame([], LABELS_SCHEMA)
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert rows(result, "doc_id", *columns) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in records
    )
    assert result.filter("kept = base_failed").isEmpty()


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, held_out = (
        {name: rng.random(4000) for name in ("x", "y", "z", "noise")} for _ in range(2)
    )

    def ground_truth(features):
        return (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.9)

    rules = learn_rules(train, ground_truth(train) ^ (rng.random(4000) < 0.03))
    assert (
        np.any([rule.holds(held_out) for rule in rules], axis=0)
        == ground_truth(held_out)
    ).mean() > 0.98
    rule_features = [
        sorted({condition.feature for condition in rule.conditions})
        for rule in rules[:2]
    ]
    assert sorted(rule_features) == [["x", "y"], ["z"]]


def test_inseparable_or_single_class_examples_produce_no_rules():
    features = {"x": np.ones(10)}
    assert (
        learn_rules(features, np.arange(10) < 5)
        == learn_rules(features, np.ones(10, bool))
        == []
    )


def test_first_matching_rule_is_reported(spark):
    rules = [
        Rule((Condition("x", True, 1), Condition("x", False, 2))),
        Rule((Condition("x", True, 0),)),
    ]
    matched = spark.range(4).withColumn("rule", first_match(rules, {"x": F.col("id")}))
    assert collect_as_dict(matched, "id", "rule") == {
        0: None,
        1: "x > 0",
        2: "x > 1 AND x <= 2",
        3: "x > 0",
    }


def test_rules_learned_from_bounded_sample_classify_unlabelled_documents(spark):
    records = [
        (doc_id, prose(doc_id, 80).upper() if doc_id % 3 == 0 else prose(doc_id, 80))
        for doc_id in range(120)
    ]
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)),
        (1, 0),
        (70, None),
        (None, 0),
    ]
    result = quality.assess_quality(
        documents(spark, records),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=30,
    )
    assert collect_as_dict(result, "doc_id", "kept") == {
        doc_id: doc_id % 3 > 0 for doc_id in range(120)
    }


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(
        documents(spark, []), spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    ).isEmpty()


def test_held_out_accuracy_on_generated_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    result = quality.assess_quality(
        queries.read_documents(spark, data_dir), labels.filter("doc_id % 3 > 0")
    )
    held_out = result.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert (
        held_out.agg(
            F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.96
    )
