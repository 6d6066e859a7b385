"""Tests for the quality classifier's forward pass, training and generalisation. The junk texts are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, collect_as_dict, rows
from trialweave.llm import queries
from trialweave.llm.byte_network import (
    Architecture,
    ByteNetwork,
    TrainingSchedule,
    Weights,
    train_network,
)
from trialweave.llm.quality_classifier import (
    compare_thresholds,
    filter_by_quality,
    sample_labelled_documents,
    load_classifier,
    save_classifier,
    score_quality,
    train_quality_classifier,
)

LABELS_SCHEMA = "doc_id long, quality int"
TINY_ARCHITECTURE = Architecture(
    12,
    overlap_bytes=4,
    filter_bytes=4,
    n_regions=3,
    byte_dimensions=2,
    n_filters=4,
    n_hidden=5,
)
TEXTS = [None, "", "ab", "twelve bytes", "thirteen byte", "é" * 10, prose(1, 90)]


def junk(seed, n_words):
    return " ".join(f"{word}$$" for word in prose(seed, n_words).split())


def random_network():
    rng = np.random.default_rng(3)
    return ByteNetwork(
        TINY_ARCHITECTURE,
        Weights(
            *(
                rng.normal(0, 0.5, w.shape)
                for w in ByteNetwork.untrained(TINY_ARCHITECTURE).weights
            )
        ),
    )


def reference_probability(network, text):
    (size, overlap, width, n_regions, *_), weights = network
    byte_ids = list((text or "").encode())
    byte_ids += [256] * (size - len(byte_ids))
    logits = []
    for start in [
        *range(0, len(byte_ids) - size, size - overlap),
        len(byte_ids) - size,
    ]:
        windows = [
            weights.embedding[byte_ids[i : i + width]].ravel()
            for i in range(start, start + size - width + 1)
        ]
        regions = np.split(np.array(windows), n_regions)
        pooled = np.array(
            [
                [
                    max(window @ kernel for window in region)
                    for kernel in weights.filters
                ]
                for region in regions
            ]
        )
        features = [*pooled.mean(axis=0), *abs(pooled[1:] - pooled[:-1]).mean(axis=0)]
        hidden = np.tanh(features @ weights.hidden + weights.hidden_bias)
        logits.append(hidden @ weights.output + weights.output_bias[0])
    return 1 / (1 + math.exp(-sum(logits) / len(logits)))


@pytest.fixture(scope="module")
def trained():
    texts = [(prose if i % 3 else junk)(i, 10 + i) for i in range(90)]
    return train_network(
        pa.array(texts), np.arange(90) % 3 > 0, schedule=TrainingSchedule(n_steps=80)
    )


def test_probabilities_match_reference():
    network = random_network()
    expected = [reference_probability(network, text) for text in TEXTS]
    assert network.probabilities(pa.array(TEXTS)).tolist() == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    network = random_network()
    texts = pa.array(TEXTS)
    labels = np.arange(len(TEXTS)) % 2

    def perturbed_loss(param, index, delta):
        param[index] += delta
        probabilities = network.probabilities(texts)
        param[index] -= delta
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for param, gradient in zip(network.weights, network.gradient(texts, labels)):
        expected = [
            (perturbed_loss(param, i, 1e-6) - perturbed_loss(param, i, -1e-6)) / 2e-6
            for i in np.ndindex(param.shape)
        ]
        assert gradient.ravel().tolist() == pytest.approx(expected, abs=1e-6)


def test_chunk_overlap_too_small_for_filters_raises():
    with pytest.raises(ValueError, match="overlap"):
        ByteNetwork.untrained(Architecture(overlap_bytes=2))


def test_long_text_is_scored_without_truncation(spark, trained):
    good = prose("good", 50_000)
    bad = junk("bad", 50_000)
    texts = [
        good,
        f"{good[:5000]} {bad}",
        f"{bad[:5000]} {good}",
        f"{good} {bad[:5000]}",
        bad,
    ]
    scores = collect_as_dict(
        score_quality(documents(spark, list(enumerate(texts))), trained),
        "doc_id",
        "score",
    )
    assert (
        scores[4] < scores[1] < 0.1
        and 0.9 < min(scores[2], scores[3])
        and max(scores[2], scores[3]) < scores[0]
    )


def test_edge_case_rows_are_scored_and_filtering_preserves_columns(spark, trained):
    scored = score_quality(documents(spark, EDGE_CASE_ROWS), trained).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (
        len({round(row.score, 5) for row in scored if row.doc_id in (9001, 9002)}) == 1
    )
    good = [(1, prose(500, 80)), (1, prose(500, 80)), (None, prose(501, 30))]
    filtered = filter_by_quality(documents(spark, [*good, (2, junk(502, 80))]), trained)
    assert rows(filtered) == rows(documents(spark, good))


def test_sample_keeps_whole_texts_within_row_and_byte_limits_regardless_of_partitioning(
    spark,
):
    records = [(doc_id, prose(doc_id, 20 + doc_id)) for doc_id in range(60)] + [
        (60, prose(60, 5000))
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(1000)], LABELS_SCHEMA
    )
    sample = sample_labelled_documents(documents(spark, records), labels, 100, 4000)
    assert sample == sample_labelled_documents(
        documents(spark, records[::-1] * 2, n_partitions=7), labels, 100, 4000
    )
    assert 3800 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 4000
    assert {*zip(*sample.to_pydict().values())} <= {
        (text, doc_id % 2) for doc_id, text in records
    }
    assert (
        len(sample_labelled_documents(documents(spark, records), labels, 10, 10**6))
        == 10
    )


def test_learns_minority_class_despite_extreme_class_imbalance(spark):
    records = [
        (doc_id, (prose if doc_id % 1000 else junk)(doc_id, 30))
        for doc_id in range(12_000)
    ]
    labels = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.sign(F.col("id") % 1000).alias("quality")
    )
    sample = sample_labelled_documents(documents(spark, records), labels, 60, 10**6)
    assert sorted(sample["label"].to_pylist()) == [0] * 12 + [1] * 48
    network = train_network(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        schedule=TrainingSchedule(n_steps=80),
    )
    good, bad = (
        network.probabilities(pa.array([make_text(f"new{n}", 30) for n in range(50)]))
        for make_text in (prose, junk)
    )
    assert bad.max() < 0.3 < good.min()


def test_save_load_round_trip_preserves_scores(spark, trained, tmp_path):
    save_classifier(spark, trained, path := f"{tmp_path}/network.json")
    texts = pa.array(TEXTS)
    assert (
        load_classifier(spark, path).probabilities(texts).tolist()
        == trained.probabilities(texts).tolist()
    )


def test_compare_thresholds_counts_retention_on_all_rows_and_errors_on_labelled_rows(
    spark, trained
):
    records = [
        *((n, (prose if n % 2 else junk)(n, 40)) for n in range(20)),
        *EDGE_CASE_ROWS,
    ]
    labels = {**{n: int(n % 3 > 0) for n in range(15)}, 9001: 1, 9006: 0}
    scores = trained.probabilities(pa.array([text for _, text in records]))

    def reference_metrics(threshold):
        retained = [
            text or ""
            for (_, text), score in zip(records, scores)
            if score >= threshold
        ]
        outcomes = [
            (labels.get(doc_id), score >= threshold)
            for (doc_id, _), score in zip(records, scores)
        ]
        return (
            threshold,
            len(retained),
            len("".join(retained).encode()),
            outcomes.count((1, False)),
            outcomes.count((0, True)),
        )

    labels_df = spark.createDataFrame(
        [*labels.items(), (1, None), (None, 0)], LABELS_SCHEMA
    )
    thresholds = (0, 0.3, 1.1)
    metrics = compare_thresholds(
        documents(spark, records), labels_df, trained, thresholds
    )
    assert rows(metrics) == to_multiset(*map(reference_metrics, thresholds))
    assert rows(
        compare_thresholds(documents(spark, []), labels_df, trained, [0.3])
    ) == to_multiset((0.3, 0, 0, 0, 0))


def test_sample_handles_null_conflicting_and_unmatched_labels(spark):
    labels = [(9001, 0), (9002, None), (9006, 0), (9006, 1), (None, 1), (12345, 1)]
    sample = sample_labelled_documents(
        documents(spark, EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        10,
        100,
    )
    expected = [("", 0), ("another text under that id", 1), ("one row twice", 1)]
    assert sorted(zip(*sample.to_pydict().values())) == expected


def test_training_and_scoring_handle_empty_inputs(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    network = train_quality_classifier(docs, empty_labels)
    assert set(rows(score_quality(docs, network), "score", "predicted")) == {(0.5, 1)}
    empty_docs = documents(spark, [])
    assert score_quality(
        empty_docs,
        train_quality_classifier(
            empty_docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ),
    ).isEmpty()


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, sample_data, tmp_path
):
    data_dir = sample_data / "sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = queries.score_documents(spark, str(data_dir))
    confusion_matrix = rows(
        scored.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.98 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )

    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    rescored = collect_as_dict(
        queries.score_documents(spark, str(tmp_path)), "doc_id", "score"
    )
    assert rescored == pytest.approx(
        collect_as_dict(scored, "doc_id", "score"), abs=1e-6
    )
