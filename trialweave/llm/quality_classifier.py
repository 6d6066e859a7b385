"""Document quality scoring with a byte-level convolutional network trained on labelled documents.

The network needs no tokenizer or feature engineering, so it works for any language and learns whatever kinds of
low-quality text the labels identify. It is trained on a bounded sample, then scores full documents without a shuffle.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty
from trialweave.llm.batches import make_text_udf
from trialweave.llm.byte_network import (
    Architecture,
    ByteNetwork,
    TrainingSchedule,
    Weights,
    train_network,
)
from trialweave.operators.ordering import sorted_page
from trialweave.operators.skew import skew_join
from trialweave.sources.filesystem import FileSystem
from trialweave.workspace import materialize

# Size limits for the training sample.
MAX_EXAMPLES = 4000
MAX_SAMPLE_BYTES = 2**26

# Minimum score for a good document. Set below 0.5 because dropping good text is worse than keeping bad text.
THRESHOLD = 0.3


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> ByteNetwork:
    """Train a network to predict ``quality`` (0 or 1) in ``labels`` from document ``text``, joined on ``doc_id``.

    Training data comes from ``sample_labelled_documents``, so the result is independent of row order and partitioning.
    Training time depends on ``schedule``, not on corpus size. With no examples, every text scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, max_sample_bytes)
    return train_network(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        architecture,
        schedule,
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_sample_bytes: int
) -> pa.Table:
    """Sample ``text`` and ``label`` for up to ``max_examples`` documents, totalling at most ``max_sample_bytes``.

    Sampling alternates between the two classes until one is exhausted, so the minority class is learned regardless of
    class imbalance. Each class is sampled by hash. Texts that exceed the remaining byte budget are skipped, never
    truncated. Null labels and null ids are ignored, a document with multiple labels takes the highest, duplicate rows
    count once, and null text is treated as empty. Only ids are shuffled to select the sample.
    """
    matched = materialize(
        _aggregate_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    bad, good = (
        sorted_page(
            matched.filter(F.col("label") == label), hash_order, 0, max_examples
        )
        for label in (0, 1)
    )
    sampled_ids = materialize(
        bad.union(good).orderBy("place", "label").limit(max_examples)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    examples = materialize(
        texts.withColumns(
            {"draw": F.xxhash64("doc_id", "text"), "size": F.octet_length("text")}
        )
    )
    candidates = (
        examples.select("place", "draw", "size")
        .distinct()
        .orderBy("place", "draw")
        .limit(max_examples)
    )
    selected_hashes = []
    remaining_bytes = max_sample_bytes
    for _, row_hash, size in candidates.collect():
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    selected = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = examples.join(F.broadcast(selected), "draw").distinct().toArrow()
    return sample.sort_by("draw").select(["text", "label"])


def quality_score(text: Column | str, network: ByteNetwork) -> Column:
    """Return the probability (0 to 1) that the full text has quality 1. Null is scored as empty text.

    The network has only a few thousand weights, so it is serialized with the tasks.
    """
    return make_text_udf(
        lambda texts: {"score": network.probabilities(texts)}, "score double"
    )(text)["score"]


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, its ``quality_score`` as ``score``, and ``predicted`` (1 if at least ``threshold``, else 0).

    Requires no shuffle. Every row is scored, including duplicates and null ids. Other columns are ignored, and
    empty input returns no rows.
    """
    scored = docs.select("doc_id", quality_score("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``quality_score`` is at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score("text", network) >= threshold)


def compare_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    network: ByteNetwork,
    thresholds: Sequence[float] = (0.1, THRESHOLD, 0.5, 0.9),
) -> DataFrame:
    """Evaluate ``filter_by_quality`` at each ``threshold`` in a single pass, without shuffling text.

    ``n_kept`` and ``bytes_kept`` cover all rows, including duplicates. ``n_good_lost`` and ``n_junk_kept`` count false
    negatives and false positives against ``labels``, which should be held out from training. Empty input yields zeros.
    """
    size = F.octet_length("text").alias("size")
    scored = materialize(
        docs.select("doc_id", size, quality_score("text", network).alias("score"))
    )

    def build_metrics(threshold: float) -> Column:
        is_kept = F.col("score") >= threshold
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(is_kept).alias("n_kept"),
            F.zeroifnull(F.sum(F.when(is_kept, F.col("size")))).alias("bytes_kept"),
            F.count_if(~is_kept & (F.col("label") == 1)).alias("n_good_lost"),
            F.count_if(is_kept & (F.col("label") == 0)).alias("n_junk_kept"),
        )

    with_labels = skew_join(scored, _aggregate_labels(labels), "doc_id", "left")
    return with_labels.agg(
        F.array(*map(build_metrics, thresholds)).alias("outcomes")
    ).select(F.inline("outcomes"))


def save_classifier(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Save a network to a new JSON file so that later corpus deliveries can be scored consistently."""
    weights = {
        name: array.tolist() for name, array in network.weights._asdict().items()
    }
    payload = {"architecture": network.architecture._asdict(), "weights": weights}
    FileSystem(spark, path).write_text(path, json.dumps(payload))


def load_classifier(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a network saved by ``save_classifier``."""
    payload = json.loads(FileSystem(spark, path).read_text(path))
    weights = {
        name: np.array(values, np.float32)
        for name, values in payload["weights"].items()
    }
    return ByteNetwork(Architecture(**payload["architecture"]), Weights(**weights))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).cast("int").alias("label"))
    )
