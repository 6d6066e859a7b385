"""Lightweight bag-of-tokens classifiers.

Each row's features are stored in the array column ``tokens``. Identical tokens always yield identical predictions.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.functions.text import literal_array
from trialweave.operators.partitioning import repartition_evenly, n_cores
from trialweave.operators.skew import fanned_out_join, can_broadcast, skew_join
from trialweave.schema import ROW_ORDER
from trialweave.workspace import materialize, materialize_all, new_shared_path

# Each label's token counts are smoothed with this many pseudo-counts from the overall token distribution.
_PRIOR_TOKENS = 200

# Logarithms are summed in fixed point at this resolution, so the result does not depend on summation order.
_LOG_UNIT = 2**-20

# Maximum number of weights to broadcast, starting with the most frequent tokens.
COMMON_WEIGHTS = 250_000

# Above this many training rows, duplicates are merged into weighted rows.
MAX_TRAINING_ROWS = 2**22

# Scores are rounded to mask floating-point noise from the nondeterministic order of gradient aggregation.
SCORE_DIGITS = 4


def get_frequent_labels(training: DataFrame, min_share: float) -> list[str]:
    """Return the ``label`` values that cover at least ``min_share`` of the rows, most frequent first."""
    max_labels = math.ceil(1 / min_share)
    # The rollup's grand total comes first: it has the largest count, and its null label sorts first on ties.
    counts = (
        training.rollup("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(1 + max_labels)
    )
    return [
        label for label, count in counts[1:] if count / counts[0]["count"] >= min_share
    ]


def get_most_frequent_label(training: DataFrame) -> list[str]:
    """Return the most frequent ``label`` as a single-element list, or an empty list if there are no rows."""
    return [
        row.label
        for row in training.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(1)
    ]


def classify(training: DataFrame, rows: DataFrame, key: str = ROW_ORDER) -> DataFrame:
    """Add the naive Bayes ``predicted`` label to ``rows``, unique by ``key``; null if there are no training labels.

    The model is a table with one weight per co-occurring token and label, so it scales to any number of either.
    A row is scored against the labels it shares a token with, and falls back to the most frequent label if none.
    """
    token = F.explode(
        F.array_distinct(F.transform("tokens", lambda text: F.xxhash64(text)))
    ).alias("token")
    token_counts, label_counts = materialize_all(
        training.select("label", token).groupBy("label", "token").count(),
        training.groupBy("label").agg(F.count("*").alias("n_rows")),
    )
    n_tokens = token_counts.agg(F.sum("count")).first()[0] or 1
    majority_class = label_counts.orderBy(F.desc("n_rows"), "label").first()

    def scaled_log(value: Column) -> Column:
        return F.round(F.log(value) / _LOG_UNIT).cast("long")

    token_totals = token_counts.groupBy("token").agg(F.sum("count").alias("total"))
    gain = scaled_log(
        1 + F.col("count") / (F.col("total") * _PRIOR_TOKENS / n_tokens)
    ).alias("gain")
    weights = materialize(
        skew_join(token_counts, token_totals, "token").select(
            "token", "label", gain, "total"
        )
    )
    label_stats = label_counts.join(
        token_counts.groupBy("label").agg(F.sum("count").alias("n_tokens")), "label"
    )
    # Compute the length before the explode; in the same select it would be recomputed for every token and label.
    row_tokens = rows.withColumn("length", F.size(F.array_distinct("tokens"))).select(
        key, "length", token
    )
    label_gains = _sum_token_gains(row_tokens, weights, [key, "length"])
    cost = (
        F.col("length") * scaled_log(1 + F.col("n_tokens") / _PRIOR_TOKENS)
        - F.col("gain")
        - scaled_log(F.col("n_rows"))
    )
    best_label = F.min_by("label", F.struct(cost, "label")).alias("best")
    predictions = (
        skew_join(label_gains, label_stats, "label").groupBy(key).agg(best_label)
    )
    predicted = F.coalesce(
        "best", F.lit(majority_class and majority_class.label).cast("string")
    ).alias("predicted")
    return (
        rows.drop("tokens")
        .join(predictions, key, "left")
        .select("*", predicted)
        .drop("best")
    )


def _sum_token_gains(
    asked: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the ``gain`` of the tokens in ``asked``, grouped by ``keys`` and ``label``.

    Shuffling by token would leave every task with a partial sum for nearly every row and label. Frequent tokens
    therefore use a broadcast join, and only rare tokens, which occur in few rows and with few labels, are shuffled.
    """
    frequency_bin = F.floor(F.log2("total"))
    histogram = sorted(weights.groupBy(frequency_bin).count().collect(), reverse=True)
    broadcast_limit = (
        COMMON_WEIGHTS if can_broadcast(asked.sparkSession, COMMON_WEIGHTS) else 0
    )
    cumulative_sizes = accumulate(count for _, count in histogram)
    is_common = frequency_bin.isin(
        [
            bin_id
            for (bin_id, _), size in zip(histogram, cumulative_sizes)
            if size <= broadcast_limit
        ]
    )
    common, rare = (
        weights.filter(condition).drop("total") for condition in (is_common, ~is_common)
    )

    gain = F.sum("gain").alias("gain")
    unmatched_token = F.when(F.col("gain").isNull(), F.col("token")).alias("token")
    partial_sums = materialize(
        asked.join(F.broadcast(common), "token", "left")
        .groupBy(*keys, "label", unmatched_token)
        .agg(gain)
    )
    rare_gains = fanned_out_join(
        partial_sums.dropna(subset="token").select(*keys, "token"), rare, "token"
    )
    return (
        partial_sums.dropna(subset="gain")
        .unionByName(rare_gains)
        .groupBy(*keys, "label")
        .agg(gain)
    )


def compress_training_set(
    training: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Compress ``training`` into weighted rows in a single scan. Intended for data with few distinct ``tokens``.

    Each distinct example becomes rows whose ``weight`` sums to its count, up to about ``max_rows`` in total. One row
    each would give the same objective, but the solver scales by sample variance and would stop at a different point.
    """
    counts = materialize(training.groupBy("tokens", "label").count())
    max_weight = math.ceil((counts.agg(F.sum("count")).first()[0] or 1) / max_rows)
    n_rows = F.ceil(F.col("count") / max_weight)
    n_salts = F.lit(n_cores(training.sparkSession)).cast("long")
    salted = repartition_evenly(
        counts.withColumn(
            "lane", F.explode(F.sequence(F.lit(1), F.least(n_rows, n_salts)))
        )
    )
    replicated = salted.withColumn(
        "copy", F.explode(F.sequence("lane", n_rows, n_salts))
    )
    return replicated.select(
        "tokens", "label", (F.col("count") / n_rows).alias("weight")
    )


def score(
    training: DataFrame,
    rows: DataFrame,
    penalty: float,
    n_features: int = 2**14,
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``score``, the probability of a true ``label``, to ``rows`` using logistic regression with L2 ``penalty``."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )
    # One empty example per label acts as a uniform prior, which keeps the fit well defined on any training set.
    prior = training.sparkSession.range(0, 2, numPartitions=1).select(
        F.array().cast("array<string>"), F.col("id") == 1
    )
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    examples = training.select("tokens", "label", weight.alias("weight")).union(
        prior.withColumn("weight", F.lit(1.0))
    )
    examples = examples.withColumn("label", F.col("label").cast("double"))
    estimator = LogisticRegression(
        regParam=penalty,
        standardization=False,
        maxIter=30,
        tol=1e-4,
        predictionCol="",
        weightCol="weight",
    )
    # Save and reload the model to drop its training summary, which references the session and may fail to serialize.
    model_path = new_shared_path(training.sparkSession, "model")
    estimator.fit(hasher.transform(examples)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(hasher.transform(rows))
    return scored.select(
        *rows.columns,
        F.round(vector_to_array("probability")[1], SCORE_DIGITS).alias("score"),
    )


def accuracy(held_out: DataFrame, classes: Sequence[str] = ()) -> DataFrame:
    """Return one row with ``n_held_out``, ``accuracy`` and a baseline that always predicts the first class, if any."""

    def compute_accuracy(prediction: Column) -> Column:
        return F.avg(F.col("label").eqNullSafe(prediction).cast("int"))

    baseline = [
        compute_accuracy(F.lit(majority_class)).alias("baseline_accuracy")
        for majority_class in classes[:1]
    ]
    return held_out.agg(
        F.count("*").alias("n_held_out"),
        compute_accuracy(F.col("predicted")).alias("accuracy"),
        *baseline,
    )


def compute_auc(held_out: DataFrame) -> DataFrame:
    """Return one row with ``n_held_out`` and ``auc``, the area under the ROC curve of ``score``."""
    # Rounding bounds the number of distinct scores, so an unpartitioned window is safe.
    score_counts = held_out.groupBy("score").agg(
        F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no")
    )
    negatives_below = F.sum("no").over(Window.orderBy("score")) - F.col("no") / 2
    return score_counts.withColumn("wins", F.col("yes") * negatives_below).agg(
        F.coalesce(F.sum(F.col("yes") + F.col("no")), F.lit(0)).alias("n_held_out"),
        F.try_divide(F.sum("wins"), F.sum("yes").cast("double") * F.sum("no")).alias(
            "auc"
        ),
    )


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix each token to avoid collisions with tokens from other fields. A null array is treated as empty."""
    return F.transform(
        F.coalesce(tokens, F.array()),
        lambda token: F.concat(F.lit(f"{prefix}="), token),
    )


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase sequences of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def extract_name_tokens(name: Column) -> Column:
    """Extract features from a full drug name: words, suffixes, non-final character 4-grams and word shape."""
    lower_name = F.lower(name)
    suffixes = F.regexp_extract_all(
        lower_name, F.lit(r"(?=(\p{L}{2,6}+)(?!\p{L}))."), 1
    )
    ngrams = F.regexp_extract_all(lower_name, F.lit(r"(?=(\p{L}{4})\p{L})."), 1)
    shape = F.regexp_replace(
        F.regexp_replace(lower_name, r"\p{L}+", "a"), "[0-9]+", "0"
    )
    features = {
        "word": words(name),
        "end": suffixes,
        "run": ngrams,
        "shape": F.array(shape),
    }
    return F.concat(
        *(prefix_tokens(prefix, tokens) for prefix, tokens in features.items())
    )


def threshold_tokens(prefix: str, value: Column, thresholds: Sequence[float]) -> Column:
    """Return a token for each threshold that ``value`` meets, so a linear model can learn a nonlinear effect."""
    cutoffs = literal_array(thresholds, "double")
    # The outer lambda binds the value once; the inner one would otherwise re-evaluate it for every threshold.
    cutoffs_met = F.transform(
        F.array(value), lambda x: F.filter(cutoffs, lambda cutoff: x >= cutoff)
    )
    return prefix_tokens(prefix, cutoffs_met[0].cast("array<string>"))


def indicator_tokens(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the ``conditions`` that a row satisfies."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
