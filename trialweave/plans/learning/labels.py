"""Predict labels that are missing from the feed or the curated tables.

Every fifth labelled row, by ``row_ord``, is held out of training and predicted along with the unlabelled rows.
Holdout metrics are logged and published as ``evaluation`` in ``output_dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.measurements import measurement_pairs, nanomolar
from trialweave.functions.text import (
    empty_to_null,
    null_to_empty,
    parse_flag,
    parse_list,
    split_commas,
    strip,
)
from trialweave.operators import learning
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.learning import (
    extract_name_tokens,
    threshold_tokens,
    prefix_tokens,
    words,
)
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.plans.reporting import preview
from trialweave.sources.sinks import publish_table
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint

HOLD_OUT_EVERY = 5

# Reasons below this share are one-off notes rather than categories.
MIN_REASON_SHARE = 0.02


def predict_trial_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a trial's primary category from its title and drug list, to fill in rows that lack one.

    Returns the ``predicted_type`` of each row outside the training set, using naive Bayes over title words and
    all drug names. Every label is included in training, however rare.
    """
    trials = (
        Tables(spark, data_dir)
        .scan("trials")
        .select(
            "row_ord",
            "title",
            "drugs",
            empty_to_null(F.substring_index("trial_type", ",", 1)).alias("label"),
        )
    )
    drug_tokens = F.transform(
        split_commas(null_to_empty("drugs")),
        lambda name: extract_name_tokens(strip(name)),
    )

    # The primary category mostly describes the first drug, so prefix its tokens to make them separate features.
    def prefix_first_drug(tokens: Column, index: Column) -> Column:
        return F.when(index == 0, prefix_tokens("first", tokens)).otherwise(tokens)

    tokens = F.concat(
        words(null_to_empty("title")),
        F.flatten(F.transform(drug_tokens, prefix_first_drug)),
    )
    training, to_predict = (
        repartition_if_needed(trials.filter(condition)).withColumn("tokens", tokens)
        for condition in (_is_training_row(), ~_is_training_row())
    )
    predictions = checkpoint(
        learning.classify(training, to_predict).select("row_ord", "label", "predicted")
    )
    baseline = learning.get_most_frequent_label(trials.filter(_is_training_row()))
    report_evaluation(
        learning.accuracy(predictions.dropna(subset="label"), baseline), output_dir
    )
    return predictions.select(
        "row_ord", _is_held_out(), F.col("predicted").alias("predicted_type")
    )


def predict_ignore_reason(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from a name's spelling why curators ignored it, to suggest a reason where none was given.

    Suffixes such as ``-mab`` indicate the type of substance. Returns the ``predicted_reason``, always a frequent
    class, for names without a reason and for held-out names.
    """
    deduped = dedupe_keep_first(
        Tables(spark, data_dir).ignored_names.dropna(subset="drug"), ["drug"]
    )
    features = checkpoint(
        deduped.withColumns(
            {"label": F.col("reason"), "tokens": extract_name_tokens(strip("drug"))}
        )
    )
    training = features.filter(_is_training_row())
    classes = learning.get_frequent_labels(training, MIN_REASON_SHARE)
    has_frequent_label = F.col("label").isin(classes)
    to_predict = features.filter(
        ~_is_training_row() & (F.col("label").isNull() | has_frequent_label)
    )
    predictions = checkpoint(
        learning.classify(training.filter(has_frequent_label), to_predict)
    )
    report_evaluation(
        learning.accuracy(predictions.dropna(subset="label"), classes), output_dir
    )
    return predictions.select(
        "row_ord", "drug", _is_held_out(), F.col("predicted").alias("predicted_reason")
    )


def score_promising_compounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that curators would mark each unlabelled compound as promising.

    The ``score`` comes from a logistic regression on status, targets, mechanism, best affinity and number of
    references.
    """
    affinities_nm = F.transform(
        measurement_pairs("affinity_type", "affinity_nm")["affinity"], nanomolar
    )
    tokens = F.concat(
        prefix_tokens("status", parse_list("drug_status")),
        prefix_tokens("measure", parse_list("affinity_type")),
        prefix_tokens("target", parse_list("human_target")),
        prefix_tokens("mechanism", words("mechanism")),
        threshold_tokens(
            "best_nm",
            F.array_min(affinities_nm),
            [0, 3, 10, 30, 100, 300, 1_000, 3_000, 10_000],
        ),
        threshold_tokens("n_refs", F.size(parse_list("refs")), [1, 2, 3, 4, 6]),
    )
    compounds = Tables(spark, data_dir).compounds
    features = checkpoint(
        compounds.select(
            "row_ord",
            "compound_name",
            parse_flag("promising").alias("label"),
            tokens.alias("tokens"),
        )
    )
    scored = checkpoint(
        learning.score(
            features.filter(_is_training_row()),
            features.filter(~_is_training_row()),
            penalty=0.003,
        ).drop("tokens")
    )
    report_evaluation(learning.compute_auc(scored.dropna(subset="label")), output_dir)
    return scored.select("row_ord", "compound_name", _is_held_out(), "score")


def report_evaluation(evaluation: DataFrame, output_dir: str | None) -> None:
    """Publish and log a model's holdout metrics."""
    preview(
        "Quality on held-out rows:", publish_table(output_dir, "evaluation", evaluation)
    )


def _is_training_row() -> Column:
    return F.col("label").isNotNull() & (F.col("row_ord") % HOLD_OUT_EVERY != 0)


def _is_held_out() -> Column:
    return F.col("label").isNotNull().alias("held_out")
