"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.periods import utc_month
from trialweave.operators.cleaning import (
    extract_drug_mentions,
    filter_identified_trials,
    extract_lowercase_mentions,
)
from trialweave.operators.display import extract_numeric_measurements
from trialweave.operators.skew import estimate_frequent_values
from trialweave.sources.sinks import publish_table
from trialweave.sources.tables import Tables

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2% and use at most 8 KB.
_REGISTER_BITS = 13

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def approx_trials_per_drug(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct trials per drug from stored monthly sketches, which can be merged over any range of months.

    The HyperLogLog sketches are published as ``monthly_sketches``. ``n_mentions`` is exact, and ``approx_trials``
    has a standard error of about 1%.
    """
    tables = Tables(spark, data_dir)
    mentions_df = extract_lowercase_mentions(
        filter_identified_trials(tables.trials), tables.corrections
    )
    # Hash the IDs first because sketches skip the empty string, which is a valid trial ID.
    monthly_sketches_df = mentions_df.groupBy(
        "lower_name", utc_month("posted_at").alias("posted_month")
    ).agg(
        F.count("*").alias("n_mentions"),
        F.hll_sketch_agg(F.xxhash64("trial_id"), _REGISTER_BITS).alias("trials"),
    )
    return (
        publish_table(output_dir, "monthly_sketches", monthly_sketches_df)
        .groupBy("lower_name")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("trials")).alias("approx_trials"),
        )
    )


def approx_frequent_drugs(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find every spelling with at least ``min_share`` of all mentions, using memory independent of cardinality.

    The count error is at most a quarter of that share, so spellings below half of it are never reported.
    """
    tables = Tables(spark, data_dir)
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
    n_counters = round(20 / min_share)
    top_k = round(2 / min_share)
    frequent_df = estimate_frequent_values(
        extract_drug_mentions(tables.trials, tables.corrections),
        F.col("drug"),
        top_k,
        n_counters,
    )
    estimates_df = frequent_df.toDF("drug", "approx_mentions", "n_total")
    return estimates_df.filter(
        F.col("approx_mentions") >= 0.75 * min_share * F.col("n_total")
    )


def approx_affinity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the affinity distribution per measurement type, as a baseline for identifying strong binders.

    Returns the exact count ``n_values`` and the approximate percentiles ``p10``, ``p50`` and ``p90``, in nanomolar.
    Only plain numeric values are included.
    """
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentile_values = F.percentile_approx(
        "value_nm", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    grouped_by_measure = extract_numeric_measurements(
        Tables(spark, data_dir).compounds
    ).groupBy("measure")
    return grouped_by_measure.agg(
        F.count("*").alias("n_values"),
        *(percentile_values[index].alias(name) for index, name in enumerate(quantiles)),
    )
