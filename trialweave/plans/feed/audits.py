"""Data quality checks for the feed. Findings never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty, strip
from trialweave.operators import audit, cleaning
from trialweave.operators.ordering import number_rows
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.operators.phrases import find_phrases, occurs_in
from trialweave.sources.tables import Tables

SPOT_CHECK_SUBSTRINGS = ("N14", "-14", "(withdrawn)")


def filter_contains_any(
    spark: SparkSession,
    data_dir: str,
    substrings: Sequence[str] = SPOT_CHECK_SUBSTRINGS,
) -> DataFrame:
    """Return trials whose ID contains any of the literal substrings, with hex-encoded titles for spot checks."""
    matched_df = cleaning.filter_contains_any(
        Tables(spark, data_dir).scan("trials"), "raw_id", substrings
    )
    return matched_df.select(
        "row_ord", "raw_id", "title", F.hex("title").alias("title_hex")
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank spellings by mention count and show the join fan-out caused by shared aliases.

    ``n_mentions`` should match the count reported by the feed's publisher. ``n_joined`` is the row count after
    joining those mentions to the alias index, and determines the rank in ``place``.
    """
    tables = Tables(spark, data_dir)
    counts_df = audit.mention_counts(
        cleaning.count_spellings(tables.trials, tables.corrections), tables.compounds
    )
    return number_rows(counts_df, [F.desc("n_joined"), "drug"])


def case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug names with multiple spellings in the feed that differ only in case.

    Each returned ``lower_name`` needs a spelling rule, otherwise its trials are split across its ``spellings``.
    ``place`` ranks the names by number of spellings, descending.
    """
    tables = Tables(spark, data_dir)
    collisions_df = audit.case_collisions(
        cleaning.aggregate_mentions(tables.trials, tables.corrections)
    )
    collisions_df = collisions_df.withColumn(
        "spellings", F.array_join("spellings", "|")
    )
    return number_rows(collisions_df, [F.desc("n_spellings"), "lower_name"])


def profile_top_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness for each spelling of the name with the most case variants.

    Each ``n_<column>`` counts a spelling's mentions with a value in that column, which can indicate whether the
    variants come from different sources.
    """
    tables = Tables(spark, data_dir)
    mentions_df = cleaning.extract_drug_mentions(
        cleaning.map_flags(cleaning.extract_anchors(tables.trials)), tables.corrections
    )
    profile_cols = (
        "raw_id",
        "title",
        "trial_type",
        "posted_at",
        "ctl",
        "ma",
        "trial_url",
    )
    return audit.profile_top_collision(mentions_df.select("drug", *profile_cols))


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the typed feed.

    Returns one row per ``column_name``. An ID that is not a link has no URL, and an invalid flag counts as missing.
    """
    typed_df = cleaning.map_flags(
        cleaning.extract_anchors(Tables(spark, data_dir).trials)
    )
    return audit.audit_nulls(
        typed_df,
        (
            "trial_id",
            "trial_url",
            "title",
            "drugs",
            "trial_type",
            "ctl",
            "ma",
            "posted_at",
        ),
    )


def distinct_trial_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct trial types that occur with a drug mention, in order of first occurrence.

    Types are compared verbatim, without splitting lists, so a new or misspelt category stands out at the end.
    """
    tables = Tables(spark, data_dir)
    mention_stats_df = cleaning.aggregate_mentions(
        tables.trials, tables.corrections, by=["trial_type"], first_ord=F.min("row_ord")
    )
    trial_types_df = number_rows(
        audit.distinct_values(mention_stats_df, "trial_type", "first_ord"),
        ["first_ord"],
    )
    return trial_types_df.select("place", "trial_type", "first_ord")


def find_compounds_in_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog compounds named in trial titles and flag those missing from the drug list.

    Matching is case-insensitive and on whole words. Returns one row per feed row and ``lower_name``. Where
    ``in_drug_list`` is false, the refresh may be missing that trial.
    """
    tables = Tables(spark, data_dir)
    names_df = tables.compounds.select(
        F.lower(strip("compound_name")).alias("name")
    ).distinct()
    titles_df = repartition_if_needed(tables.scan("trials")).select(
        "row_ord", F.lower("title").alias("title"), "drugs"
    )
    in_drug_list = occurs_in(F.col("name"), F.lower(null_to_empty("drugs")))
    matches_df = find_phrases(titles_df, "row_ord", "title", names_df)
    return matches_df.select(
        "row_ord", F.col("name").alias("lower_name"), in_drug_list.alias("in_drug_list")
    )
