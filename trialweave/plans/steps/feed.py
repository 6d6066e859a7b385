"""Intermediate results of each feed cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from trialweave.operators import aliases, audit, cleaning
from trialweave.sources.tables import Tables


def map_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's flags as booleans."""
    return cleaning.map_flags(Tables(spark, data_dir).scan("trials")).select(
        "row_ord", "ctl", "ma"
    )


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trial id and URL from each feed row's link."""
    return cleaning.extract_anchors(Tables(spark, data_dir).trials).select(
        "row_ord", "raw_id", "trial_id", "trial_url"
    )


def explode_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each drug list into tokens, before correction or filtering; a null list yields one null token."""
    return cleaning.explode_mentions(Tables(spark, data_dir).trials).select(
        "row_ord", "pos", "drug"
    )


def correct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its corrected spelling, including non-drug tokens."""
    tables = Tables(spark, data_dir)
    tokens = cleaning.explode_drug_tokens(tables.trials).select(
        "row_ord", "pos", "raw_drug"
    )
    return cleaning.correct_values(tokens, "raw_drug", tables.corrections, into="drug")


def filter_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that the raw feed lists as drugs, before spelling corrections are applied."""
    return cleaning.filter_mentions(explode_mentions(spark, data_dir))


def exclude_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each spelling that is not on the ignore list, whether or not it is in the catalog."""
    tables = Tables(spark, data_dir)
    return aliases.exclude_ignored(
        cleaning.count_spellings(tables.trials, tables.corrections),
        tables.ignored_names,
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw spelling in the feed with the row of its first occurrence."""
    return audit.distinct_values(
        cleaning.explode_drug_tokens(Tables(spark, data_dir).trials), "raw_drug"
    )


def top_collisions(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the names with the most case variants."""
    tables = Tables(spark, data_dir)
    return audit.find_top_collisions(
        cleaning.aggregate_mentions(tables.trials, tables.corrections), k=top
    )
