"""Intermediate results of each step in the catalog publishing pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators import aliases, cleaning, display, enrich
from trialweave.schema import NAME_LIST_COLUMNS
from trialweave.sources.tables import Tables


def parse_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each compound's name lists and return them as JSON arrays."""
    parsed = cleaning.parse_list_columns(
        Tables(spark, data_dir).compounds, NAME_LIST_COLUMNS
    )
    return parsed.select(
        "row_ord", *(F.to_json(name).alias(name) for name in NAME_LIST_COLUMNS)
    )


def union_alias_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's distinct spellings, sorted and joined with ``|``."""
    return aliases.union_alias_sets(Tables(spark, data_dir).compounds).select(
        "row_ord",
        F.size("spellings").alias("n_spellings"),
        F.array_join("spellings", "|").alias("spellings"),
    )


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog row to the mentions of its exact name, with one link per mention.

    A row is repeated for each feed ``block`` that mentions it, so cell size stays bounded as the feed grows.
    """
    tables = Tables(spark, data_dir)
    trial_blocks = enrich.collect_trial_blocks(
        cleaning.extract_drug_mentions(tables.trials, tables.corrections)
    )
    return enrich.enrich_catalog(
        tables.compounds.select("row_ord", "compound_name"), trial_blocks
    )


def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compound's status before and after the refresh."""
    tables = Tables(spark, data_dir)
    catalog = tables.compounds.select(
        "row_ord",
        "compound_name",
        F.col("drug_status").alias("old_status"),
        "drug_status",
    )
    return enrich.refresh_status(tables.trials, catalog, tables.corrections).drop(
        "n_mentions"
    )


def flatten_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's source columns in export format, with name lists normalized and ``page`` dropped."""
    return enrich.flatten_for_export(
        cleaning.parse_list_columns(
            Tables(spark, data_dir).compounds, NAME_LIST_COLUMNS
        )
    )


def summarize_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line affinity summary for each compound that has measurements."""
    return display.summarize_measurements(
        display.pair_measurements(Tables(spark, data_dir).compounds)
    )


def fill_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compound's clinical name, falling back to ``compound_name`` if it is empty or a placeholder."""
    filled = display.fill_display_names(Tables(spark, data_dir).scan("compounds"))
    return filled.select("row_ord", "compound_name", "clinical_name")


def derive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of each compound's record and structure image."""
    return display.derive_links(
        Tables(spark, data_dir).scan("compounds").select("row_ord", "pubchem")
    )
