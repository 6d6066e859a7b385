"""Inspect reader output before type conversion, and the contents of the files produced by the writers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators import documents
from trialweave.operators.cleaning import extract_anchors, map_flags, count_spellings
from trialweave.operators.identifiers import lookup_identifiers
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.plans.intake.deliveries import get_input_files, get_landing_folder
from trialweave.schema import (
    FEED_COLUMNS,
    FEED_HEADERS,
    NAME_LIST_COLUMNS,
    SHEET_COLUMNS,
)
from trialweave.sources import delimited, feed, lines, lists, sheets, sinks
from trialweave.sources.lines import accepted
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint


def scan_clean_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the numbered, non-empty lines of the sheet exports with carriage returns removed."""
    return lines.scan_clean_lines(
        get_input_files(Tables(spark, data_dir), "sheet", landing_dir)
    )


def scan_legacy_encoded(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the decoded feed rows with the encoding used, even if a required column is missing."""
    parsed = feed.scan_legacy_encoded(
        get_input_files(Tables(spark, data_dir), "feed", landing_dir), FEED_HEADERS
    )
    return accepted(parsed, "file_path", "line_no", "read_as", *FEED_COLUMNS)


def scan_sheet_export(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the raw records of the sheet exports, preserving null tokens."""
    parsed = sheets.scan_sheet_export(
        get_input_files(Tables(spark, data_dir), "sheet", landing_dir)
    )
    return accepted(parsed, "file_path", "line_no", *SHEET_COLUMNS)


def scan_id_list(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Count the lines and distinct files per trial code across the landed code lists."""
    parsed = lists.scan_id_list(
        get_input_files(Tables(spark, data_dir), "codes", landing_dir)
    )
    codes = accepted(parsed, "file_path", "trial_code")
    return codes.groupBy("trial_code").agg(
        F.count("*").alias("n_lines"), F.count_distinct("file_path").alias("n_files")
    )


def scan_delimited(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse every non-blank line of the ignore lists as plain TSV, padding lines that have too few fields.

    A line with extra fields is preserved untruncated in ``line``, with the rejection reason in ``set_aside``.
    """
    folder = get_landing_folder(Tables(spark, data_dir), "ignore", landing_dir)
    parsed = delimited.scan_delimited(
        spark, folder.path, schema="drug string, reason string", with_source=True
    )
    line = F.col(delimited.SOURCE_COLUMN)["record"]
    has_extra_fields = F.col(delimited.SOURCE_COLUMN)["n_fields"] > 2
    return parsed.filter(line.rlike(r"[^\x00-\x20]")).select(
        *(
            F.when(~has_extra_fields, F.col(name)).alias(name)
            for name in ("drug", "reason")
        ),
        F.when(has_extra_fields, "more than two fields").alias("set_aside"),
        F.when(has_extra_fields, line).alias("line"),
    )


def scan_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the sheet exports into one clean CSV, ``master``, and read it back as a catalog with lists as JSON.

    All records are returned, including those whose name is a null token.
    """
    records = scan_sheet_export(spark, data_dir)
    folder = sinks.publish(
        spark, output_dir, {"master": partial(sinks.write_delimited, records)}
    )
    catalog = delimited.scan_catalog(
        spark, f"{folder}/master", list_cols=NAME_LIST_COLUMNS
    )
    return catalog.withColumns(
        {
            "line_no": F.col("line_no").cast("int"),
            **{name: F.to_json(name) for name in NAME_LIST_COLUMNS},
        }
    )


def write_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the typed feed to ``trials`` as TSV and read it back."""
    typed = map_flags(
        extract_anchors(repartition_if_needed(Tables(spark, data_dir).scan("trials")))
    )
    typed = typed.select(
        "row_ord", "trial_id", "trial_url", "title", "drugs", "trial_type", "ctl", "ma"
    )
    folder = sinks.publish(
        spark, output_dir, {"trials": partial(sinks.write_tsv, typed)}
    )
    return delimited.read_delimited_export(spark, f"{folder}/trials", typed.schema)


def write_sorted_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every mentioned name that has identifiers to the sorted ``identifiers`` report and read it back."""
    tables = Tables(spark, data_dir)
    names = lookup_identifiers(
        checkpoint(count_spellings(tables.trials, tables.corrections)),
        tables.name_registry,
    )
    writer = partial(
        sinks.write_sorted_report,
        names.filter(F.size("cids") > 0),
        key="drug",
        list_col="cids",
    )
    folder = sinks.publish(spark, output_dir, {"identifiers": writer})
    return delimited.read_delimited_export(
        spark, f"{folder}/identifiers", "drug string, cids string"
    )


def select_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug interventions of every fetch, regardless of trial code or fetch time."""
    return documents.explode_interventions(_drug_interventions(Tables(spark, data_dir)))


def write_nested_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every fetch's drug interventions to ``fetches`` as CSV with a JSON column and read it back."""
    interventions = _drug_interventions(Tables(spark, data_dir))
    writer = partial(
        sinks.write_nested_csv,
        interventions,
        key="fetch_id",
        nested_col="interventions",
    )
    folder = sinks.publish(spark, output_dir, {"fetches": writer})
    return delimited.read_delimited_export(
        spark,
        f"{folder}/fetches",
        "fetch_id long, interventions string",
        sep=",",
        header=False,
    )


def _drug_interventions(tables: Tables) -> DataFrame:
    records = repartition_if_needed(tables.study_records.select("fetch_id", "doc"))
    return documents.select_interventions(
        documents.extract_json_texts(records)
    ).dropDuplicates(["fetch_id"])
