"""Jobs that load raw files into tables.

Each job reads ``landing_dir``, or replays the files archived in the data folder if none is given. Alongside its
output table, it publishes a ``quarantine`` table with the rejected lines and the reason for each.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty
from trialweave.operators.documents import FETCHABLE_MARKER
from trialweave.plans.intake.deliveries import (
    get_landing_folder,
    log_encoding_fallbacks,
)
from trialweave.schema import FEED_COLUMNS, SHEET_COLUMNS
from trialweave.sources.feed import summarize_file_loads, parse_feed
from trialweave.sources.lines import accepted, get_quarantined_lines
from trialweave.sources.lists import parse_ignore_lists, scan_id_list
from trialweave.sources.sheets import parse_sheets
from trialweave.sources.sinks import publish_table
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize


def load_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load legacy-encoded feed files into the typed ``trials`` table.

    The ``files`` audit table records each file's encoding and load results. Every row keeps its source
    ``file_path`` and ``line_no``. Columns are matched by header name, and a file missing a required header is
    quarantined in full.
    """
    parsed_df = materialize(
        parse_feed(get_landing_folder(Tables(spark, data_dir), "feed", landing_dir))
    )
    log_encoding_fallbacks(parsed_df)
    valid_df = accepted(parsed_df, "file_path", "line_no", *FEED_COLUMNS)
    return publish_table(
        output_dir,
        "trials",
        valid_df,
        quarantine=get_quarantined_lines(parsed_df),
        files=summarize_file_loads(parsed_df),
    )


def load_sheet_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load spreadsheet exports of the catalog into the ``compounds`` table, keeping identifiers as strings.

    The preamble, section lines and notes are skipped. Every row keeps its source ``file_path`` and ``line_no``.
    Compounds are not deduplicated across exports.
    """
    parsed_df = materialize(
        parse_sheets(get_landing_folder(Tables(spark, data_dir), "sheet", landing_dir))
    )
    valid_df = accepted(parsed_df, "file_path", "line_no", *SHEET_COLUMNS)
    return publish_table(
        output_dir, "compounds", valid_df, quarantine=get_quarantined_lines(parsed_df)
    )


def load_ignore_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load manually maintained ignore lists into the ``ignored_names`` table, including lines with no reason."""
    parsed_df = materialize(
        parse_ignore_lists(
            get_landing_folder(Tables(spark, data_dir), "ignore", landing_dir)
        )
    )
    valid_df = accepted(
        parsed_df,
        "file_path",
        "line_no",
        "drug",
        F.col("ignore_reason").alias("reason"),
    )
    return publish_table(
        output_dir,
        "ignored_names",
        valid_df,
        quarantine=get_quarantined_lines(parsed_df),
    )


def load_code_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load headerless lists of trial codes into the ``trial_codes`` table and flag the fetchable ones.

    Only the first field of each line is used. A code is ``fetchable`` if it belongs to the registry that serves records.
    """
    parsed_df = materialize(
        scan_id_list(get_landing_folder(Tables(spark, data_dir), "codes", landing_dir))
    )
    valid_df = accepted(parsed_df, "file_path", "line_no", "trial_code")
    valid_df = valid_df.withColumn(
        "fetchable", null_to_empty("trial_code").contains(FETCHABLE_MARKER)
    )
    return publish_table(
        output_dir, "trial_codes", valid_df, quarantine=get_quarantined_lines(parsed_df)
    )
