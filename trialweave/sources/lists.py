"""Parsers for manually maintained lists: names to ignore and trial codes to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.functions.delimited import (
    is_csv_record,
    null_if_token,
    split_quoted_fields,
)
from trialweave.functions.text import empty_to_null
from trialweave.sources.lines import Files, Layout, build_parsed_lines, read_lines

# Lines end with LF or CRLF; any other carriage return is treated as data.
_LAYOUT = Layout(stray_cr=r"\r(?=\n)")


def parse_ignore_lists(files: Files) -> DataFrame:
    """Parse TSV lines after the header into the ``build_parsed_lines`` schema with ``drug`` and ``ignore_reason``.

    Lines without a tab get a null ``ignore_reason``. Lines with more than two fields are quarantined.
    """
    lines = (
        _read_nonempty_lines(files)
        .filter(F.col("line_no") > 1)
        .withColumn("fields", split_quoted_fields(F.col("line"), "\t"))
    )
    reason = F.when(F.size("fields") > 2, "more than two fields")
    cells = F.transform("fields", lambda field: null_if_token(field))
    return build_parsed_lines(
        lines, reason, F.lit(True), cells, ["drug", "ignore_reason"]
    )


def scan_id_list(files: Files) -> DataFrame:
    """Parse headerless CSV into the ``build_parsed_lines`` schema, using the first field as ``trial_code``."""
    line = F.col("line")
    reason = F.when(~is_csv_record(line), "broken quoting")
    parsed_df = build_parsed_lines(
        _read_nonempty_lines(files),
        reason,
        F.lit(True),
        split_quoted_fields(line, ","),
        ["trial_code"],
    )
    return parsed_df.withColumn("trial_code", empty_to_null("trial_code"))


def _read_nonempty_lines(files: Files) -> DataFrame:
    return read_lines(files, _LAYOUT).filter(F.col("line") != "")
