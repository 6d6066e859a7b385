"""Parsers for trial feed downloads: legacy-encoded TSV files with a header on the first line."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions import encoding
from trialweave.functions.delimited import (
    NULL_TOKENS,
    missing_headers,
    fields_at,
    header_positions,
    null_if_token,
    unquote,
)
from trialweave.operators.skew import SkewedTable
from trialweave.schema import FEED_HEADERS, REQUIRED_FEED_HEADERS
from trialweave.sources.lines import (
    Files,
    Layout,
    describe_files,
    build_parsed_lines,
    read_lines,
    missing_header_reason,
)

# The only timestamp format the feed uses, e.g. 2020-03-01T10:00:00Z.
POSTED_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

_CR_AT_LINE_ENDS = r"\r(?:(?<![^\n]\r)\r*+|\r*+(?![^\n]))"


def scan_legacy_encoded(
    files: Files,
    headers: Mapping[str, str],
    required: Sequence[str] = (),
    sep: str = "\t",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse headered files as windows-1252, or wholly as latin1 where a byte rules that out.

    Gives each file's first line and its other nonempty ones as ``parsed_lines``, with ``read_as`` and a text
    column for each of ``headers``. A file that lacks a ``required`` header is not ``accepted``, and all its
    lines are set aside, as are lines with more fields than the header. ``sep`` always separates.
    """
    sep_pattern = re.escape(sep)
    fields = F.col("fields")
    header = F.col("header")

    def decode_line(line: str) -> Column:
        return encoding.decode_legacy(F.col(line), F.col("read_as"))

    def add_file_metadata(files_df: DataFrame) -> DataFrame:
        return (
            files_df.withColumn(
                "read_as", encoding.legacy_encoding(F.col("unassigned").isNotNull())
            )
            .withColumn(
                "header",
                F.transform(F.split(decode_line("top.line"), sep_pattern), unquote),
            )
            .withColumns(
                {
                    "absent": missing_headers(header, required),
                    "positions": header_positions(header, headers),
                }
            )
            .drop("top", "unassigned")
        )

    landmarks = {
        "top": _is_first_line,
        "unassigned": lambda line, _: encoding.needs_latin1(line),
    }
    lines = (
        read_lines(
            files,
            Layout(
                encoding.to_byte_text, landmarks=landmarks, describe=add_file_metadata
            ),
        )
        .filter((F.col("line_no") == 1) | (F.col("line") != ""))
        .withColumn("line", decode_line("line"))
        .withColumns(
            {"fields": F.split("line", sep_pattern), "accepted": F.size("absent") == 0}
        )
    )
    reason = missing_header_reason(F.col("absent")).when(
        F.size(fields) > F.size(header), "more fields than the header"
    )
    cells = F.transform(fields_at(fields, F.col("positions")), unquote)
    cells = F.transform(cells, lambda cell: null_if_token(cell, null_tokens))
    return build_parsed_lines(
        lines,
        reason,
        F.col("line_no") > 1,
        cells,
        headers.values(),
        keep=["read_as", "accepted"],
    )


def parse_feed(files: Files) -> DataFrame:
    """Parse feed files with ``scan_legacy_encoded``, casting ``posted_at`` to a timestamp (null if invalid)."""
    posted_at = F.col("posted_at")
    parsed_df = scan_legacy_encoded(files, FEED_HEADERS, REQUIRED_FEED_HEADERS)
    return parsed_df.withColumn(
        "posted_at",
        F.when(posted_at.rlike(POSTED_PATTERN), posted_at.try_cast("timestamp_ltz")),
    )


def summarize_file_loads(parsed_df: DataFrame) -> DataFrame:
    """Return a load summary per file: ``read_as``, ``accepted``, ``n_loaded`` and ``n_quarantined``."""
    return parsed_df.groupBy("file_path", "read_as", "accepted").agg(
        F.count_if("loaded").alias("n_loaded"),
        F.count_if(F.col("reason").isNotNull() & (F.col("line_no") > 1)).alias(
            "n_quarantined"
        ),
    )


def raw_headers(files: Files) -> DataFrame:
    """Return each file's ``header``: its first line decoded as latin1 and split on tabs, with quotes preserved."""
    return describe_files(files, _RAW_LAYOUT).select("file_path", "header")


def extract_raw_values(files: Files) -> DataFrame:
    """Return ``landed_at``, ``column_name`` and the byte-text ``value`` of each non-empty field in a named column."""
    lines = read_lines(files, _RAW_LAYOUT).filter(F.col("line_no") > 1)
    cells = F.arrays_zip(
        F.col("header").alias("column_name"), F.split("line", "\t").alias("value")
    )
    values = lines.select("landed_at", F.inline(cells))
    return values.filter((F.col("column_name") != "") & (F.col("value") != ""))


def scan_raw_delimited(files: Files, sep: str = "\t") -> DataFrame:
    """Read delimited files of unknown encoding losslessly, returning one row per cell.

    ``is_text`` is true only if every value in that column of the file is valid UTF-8. Such values go in
    ``text_value`` and all others in ``hex_value``. Quotes are not interpreted, and lines with fewer than two
    fields are dropped.
    """
    sep_pattern, line = re.escape(sep), F.col("line")

    def add_file_metadata(files_df: DataFrame) -> DataFrame:
        header = F.transform(F.split("top.line", sep_pattern), encoding.decode_utf8)
        return files_df.withColumns(
            {"header_no": F.col("top.line_no"), "header": header}
        ).drop("top")

    layout = Layout(
        encoding.to_byte_text,
        _CR_AT_LINE_ENDS,
        {"top": lambda text, _: text.contains(sep)},
        add_file_metadata,
    )
    records = read_lines(files, layout).filter(
        line.contains(sep) & (F.col("line_no") > F.col("header_no"))
    )
    records = records.withColumn(
        "fields", F.slice(F.split(line, sep_pattern), 1, F.size("header"))
    )

    candidate_cells = records.filter(~encoding.is_utf8(line)).select(
        "file_path", F.posexplode_outer("fields")
    )
    non_utf8_columns = (
        candidate_cells.filter(~encoding.is_utf8("col"))
        .groupBy("file_path")
        .agg(F.collect_set("pos").alias("spoilt"))
    )
    joined_df = SkewedTable(records, "file_path", spread_by=["line_no"]).join(
        non_utf8_columns, "left"
    )

    cell = F.get("fields", "col_no")
    is_text = F.col("spoilt").isNull() | ~F.array_contains("spoilt", F.col("col_no"))
    return joined_df.select(
        "*", F.posexplode_outer("header").alias("col_no", "col_name")
    ).select(
        "file_path",
        "line_no",
        "col_no",
        "col_name",
        is_text.alias("is_text"),
        F.when(is_text, encoding.decode_utf8(cell)).alias("text_value"),
        F.when(~is_text, F.hex(encoding.to_bytes(cell))).alias("hex_value"),
    )


def _is_first_line(line: Column, line_no: Column) -> Column:
    return line_no == 1


_RAW_LAYOUT = Layout(
    encoding.to_byte_text,
    landmarks={"top": _is_first_line},
    describe=lambda files: files.withColumn("header", F.split("top.line", "\t")).drop(
        "top"
    ),
)
