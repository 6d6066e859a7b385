"""Parsers for catalog sheet CSV exports: a preamble, a header, then records mixed with section lines and notes."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.delimited import (
    missing_headers,
    fields_at,
    has_csv_field,
    header_positions,
    is_csv_record,
    null_if_token,
    split_quoted_fields,
)
from trialweave.functions.text import empty_to_null
from trialweave.schema import (
    NAME_LIST_COLUMNS,
    REQUIRED_SHEET_HEADERS,
    SHEET_COLUMNS,
    SHEET_HEADERS,
)
from trialweave.sources.lines import (
    Files,
    Layout,
    describe_files,
    build_parsed_lines,
    read_lines,
    missing_header_reason,
)

# Number of instruction lines at the top of an export, and the 1-based field that every data record populates.
PREAMBLE_LINES = 3
REQUIRED_FIELD = 2


def scan_sheet_export(
    files: Files,
    headers: Mapping[str, str] = SHEET_HEADERS,
    required: Sequence[str] = REQUIRED_SHEET_HEADERS,
    skip_lines: int = PREAMBLE_LINES,
    required_field: int = REQUIRED_FIELD,
    convert: Callable[[Column, Column], Column] = lambda cell, _: cell,
) -> DataFrame:
    """Parse single-line records into the ``build_parsed_lines`` schema, with a string column for each of ``headers``.

    After the first ``skip_lines`` lines, only lines with a value in field number ``required_field`` are used, and
    the first of these is the header. All lines of a file missing a ``required`` header are quarantined, as are
    lines with malformed quoting or more fields than the header. Cells are left unchanged unless transformed by
    ``convert``, which receives each cell and its index.
    """
    line = F.col("line")
    line_no = F.col("line_no")
    fields = F.col("fields")
    lines = read_lines(files, _layout(headers, required, skip_lines, required_field))
    lines = lines.filter((line_no == 1) | (line != "")).withColumn(
        "fields", split_quoted_fields(line, ",")
    )
    is_record = (line_no > F.col("header_no")) & (
        F.get(fields, required_field - 1) != ""
    )
    reason = (
        missing_header_reason(F.col("absent"))
        .when((line_no > skip_lines) & ~is_csv_record(line), "broken quoting")
        .when(
            is_record & (F.size(fields) > F.size("header")),
            "more fields than the header",
        )
    )
    cells = F.transform(fields_at(fields, F.col("positions")), convert)
    return build_parsed_lines(lines, reason, is_record, cells, headers.values())


def parse_sheets(files: Files) -> DataFrame:
    """Parse exports with ``scan_sheet_export``, converting null tokens to null.

    Lines without a compound name are not loaded. Name list columns keep null tokens, since ``NA`` can be a valid
    substance name.
    """

    def normalize_nulls(cell: Column, index: Column) -> Column:
        is_name_list = index.isin(
            [SHEET_COLUMNS.index(name) for name in NAME_LIST_COLUMNS]
        )
        return F.when(is_name_list, empty_to_null(cell)).otherwise(null_if_token(cell))

    parsed_df = scan_sheet_export(files, convert=normalize_nulls)
    return parsed_df.withColumn(
        "loaded", F.col("loaded") & F.col("compound_name").isNotNull()
    )


def sheet_headers(files: Files) -> DataFrame:
    """Return each export's ``header``, or null if it has none."""
    return describe_files(
        files, _layout((), (), PREAMBLE_LINES, REQUIRED_FIELD)
    ).select("file_path", "header")


def _layout(
    headers: Iterable[str],
    required: Sequence[str],
    skip_lines: int,
    required_field: int,
) -> Layout:
    def is_header_candidate(line: Column, line_no: Column) -> Column:
        return (
            (line_no > skip_lines)
            & has_csv_field(line, required_field)
            & is_csv_record(line)
        )

    def add_file_metadata(files_df: DataFrame) -> DataFrame:
        header = F.col("header")
        return (
            files_df.withColumns(
                {
                    "header_no": F.col("top.line_no"),
                    "header": split_quoted_fields(F.col("top.line"), ","),
                }
            )
            .withColumns(
                {
                    "absent": missing_headers(header, required),
                    "positions": header_positions(header, headers),
                }
            )
            .drop("top")
        )

    return Layout(landmarks={"top": is_header_candidate}, describe=add_file_metadata)
