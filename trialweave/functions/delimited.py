"""Column functions for parsing lines of delimited text."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialweave.functions.text import literal_array

# Missing-value markers used by spreadsheets and statistics packages.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quoted and unquoted RFC 4180 fields. Possessive quantifiers avoid a regex stack overflow on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf'(?:{_QUOTED}|[^",]*+)'


def is_csv_record(line: Column) -> Column:
    """Check whether the line's quoting follows RFC 4180."""
    return line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")


def has_csv_field(line: Column, position: int) -> Column:
    """Check whether a correctly quoted line has a non-empty field at the 1-based ``position``."""
    return line.rlike(rf'\A(?:{_CSV_FIELD},){{{position - 1}}}(?!(?:"")?(?:,|\z))')


def split_quoted_fields(line: Column, separator: str) -> Column:
    """Split on each ``separator`` outside a quoted field, and ``unquote`` the fields."""
    sep_pattern = re.escape(separator)
    field_pattern = rf"({_QUOTED}|[^{sep_pattern}]*+){sep_pattern}"
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(field_pattern), 1),
        unquote,
    )


def parse_record_fields(record: Column, separator: str) -> Column:
    """Parse a complete record into field values, as leniently as Python's ``csv`` module.

    A quote only opens a quoted field at the start of that field. Text after the closing quote is kept, and an
    unterminated quoted field consumes the rest of the record.
    """
    sep = re.escape(separator)
    body = r'(?:[^"]++|"")*+'

    def parse_field(field: Column) -> Column:
        enclosed, rest = (
            F.regexp_extract(field, rf'(?s)\A"({body})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(enclosed, F.lit('""'), F.lit('"')), rest)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(rf'{sep}((?:"{body})?+[^{sep}]*+)'), 1
    )
    return F.when(record.contains('"'), F.transform(fields, parse_field)).otherwise(
        F.split(record, sep)
    )


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and unescape doubled quotes. Unquoted fields are returned unchanged."""
    is_quoted = (
        field.startswith('"') & field.endswith('"') & (F.octet_length(field) > 1)
    )
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_if_token(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace ``field`` with null if it exactly matches one of ``null_tokens``."""
    return F.when(~F.array_contains(literal_array(null_tokens), field), field)


def header_positions(header: Column, names: Iterable[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return F.transform(
        literal_array(names),
        lambda name: F.array_position(header, name).cast("int") - 1,
    )


def fields_at(fields: Column, positions: Column) -> Column:
    """Select the fields at ``positions``, with null for out-of-range indices.

    Parsers clean this array as a whole. One expression per column would make the generated code too large for
    the JVM to compile, and several times slower.
    """
    return F.transform(positions, lambda position: F.get(fields, position))


def missing_headers(header: Column, names: Sequence[str]) -> Column:
    """Return the ``names`` missing from the header, or all of them if the header is null."""
    return F.array_except(literal_array(names), F.coalesce(header, F.array()))
