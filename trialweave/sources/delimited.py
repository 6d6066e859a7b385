"""Readers for UTF-8 delimited files. Each file is read in parallel, regardless of its size or field contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialweave.functions.delimited import (
    NULL_TOKENS,
    null_if_token,
    parse_record_fields,
)
from trialweave.functions.text import named
from trialweave.operators.cleaning import parse_list_columns
from trialweave.schema import require_columns
from trialweave.sources.records import RecordScan

# Struct column that holds each row's source metadata.
SOURCE_COLUMN = "_source"

# Candidate types for schema inference, in order of preference, with the pattern that every value must match.
_INFERRED_TYPES = {
    "long": r"[+-]?[0-9]{1,18}",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
}


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    header: bool = True,
    multi_line: bool = False,
    with_source: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a file, or all files in a folder, with RFC 4180 quoting. Line breaks in fields require ``multi_line``.

    Without a ``schema``, column names come from the first record of the first file and all columns are strings. With
    ``header``, each file's first record is skipped. Short records are padded with nulls. Empty fields, ``null_tokens``
    and values that cannot be cast to their column's type become null. Hidden files (``_x``, ``.x``) are read too.

    ``with_source`` adds a ``_source`` struct with the row's ``file_path`` and ``offset``, which give the input order,
    and the raw ``record`` and its ``n_fields``, which reveal extra fields.
    """
    scan = RecordScan(spark, path, sep, multi_line, split_bytes)
    fields = parse_record_fields(F.col("record"), sep)
    if schema is None:
        (cells,) = scan.first_record().select(fields).first() or [[]]
        schema = StructType(
            [
                StructField(name, StringType())
                for name in _resolve_column_names(cells, header)
            ]
        )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    records = scan.records().filter(~F.col("is_first")) if header else scan.records()
    cells = F.transform(fields, lambda field: null_if_token(field, ["", *null_tokens]))
    # The explode blocks predicate pushdown, which would otherwise repeat the parsing in downstream filters.
    parsed = records.withColumn("cells", F.explode(F.array(cells)))
    columns = [
        F.get("cells", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    source = F.struct(
        "file_path", "offset", "record", F.size("cells").alias("n_fields")
    ).alias(SOURCE_COLUMN)
    return parsed.select([*columns, source] if with_source else columns)


def read_delimited_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    sep: str = "\t",
    header: bool = True,
    with_source: bool = False,
) -> DataFrame:
    """Read the output of ``sinks.write_delimited``. Values round-trip, line breaks included, but ``''`` becomes null."""
    return scan_delimited(
        spark, path, sep, schema, (), header, multi_line=True, with_source=with_source
    )


def scan_catalog(
    spark: SparkSession,
    path: str,
    string_cols: Sequence[str] | None = None,
    list_cols: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a multiline CSV catalog. ``list_cols`` are parsed as arrays, and ``null_tokens`` apply to the other columns.

    Columns are strings by default. Passing ``string_cols`` keeps those as strings, so that identifiers retain
    their leading zeros, and infers numeric and boolean types for the rest in an extra pass.
    """
    raw = scan_delimited(
        spark, path, ",", null_tokens=(), multi_line=True, split_bytes=split_bytes
    )
    require_columns(raw, list_cols, path)
    scalar_cols = [name for name in raw.columns if name not in list_cols]
    catalog = parse_list_columns(raw, list_cols)
    catalog = catalog.withColumns(
        {name: null_if_token(named(name), null_tokens) for name in scalar_cols}
    )
    return (
        catalog
        if string_cols is None
        else _cast_inferred_types(
            catalog, [name for name in scalar_cols if name not in string_cols]
        )
    )


def _resolve_column_names(cells: Sequence[str], header: bool) -> list[str]:
    """Name columns as Spark's CSV source does: missing names become ``_c<index>`` and duplicates get an index suffix."""
    lowercase_names = [cell.lower() for cell in cells]
    return [
        (
            f"_c{index}"
            if not (header and cell)
            else f"{cell}{index}" if lowercase_names.count(cell.lower()) > 1 else cell
        )
        for index, cell in enumerate(cells)
    ]


def _cast_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return df
    type_candidates = (
        [
            F.when(F.bool_and(named(name).rlike(rf"\A{pattern}\z")), dtype)
            for dtype, pattern in _INFERRED_TYPES.items()
        ]
        for name in columns
    )
    inferred_types = df.agg(
        *(F.coalesce(*candidates, F.lit("string")) for candidates in type_candidates)
    ).first()
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in zip(columns, inferred_types)}
    )
