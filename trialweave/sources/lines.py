"""Read raw files as numbered lines, each with the file-level metadata needed to parse it."""

import codecs
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.functions.text import quoted
from trialweave.operators.partitioning import (
    repartition_for_fan_out,
    repartition_if_needed,
)
from trialweave.operators.skew import SkewedTable
from trialweave.sources.archive import landing_time
from trialweave.sources.landing import LandingFolder, ListedFiles, Workload
from trialweave.workspace import materialize

# An archive table, a landing folder or a subset of a folder's files.
Files = DataFrame | LandingFolder | ListedFiles

LINE_ORDER = ("landed_at", "file_path", "line_no")

# A predicate on a line and its line number.
LinePredicate = Callable[[Column, Column], Column]

_RUN_LINES = 1000


def as_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


@dataclass(frozen=True)
class Layout:
    """Configuration for splitting a file format into LF-delimited lines.

    ``decode`` converts bytes to text, and carriage returns matching ``stray_cr`` are then removed.
    ``landmarks`` maps column names to line predicates; each column holds the ``line_no`` and ``line`` of the
    first match, or null. ``describe`` derives file-level metadata from those columns, once per file.
    """

    decode: Callable[[Column], Column] = as_utf8
    stray_cr: str = r"\r"
    landmarks: Mapping[str, LinePredicate] = field(default_factory=dict)
    describe: Callable[[DataFrame], DataFrame] = lambda files: files

    def text(self, content: Column) -> Column:
        """Decode ``content`` and remove stray carriage returns."""
        return F.regexp_replace(self.decode(content.cast("binary")), self.stray_cr, "")


def describe_files(files: Files, layout: Layout) -> DataFrame:
    """Return one row per file with ``file_path`` and the layout's metadata columns."""
    small_files, oversized_lines = (
        (files, None)
        if isinstance(files, DataFrame)
        else _split_oversized_files(files, layout)
    )
    file_metadata = _describe_whole_files(small_files, layout).drop(
        "landed_at", "lines"
    )
    return (
        file_metadata
        if oversized_lines is None
        else file_metadata.unionByName(_describe_split_files(oversized_lines, layout))
    )


def read_lines(files: Files, layout: Layout) -> DataFrame:
    """Return one row per line: ``file_path``, ``landed_at``, the layout's metadata, 1-based ``line_no`` and ``line``.

    Files that fit in one task need no shuffle. An oversized file is read in splits if it comes from a folder,
    or repartitioned in chunks of lines if it comes from a table row.
    """
    small_files, oversized_lines = _split_oversized_files(files, layout)
    # Every file has at least one line; inline_outer only stops the optimizer from evaluating the array twice.
    lines = (
        _describe_whole_files(small_files, layout)
        .select("*", F.inline_outer("lines"))
        .drop("lines")
    )
    if oversized_lines is None:
        return lines
    if layout.landmarks:
        oversized_lines = SkewedTable(
            oversized_lines, "file_path", spread_by=["line_no"]
        ).join(_describe_split_files(oversized_lines, layout))
    return lines.unionByName(oversized_lines)


def scan_clean_lines(files: Files) -> DataFrame:
    """Read the non-empty lines of UTF-8 files, without carriage returns: ``file_path``, ``line_no``, ``line``."""
    return (
        read_lines(files, Layout())
        .filter(F.col("line") != "")
        .select("file_path", "line_no", "line")
    )


def accepted(parsed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the lines that a parser marked as ``loaded``."""
    return parsed_df.filter("loaded").select(*columns)


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that a parser quarantined: ``file_path``, ``line_no``, ``reason`` and ``line``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "line"
    )


def build_parsed_lines(
    lines: DataFrame,
    reason: Column,
    is_record: Column,
    cells: Column,
    column_names: Iterable[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the common parser output: ``LINE_ORDER``, ``keep``, status columns, and ``cells`` as ``column_names``.

    The status columns are the quarantine ``reason``, the raw ``line`` (null unless quarantined) and ``loaded``.
    """
    # The generator blocks predicate pushdown, which would repeat the parsing in downstream filters.
    parse_result = F.inline(
        F.array(
            F.struct(
                reason.alias("reason"),
                is_record.alias("is_record"),
                cells.alias("cells"),
            )
        )
    )
    return lines.select(*LINE_ORDER, *keep, "line", parse_result).selectExpr(
        *LINE_ORDER,
        *keep,
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        "reason IS NULL AND is_record IS TRUE AS loaded",
        *(
            f"get(cells, {index}) AS {quoted(name)}"
            for index, name in enumerate(column_names)
        ),
    )


def missing_header_reason(missing_columns: Column) -> Column:
    """Return the quarantine reason for a file whose header lacks ``missing_columns``, or null if none are missing."""
    return F.when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("file lacks "), F.array_join(missing_columns, ", ")),
    )


def _split_oversized_files(
    files: Files, layout: Layout
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files that fit in one task, and the numbered lines of oversized files (None if there are none)."""
    if not isinstance(files, DataFrame):
        threshold = files.workload.outsized_above
        return files.files(threshold), (
            None
            if threshold is None
            else _number_split_lines(files.split_lines(threshold), layout)
        )
    length = F.octet_length("content")
    threshold = Workload.of(files.select(length.alias("length"))).outsized_above
    if threshold is None:
        return repartition_if_needed(files), None
    return repartition_if_needed(files).filter(
        length <= threshold
    ), _number_chunk_lines(files.filter(length > threshold), layout)


def _describe_whole_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file with the layout's metadata and a ``lines`` array."""

    def find_first_line(predicate: LinePredicate) -> Column:
        return F.get(
            F.filter("lines", lambda entry: predicate(entry["line"], entry["line_no"])),
            0,
        )

    lines = F.transform(
        F.split(layout.text(F.col("content")), "\n"),
        lambda line, index: F.struct((index + 1).alias("line_no"), line.alias("line")),
    )
    files_with_lines = files.select(
        "file_path", landing_time(files), lines.alias("lines")
    )
    return layout.describe(
        files_with_lines.withColumns(
            {
                name: find_first_line(predicate)
                for name, predicate in layout.landmarks.items()
            }
        )
    )


def _describe_split_files(lines: DataFrame, layout: Layout) -> DataFrame:
    """Compute the layout's metadata for files whose numbered ``lines`` span multiple partitions."""
    first_matches = [
        F.min(
            F.when(
                predicate(F.col("line"), F.col("line_no")), F.struct("line_no", "line")
            )
        ).alias(name)
        for name, predicate in layout.landmarks.items()
    ]
    return layout.describe(lines.groupBy("file_path").agg(*first_matches))


def _number_chunk_lines(files: DataFrame, layout: Layout) -> DataFrame:
    """Number the lines of large ``content`` values. The reading task only chunks them, ``_RUN_LINES`` lines each."""
    text = F.concat(F.lit("\n"), layout.text(F.col("content")))
    chunks = F.regexp_extract_all(
        text, F.lit(rf"\n([^\n]*+(?:\n[^\n]*+){{0,{_RUN_LINES - 1}}}+)"), 1
    )
    chunks_df = files.select(
        "file_path",
        landing_time(files),
        F.posexplode_outer(chunks).alias("run", "text"),
    )
    repartitioned_df = materialize(repartition_for_fan_out(chunks_df))
    lines = repartitioned_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("place", "line")
    )
    line_no = F.col("run") * _RUN_LINES + F.col("place") + 1
    return lines.select("file_path", "landed_at", line_no.alias("line_no"), "line")


def _number_split_lines(raw_lines: DataFrame, layout: Layout) -> DataFrame:
    """Number the lines from ``LandingFolder.split_lines``, offsetting each split by the line count before it."""
    # Serial numbers are not stable across scans, so materialize the lines before using them twice.
    lines = materialize(raw_lines)
    split_stats = lines.groupBy("file_path", "file_size", "split").agg(
        F.count("*").alias("n_lines"),
        F.max("serial").alias("last"),
        F.sum(F.length("content") + 1).alias("n_bytes"),
    )
    file_window = Window.partitionBy("file_path")
    split_offsets = split_stats.select(
        "file_path",
        "split",
        (F.sum("n_lines").over(file_window.orderBy("split")) - F.col("last")).alias(
            "shift"
        ),
        F.sum("n_lines").over(file_window).alias("last_no"),
        # A stripped BOM adds 3 bytes to this difference, and a missing trailing LF subtracts 1.
        (F.col("file_size") - F.sum("n_bytes").over(file_window)).alias("left_over"),
    )
    line_no = (F.col("serial") + F.col("shift")).cast("int")
    size_diff = F.col("left_over")
    bom = F.when(
        (line_no == 1) & size_diff.isin(2, 3), F.lit(codecs.BOM_UTF8)
    ).otherwise(F.lit(b""))
    line_ending = F.when(
        (line_no == F.col("last_no")) & size_diff.isin(-1, 2), F.lit(b"")
    ).otherwise(F.lit(b"\n"))
    line = F.substring_index(
        layout.text(F.concat(bom, "content", line_ending)), "\n", 1
    )
    joined_df = lines.join(split_offsets, ["file_path", "split"])
    return joined_df.select(
        "file_path", "landed_at", line_no.alias("line_no"), line.alias("line")
    )
