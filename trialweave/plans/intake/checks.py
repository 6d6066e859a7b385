"""Pre-load checks on raw files from a landing folder, or from the archive if no folder is given."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions import encoding
from trialweave.functions.delimited import missing_headers
from trialweave.functions.periods import utc_month
from trialweave.operators import audit
from trialweave.plans.intake.deliveries import get_input_files
from trialweave.schema import (
    FEED_HEADERS,
    REQUIRED_FEED_HEADERS,
    REQUIRED_SHEET_HEADERS,
    SHEET_HEADERS,
)
from trialweave.sources import feed
from trialweave.sources.sheets import sheet_headers
from trialweave.sources.tables import Tables


def check_feed_encoding(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report each feed file's encoding and the byte offset at which UTF-8 decoding would fail.

    Returns one row per file with its size and its counts of non-ASCII bytes and carriage returns outside line
    endings. ``read_as`` is the encoding a load would use, so a ``valid_utf8`` file with non-ASCII bytes will be
    garbled. Oversized files in a landing folder are split across multiple tasks.
    """
    files = get_input_files(Tables(spark, data_dir), "feed", landing_dir)
    if isinstance(files, DataFrame):
        return _profile_encoding(files)
    size_threshold = files.workload.outsized_above
    small_file_stats_df = _profile_encoding(files.files(size_threshold))
    if size_threshold is None:
        return small_file_stats_df
    # Chunks end at line feeds, so they never split a multi-byte character or a CRLF.
    large_file_stats_df = (
        _profile_encoding(files.pieces(size_threshold), "offset")
        .groupBy("file_path")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_bytes", "n_non_ascii", "n_stray_cr")
            ),
            F.bool_and("valid_utf8").alias("valid_utf8"),
            F.min(F.col("offset") + F.col("first_bad_offset")).alias(
                "first_bad_offset"
            ),
            encoding.legacy_encoding(
                F.bool_or(F.col("read_as") == encoding.LATIN1)
            ).alias("read_as"),
        )
    )
    return small_file_stats_df.unionByName(large_file_stats_df)


def check_file_headers(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    sheet_dir: str | None = None,
) -> DataFrame:
    """Detect schema drift in feed and sheet headers, and flag the changes that would block a load.

    Returns one row per file and ``header`` that is ``missing`` or ``unknown``; a rename appears as one of each.
    """
    tables = Tables(spark, data_dir)
    feed_headers_df = feed.raw_headers(get_input_files(tables, "feed", feed_dir))
    sheet_headers_df = sheet_headers(get_input_files(tables, "sheet", sheet_dir))
    feed_problems_df = _find_header_problems(
        feed_headers_df, "feed", list(FEED_HEADERS), REQUIRED_FEED_HEADERS
    )
    return feed_problems_df.union(
        _find_header_problems(
            sheet_headers_df, "sheet", list(SHEET_HEADERS), REQUIRED_SHEET_HEADERS
        )
    )


def audit_encoding(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Count the feed's non-ASCII and invalid UTF-8 values per month and column, with sample bytes.

    A jump from one ``landed_month`` to the next indicates that the feed's publisher changed its encoding.
    """
    values_df = feed.extract_raw_values(
        get_input_files(Tables(spark, data_dir), "feed", landing_dir)
    )
    with_month_df = values_df.withColumn("landed_month", utc_month("landed_at"))
    return audit.audit_encoding(with_month_df, "value", ["landed_month", "column_name"])


def scan_raw_delimited(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read feed cells losslessly, decoding a column as text only if all its values are valid UTF-8.

    Cells in other columns are hex-encoded. Use this to debug a file that loads incorrectly.
    """
    return feed.scan_raw_delimited(
        get_input_files(Tables(spark, data_dir), "feed", landing_dir)
    )


def _profile_encoding(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    text = F.col("text")
    is_valid_utf8 = F.col("valid_utf8")
    decoded_df = files_df.withColumns(
        {
            "text": encoding.to_byte_text("content"),
            "valid_utf8": F.is_valid_utf8(F.col("content").cast("string")),
        }
    )
    return decoded_df.select(
        "file_path",
        *passthrough_cols,
        F.octet_length("content").cast("long").alias("n_bytes"),
        # Spark stores strings as UTF-8, where only characters above 0x7F take a second byte.
        (F.octet_length(text) - F.octet_length("content"))
        .cast("long")
        .alias("n_non_ascii"),
        F.regexp_count(text, F.lit(r"\r(?!\n)")).cast("long").alias("n_stray_cr"),
        is_valid_utf8,
        F.when(~is_valid_utf8, encoding.utf8_prefix_length(text))
        .cast("long")
        .alias("first_bad_offset"),
        encoding.legacy_encoding(encoding.needs_latin1(text)).alias("read_as"),
    )


def _find_header_problems(
    headers_df: DataFrame,
    file_kind: str,
    expected: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    def tag_headers(names: Column, problem: str) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                name.alias("header"), F.lit(problem).alias("problem")
            ),
        )

    unknown_headers = F.array_except(
        F.coalesce("header", F.array()), F.lit(["", *expected])
    )
    problems = F.concat(
        tag_headers(missing_headers(F.col("header"), expected), "missing"),
        tag_headers(unknown_headers, "unknown"),
    )
    problems_df = headers_df.select(
        F.lit(file_kind).alias("file_kind"), "file_path", F.inline(problems)
    )
    return problems_df.withColumn("blocking", F.col("header").isin(*required))
