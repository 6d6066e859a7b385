"""Data quality checks. Findings are returned as DataFrames and never fail a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.functions.encoding import is_ascii, is_utf8, to_bytes
from trialweave.functions.text import named
from trialweave.operators.aliases import build_alias_index, resolve_aliases
from trialweave.schema import ROW_ORDER


def mention_counts(spellings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``drug``, ``n_mentions`` and ``n_joined``, the row count after a left join to the alias index.

    The join is skipped if ``spellings`` already has ``n_aliases`` from ``flag_resolved`` on the same catalog.
    """
    if "n_aliases" not in spellings.columns:
        alias_counts = (
            build_alias_index(catalog)
            .groupBy("alias")
            .agg(F.count("*").alias("n_aliases"))
        )
        spellings = resolve_aliases(spellings, alias_counts)
    n_joined = F.col("n_mentions") * F.coalesce("n_aliases", F.lit(1))
    return spellings.select("drug", "n_mentions", n_joined.alias("n_joined"))


def case_collisions(df: DataFrame, col: str = "drug") -> DataFrame:
    """Return each ``lower_name`` that has multiple case variants, with ``n_spellings`` and the sorted ``spellings``."""
    groups = _extract_spellings(df, col).groupBy("lower_name")
    spelling_counts = groups.agg(
        F.count("*").alias("n_spellings"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"),
    )
    return spelling_counts.filter(F.col("n_spellings") > 1)


def find_top_collisions(df: DataFrame, col: str = "drug", k: int = 1) -> DataFrame:
    """Return the top ``k`` lowercased names by spelling count, even if that count is 1. Ties are broken by name."""
    spelling_counts = (
        _extract_spellings(df, col)
        .groupBy("lower_name")
        .agg(F.count("*").alias("n_spellings"))
    )
    return spelling_counts.orderBy(F.desc("n_spellings"), "lower_name").limit(k)


def profile_top_collision(df: DataFrame, col: str = "drug") -> DataFrame:
    """Return ``n_mentions`` and the other columns' non-null counts for each spelling of the top case collision."""
    non_null_counts = [
        F.count(named(name)).alias(f"n_{name}") for name in df.columns if name != col
    ]
    profiles = df.groupBy(named(col)).agg(
        F.count("*").alias("n_mentions"), *non_null_counts
    )
    top_collision = F.broadcast(find_top_collisions(df, col, k=1))
    return profiles.join(
        top_collision, F.lower(named(col)) == F.col("lower_name"), "left_semi"
    )


def audit_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``any_missing`` per ``column_name`` in a single pass."""
    totals = df.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(named(name).isNull()).alias(name) for name in cols),
    )
    null_counts = totals.unpivot(
        "n_rows", [named(name) for name in cols], "column_name", "n_missing"
    )
    return null_counts.select(
        "column_name",
        "n_rows",
        "n_missing",
        (F.col("n_missing") > 0).alias("any_missing"),
    )


def distinct_values(df: DataFrame, col: str, order_by: str = ROW_ORDER) -> DataFrame:
    """Return each distinct value of ``col``, including null, with its minimum ``order_by`` as ``first_ord``."""
    return df.groupBy(named(col)).agg(F.min(order_by).alias("first_ord"))


def audit_encoding(df: DataFrame, col: str, group_by: Sequence[str]) -> DataFrame:
    """Count the non-ASCII and invalid UTF-8 values per group in the byte string column ``col``.

    ``sample_hex`` holds the hex-encoded bytes of the minimum non-ASCII value.
    """
    non_ascii = F.col("_suspect")
    with_non_ascii = df.withColumn(
        "_suspect", F.when(~is_ascii(named(col)), named(col))
    )
    return with_non_ascii.groupBy(*group_by).agg(
        F.count(named(col)).alias("n_values"),
        F.count(non_ascii).alias("n_non_ascii"),
        F.count_if(~is_utf8(non_ascii)).alias("n_invalid_utf8"),
        F.hex(to_bytes(F.min(non_ascii))).alias("sample_hex"),
    )


def _extract_spellings(df: DataFrame, col: str) -> DataFrame:
    spellings = df.select(named(col).alias("spelling")).dropna().distinct()
    return spellings.withColumn("lower_name", F.lower("spelling"))
