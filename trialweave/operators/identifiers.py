"""Identifier lookups against cached responses from a name-to-identifier service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.text import named
from trialweave.operators.ordering import ordered_list
from trialweave.operators.skew import skew_join
from trialweave.schema import REGISTRY_COLUMNS, require_columns


def get_registry_hits(registry: DataFrame) -> DataFrame:
    """Return ``lower_name``, ``cid`` and ``hit_rank`` for registry rows with an identifier, keeping duplicates."""
    require_columns(registry, REGISTRY_COLUMNS, "name_registry")
    hits = registry.filter(F.col("cid").isNotNull())
    return hits.select(F.lower("lookup_name").alias("lower_name"), "cid", "hit_rank")


def lookup_identifiers(
    names: DataFrame, registry: DataFrame, col: str = "drug"
) -> DataFrame:
    """Add ``cids``, the distinct identifiers matching the name case-insensitively, in rank order; empty if none.

    Arrays are built only for the requested names. This reads ``names`` twice, so checkpoint an expensive input.
    """
    lookup_keys = names.select(F.lower(named(col)).alias("lower_name")).distinct()
    hits = skew_join(
        get_registry_hits(registry), lookup_keys, "lower_name", "left_semi"
    )
    ranked = hits.groupBy("lower_name", "cid").agg(F.min("hit_rank").alias("hit_rank"))
    matches = ranked.groupBy("lower_name").agg(
        ordered_list(F.col("cid"), _hit_sort_keys()).alias("cids")
    )
    return _attach(names, matches, col).withColumn(
        "cids", F.coalesce("cids", F.array())
    )


def lookup_best_identifier(
    names: DataFrame, registry: DataFrame, col: str = "drug"
) -> DataFrame:
    """Add ``best_cid``, the first identifier that ``lookup_identifiers`` would return; null if none."""
    best_cid = F.min_by("cid", F.struct(*_hit_sort_keys())).alias("best_cid")
    return _attach(
        names, get_registry_hits(registry).groupBy("lower_name").agg(best_cid), col
    )


def _hit_sort_keys() -> list[Column]:
    return [
        F.col("hit_rank").isNull().alias("unranked"),
        F.col("hit_rank"),
        F.col("cid"),
    ]


def _attach(names: DataFrame, matches: DataFrame, col: str) -> DataFrame:
    keyed = names.withColumn("_lookup", F.lower(named(col)))
    return skew_join(
        keyed, matches.withColumnRenamed("lower_name", "_lookup"), "_lookup", "left"
    ).drop("_lookup")
