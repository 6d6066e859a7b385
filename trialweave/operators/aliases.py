"""Build the catalog's alias index and resolve mentions against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.functions.text import named
from trialweave.operators.cleaning import (
    Corrections,
    extract_drug_mentions,
    filter_identified_trials,
    parse_list_columns,
)
from trialweave.operators.skew import skew_join
from trialweave.schema import NAME_LIST_COLUMNS, NULL_PLACEHOLDER, require_columns


def union_alias_sets(
    catalog: DataFrame,
    name_col: str = "compound_name",
    list_cols: Sequence[str] = NAME_LIST_COLUMNS,
) -> DataFrame:
    """Parse ``list_cols`` and combine them with ``name_col`` into ``spellings``, deduplicated by exact match."""
    require_columns(catalog, (name_col, *list_cols), "compounds")
    spellings = F.concat(
        F.array(named(name_col)),
        *(F.coalesce(named(name), F.array()) for name in list_cols)
    )
    return parse_list_columns(catalog, list_cols).withColumn(
        "spellings", F.sort_array(F.array_distinct(spellings))
    )


def build_alias_index(
    catalog: DataFrame,
    name_col: str = "compound_name",
    list_cols: Sequence[str] = NAME_LIST_COLUMNS,
) -> DataFrame:
    """Explode each catalog row into one row per ``spelling``, and add its lowercase form as ``alias``.

    Multiple spellings of a row may share an alias, and the null placeholder counts as a spelling.
    """
    with_spellings = union_alias_sets(catalog, name_col, list_cols)
    # The array is never empty; explode_outer only keeps the optimizer from evaluating it twice.
    index = with_spellings.withColumn("spelling", F.explode_outer("spellings")).drop(
        "spellings"
    )
    return index.withColumn("alias", F.lower("spelling"))


def get_valid_aliases(catalog: DataFrame) -> DataFrame:
    """Return the alias index without the null placeholder, which is not a compound name."""
    return build_alias_index(catalog).filter(F.col("spelling") != NULL_PLACEHOLDER)


def get_alias_compound_pairs(catalog: DataFrame) -> DataFrame:
    """Return the distinct (``alias``, ``compound_name``) pairs for valid aliases."""
    return get_valid_aliases(catalog).select("alias", "compound_name").distinct()


def resolve_aliases(
    mentions: DataFrame, aliases: DataFrame, col: str = "drug", how: str = "left"
) -> DataFrame:
    """Join each mention to every row of ``aliases`` whose ``alias`` equals the lowercased ``col``."""
    return skew_join(
        mentions.withColumn("alias", F.lower(named(col))), aliases, "alias", how
    ).drop("alias")


def link_mentions(
    trials: DataFrame, catalog: DataFrame, corrections: Corrections
) -> DataFrame:
    """Match mentions in trials with an ID to valid aliases, returning one row per mention and ``compound_name``."""
    return resolve_aliases(
        extract_drug_mentions(filter_identified_trials(trials), corrections),
        get_alias_compound_pairs(catalog),
        how="inner",
    )


def find_unresolved_names(
    names: DataFrame, catalog: DataFrame, col: str = "drug"
) -> DataFrame:
    """Return the rows of ``names`` whose lowercased ``col`` matches no catalog alias."""
    return resolve_aliases(names, _distinct_aliases(catalog), col, "left_anti")


def exclude_ignored(
    names: DataFrame, ignored: DataFrame, col: str = "drug"
) -> DataFrame:
    """Drop the rows of ``names`` whose ``col`` exactly matches a ``drug`` in the ignore list."""
    return skew_join(names, _distinct_ignored(ignored, col), col, "left_anti")


def flag_resolved(
    names: DataFrame, catalog: DataFrame, col: str = "drug", counted: bool = False
) -> DataFrame:
    """Add a ``resolved`` flag indicating whether the lowercased ``col`` matches a catalog alias.

    If ``counted`` is true, also add ``n_aliases``: the number of matching alias index rows, or null if none match.
    """
    aliases = _distinct_aliases(catalog).withColumn("resolved", F.lit(True))
    return resolve_aliases(
        names, aliases if counted else aliases.drop("n_aliases"), col
    ).fillna({"resolved": False})


def flag_ignored(names: DataFrame, ignored: DataFrame, col: str = "drug") -> DataFrame:
    """Add an ``ignored`` flag indicating whether ``col`` exactly matches a ``drug`` in the ignore list."""
    ignored_flags = _distinct_ignored(ignored, col).withColumn("ignored", F.lit(True))
    return skew_join(names, ignored_flags, col, "left").fillna({"ignored": False})


def _distinct_aliases(catalog: DataFrame) -> DataFrame:
    return (
        build_alias_index(catalog).groupBy("alias").agg(F.count("*").alias("n_aliases"))
    )


def _distinct_ignored(ignored: DataFrame, col: str) -> DataFrame:
    require_columns(ignored, ("drug",), "ignored_names")
    return ignored.select(F.col("drug").alias(col)).distinct()
