"""Cluster unknown drug names that refer to the same substance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import (
    SPACE,
    combination_key,
    split_combination,
    numeric_id,
)
from trialweave.operators.aliases import get_valid_aliases
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.enrich import find_missing_names
from trialweave.operators.graph import connected_components
from trialweave.operators.identifiers import lookup_best_identifier
from trialweave.operators.similarity import find_edit_neighbours
from trialweave.operators.skew import skew_join
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize

# Words that describe a product's dosage form, route or salt rather than its active substance.
FORMULATION_WORDS = (
    "capsule",
    "capsules",
    "cream",
    "depot",
    "gel",
    "hydrochloride",
    "infusion",
    "inhaled",
    "injection",
    "intravenous",
    "lipid complex",
    "liposomal",
    "mesylate",
    "nasal",
    "oral",
    "sodium",
    "solution",
    "spray",
    "sulfate",
    "tablet",
    "tablets",
    "topical",
)
DOSE_UNITS = ("%", "g", "iu", "mcg", "mg", "ml", "units", "µg")

# A misspelling has at most two edits in total, and at most one per this many characters in each ingredient.
CHARACTERS_PER_EDIT = 4

# Digits and standalone letters distinguish members of a series, as in vitamin B6 or interferon β.
_SERIES_MARKER_PATTERN = r"[0-9]|(?<!\p{L})\p{L}(?!\p{L})"

# Node ID prefixes in the match graph. Compounds sort first, so a component's root is a compound if it has one.
_COMPOUND = "compound:"
_IDENTIFIER = "id:"
_NAME = "name:"


def cluster_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster missing names by substance, so that curators add each substance only once.

    Names share a cluster if they match ignoring case, dose and formulation, if they have the same registry
    identifier, or if one is a misspelling of the other. Each name gets its cluster's most mentioned spelling
    as ``cluster_name``, and a ``compound_name`` if the cluster is already in the catalog under another name.
    """
    tables = Tables(spark, data_dir)
    missing = find_missing_names(
        tables.trials, tables.compounds, tables.corrections, tables.ignored_names
    )
    missing = materialize(
        missing.withColumn("node", _node_id(_NAME, _extract_core_name("drug")))
    )
    core_names = materialize(_build_core_names(missing.drop("node"), tables))

    members = skew_join(
        missing, connected_components(_build_match_edges(core_names)), "node", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "node"))

    clusters = members.groupBy("root").agg(
        F.min_by(
            "drug", F.struct(-F.col("n_mentions"), F.length("drug"), "drug")
        ).alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.sum("n_mentions").alias("cluster_mentions"),
    )
    catalog_name = F.when(
        F.col("root").startswith(_COMPOUND), F.substr("root", F.lit(len(_COMPOUND) + 1))
    )
    return skew_join(members, clusters, "root").select(
        "drug",
        "n_mentions",
        "cluster_name",
        "cluster_size",
        "cluster_mentions",
        catalog_name.alias("compound_name"),
    )


def _node_id(prefix: str, name: Column | str) -> Column:
    return F.concat(F.lit(prefix), name)


def _build_match_edges(core_names: DataFrame) -> DataFrame:
    """Build edges ``a``-``b`` from each core name to its compound, its identifier and its spelling correction.

    A core name that belongs to no missing name and links only to a single compound or identifier cannot merge
    clusters, so its edge is pruned. This applies to most catalog aliases.
    """
    misspellings = materialize(_match_misspellings(core_names).select("name", "match"))
    endpoints = misspellings.select(
        F.explode(F.array("name", "match")).alias("core"), F.lit(True).alias("linked")
    ).distinct()
    has_compound_and_id = F.col("owner").isNotNull() & F.col("number").isNotNull()
    source_nodes = core_names.join(endpoints, "core", "left").filter(
        (F.col("n_mentions") > 0) | has_compound_and_id | F.col("linked")
    )
    target_node = F.explode(
        F.array(_node_id(_COMPOUND, "owner"), _node_id(_IDENTIFIER, "number"))
    )
    entity_edges = source_nodes.select(
        _node_id(_NAME, "core").alias("a"), target_node.alias("b")
    )
    return entity_edges.union(
        misspellings.select(_node_id(_NAME, "name"), _node_id(_NAME, "match"))
    )


def _extract_core_name(col_name: str) -> Column:
    """Lowercase a name and strip trademark signs, parenthetical text, doses and trailing formulation words."""
    normalized = F.regexp_replace(F.lower(col_name), f"{SPACE}+", " ")
    dose = rf"[0-9]+(?:\.[0-9]+)? ?(?:{'|'.join(DOSE_UNITS)})"
    qualifier = rf"[ -](?:{dose}|{'|'.join(FORMULATION_WORDS)})(?![\p{{L}}\p{{N}}])"
    parenthetical = r" \([^()]*\)"
    return combination_key(
        F.regexp_replace(
            normalized, f"[®™]|(?<=[^ /])(?:{parenthetical}|{qualifier})", ""
        )
    )


def _build_core_names(missing: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate missing, ignored and catalog names to one row per ``core`` name.

    ``n_mentions`` sums the mentions of its missing names. ``vouched`` is true if it is curated or in the registry.
    ``owner`` is its catalog compound and ``number`` its identifier; each is null if absent or ambiguous.
    """
    curated = F.lit(True).alias("curated")
    ignored = tables.ignored_names.select("drug", curated).dropna().distinct()
    uncatalogued = lookup_best_identifier(
        missing.unionByName(ignored, allowMissingColumns=True), tables.name_registry
    )
    spellings = get_valid_aliases(tables.compounds).select(
        F.col("spelling").alias("drug"), "compound_name", curated
    )
    # Drop catalog identifiers shared by multiple compounds, since they are wrong for all but one.
    compounds_by_id = tables.compounds.groupBy(numeric_id("pubchem").alias("best_cid"))
    unambiguous_ids = compounds_by_id.agg(
        _single_distinct_value("compound_name").alias("drug")
    ).dropna()

    names = uncatalogued.unionByName(spellings, allowMissingColumns=True)
    names = names.unionByName(unambiguous_ids, allowMissingColumns=True).withColumn(
        "number", numeric_id("best_cid")
    )
    return names.groupBy(_extract_core_name("drug").alias("core")).agg(
        F.coalesce(F.sum("n_mentions"), F.lit(0)).alias("n_mentions"),
        F.bool_or(F.col("curated").isNotNull() | F.col("best_cid").isNotNull()).alias(
            "vouched"
        ),
        _single_distinct_value("compound_name").alias("owner"),
        _single_distinct_value("number").alias("number"),
    )


def _single_distinct_value(col_name: str) -> Column:
    """Aggregate a group to its only distinct non-null value, ignoring case, or to null if it has several."""
    return F.when(F.min(F.lower(col_name)) == F.max(F.lower(col_name)), F.min(col_name))


def _match_misspellings(core_names: DataFrame) -> DataFrame:
    """Link each unverified core ``name`` to the nearest ``match`` that is verified or ranks higher by mentions.

    Keeping one match per name stops a misspelling from merging two substances. Series markers must be equal.
    """
    unverified = core_names.filter(~F.col("vouched")).selectExpr(
        "core AS name", "n_mentions AS own_mentions"
    )
    reference_names = core_names.selectExpr("core AS match", "vouched", "n_mentions")
    is_preferred = F.col("vouched") | (
        F.struct("n_mentions", "match") > F.struct("own_mentions", "name")
    )
    within_edit_limit = F.zip_with(
        split_combination("name"),
        split_combination("match"),
        lambda name_part, match_part: F.levenshtein(name_part, match_part)
        * CHARACTERS_PER_EDIT
        <= F.length(name_part),
    )
    name_markers, match_markers = (
        F.regexp_extract_all(side, F.lit(_SERIES_MARKER_PATTERN), 0)
        for side in ("name", "match")
    )
    candidates = find_edit_neighbours(unverified, reference_names).filter(is_preferred)
    matches = candidates.filter(
        F.forall(within_edit_limit, lambda x: x) & (name_markers == match_markers)
    )
    return dedupe_keep_first(
        matches,
        ["name"],
        ["distance", ~F.col("vouched"), -F.col("n_mentions"), "match"],
    )
