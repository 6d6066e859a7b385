"""Jobs that use the name registry to identify compounds and unknown names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty, numeric_id
from trialweave.operators import identifiers
from trialweave.operators.aliases import find_unresolved_names
from trialweave.operators.cleaning import get_distinct_mentioned_names, count_spellings
from trialweave.operators.similarity import find_trigram_neighbours
from trialweave.operators.skew import skew_join
from trialweave.schema import NULL_PLACEHOLDER
from trialweave.sources.tables import Tables


def lookup_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every catalog name in the registry to fill in missing identifiers and validate existing ones.

    ``candidates`` lists the hits, best first. The ``verdict`` is ``not_found`` if there are no hits, ``fillable`` if
    the row has no identifier, ``confirmed`` if its identifier is among the hits, and ``differs`` otherwise.
    """
    tables = Tables(spark, data_dir)
    catalog = tables.compounds.select("row_ord", "compound_name", "pubchem")
    is_confirmed = F.array_contains(
        F.transform("cids", numeric_id), numeric_id("pubchem")
    )
    status = (
        F.when(F.size("cids") == 0, "not_found")
        .when(null_to_empty("pubchem").isin("", NULL_PLACEHOLDER), "fillable")
        .when(is_confirmed, "confirmed")
        .otherwise("differs")
    )
    with_ids = identifiers.lookup_identifiers(
        catalog, tables.name_registry, "compound_name"
    )
    return with_ids.select(
        *catalog.columns,
        F.array_join("cids", ",").alias("candidates"),
        status.alias("verdict")
    )


def suggest_aliases_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved names whose registry identifiers match a catalog compound.

    Each row suggests a ``drug`` as an alias for the catalog row ``compound_ord``. A lower ``best_rank`` in the
    registry results means a more reliable match.
    """
    tables = Tables(spark, data_dir)
    unresolved = find_unresolved_names(
        count_spellings(tables.trials, tables.corrections), tables.compounds
    )
    return match_by_identifier(unresolved, tables.compounds, tables.name_registry)


def match_by_identifier(
    names: DataFrame, catalog: DataFrame, registry: DataFrame
) -> DataFrame:
    """Match distinct ``drug`` names to the catalog by ID. See ``suggest_aliases_by_identifier`` for the output."""
    hits = identifiers.get_registry_hits(registry).groupBy(
        "lower_name", numeric_id("cid").alias("number")
    )
    hits = hits.agg(F.min("hit_rank").alias("best_rank"))
    catalog_ids = catalog.select(
        numeric_id("pubchem").alias("number"),
        F.col("row_ord").alias("compound_ord"),
        "compound_name",
    )
    drug_hits = skew_join(
        hits, names.select("drug", F.lower("drug").alias("lower_name")), "lower_name"
    )
    return skew_join(drug_hits, catalog_ids, "number").select(
        "drug", "compound_ord", "compound_name", "best_rank"
    )


def approx_registry_matches(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Fuzzy-match mentions to registry names by trigram similarity when an exact lookup returns no identifier.

    Returns every ``lower_name`` and ``registry_name`` pair whose Jaccard ``similarity`` is at least ``min_similarity``.
    """
    tables = Tables(spark, data_dir)
    known_names = (
        identifiers.get_registry_hits(tables.name_registry)
        .select("lower_name")
        .distinct()
    )
    mentioned = get_distinct_mentioned_names(tables.trials, tables.corrections)
    pairs = find_trigram_neighbours(
        mentioned.join(known_names, "lower_name", "left_anti"),
        known_names,
        min_similarity,
    )
    return pairs.withColumnsRenamed({"name": "lower_name", "match": "registry_name"})
