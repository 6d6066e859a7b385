"""Graph analysis of drugs linked by shared trials and compounds linked by shared targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import parse_list
from trialweave.operators.centrality import pagerank
from trialweave.operators.cleaning import (
    filter_identified_trials,
    extract_lowercase_mentions,
    count_spellings,
)
from trialweave.operators.cooccurrence import Cooccurrence
from trialweave.operators.enrich import enrich_catalog
from trialweave.operators.graph import find_nearest_sources
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize, run_concurrently


def cotrial_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug pairs that co-occur in at least two trials, with the Jaccard similarity of their trial sets.

    ``n_a`` and ``n_b`` are each drug's trial counts. ``overlap`` is ``n_shared`` divided by the number of trials
    with either drug, which distinguishes a fixed combination from two drugs that are merely common.
    """
    pairs_df = _build_drug_cooccurrence(Tables(spark, data_dir)).repeated_pairs()
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs_df.withColumnsRenamed({"a": "drug_a", "b": "drug_b"}).withColumn(
        "overlap", jaccard
    )


def cotrial_pagerank(
    spark: SparkSession, data_dir: str, n_iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the drug co-occurrence graph; scores sum to 1.

    Edges are weighted by the number of shared trials. Returns ``score`` and ``n_partners`` for each drug with at
    least one neighbour.
    """
    cooccurrence = _build_drug_cooccurrence(Tables(spark, data_dir))
    degrees_df, scores_df = run_concurrently(
        spark,
        lambda: materialize(cooccurrence.partner_counts()),
        lambda: pagerank(cooccurrence.members, n_iterations),
    )
    return degrees_df.join(scores_df, "item").withColumnRenamed("item", "lower_name")


def target_hops_to_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compound's shortest-path distance to a trialled compound through shared human targets.

    ``hops`` is 0 for a compound that the feed mentions by its exact name, and ``nearest_ord`` is the catalog row of
    the nearest such compound. Both are null if there is no path.
    """
    tables = Tables(spark, data_dir)
    catalog_df = tables.compounds.select("row_ord", "compound_name", "human_target")
    nodes_df = enrich_catalog(
        catalog_df, count_spellings(tables.trials, tables.corrections)
    ).select(
        F.col("row_ord").alias("node"),
        F.col("n_mentions").isNotNull().alias("is_source"),
        parse_list("human_target").alias("keys"),
    )
    distances_df = find_nearest_sources(nodes_df).withColumnsRenamed(
        {"node": "row_ord", "nearest": "nearest_ord"}
    )
    return catalog_df.drop("human_target").join(distances_df, "row_ord", "left")


def _build_drug_cooccurrence(tables: Tables) -> Cooccurrence:
    mentions_df = extract_lowercase_mentions(
        filter_identified_trials(tables.trials), tables.corrections
    )
    return Cooccurrence(
        mentions_df.select(
            F.col("lower_name").alias("item"), F.col("trial_id").alias("group")
        )
    )
