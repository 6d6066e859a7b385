"""Compound-to-trial links and trial counts by drug, month and design."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialweave.functions.periods import utc_month
from trialweave.functions.text import split_commas
from trialweave.operators.aliases import (
    link_mentions,
    get_valid_aliases,
    resolve_aliases,
)
from trialweave.operators.cleaning import (
    extract_drug_mentions,
    filter_identified_trials,
    extract_lowercase_mentions,
    map_flags,
)
from trialweave.operators.dedupe import dedupe_keep_last
from trialweave.operators.ordering import top_per_group
from trialweave.sources.sinks import publish_table
from trialweave.sources.tables import Tables


def compound_trial_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per compound and trial with the match type: exact name, case variant or alias.

    Unlike ``trials_html``, the ``links`` table can be joined and has no unbounded cells. ``matched_by`` is the
    best match type among the trial's mentions, and ``first_ord`` is the first feed row with any match.
    """
    grouped_by_link = _get_linked_mentions(Tables(spark, data_dir)).groupBy(
        "compound_name", "trial_id"
    )
    matched_by = (
        F.when(F.bool_or(F.col("drug") == F.col("compound_name")), "exact")
        .when(F.bool_or(F.lower("drug") == F.lower("compound_name")), "case")
        .otherwise("alias")
    )
    return publish_table(
        output_dir,
        "links",
        grouped_by_link.agg(
            F.min("row_ord").alias("first_ord"), matched_by.alias("matched_by")
        ),
    )


def lost_alias_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trials that exact-name matching silently misses, per compound and spelling.

    ``n_trials`` counts the trials that use the spelling, and ``n_lost`` counts those among them that never use the
    compound's exact name. Adding a spelling rule would recover them.
    """
    tables = Tables(spark, data_dir)
    link_keys = ["compound_name", "trial_id"]
    # Exact matching uses a compound's canonical name even if that name is the placeholder.
    canonical_names_df = tables.compounds.select(
        F.lower("compound_name").alias("alias"), "compound_name"
    )
    alias_index_df = (
        get_valid_aliases(tables.compounds)
        .select(*canonical_names_df.columns)
        .union(canonical_names_df)
        .distinct()
    )
    mentions_df = extract_drug_mentions(
        filter_identified_trials(tables.trials), tables.corrections
    )
    links_df = (
        resolve_aliases(mentions_df, alias_index_df, how="inner")
        .select(*link_keys, "drug")
        .distinct()
    )
    # The window is safe from skew: each partition has at most one row per spelling of the compound.
    has_exact_match = F.bool_or(F.col("drug") == F.col("compound_name")).over(
        Window.partitionBy(*link_keys)
    )
    inexact_links_df = links_df.withColumn("attached", has_exact_match).filter(
        F.col("drug") != F.col("compound_name")
    )
    return inexact_links_df.groupBy("compound_name", "drug").agg(
        F.count("*").alias("n_trials"), F.count_if(~F.col("attached")).alias("n_lost")
    )


def monthly_compound_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative trials per compound and month, including alias matches.

    A trial is new in the UTC month in which it was first posted with the compound. Months with no new trials
    (``n_new``) are omitted, and rows with a null ``posted_at`` are excluded.
    """
    dated_mentions_df = _get_linked_mentions(Tables(spark, data_dir)).dropna(
        subset="posted_at"
    )
    links_df = dated_mentions_df.groupBy("compound_name", "trial_id").agg(
        utc_month(F.min("posted_at")).alias("posted_month")
    )
    monthly_counts_df = links_df.groupBy("compound_name", "posted_month").agg(
        F.count("*").alias("n_new")
    )
    return monthly_counts_df.withColumn(
        "n_total",
        F.sum("n_new").over(
            Window.partitionBy("compound_name").orderBy("posted_month")
        ),
    )


def top_drugs_per_type(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """List the drugs with the most trials in each trial category.

    A trial is counted once in each of its categories, regardless of how many revisions it has. Names are compared
    in lowercase.
    """
    tables = Tables(spark, data_dir)
    mentions_df = extract_lowercase_mentions(
        filter_identified_trials(tables.trials), tables.corrections
    )
    exploded_df = mentions_df.withColumn(
        "category", F.explode(split_commas("trial_type"))
    ).filter(F.col("category") != "")
    counts_df = exploded_df.groupBy("category", "lower_name").agg(
        F.count_distinct("trial_id").alias("n_trials")
    )
    top_drugs_df = top_per_group(
        counts_df, ["category"], [F.desc("n_trials"), "lower_name"], top_n
    )
    return top_drugs_df.select("category", "place", "lower_name", "n_trials")


def trial_design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by the type, control flag and multi-arm flag of their latest version, with all subtotals.

    Subtotal rows have nulls in the rolled-up columns. The ``rolled_up`` bitmask distinguishes these from nulls in
    the data: 4 for the type, 2 for ``ctl`` and 1 for ``ma``.
    """
    design_cols = ["trial_type", "ctl", "ma"]
    versions_df = map_flags(
        filter_identified_trials(Tables(spark, data_dir).trials)
    ).select("trial_id", "posted_at", "row_ord", *design_cols)
    latest_df = dedupe_keep_last(versions_df, ["trial_id"], ["posted_at", "row_ord"])
    # Pre-aggregate so the cube expands one row per design instead of one row per trial.
    design_cube = latest_df.groupBy(*design_cols).count().cube(*design_cols)
    summary_df = design_cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"), F.sum("count").alias("n_trials")
    )
    return summary_df.select("rolled_up", *design_cols, "n_trials")


def _get_linked_mentions(tables: Tables) -> DataFrame:
    return link_mentions(tables.trials, tables.compounds, tables.corrections)
