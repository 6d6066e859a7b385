"""Compound aggregations by human target, viral bait and citation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.citations import citation_key
from trialweave.functions.text import parse_list, strip
from trialweave.operators.aliases import get_valid_aliases
from trialweave.operators.cleaning import get_distinct_mentioned_names
from trialweave.operators.display import extract_numeric_measurements
from trialweave.operators.ordering import top_per_group
from trialweave.operators.skew import skew_join
from trialweave.sources.tables import Tables


def best_binders_per_target(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Rank the strongest-binding compounds for each human target and measurement type.

    Compounds are ranked by their minimum value, ``best_nm``. Bounds and ranges such as ``>300`` cannot be ranked
    and are excluded.
    """
    measurements_df = extract_numeric_measurements(Tables(spark, data_dir).compounds)
    exploded_df = measurements_df.withColumn(
        "human_target", F.explode(parse_list("human_target"))
    )
    best_affinity_df = exploded_df.groupBy(
        "human_target", "measure", "compound_name"
    ).agg(F.min("value_nm").alias("best_nm"))
    top_binders_df = top_per_group(
        best_affinity_df,
        ["human_target", "measure"],
        ["best_nm", "compound_name"],
        top_n,
    )
    return top_binders_df.select(
        "human_target", "measure", "place", "compound_name", "best_nm"
    )


def bait_trial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each viral bait's compounds and human targets, and how many of them have been trialled.

    A compound is trialled if the feed mentions any of its aliases. A target is trialled if a trialled compound of
    the same bait binds it. Low coverage indicates baits that are underrepresented in trials.
    """
    tables = Tables(spark, data_dir)
    mentioned_names_df = get_distinct_mentioned_names(
        tables.trials, tables.corrections
    ).toDF("alias")
    trialled_df = skew_join(
        get_valid_aliases(tables.compounds), mentioned_names_df, "alias", "left_semi"
    )
    trialled_df = trialled_df.select(
        "row_ord", F.lit(True).alias("trialled")
    ).distinct()

    # Prepend the compound name to its targets so both can be counted in a single pass.
    entries = F.posexplode(
        F.concat(F.array("compound_name"), parse_list("human_target"))
    ).alias("pos", "entry")
    exploded_df = tables.compounds.join(trialled_df, "row_ord", "left").select(
        "viral_bait", "trialled", entries
    )
    grouped_by_entry = exploded_df.groupBy(
        "viral_bait", (F.col("pos") > 0).alias("is_target"), "entry"
    )
    is_target = F.col("is_target")
    is_trialled = F.col("trialled")
    return (
        grouped_by_entry.agg(F.bool_or("trialled").alias("trialled"))
        .groupBy("viral_bait")
        .agg(
            F.count_if(~is_target).alias("n_compounds"),
            F.count_if(is_target).alias("n_targets"),
            F.count_if(~is_target & is_trialled).alias("n_trialled_compounds"),
            F.count_if(is_target & is_trialled).alias("n_trialled_targets"),
        )
    )


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bibliography with one row per reference, counting its citations and citing compounds.

    ``n_sole_source`` counts the compounds that cite only ``ref_key`` and would have no evidence if it were withdrawn.
    """
    tokens_df = Tables(spark, data_dir).compounds.select(
        "compound_name", F.explode(F.split("refs", ",")).alias("token")
    )
    citations_df = tokens_df.select(
        "compound_name", citation_key(strip("token")).alias("ref_key")
    ).filter(F.col("ref_key") != "")
    compound_refs_df = citations_df.groupBy("compound_name", "ref_key").count()
    ref_counts_df = compound_refs_df.groupBy("ref_key").agg(
        F.sum("count").alias("n_citations"), F.count("*").alias("n_compounds")
    )
    sole_source_df = compound_refs_df.groupBy("compound_name").agg(
        _single_row_value("ref_key").alias("ref_key")
    )
    sole_source_df = sole_source_df.groupBy("ref_key").agg(
        F.count("*").alias("n_sole_source")
    )
    return ref_counts_df.join(sole_source_df, "ref_key", "left").fillna(
        {"n_sole_source": 0}
    )


def _single_row_value(col_name: str) -> Column:
    """Return an aggregate expression that gives the column's value for single-row groups and null otherwise."""
    return F.when(F.count("*") == 1, F.min(col_name))
