"""Jobs that audit the spelling rules and suggest new ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import combination_key
from trialweave.operators.aliases import build_alias_index, flag_resolved
from trialweave.operators.cleaning import explode_drug_tokens, count_spellings
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.enrich import find_missing_names
from trialweave.operators.graph import resolve_chains
from trialweave.operators.similarity import find_edit_neighbours
from trialweave.operators.skew import skew_join
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint

# Two edits can turn a shorter name into an unrelated one.
MIN_COMPARED_LENGTH = 6


def correction_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each spelling rule is applied, and whether its output matches the catalog or another rule.

    Rules with zero ``n_hits`` can be removed. ``reaches`` shows whether the output matches a compound's ``name``
    (which links the trial to it), only an ``alias``, or ``nothing``. A ``chained`` rule yields an intermediate name,
    since rules are applied only once.
    """
    tables = Tables(spark, data_dir)
    hits = explode_drug_tokens(tables.trials).groupBy(
        F.col("raw_drug").alias("wrong_name")
    )
    hits = hits.agg(
        F.count("*").alias("n_hits"), F.max("posted_at").alias("last_hit_at")
    )
    names = tables.compounds.select(
        F.col("compound_name").alias("right_name"), F.lit(True).alias("is_name")
    ).distinct()
    rule_inputs = tables.corrections.select(
        F.col("wrong_name").alias("right_name"), F.lit(True).alias("chained")
    )

    rules = flag_resolved(
        tables.corrections.join(hits, "wrong_name", "left"),
        tables.compounds,
        "right_name",
    )
    rules = skew_join(
        skew_join(rules, names, "right_name", "left"), rule_inputs, "right_name", "left"
    )
    match_type = (
        F.when(F.col("is_name"), "name")
        .when(F.col("resolved"), "alias")
        .otherwise("nothing")
    )
    return rules.fillna({"n_hits": 0, "chained": False}).select(
        "wrong_name",
        "right_name",
        "n_hits",
        "last_hit_at",
        match_type.alias("reaches"),
        "chained",
    )


def flatten_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained rules to their final name so they can be applied in one pass, and detect cycles.

    Returns each rule's ``final_name`` and the ``n_steps`` to reach it. Both are null if the rule is ``circular``,
    meaning it is part of a cycle or leads into one.
    """
    chains = resolve_chains(
        Tables(spark, data_dir).corrections, "wrong_name", "right_name"
    )
    return chains.withColumnRenamed("end", "final_name")


def suggest_case_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules that normalize case variants to the catalog spelling, falling back to the most frequent one.

    Rows have the columns of ``corrections``, the ``basis`` of the choice (``catalog`` or ``majority``) and the
    ``n_mentions`` that the rule would change. An exact compound name is never suggested as a ``wrong_name``.
    """
    tables = Tables(spark, data_dir)
    spellings = count_spellings(tables.trials, tables.corrections).withColumn(
        "lower_name", F.lower("drug")
    )
    names = tables.compounds.select(F.col("compound_name").alias("drug")).distinct()
    catalog_spellings = names.groupBy(F.lower("drug").alias("lower_name")).agg(
        F.min("drug").alias("catalogued")
    )
    canonical = (
        spellings.groupBy("lower_name")
        .agg(_most_frequent_spelling().alias("commonest"))
        .join(catalog_spellings, "lower_name", "left")
    )
    proposals = skew_join(
        spellings.join(names, "drug", "left_anti"), canonical, "lower_name"
    ).select(
        F.col("drug").alias("wrong_name"),
        F.coalesce("catalogued", "commonest").alias("right_name"),
        F.when(F.col("catalogued").isNull(), "majority")
        .otherwise("catalog")
        .alias("basis"),
        "n_mentions",
    )
    return proposals.filter(F.col("wrong_name") != F.col("right_name"))


def combination_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations that differ only in order, case or spacing, and pick the most frequent spelling.

    Returns one row per ``drug`` variant, with the shared ``combination`` key and the ``preferred`` spelling.
    """
    tables = Tables(spark, data_dir)
    spellings = count_spellings(tables.trials, tables.corrections).filter(
        F.col("drug").contains("/")
    )
    spellings = spellings.withColumn("combination", combination_key("drug"))
    canonical = spellings.groupBy("combination").agg(
        F.count("*").alias("n_spellings"), _most_frequent_spelling().alias("preferred")
    )
    variants = skew_join(
        spellings, canonical.filter(F.col("n_spellings") > 1), "combination"
    )
    return variants.select("drug", "combination", "n_mentions", "preferred")


def suggest_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest catalog alias within an edit distance of two for each missing name.

    Returns the ``alias``, its ``compound_name`` and the edit ``distance``. Short names are skipped; for all
    others the search is exact.
    """
    tables = Tables(spark, data_dir)
    missing = find_missing_names(
        tables.trials, tables.compounds, tables.corrections, tables.ignored_names
    )
    return find_nearest_aliases(missing, tables.compounds)


def find_nearest_aliases(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match distinct ``drug`` names to their nearest alias. See ``suggest_spelling_corrections`` for the output."""
    missing = names.select("drug", F.lower("drug").alias("name"))
    missing = checkpoint(missing.filter(F.length("name") >= MIN_COMPARED_LENGTH))
    index = build_alias_index(catalog).filter(F.length("alias") >= MIN_COMPARED_LENGTH)
    alias_lookup = index.groupBy(F.col("alias").alias("match")).agg(
        F.min("compound_name").alias("compound_name")
    )

    neighbours = find_edit_neighbours(
        missing.select("name").distinct(), alias_lookup.select("match")
    )
    nearest = skew_join(
        dedupe_keep_first(neighbours, ["name"], ["distance", "match"]),
        alias_lookup,
        "match",
    )
    return skew_join(missing, nearest, "name").selectExpr(
        "drug", "match AS alias", "compound_name", "distance"
    )


def _most_frequent_spelling() -> Column:
    """Return an aggregate expression for the most mentioned spelling, breaking ties by ascending sort order."""
    return F.min_by("drug", F.struct(-F.col("n_mentions"), "drug"))
