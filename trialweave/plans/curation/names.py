"""Jobs that report mentioned names missing from the catalog and maintain the ignore list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.periods import utc_month
from trialweave.functions.text import split_combination
from trialweave.operators import aliases, dedupe
from trialweave.operators.audit import distinct_values
from trialweave.operators.cleaning import aggregate_mentions, count_spellings
from trialweave.operators.identifiers import get_registry_hits
from trialweave.operators.ordering import number_rows
from trialweave.operators.skew import skew_join
from trialweave.sources.store import TableStore
from trialweave.sources.tables import Tables

# Trials of this type test existing drugs, which belong in the catalog rather than the ignore list.
REPURPOSING = "Drug Repurposing"


def rank_unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank spellings that match no catalog alias by mention count. Ignored names get a null priority.

    Working down from ``priority`` 1 resolves the most mentions first. ``first_ord`` identifies the first feed row
    that mentions the name, for context.
    """
    tables = Tables(spark, data_dir)
    counts = aggregate_mentions(
        tables.trials, tables.corrections, first_ord=F.min("row_ord")
    )
    spellings = counts.groupBy("drug").agg(
        F.sum("n_mentions").alias("n_mentions"), F.min("first_ord").alias("first_ord")
    )
    names = aliases.flag_ignored(
        aliases.find_unresolved_names(spellings, tables.compounds), tables.ignored_names
    )
    ranked = number_rows(names, ["ignored", F.desc("n_mentions"), "drug"], "priority")
    return ranked.withColumn("priority", F.when(~F.col("ignored"), F.col("priority")))


def mention_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions per month that are resolved by the catalog, on the ignore list or still missing.

    A falling ``resolved_share`` means that curation is not keeping up with the feed, and ``n_missing_names`` is the
    backlog. Rows without a date are grouped under a null month.
    """
    tables = Tables(spark, data_dir)
    counts = aggregate_mentions(
        tables.trials,
        tables.corrections,
        by=[utc_month("posted_at").alias("posted_month")],
    )
    flagged = aliases.flag_ignored(
        aliases.flag_resolved(counts, tables.compounds), tables.ignored_names
    )
    is_resolved = F.col("resolved")
    is_ignored = F.col("ignored")

    def sum_mentions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_mentions")).otherwise(0))

    monthly_counts = flagged.groupBy("posted_month").agg(
        F.sum("n_mentions").alias("n_mentions"),
        sum_mentions(is_resolved).alias("n_resolved"),
        sum_mentions(~is_resolved & is_ignored).alias("n_ignored"),
        sum_mentions(~is_resolved & ~is_ignored).alias("n_missing"),
        F.count_distinct(F.when(~is_resolved & ~is_ignored, F.col("drug"))).alias(
            "n_missing_names"
        ),
    )
    return monthly_counts.withColumn(
        "resolved_share", F.col("n_resolved") / F.col("n_mentions")
    )


def resolve_combination_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split unresolved combinations such as ``A/b`` into ingredients and match each to the catalog.

    Returns one row per ``drug`` and ``ingredient``. ``n_owners`` counts the compounds that have the ingredient as an
    alias, and ``compound_name`` is the first of them in sort order.
    """
    tables = Tables(spark, data_dir)
    spellings = count_spellings(tables.trials, tables.corrections)
    return resolve_ingredients(
        aliases.find_unresolved_names(spellings, tables.compounds), tables.compounds
    )


def resolve_ingredients(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve the combinations among distinct ``drug`` names. See ``resolve_combination_parts`` for the output."""
    combinations = names.filter(F.col("drug").contains("/"))
    ingredients = combinations.select(
        "drug", F.posexplode(split_combination("drug")).alias("pos", "ingredient")
    )
    alias_lookup = aliases.get_alias_compound_pairs(catalog).groupBy("alias")
    alias_lookup = alias_lookup.agg(
        F.count("*").alias("n_owners"), F.min("compound_name").alias("compound_name")
    )
    matched = aliases.resolve_aliases(
        ingredients.filter(F.col("ingredient") != ""), alias_lookup, "ingredient"
    )
    return matched.fillna({"n_owners": 0})


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ignore list, keeping the first entry for each name.

    The first entry's ``reason`` is kept even if it is null. ``n_rows`` is the number of entries for the name.
    """
    deduped = dedupe.dedupe_keep_first(
        Tables(spark, data_dir).ignored_names, ["drug"], n_rows=F.count("*")
    )
    return deduped.select("row_ord", "drug", "reason", "n_rows")


def stale_ignore_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ignore-list entries by whether they are still needed. All but the ``active`` ones can be removed.

    An entry's ``verdict`` is ``blank`` if its name is null, ``repeat`` if it duplicates an earlier entry, and
    ``catalogued`` if the name is in the catalog. Otherwise it is ``active`` if mentioned, ``corrected`` if a spelling
    rule replaces it, or ``unused``.
    """
    tables = Tables(spark, data_dir)
    corrected = tables.corrections.select(
        F.col("wrong_name").alias("drug"), F.lit(True).alias("corrected")
    )
    names = (
        aliases.flag_resolved(
            distinct_values(tables.ignored_names, "drug"), tables.compounds
        )
        .join(count_spellings(tables.trials, tables.corrections), "drug", "left")
        .join(corrected, "drug", "left")
    )
    status = (
        F.when(F.col("drug").isNull(), "blank")
        .when(F.col("row_ord") > F.col("first_ord"), "repeat")
        .when(F.col("resolved"), "catalogued")
        .when(F.col("n_mentions") > 0, "active")
        .when(F.col("corrected"), "corrected")
        .otherwise("unused")
    )
    entries = skew_join(tables.ignored_names, names, "drug", "left").fillna(
        {"n_mentions": 0}
    )
    return entries.select("row_ord", "drug", "n_mentions", status.alias("verdict"))


def extend_ignore_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append unresolved names that have no identifier and are not repurposed drugs to the stored ignore list.

    A new name's reason is the type of its first non-repurposing trial. Existing entries are never updated, so the job
    is idempotent. ``output_dir`` is a ``TableStore`` path. Returns the full list, with ``added`` marking the names
    that were not entered by a curator.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir)

    def insert_new_names(label: str, names: DataFrame, added: bool) -> None:
        entries = names.select("drug", "reason", F.lit(added).alias("added"))
        store.commit(
            label, {"ignored_names": store.unseen("ignored_names", entries, ["drug"])}
        )

    insert_new_names(
        "curated",
        dedupe.dedupe_keep_first(tables.ignored_names.dropna(subset="drug"), ["drug"]),
        added=False,
    )

    trials = tables.trials.filter(~F.col("trial_type").eqNullSafe(REPURPOSING))
    counts = aggregate_mentions(
        trials,
        tables.corrections,
        by=[F.col("trial_type").alias("reason")],
        row_ord=F.min("row_ord"),
    )
    deduped = dedupe.dedupe_keep_first(
        counts.select("drug", "reason", "row_ord"), ["drug"]
    )
    unresolved = aliases.find_unresolved_names(deduped, tables.compounds).withColumn(
        "lower_name", F.lower("drug")
    )
    registry_names = (
        get_registry_hits(tables.name_registry).select("lower_name").distinct()
    )
    insert_new_names(
        "derived",
        skew_join(unresolved, registry_names, "lower_name", "left_anti"),
        added=True,
    )
    return store.read("ignored_names")
