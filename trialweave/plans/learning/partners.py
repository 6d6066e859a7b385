"""Recommend untested drug combinations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.periods import MICROS_PER_DAY, floor_div
from trialweave.functions.text import parse_list, strip
from trialweave.operators.aliases import link_mentions
from trialweave.operators.cooccurrence import Cooccurrence
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.ordering import number_rows, top_per_group
from trialweave.operators.recommend import (
    explained_shares,
    first_meetings,
    trait_pulls,
    untried_candidates,
)
from trialweave.operators.skew import skew_join
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize, materialize_all, run_concurrently

_POPULARITY = "popularity"


def recommend_drug_partners(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Recommend the top partners for each compound among those it has never shared a trial with.

    ``score`` estimates the probability that a candidate is the compound's next partner. It increases with the
    candidate's number of combination trials and with each rare trait the two share: a target, a mechanism or a repeat
    partner. Weights per trait type are learnt on a temporal split, from pairs that first co-occur in the later half of
    the feed, falling back to repeatedly tested pairs if there are none. ``basis`` and ``shared`` give the strongest
    shared trait; ``popularity`` means there is none.

    Names that differ only in case or surrounding whitespace are one compound, shown under its canonical spelling.
    """
    tables = Tables(spark, data_dir)
    raw_traits = materialize(_extract_catalog_traits(tables.compounds))
    text_ids = _build_text_ids(raw_traits)
    links = link_mentions(tables.trials, tables.compounds, tables.corrections).groupBy(
        _substance_key().alias("text"), F.col("trial_id").alias("group")
    )
    links = links.agg(
        F.min(floor_div(F.unix_micros("posted_at"), MICROS_PER_DAY)).alias("day")
    )
    # Hash the name rather than its ID, so a trial's sampled pairs do not depend on the rest of the catalog.
    sample_key = F.xxhash64("group", "text").alias("draw")
    links, catalog_traits = materialize_all(
        skew_join(links, text_ids, "text", "left").select(
            F.col("number").alias("item"), "group", "day", sample_key
        ),
        _encode_column(_encode_column(raw_traits, "item", text_ids), "trait", text_ids),
    )
    is_after_cutoff = F.coalesce(
        F.col("day") > links.agg(F.avg("day")).first()[0], F.lit(False)
    )

    def build_cooccurrence(memberships: DataFrame) -> tuple[Cooccurrence, DataFrame]:
        index = Cooccurrence(memberships)
        return index, materialize(index.repeated_pairs())

    def build_temporal_split() -> tuple[DataFrame, DataFrame]:
        earlier_cooccurrence, earlier_repeated_pairs = build_cooccurrence(
            links.filter(~is_after_cutoff)
        )
        first_time_pairs = first_meetings(
            earlier_cooccurrence, links.filter(is_after_cutoff), F.col("draw")
        )
        return materialize_all(
            first_time_pairs, _combine_traits(catalog_traits, earlier_repeated_pairs)
        )

    (cooccurrence, repeated_pairs), (new_pairs, earlier_traits) = run_concurrently(
        spark, lambda: build_cooccurrence(links), build_temporal_split
    )
    combination_counts = cooccurrence.members.groupBy("item").count()
    traits = skew_join(
        _combine_traits(catalog_traits, repeated_pairs),
        combination_counts,
        "item",
        "left",
    )
    traits = materialize(
        traits.withColumn("appeal", F.zeroifnull("count") + 1).drop("count")
    )
    is_evidence = F.col("kind") != _POPULARITY
    training_pairs, training_traits = (
        (repeated_pairs, traits) if new_pairs.isEmpty() else (new_pairs, earlier_traits)
    )
    shares = explained_shares(training_pairs, training_traits.filter(is_evidence))
    trait_weights = trait_pulls(shares, traits.filter(is_evidence))
    weighted_traits = materialize(
        traits.join(trait_weights, ["item", "kind", "trait"], "left").fillna(
            {"pull": 0.0}
        )
    )

    total_popularity = traits.filter(~is_evidence).agg(F.sum("appeal")).first()[0] or 1
    # Sum as decimals so the result does not depend on summation order.
    total_weight = F.sum(F.col("pull").cast("decimal(27, 22)")).cast("double")
    scored = dedupe_keep_first(
        untried_candidates(cooccurrence, weighted_traits, top),
        ["item", "lane", "partner"],
        [-F.col("pull"), is_evidence, "kind", "trait"],
        score=F.max("appeal") * (1 / total_popularity + total_weight),
    )
    top_partners = top_per_group(scored, ["item"], [F.desc("score"), "partner"], top)
    with_trait_text = skew_join(
        top_partners.drop("pull", "appeal"),
        text_ids.withColumnRenamed("number", "trait"),
        "trait",
    )
    names = materialize(
        _encode_column(_get_canonical_names(tables.compounds), "item", text_ids)
    )
    recommendations = skew_join(
        with_trait_text, names.toDF("partner", "partner_name"), "partner"
    ).join(names, "item")
    shared_trait = F.when(is_evidence, F.col("text")).alias("shared")
    return recommendations.select(
        "compound_name",
        "place",
        "partner_name",
        "score",
        F.col("kind").alias("basis"),
        shared_trait,
    )


def _substance_key() -> Column:
    return F.lower(strip("compound_name"))


def _get_canonical_names(compounds: DataFrame) -> DataFrame:
    """Pick one ``compound_name`` per ``item``, preferring unpadded, then mixed case, then the first in sort order."""
    name = F.col("compound_name")
    sort_key = F.struct(
        name != strip(name), (name == F.upper(name)) | (name == F.lower(name)), name
    )
    return compounds.groupBy(_substance_key().alias("item")).agg(
        F.min_by(name, sort_key).alias("compound_name")
    )


def _build_text_ids(traits: DataFrame) -> DataFrame:
    """Assign an ID, ``number``, to each item and trait ``text``. IDs preserve sort order and reduce shuffle size."""
    texts = (
        traits.select(F.explode(F.array("item", "trait")).alias("text"))
        .dropna()
        .distinct()
    )
    return materialize(number_rows(texts, ["text"], "number"))


def _encode_column(df: DataFrame, col_name: str, text_ids: DataFrame) -> DataFrame:
    encoded = skew_join(
        df.withColumnRenamed(col_name, "text"), text_ids, "text", "left"
    )
    return encoded.withColumnRenamed("number", col_name).select(df.columns)


def _combine_traits(catalog_traits: DataFrame, repeated_pairs: DataFrame) -> DataFrame:
    """Union ``catalog_traits`` with one trait for each of a compound's repeat partners."""
    partner_traits = repeated_pairs.select("a", F.lit("partner"), "b").union(
        repeated_pairs.select("b", F.lit("partner"), "a")
    )
    return catalog_traits.union(partner_traits)


def _extract_catalog_traits(compounds: DataFrame) -> DataFrame:
    """Extract target and mechanism traits, plus a ``popularity`` trait so that every compound gets recommendations."""

    def select_trait(kind: str, trait: Column) -> DataFrame:
        return compounds.select(
            _substance_key().alias("item"),
            F.lit(kind).alias("kind"),
            trait.alias("trait"),
        )

    catalog_traits = (
        select_trait("target", F.explode(parse_list("human_target")))
        .union(
            select_trait("mechanism", F.lower(strip("mechanism"))).filter(
                F.col("trait") != ""
            )
        )
        .union(select_trait(_POPULARITY, F.lit("")))
    )
    return catalog_traits.distinct()
