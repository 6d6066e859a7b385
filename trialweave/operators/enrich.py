"""Reconcile the feed with the catalog: join trials to compounds and report unmatched names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.functions.text import named, quoted
from trialweave.operators.aliases import (
    build_alias_index,
    exclude_ignored,
    get_valid_aliases,
    resolve_aliases,
    find_unresolved_names,
)
from trialweave.operators.cleaning import (
    Corrections,
    explode_drug_tokens,
    filter_identified_trials,
    aggregate_mentions,
    match_mentions,
    parse_list_columns,
    count_spellings,
)
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.identifiers import lookup_identifiers
from trialweave.operators.ordering import ordered_join, row_block
from trialweave.operators.skew import join_to_aggregate, skew_join
from trialweave.schema import NAME_LIST_COLUMNS, ROW_ORDER, require_columns
from trialweave.workspace import checkpoint

# Status tag added to compounds that appear in a trial.
TRIAL_TAG = "Covid trial"

LIST_SEPARATOR = ", "

# Reduces a block of links to what the caller needs before the blocks are concatenated.
Condenser = Callable[[Column], Column]

# Catalog columns required for a refresh.
REFRESHED_COLUMNS = ("compound_name", *NAME_LIST_COLUMNS, "drug_status")


def collect_trial_blocks(
    mentions: DataFrame, key: str = "drug", value_col: str = "raw_id"
) -> DataFrame:
    """Aggregate like ``collect_trials``, but per ``block`` of consecutive feed rows to keep value sizes bounded."""
    return mentions.groupBy(quoted(key), row_block().alias("block")).agg(
        F.count("*").alias("n_mentions"),
        ordered_join(named(value_col), [ROW_ORDER], LIST_SEPARATOR).alias(
            "trials_html"
        ),
    )


def collect_trials(
    mentions: DataFrame,
    key: str = "drug",
    value_col: str = "raw_id",
    condense: Condenser | None = None,
) -> DataFrame:
    """Per ``key``, count ``n_mentions`` and concatenate non-null ``value_col`` into ``trials_html`` in feed order.

    Blocks are sorted and aggregated in parallel, so the final task for a hot key only concatenates them. The list
    is never truncated, so it must fit Spark's 2 GB value limit; beyond that, keep the blocks or condense them.
    """
    blocks = collect_trial_blocks(mentions, key, value_col)
    if condense is not None:
        blocks = blocks.withColumn("trials_html", condense(F.col("trials_html")))
    return blocks.groupBy(quoted(key)).agg(
        F.sum("n_mentions").alias("n_mentions"),
        ordered_join(F.col("trials_html"), ["block"], LIST_SEPARATOR).alias(
            "trials_html"
        ),
    )


def enrich_catalog(
    catalog: DataFrame,
    rollup: DataFrame,
    name_col: str = "compound_name",
    key_col: str = "drug",
) -> DataFrame:
    """Left join ``rollup`` to the catalog on exact name; a catalog row is repeated for each matching ``rollup`` row."""
    rollup_cols = [name for name in rollup.columns if name != key_col]
    joined = skew_join(
        catalog, rollup.withColumnRenamed(key_col, name_col), name_col, "left"
    )
    return joined.selectExpr(*map(quoted, catalog.columns + rollup_cols))


def derive_status(
    df: DataFrame,
    status_col: str = "drug_status",
    evidence_col: str = "trials_html",
    tag: str = TRIAL_TAG,
) -> DataFrame:
    """Prepend ``tag`` to the status where ``evidence_col`` is not null; an untagged null status becomes ``''``."""
    status_tag = F.when(named(evidence_col).isNotNull(), tag)
    return df.withColumn(
        status_col, F.concat_ws(LIST_SEPARATOR, status_tag, named(status_col))
    )


def flatten_for_export(
    df: DataFrame,
    list_cols: Sequence[str] = NAME_LIST_COLUMNS,
    drop_cols: Sequence[str] = ("page",),
) -> DataFrame:
    """Convert array columns back to comma-separated strings and drop unpublished columns."""
    return df.drop(*drop_cols).withColumns(
        {name: F.array_join(named(name), LIST_SEPARATOR) for name in list_cols}
    )


def refresh_catalog(
    trials: DataFrame,
    catalog: DataFrame,
    corrections: Corrections,
    match: str = "exact",
    condense: Condenser | None = None,
    common: DataFrame | None = None,
) -> DataFrame:
    """Build the published catalog: keep every row, add ``trials_html`` and tag the status.

    ``match="exact"`` joins only mentions that equal the compound's name, and repeats each link once per
    catalog spelling that equals the name when lowercased, as a join through the alias index would.
    ``match="canonical"`` joins mentions of any alias case-insensitively, deduplicates trials and adds
    ``n_trials``. Unknown catalog columns pass through.

    Pass the feed's ``get_top_spellings`` result as ``common`` to reduce shuffling for an exact match.
    """
    key, links = _links(trials, catalog, corrections, match, common)
    rollup = collect_trials(links, "owner", "links", condense).withColumnRenamed(
        "owner", key
    )
    enriched = join_to_aggregate(catalog, rollup, key)
    count_cols = (
        [F.zeroifnull("n_mentions").alias("n_trials")] if match == "canonical" else []
    )
    return _to_export_format(
        derive_status(
            enriched.select(*map(quoted, catalog.columns), *count_cols, "trials_html")
        )
    )


def refresh_in_blocks(
    trials: DataFrame,
    catalog: DataFrame,
    corrections: Corrections,
    match: str = "exact",
    common: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``refresh_catalog`` output as catalog and link tables, bounding value and task sizes for hot drugs.

    The catalog omits ``trials_html``. For an exact match it has ``n_mentions`` and the resulting ``n_links``
    instead. Links are keyed by ``block`` and ``compound_name``, or by ``block`` and catalog ``row_ord`` for a
    canonical match. Concatenating them in block order reproduces ``trials_html``.
    """
    key, links = _links(trials, catalog, corrections, match, common)
    count_col = "n_trials" if match == "canonical" else "n_mentions"
    aggregates = {count_col: F.count("*")} | (
        {} if match == "canonical" else {"n_links": F.sum("n_aliases")}
    )
    rollup = links.groupBy("owner").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    tagged = derive_status(
        enrich_catalog(catalog, rollup, key, "owner"), evidence_col=count_col
    )
    blocks = collect_trial_blocks(links, "owner", "links").withColumnsRenamed(
        {"owner": key, "n_mentions": count_col}
    )
    return (
        _to_export_format(
            tagged.withColumns({name: F.zeroifnull(name) for name in aggregates})
        ),
        blocks,
    )


def refresh_status(
    trials: DataFrame, catalog: DataFrame, corrections: Corrections
) -> DataFrame:
    """Update the catalog's status as ``refresh_catalog`` does and add ``n_mentions``, without building links."""
    enriched = enrich_catalog(
        catalog, count_spellings(filter_identified_trials(trials), corrections)
    )
    return derive_status(enriched, evidence_col="n_mentions").withColumn(
        "n_mentions", F.zeroifnull("n_mentions")
    )


def find_missing_names(
    trials: DataFrame, catalog: DataFrame, corrections: Corrections, ignored: DataFrame
) -> DataFrame:
    """Return ``drug`` and ``n_mentions`` for mentioned spellings that are neither in the catalog nor ignored."""
    return exclude_ignored(
        find_unresolved_names(count_spellings(trials, corrections), catalog), ignored
    )


def missing_report(
    trials: DataFrame,
    catalog: DataFrame,
    corrections: Corrections,
    ignored: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Build the curation report: ``find_missing_names`` output with each name's candidate identifiers in ``cids``."""
    return lookup_identifiers(
        checkpoint(find_missing_names(trials, catalog, corrections, ignored)), registry
    )


def _to_export_format(df: DataFrame) -> DataFrame:
    return flatten_for_export(parse_list_columns(df, NAME_LIST_COLUMNS))


def _links(
    trials: DataFrame,
    catalog: DataFrame,
    corrections: Corrections,
    match: str,
    common: DataFrame | None,
) -> tuple[str, DataFrame]:
    """Return the name of the catalog join key, and the feed rows' ``links`` with that key's value as ``owner``."""
    require_columns(catalog, REFRESHED_COLUMNS, "compounds")
    require_columns(trials, (ROW_ORDER, "raw_id", "drugs"), "trials")
    listings = filter_identified_trials(trials.select(ROW_ORDER, "raw_id", "drugs"))
    if match == "exact":
        return "compound_name", _links_by_name(listings, catalog, corrections, common)
    if match == "canonical":
        return ROW_ORDER, _links_by_alias(listings, catalog, corrections)
    raise ValueError(f"match must be 'exact' or 'canonical', not {match!r}")


def _count_aliases(catalog: DataFrame) -> DataFrame:
    """Return each distinct compound name as ``drug``, with ``n_aliases`` counting its case-insensitive matches."""
    compound_name = F.when(
        F.col("spelling") == F.col("compound_name"), F.col("spelling")
    ).alias("drug")
    counts = build_alias_index(catalog).groupBy("alias", compound_name).count()
    # The window is safe from skew: each alias is now one row, plus one per case variant that is a compound name.
    n_aliases = (
        F.sum("count").over(Window.partitionBy("alias")).cast("int").alias("n_aliases")
    )
    return counts.select("drug", n_aliases).dropna()


def _links_by_name(
    listings: DataFrame,
    catalog: DataFrame,
    corrections: Corrections,
    common: DataFrame | None,
) -> DataFrame:
    """Return the ``links`` for each exact mention of a compound name, with that name as ``owner``."""
    mentions = match_mentions(
        listings, corrections, checkpoint(_count_aliases(catalog)), common
    )
    # Repeat the link within the row to avoid the fan-out of joining mentions to the alias index.
    links = F.array_join(F.array_repeat("raw_id", "n_aliases"), LIST_SEPARATOR)
    return mentions.select(
        F.col("drug").alias("owner"), ROW_ORDER, "n_aliases", links.alias("links")
    )


def _links_by_alias(
    listings: DataFrame, catalog: DataFrame, corrections: Corrections
) -> DataFrame:
    """For each catalog row (``owner``), return the first listing of each trial that mentions one of its aliases.

    Corrections and aliases are applied to the feed's distinct spellings, so the links go through only one join.
    """
    require_columns(catalog, (ROW_ORDER,), "compounds")
    aliases = (
        get_valid_aliases(catalog)
        .select("alias", F.col(ROW_ORDER).alias("owner"))
        .distinct()
    )
    spellings = resolve_aliases(
        aggregate_mentions(listings, corrections), aliases, how="inner"
    ).select("raw_drug", "owner")
    tokens = explode_drug_tokens(listings).select(
        "raw_drug", ROW_ORDER, "trial_id", F.col("raw_id").alias("links")
    )
    return dedupe_keep_first(
        skew_join(tokens, spellings, "raw_drug").drop("raw_drug"), ["owner", "trial_id"]
    )
