"""User-facing views of the published catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.search import abridge, search_terms
from trialweave.operators import display, enrich, ordering
from trialweave.sources.sinks import publish_table
from trialweave.sources.tables import Tables

SAVED_SEARCHES = ("approved TRIAL", '"kinase inhibitor" nct0', "ca2+")


def catalog_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links_in_blocks: bool = False,
) -> DataFrame:
    """Derive and publish the display columns (display name, links, measurements, citation keys).

    The ``view`` table is ready to render: one row per catalog row, with nulls for blank cells. With
    ``links_in_blocks``, ``trials_html`` is null and the site populates it from the size-bounded rows of the
    ``trial_links`` table. To view an already published catalog, use ``browse_published_catalog``.
    """
    tables = Tables(spark, data_dir)
    if not links_in_blocks:
        return publish_table(
            output_dir, "view", display.catalog_view(_get_refreshed_catalog(tables))
        )
    catalog, links = enrich.refresh_in_blocks(
        tables.trials, tables.compounds, tables.corrections
    )
    view = display.catalog_view(
        catalog.withColumn("trials_html", F.lit(None).cast("string"))
    )
    return publish_table(output_dir, "view", view, trial_links=links)


def sorted_page(
    spark: SparkSession, data_dir: str, page: int = 1, size: int = 25
) -> DataFrame:
    """Return one page (0-based) of the catalog in its default order: by status, case-insensitive.

    ``place`` is each row's position in the global order. Ties are broken by catalog order, so pages never overlap.
    """
    tables = Tables(spark, data_dir)
    catalog = enrich.refresh_status(tables.trials, tables.compounds, tables.corrections)
    catalog = catalog.select("row_ord", "compound_name", "drug_status")
    page_rows = ordering.sorted_page(
        catalog, [F.lower("drug_status"), "row_ord"], page, size
    )
    return page_rows.select("place", "row_ord", "compound_name", "drug_status")


def search_rows(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Search the published catalog for rows whose visible text contains every word or quoted phrase of a query.

    A drug's trial links are searched block by block to avoid building the full list. Returns one row per hit,
    where ``search_no`` is the query's 1-based index in ``searches``.
    """
    terms = [term for query in searches for term in search_terms(query)]
    hits = display.run_searches(
        _get_refreshed_catalog(Tables(spark, data_dir), partial(abridge, terms=terms)),
        searches,
    )
    return hits.select("search_no", "row_ord", "compound_name", "drug_status")


def pair_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each compound's affinity values with their measurement types, formatted for display.

    Curators often enter one type for several values, so a value without a type defaults to the first one. Returns
    one row per value; ``affinity`` remains a string because it may be a bound or a range.
    """
    pairs = display.pair_measurements(Tables(spark, data_dir).compounds)
    return pairs.select(
        "row_ord", "pos", "compound_name", "measure", "affinity", "entry_html"
    )


def explode_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per citation of each compound, with its lookup key and its label in every style.

    ``label_ref`` is the original citation text, ``label_alpha`` a letter such as ``[a]`` and ``label_number`` a
    number such as ``[1]``.
    """
    citations = display.explode_references(Tables(spark, data_dir).compounds)
    return citations.select(
        "row_ord", "pos", "ref_key", "label_ref", "label_alpha", "label_number"
    )


def classify_providers(
    spark: SparkSession, data_dir: str, vendor_host: str = display.VENDOR_HOST
) -> DataFrame:
    """Classify each compound's provider as a vendor link, a named provider or a fallback search by identifier.

    ``kind`` is ``vendor`` for a URL on ``vendor_host``, ``named`` for any other provider and ``fallback`` if there
    is none. ``label`` is the display text and ``url`` is the link target, if any.
    """
    providers = display.classify_providers(
        Tables(spark, data_dir).scan("compounds"), vendor_host=vendor_host
    )
    return providers.select("row_ord", "compound_name", "kind", "label", "url")


def _get_refreshed_catalog(
    tables: Tables, condense: enrich.Condenser | None = None
) -> DataFrame:
    return enrich.refresh_catalog(
        tables.trials, tables.compounds, tables.corrections, condense=condense
    )
