"""Refresh the catalog and build the missing-name report for curators."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators import enrich
from trialweave.operators.ordering import number_rows
from trialweave.plans.intake.deliveries import (
    get_landing_folder,
    log_encoding_fallbacks,
)
from trialweave.plans.intake.merges import merge_feed_files, merge_sheet_exports
from trialweave.schema import ROW_ORDER, SHEET_COLUMNS
from trialweave.sources.delimited import read_delimited_export
from trialweave.sources.feed import summarize_file_loads, parse_feed
from trialweave.sources.lines import LINE_ORDER, accepted, get_quarantined_lines
from trialweave.sources.sheets import parse_sheets
from trialweave.sources.sinks import Writer, publish, write_tsv
from trialweave.sources.tables import Tables
from trialweave.workspace import (
    checkpoint,
    materialize,
    new_shared_path,
    run_concurrently,
)

# Column headers of the missing-name report.
REPORT_HEADERS = {"drug": "Drugs", "cids": "Pubchem"}


class TableWithOutputs(NamedTuple):
    """A DataFrame and the writers for side outputs to publish with any result derived from it."""

    rows: DataFrame
    companions: dict[str, Writer]


def refresh_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join trials to compounds by exact name, tag their status and publish the catalog.

    Overwrites the tab-separated ``catalog`` in ``output_dir``. Returns every catalog row, without the ``page`` column.
    ``trials_html`` lists the row's trial links in feed order, and ``drug_status`` starts with the trial tag if
    there are any.
    """
    tables = Tables(spark, data_dir)
    return _publish_catalog(
        build_refreshed_catalog(tables.trials, tables.compounds, tables.corrections),
        output_dir,
    )


def refresh_catalog_canonical(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links_in_blocks: bool = False,
) -> DataFrame:
    """Refresh the catalog with alias and case-insensitive matching, counting each trial once per compound.

    Publishes every column, and returns the keys and computed columns. With ``links_in_blocks`` there is no
    ``trials_html``; links are written to ``trial_links``, one size-bounded row per catalog ``row_ord`` and ``block``.
    """
    tables = Tables(spark, data_dir)
    refreshed = build_refreshed_catalog(
        tables.trials,
        tables.compounds,
        tables.corrections,
        links_in_blocks,
        "canonical",
    )
    result_cols = ["row_ord", "compound_name", "drug_status", "n_trials"] + (
        [] if links_in_blocks else ["trials_html"]
    )
    return _publish_catalog(refreshed, output_dir).select(result_cols)


def refresh_catalog_in_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the catalog for a feed so large that one drug's links do not fit in a single cell.

    Publishes and returns ``catalog`` with ``n_mentions`` and ``n_links`` in place of ``trials_html``. The links that
    ``refresh_catalog`` would attach go to ``trial_links``, one size-bounded row per ``compound_name`` and ``block``.
    """
    tables = Tables(spark, data_dir)
    refreshed = build_refreshed_catalog(
        tables.trials, tables.compounds, tables.corrections, links_in_blocks=True
    )
    return _publish_catalog(refreshed, output_dir)


def refresh_catalog_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    sheet_dir: str | None = None,
    links_in_blocks: bool = False,
) -> DataFrame:
    """Run a full refresh from raw feed downloads and sheet exports, in arrival order.

    ``feed_dir`` and ``sheet_dir`` default to the data folder's archive. Along with ``catalog``, publishes
    the load summary ``feed_files`` and the rejected lines in ``feed_quarantine`` and ``sheet_quarantine``.
    With ``links_in_blocks`` the catalog is published as in ``refresh_catalog_in_blocks``.
    """
    tables = Tables(spark, data_dir)
    feed, sheets = run_concurrently(
        spark,
        partial(load_feed, tables, feed_dir),
        partial(load_sheets, tables, sheet_dir),
    )
    refreshed = build_refreshed_catalog(
        feed.rows, sheets.rows.drop("landed_at"), tables.corrections, links_in_blocks
    )
    return _publish_catalog(
        refreshed, output_dir, **feed.companions, **sheets.companions
    )


def refresh_merged_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    sheet_dir: str | None = None,
    whole_lists: bool = False,
) -> DataFrame:
    """Merge new feed downloads and sheet exports into the stored tables, and publish the resulting catalog.

    Only the latest version of each trial and compound is used, so a drug removed by a revision loses that trial.
    Links are ordered by the posting time of those versions and published as in ``refresh_catalog_in_blocks``, or
    as in ``refresh_catalog`` if ``whole_lists`` is set. ``merge_feed_files`` and ``merge_sheet_exports`` store their
    tables in ``current_trials`` and ``current_compounds``, next to the published ``catalog``.
    """
    output_path = str(output_dir or new_shared_path(spark, "output"))
    trials, catalog = run_concurrently(
        spark,
        partial(
            merge_feed_files, spark, data_dir, f"{output_path}/current_trials", feed_dir
        ),
        partial(
            merge_sheet_exports,
            spark,
            data_dir,
            f"{output_path}/current_compounds",
            sheet_dir,
        ),
    )
    posting_order = ["posted_at", "trial_id"]
    feed = number_rows(
        trials.select(*posting_order, "raw_id", "drugs"), posting_order, ROW_ORDER
    )
    corrections = Tables(spark, data_dir).corrections
    return _publish_catalog(
        build_refreshed_catalog(
            feed, catalog.drop("outcome"), corrections, not whole_lists
        ),
        output_path,
    )


def missing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the drug names in neither the catalog nor the ignore list, with candidate identifiers.

    Overwrites the tab-separated ``missing`` in ``output_dir``, globally sorted by name across its files. Returns one
    row per missing ``drug`` with its ``line_no`` in the report; ``pubchem`` lists the registry's identifiers, best
    first, for the curator to choose from.
    """
    tables = Tables(spark, data_dir)
    missing_names = enrich.missing_report(
        tables.trials,
        tables.compounds,
        tables.corrections,
        tables.ignored_names,
        tables.name_registry,
    )
    report = build_numbered_report(missing_names)
    publish(spark, output_dir, report.companions)
    return report.rows


def export_catalog_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as TSV files and read them back. Values are unchanged, except that ``''`` becomes null.

    The round trip shows that tabs, quotes, line breaks and leading zeros are preserved.
    """
    catalog = Tables(spark, data_dir).scan("compounds")
    output_path = publish(spark, output_dir, {"compounds": partial(write_tsv, catalog)})
    return read_delimited_export(spark, f"{output_path}/compounds", catalog.schema)


def build_refreshed_catalog(
    trials: DataFrame,
    catalog: DataFrame,
    corrections: DataFrame,
    links_in_blocks: bool = False,
    match: str = "exact",
    common: DataFrame | None = None,
) -> TableWithOutputs:
    """Build the catalog with its trial links either inline or in a ``trial_links`` side output."""
    if not links_in_blocks:
        return TableWithOutputs(
            enrich.refresh_catalog(trials, catalog, corrections, match, common=common),
            {},
        )
    tagged_catalog, links = enrich.refresh_in_blocks(
        trials, catalog, corrections, match, common
    )
    return TableWithOutputs(tagged_catalog, {"trial_links": partial(write_tsv, links)})


def build_numbered_report(missing_names: DataFrame) -> TableWithOutputs:
    """Format ``enrich.missing_report`` as ``drug``, ``pubchem`` and ``line_no``, with a ``missing`` TSV side output."""
    report = number_rows(
        missing_names.select("drug", F.array_join("cids", ",").alias("cids")),
        ["drug"],
        "line_no",
    )
    export_rows = report.drop("line_no").withColumnsRenamed(REPORT_HEADERS)
    return TableWithOutputs(
        report.withColumnRenamed("cids", "pubchem"),
        {"missing": partial(write_tsv, export_rows)},
    )


def load_feed(tables: Tables, feed_dir: str | None) -> TableWithOutputs:
    """Load all feed downloads into one DataFrame, with the load summary and quarantined lines as side outputs.

    ``row_ord`` is assigned across all files in arrival order, so one block of links can span many small files.
    """
    parsed = materialize(
        parse_feed(get_landing_folder(tables, "feed", feed_dir)).drop(
            "title", "ctl", "ma", "posted_at"
        )
    )
    log_encoding_fallbacks(parsed)
    trials = number_rows(
        accepted(parsed, *LINE_ORDER, "raw_id", "drugs", "trial_type"),
        LINE_ORDER,
        ROW_ORDER,
    )
    side_outputs = {
        "feed_files": summarize_file_loads(parsed).write.parquet,
        "feed_quarantine": get_quarantined_lines(parsed).write.parquet,
    }
    return TableWithOutputs(trials, side_outputs)


def load_sheets(tables: Tables, sheet_dir: str | None) -> TableWithOutputs:
    """Load all sheet export records and their source positions, with quarantined lines as a side output."""
    parsed = materialize(parse_sheets(get_landing_folder(tables, "sheet", sheet_dir)))
    side_outputs = {"sheet_quarantine": get_quarantined_lines(parsed).write.parquet}
    return TableWithOutputs(accepted(parsed, *LINE_ORDER, *SHEET_COLUMNS), side_outputs)


def _publish_catalog(
    refreshed: TableWithOutputs, output_dir: str | None, **extra_outputs: Writer
) -> DataFrame:
    catalog = checkpoint(refreshed.rows)
    outputs = {
        "catalog": partial(write_tsv, catalog),
        **refreshed.companions,
        **extra_outputs,
    }
    publish(catalog.sparkSession, output_dir, outputs)
    return catalog
