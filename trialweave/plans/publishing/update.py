"""Routine update job that publishes the catalog, the missing-name report and the audits in one run."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators import audit
from trialweave.operators.aliases import flag_ignored, flag_resolved
from trialweave.operators.cleaning import (
    get_top_spellings,
    extract_anchors,
    aggregate_mentions,
)
from trialweave.operators.enrich import REFRESHED_COLUMNS
from trialweave.operators.identifiers import lookup_identifiers
from trialweave.operators.ordering import number_rows
from trialweave.plans.intake.deliveries import get_landing_folder
from trialweave.plans.publishing import refresh
from trialweave.plans.reporting import preview
from trialweave.schema import REGISTRY_COLUMNS, ROW_ORDER, require_columns
from trialweave.sources.lines import LINE_ORDER, accepted, get_quarantined_lines
from trialweave.sources.lists import parse_ignore_lists
from trialweave.sources.sinks import Writer, publish, write_sorted_report, write_tsv
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint, materialize, run_concurrently

# Required input columns, validated up front so that a large run fails fast.
_REQUIRED_COLUMNS = {
    "trials": ("row_ord", "raw_id", "drugs", "trial_type"),
    "ignored_names": ("drug",),
    "name_registry": REGISTRY_COLUMNS,
    "compounds": REFRESHED_COLUMNS,
}

_IGNORED_CONDITION = "NOT resolved AND ignored"
_MISSING_CONDITION = "NOT resolved AND NOT ignored"

# Number of leading feed rows scanned for trial types in the first pass. This also caps the broadcast size.
_OPENING_ROWS = 1000


class _NameReview(NamedTuple):
    """Checkpointed results of one pass over the feed's drug lists, used to derive all name reports."""

    names: DataFrame
    missing: DataFrame


def run_data_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links_in_blocks: bool = False,
) -> DataFrame:
    """Publish the refreshed catalog, the missing-name report and the audits, and return the run's totals.

    Nothing is published if an input column is missing or the run is interrupted, so the job is safe to retry. Audit
    findings are also logged and never fail the run. The totals are ``metric`` and ``n`` rows covering feed rows,
    mentions by resolution status, and the row counts of both outputs.

    With ``links_in_blocks``, the catalog is published as in ``refresh_catalog_in_blocks``, which scales to any feed
    size.
    """
    tables = Tables(spark, data_dir)
    trials = tables.trials
    compounds = tables.compounds
    for name, columns in _REQUIRED_COLUMNS.items():
        require_columns(getattr(tables, name), columns, name)
    mention_counts = checkpoint(aggregate_mentions(trials, tables.corrections))
    top_spellings = get_top_spellings(mention_counts)
    refreshed = refresh.build_refreshed_catalog(
        trials, compounds, tables.corrections, links_in_blocks, common=top_spellings
    )
    catalog, review, missing_urls, trial_types = run_concurrently(
        spark,
        partial(checkpoint, refreshed.rows),
        partial(_review_names, mention_counts, compounds, tables.ignored_names, tables),
        partial(_audit_urls, trials),
        partial(_audit_types, trials, tables.corrections),
    )
    report = review.missing.withColumnsRenamed(refresh.REPORT_HEADERS)
    outputs = {
        "catalog": partial(write_tsv, catalog),
        "missing": partial(
            write_sorted_report, report, key="Drugs", list_col="Pubchem"
        ),
        **refreshed.companions,
    }
    audits = {
        "missing_urls": missing_urls,
        **_audit_names(compounds, review),
        "trial_types": trial_types,
    }
    _publish_with_audits(output_dir, outputs, audits)
    has_trials = (
        F.col("n_mentions") > 0 if links_in_blocks else F.col("trials_html").isNotNull()
    )
    return _compute_totals(
        missing_urls, review, catalog.select(has_trials.alias("has_trials"))
    )


def run_update_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    sheet_dir: str | None = None,
    ignore_dir: str | None = None,
    links_in_blocks: bool = False,
) -> DataFrame:
    """Run the full update from directories of feed downloads, sheet exports and ignore lists.

    Only the spelling corrections and the name registry are read from ``data_dir``, whose archive is also the
    fallback for any omitted directory. Publishes the outputs of ``run_data_update``, the feed ledger and the
    quarantined lines.

    Returns one row per published record, with its ``output`` (``catalog`` or ``missing``) and its position in that
    output as ``place``. With ``links_in_blocks``, the catalog is published as in ``refresh_catalog_in_blocks`` and
    ``trials_html`` is null.
    """
    tables = Tables(spark, data_dir)
    require_columns(tables.name_registry, REGISTRY_COLUMNS, "name_registry")
    feed, sheets, ignored = run_concurrently(
        spark,
        partial(refresh.load_feed, tables, feed_dir),
        partial(refresh.load_sheets, tables, sheet_dir),
        partial(_load_ignore_lists, tables, ignore_dir),
    )
    mention_counts = checkpoint(aggregate_mentions(feed.rows, tables.corrections))
    top_spellings = get_top_spellings(mention_counts)
    refreshed = refresh.build_refreshed_catalog(
        feed.rows,
        sheets.rows,
        tables.corrections,
        links_in_blocks,
        common=top_spellings,
    )
    catalog, review, missing_urls, trial_types = run_concurrently(
        spark,
        partial(number_rows, refreshed.rows, LINE_ORDER, ROW_ORDER),
        partial(_review_names, mention_counts, sheets.rows, ignored.rows, tables),
        partial(_audit_urls, feed.rows),
        partial(_audit_types, feed.rows, tables.corrections),
    )
    report = refresh.build_numbered_report(review.missing)
    outputs = {
        "catalog": partial(
            write_tsv,
            catalog.select(ROW_ORDER, *refreshed.rows.columns).drop("landed_at"),
        )
    }
    for table in (report, refreshed, feed, sheets, ignored):
        outputs |= table.companions
    audits = {
        "missing_urls": missing_urls,
        **_audit_names(sheets.rows, review),
        "trial_types": trial_types,
    }
    _publish_with_audits(output_dir, outputs, audits)

    links_expr = "string(NULL) AS trials_html" if links_in_blocks else "trials_html"
    catalog_exprs = (
        "'catalog' AS output",
        "row_ord AS place",
        "compound_name AS name",
        "pubchem",
        "drug_status",
        links_expr,
    )
    missing_rows = report.rows.selectExpr(
        "'missing' AS output", "line_no AS place", "drug AS name", "pubchem"
    )
    return catalog.selectExpr(*catalog_exprs).unionByName(
        missing_rows, allowMissingColumns=True
    )


def _load_ignore_lists(
    tables: Tables, ignore_dir: str | None
) -> refresh.TableWithOutputs:
    parsed = materialize(
        parse_ignore_lists(get_landing_folder(tables, "ignore", ignore_dir))
    )
    return refresh.TableWithOutputs(
        accepted(parsed, "drug"),
        {"ignore_quarantine": get_quarantined_lines(parsed).write.parquet},
    )


def _review_names(
    tallies: DataFrame, catalog: DataFrame, ignored: DataFrame, lookups: Tables
) -> _NameReview:
    spelling_counts = tallies.groupBy("drug").agg(
        F.sum("n_mentions").alias("n_mentions")
    )
    names = checkpoint(
        flag_ignored(flag_resolved(spelling_counts, catalog, counted=True), ignored)
    )
    missing = lookup_identifiers(
        names.filter(_MISSING_CONDITION).select("drug"), lookups.name_registry
    )
    return _NameReview(names, checkpoint(missing))


def _audit_urls(trials: DataFrame) -> DataFrame:
    return checkpoint(audit.audit_nulls(extract_anchors(trials), ["trial_url"]))


def _audit_types(trials: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct ``trial_type`` values of the mentions, sorted by first occurrence (``first_ord``).

    If a type has a drug mention in the feed's leading rows, no later row can be its first occurrence. The second
    pass therefore aggregates by spelling and type only for the remaining types, which are usually rare.
    """

    def get_first_occurrences(df: DataFrame) -> DataFrame:
        mention_counts = aggregate_mentions(
            df, corrections, by=["trial_type"], first_ord=F.min(ROW_ORDER)
        )
        return checkpoint(
            audit.distinct_values(mention_counts, "trial_type", "first_ord")
        )

    leading_types = get_first_occurrences(
        trials.orderBy(F.asc_nulls_last(ROW_ORDER)).limit(_OPENING_ROWS)
    )
    seen_types = F.broadcast(
        leading_types.select(F.col("trial_type").alias("_settled"))
    )
    remaining_types = get_first_occurrences(
        trials.join(seen_types, F.equal_null("trial_type", "_settled"), "left_anti")
    )
    return leading_types.union(remaining_types).orderBy("first_ord")


def _audit_names(catalog: DataFrame, review: _NameReview) -> dict[str, DataFrame]:
    collisions = audit.case_collisions(review.names).withColumn(
        "spellings", F.array_join("spellings", "|")
    )
    return {
        # Checkpoint first: a sort reads its input twice, once to sample the range partition bounds.
        "case_collisions": checkpoint(collisions).orderBy(
            F.desc("n_spellings"), "lower_name"
        ),
        "mention_counts": audit.mention_counts(review.names, catalog).orderBy(
            F.desc("n_joined"), "drug"
        ),
    }


def _publish_with_audits(
    output_dir: str | None, outputs: dict[str, Writer], audits: dict[str, DataFrame]
) -> None:
    spark = audits["missing_urls"].sparkSession
    publish(
        spark,
        output_dir,
        outputs
        | {name: partial(write_tsv, findings) for name, findings in audits.items()},
    )
    for name, findings in audits.items():
        preview(name, findings)


def _compute_totals(
    missing_urls: DataFrame, review: _NameReview, catalog: DataFrame
) -> DataFrame:
    def sum_mentions_where(condition: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col("n_mentions"))))

    totals = [
        _compute_metrics(missing_urls, trial_rows=F.max("n_rows")),
        _compute_metrics(
            review.names,
            mentions=sum_mentions_where("true"),
            resolved_mentions=sum_mentions_where("resolved"),
            ignored_mentions=sum_mentions_where(_IGNORED_CONDITION),
            missing_mentions=sum_mentions_where(_MISSING_CONDITION),
        ),
        _compute_metrics(
            review.missing,
            report_rows=F.count("*"),
            report_rows_with_ids=F.count_if(F.size("cids") > 0),
        ),
        _compute_metrics(
            catalog,
            catalog_rows=F.count("*"),
            catalog_rows_with_trials=F.count_if("has_trials"),
        ),
    ]
    return reduce(DataFrame.union, totals)


def _compute_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    metrics = df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return metrics.unpivot([], list(aggregates), "metric", "n")
