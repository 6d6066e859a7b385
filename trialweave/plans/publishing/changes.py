"""Dry run that previews the changes in landed files before anything is merged or published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators import enrich
from trialweave.operators.cleaning import filter_identified_trials, match_mentions
from trialweave.operators.dedupe import dedupe_keep_last
from trialweave.plans.intake.deliveries import get_input_files
from trialweave.plans.intake.merges import SOURCE_ORDER, VERSION_ORDER
from trialweave.schema import NAME_LIST_COLUMNS, ROW_ORDER
from trialweave.sources.feed import parse_feed
from trialweave.sources.lines import LINE_ORDER, accepted
from trialweave.sources.sheets import parse_sheets
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize_all, run_concurrently

_TRIAL_VALUE_COLUMNS = ("raw_id", "drugs", "posted_at")
_CATALOG_VALUE_COLUMNS = ("compound_name", *NAME_LIST_COLUMNS, "drug_status")


def preview_update_changes(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    sheet_dir: str | None = None,
) -> DataFrame:
    """Preview how merging the landed files would change statuses, trial links and the missing-name report.

    Nothing is stored or published. Each row is a fact that would be ``added`` or ``removed``: a compound's ``status``,
    one ``trial`` of a compound, or a ``missing`` name with its identifiers. A changed status produces both a
    ``removed`` and an ``added`` row. ``feed_dir`` and ``sheet_dir`` default to the data folder's archive.
    """
    tables = Tables(spark, data_dir)
    trial_versions = _union_versions(
        tables.trials,
        parse_feed(get_input_files(tables, "feed", feed_dir)),
        _TRIAL_VALUE_COLUMNS,
    )
    catalog_versions = _union_versions(
        tables.compounds,
        parse_sheets(get_input_files(tables, "sheet", sheet_dir)),
        _CATALOG_VALUE_COLUMNS,
    )
    trials, catalog = materialize_all(
        _get_before_and_after(
            filter_identified_trials(trial_versions),
            "trial_id",
            VERSION_ORDER,
            _TRIAL_VALUE_COLUMNS,
        ),
        _get_before_and_after(
            catalog_versions, "compound_name", SOURCE_ORDER, _CATALOG_VALUE_COLUMNS
        ),
    )
    # An existing compound can only gain or lose trials whose drugs changed. A new one can also gain unchanged trials.
    changed_trials = trials.filter(~F.equal_null("before.drugs", "after.drugs"))
    unchanged_trials = _select_snapshot(
        trials.filter(F.equal_null("before.drugs", "after.drugs")), "after"
    )
    new_compound_facts = _build_trial_facts(
        unchanged_trials,
        _select_snapshot(catalog.filter(F.col("before").isNull()), "after"),
        tables,
    )

    def build_facts(snapshot: str) -> DataFrame:
        compounds = _select_snapshot(catalog, snapshot)
        trial_facts = _build_trial_facts(
            _select_snapshot(changed_trials, snapshot), compounds, tables
        )
        return _build_name_facts(
            _select_snapshot(trials, snapshot), compounds, tables
        ).union(trial_facts)

    before, after = run_concurrently(
        spark,
        lambda: build_facts("before"),
        lambda: build_facts("after").union(new_compound_facts),
    )
    all_facts = before.withColumn("change", F.lit("removed")).union(
        after.withColumn("change", F.lit("added"))
    )
    compared = all_facts.groupBy("kind", "name", "value").agg(
        F.min("change").alias("change"), F.max("change").alias("last")
    )
    return compared.filter(F.col("change") == F.col("last")).drop("last")


def _union_versions(
    stored: DataFrame, parsed: DataFrame, value_cols: tuple[str, ...]
) -> DataFrame:
    return stored.select(ROW_ORDER, *value_cols).unionByName(
        accepted(parsed, *LINE_ORDER, *value_cols), allowMissingColumns=True
    )


def _get_before_and_after(
    versions: DataFrame,
    key: str,
    order_cols: tuple[str, ...],
    value_cols: tuple[str, ...],
) -> DataFrame:
    """Return each key's latest stored values as ``before`` (null for a new key) and its latest overall as ``after``."""
    before = F.max_by(
        "after", F.when(F.col("file_path").isNull(), F.struct(*order_cols))
    )
    packed = versions.select(key, *order_cols, F.struct(*value_cols).alias("after"))
    return dedupe_keep_last(packed, [key], order_cols, before=before).select(
        "before", "after"
    )


def _select_snapshot(changes: DataFrame, snapshot: str) -> DataFrame:
    return changes.filter(F.col(snapshot).isNotNull()).select(f"{snapshot}.*")


def _build_name_facts(
    trials: DataFrame, catalog: DataFrame, tables: Tables
) -> DataFrame:
    statuses = enrich.refresh_status(trials, catalog, tables.corrections)
    missing_names = enrich.missing_report(
        trials, catalog, tables.corrections, tables.ignored_names, tables.name_registry
    )
    return statuses.selectExpr(
        "'status' AS kind", "compound_name AS name", "drug_status AS value"
    ).union(missing_names.select(F.lit("missing"), "drug", F.array_join("cids", ",")))


def _build_trial_facts(
    trials: DataFrame, catalog: DataFrame, tables: Tables
) -> DataFrame:
    mentions = match_mentions(
        filter_identified_trials(trials),
        tables.corrections,
        catalog.select(F.col("compound_name").alias("drug")),
    )
    return mentions.select(F.lit("trial"), "drug", "trial_id")
