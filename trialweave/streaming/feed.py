"""Streaming jobs that incrementally update tables from the trial feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.periods import MICROS_PER_DAY, floor_div, utc_week
from trialweave.operators.aliases import exclude_ignored, find_unresolved_names
from trialweave.operators.cleaning import (
    correct_values,
    explode_drug_tokens,
    filter_mentions,
    filter_identified_trials,
    aggregate_mentions,
)
from trialweave.operators.dedupe import dedupe_keep_last
from trialweave.operators.enrich import derive_status
from trialweave.operators.identifiers import lookup_best_identifier
from trialweave.operators.skew import skew_join
from trialweave.plans.intake.deliveries import (
    get_landing_folder,
    log_encoding_fallbacks,
)
from trialweave.schema import FEED_COLUMNS
from trialweave.sources.feed import summarize_file_loads, parse_feed
from trialweave.sources.landing import ListedFiles
from trialweave.sources.lines import accepted, get_quarantined_lines
from trialweave.sources.store import TableStore
from trialweave.sources.tables import Tables
from trialweave.streaming.runner import commit_available_batches, source_options
from trialweave.streaming.state import (
    dedupe_stream,
    create_stateful_session,
    dedupe_locally,
)
from trialweave.workspace import materialize

_STORAGE_PERIOD_MICROS = 28 * MICROS_PER_DAY


def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new feed file exactly once and return the per-file load summary.

    Valid rows are appended to ``trials`` and malformed lines to ``quarantine``. Without ``landing_dir``, the data
    folder's archive is replayed. Only file paths pass through the stream and its state: a file is opened only after
    deduplication, and very large files are split across tasks.
    """
    session = create_stateful_session(spark)
    store = TableStore(spark, output_dir)
    landing_folder = get_landing_folder(Tables(session, data_dir), "feed", landing_dir)

    def ingest_files(files_df: DataFrame) -> dict[str, DataFrame]:
        parsed_df = materialize(parse_feed(ListedFiles(files_df)))
        log_encoding_fallbacks(parsed_df)
        valid_df = accepted(parsed_df, "file_path", "line_no", *FEED_COLUMNS)
        return {
            "trials": valid_df,
            "quarantine": get_quarantined_lines(parsed_df),
            "files": summarize_file_loads(parsed_df),
        }

    # The file source skips the ``unscanned`` files, so stream their listing from a staging table.
    unscanned_df = landing_folder.unscanned.entries
    staging_path = f"{store.folder}/unscanned"
    unscanned_df.write.mode("append").parquet(staging_path)
    staged_df = (
        session.readStream.schema(unscanned_df.schema)
        .options(**source_options(None))
        .parquet(staging_path)
    )
    # Staged entries and replayed archives are redelivered on every call, so deduplicate by path in the stream's state.
    landing_df = landing_folder.stream(**source_options(files_per_batch)).unionByName(
        staged_df
    )
    commit_available_batches(
        landing_df.dropDuplicates(["file_path"]), store, ingest_files
    )
    return store.read("files")


def stream_catalog_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each compound's trial status, upserting only the compounds mentioned in a batch.

    Returns every catalog row with the same status as a full refresh would produce, along with its ``n_mentions`` and
    ``last_posted_at``.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir, keys={"status": ["row_ord"]})
    catalog_df = tables.compounds.select("row_ord", "compound_name", "drug_status")

    def build_status(df: DataFrame) -> DataFrame:
        status_df = derive_status(df, evidence_col="n_mentions").fillna(
            {"n_mentions": 0}
        )
        return status_df.select(*catalog_df.columns, "n_mentions", "last_posted_at")

    def build_updates(trials_df: DataFrame) -> dict[str, DataFrame]:
        total_exprs = F.sum("n_mentions").alias("n_mentions"), F.max(
            "last_posted_at"
        ).alias("last_posted_at")
        mentions_df = aggregate_mentions(
            filter_identified_trials(trials_df),
            tables.corrections,
            last_posted_at=F.max("posted_at"),
        )
        counts_df = mentions_df.groupBy(F.col("drug").alias("compound_name")).agg(
            *total_exprs
        )
        versions_df = store.with_stored(
            "status", build_status(skew_join(catalog_df, counts_df, "compound_name"))
        )
        latest_exprs = (
            F.min_by(name, "stored").alias(name)
            for name in ("compound_name", "drug_status")
        )
        return {
            "status": versions_df.groupBy("row_ord").agg(*latest_exprs, *total_exprs)
        }

    null_metrics = {
        "n_mentions": F.lit(None).cast("long"),
        "last_posted_at": F.lit(None).cast("timestamp"),
    }
    store.commit_once(
        "seed", {"status": build_status(catalog_df.withColumns(null_metrics))}
    )
    feed_df = tables.stream("trials", **source_options(files_per_batch))
    commit_available_batches(
        feed_df.select("raw_id", "drugs", "posted_at"), store, build_updates
    )
    return store.read("status")


def stream_missing_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each unresolved drug name to the curation queue when it first appears, with its best identifier.

    Queued names are tracked in the stream's state, so they are deduplicated without reading ``queue``.
    """
    tables = Tables(create_stateful_session(spark), data_dir)
    store = TableStore(spark, output_dir)
    feed_df = tables.stream("trials", **source_options(files_per_batch))
    raw_names_df = dedupe_locally(
        explode_drug_tokens(feed_df).select(F.col("raw_drug").alias("drug")), ["drug"]
    )
    mentions_df = filter_mentions(
        correct_values(raw_names_df, "drug", tables.corrections)
    )
    unresolved_df = exclude_ignored(
        find_unresolved_names(mentions_df, tables.compounds), tables.ignored_names
    )
    registry_df = Tables(spark, data_dir).name_registry
    commit_available_batches(
        dedupe_stream(unresolved_df, ["drug"]),
        store,
        lambda df: {"queue": lookup_best_identifier(df, registry_df)},
    )
    return store.read("queue")


def stream_weekly_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count drug mentions per UTC week of posting, updating earlier weeks when late data arrives.

    Weeks start on Monday. The ``weeks`` table holds ``n_mentions`` per drug name, of which ``n_controlled`` are in
    controlled trials. It is partitioned into multi-week periods, and a batch reads only the affected partitions.
    """
    tables = Tables(spark, data_dir)
    period = floor_div(F.unix_micros("week_start"), _STORAGE_PERIOD_MICROS)
    store = TableStore(
        spark,
        output_dir,
        keys={"weeks": ["week_start", "drug"]},
        partition_by={"weeks": period},
    )

    def build_updates(trials_df: DataFrame) -> dict[str, DataFrame]:
        controlled_count = F.count_if(F.col("ctl") == "Y")
        mentions_df = aggregate_mentions(
            trials_df,
            tables.corrections,
            [utc_week("posted_at")],
            n_controlled=controlled_count,
        )
        counts_df = mentions_df.select(
            F.col("window.start").alias("week_start"),
            "drug",
            "n_mentions",
            "n_controlled",
        )
        total_exprs = (
            F.sum(name).alias(name) for name in ("n_mentions", "n_controlled")
        )
        return {
            "weeks": store.with_stored("weeks", counts_df)
            .groupBy("week_start", "drug")
            .agg(*total_exprs)
        }

    feed_df = tables.stream("trials", **source_options(files_per_batch))
    commit_available_batches(
        feed_df.select("drugs", "ctl", "posted_at"), store, build_updates
    )
    return store.read("weeks")


def stream_latest_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest version of each trial; a late-arriving older version never overwrites a newer one.

    Rows without an ID go to ``unidentified``. The ``trials`` table holds each trial's most recently posted row and
    ``n_versions``, its running row count. Both are kept in the stream's state, so a batch looks up only its own
    trials instead of reading the table. Partial aggregation in each task limits skew from frequently revised trials.
    """
    store = TableStore(spark, output_dir, keys={"trials": ["trial_id"]})
    feed_df = Tables(create_stateful_session(spark), data_dir).stream(
        "trials", **source_options(files_per_batch)
    )
    feed_df, is_missing_id = (
        feed_df.select("row_ord", *FEED_COLUMNS),
        F.col("raw_id").isNull(),
    )
    latest_df = dedupe_keep_last(
        filter_identified_trials(feed_df),
        ["trial_id"],
        ["posted_at", "row_ord"],
        n_versions=F.count("*"),
    )

    def split_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "trials": batch_df.filter(~is_missing_id),
            "unidentified": batch_df.filter(is_missing_id).select(feed_df.columns),
        }

    commit_available_batches(
        latest_df.unionByName(feed_df.filter(is_missing_id), allowMissingColumns=True),
        store,
        split_batch,
        output_mode="update",
    )
    return store.read("trials")
