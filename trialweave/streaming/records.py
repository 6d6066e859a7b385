"""Streaming jobs that incrementally update tables from fetched registry records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.periods import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div
from trialweave.operators import documents
from trialweave.operators.cleaning import filter_identified_trials
from trialweave.operators.documents import FETCH_COLUMNS
from trialweave.sources.store import TableStore
from trialweave.sources.tables import Tables
from trialweave.streaming.runner import commit_available_batches, source_options
from trialweave.streaming.state import (
    dedupe_stream,
    create_stateful_session,
    tune_for_join,
)


def stream_interventions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the drug interventions of each fetched record, dropping duplicate deliveries however late they arrive.

    Processed fetch IDs are tracked in the stream's state. Unreadable fetches are written to ``quarantine``.
    """
    tables = Tables(create_stateful_session(spark), data_dir)
    store = TableStore(spark, output_dir)

    def extract_interventions(fetches_df: DataFrame) -> dict[str, DataFrame]:
        interventions_df = documents.explode_interventions(
            documents.select_interventions(fetches_df)
        )
        return {
            "interventions": interventions_df.select(
                "fetch_id", "pos", "trial_code", "fetched_at", "name", "description"
            ),
            "quarantine": documents.find_unreadable_fetches(fetches_df),
        }

    records_df = tables.stream(
        "study_records", **source_options(files_per_batch)
    ).select(*FETCH_COLUMNS, "doc")
    commit_available_batches(
        dedupe_stream(
            documents.extract_json_texts(documents.fetchable(records_df)), ["fetch_id"]
        ),
        store,
        extract_interventions,
    )
    return store.read("interventions")


def stream_match_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    within_hours: int = 168,
    lanes: int = 4,
) -> DataFrame:
    """Join feed listings to their records fetched up to ``within_hours`` after posting, regardless of arrival order.

    The ``matches`` table holds each pair's ``lag_seconds``, which shows how promptly new listings are scraped.

    The stream-stream join retains both sides in state indefinitely. The join key is the trial ID, a time bucket as wide
    as the match window and a salt with ``lanes`` values. Bucketing restricts comparisons to rows close in time, and
    salting spreads a hot key across tasks. ``within_hours`` and ``lanes`` determine the state keys, so they must not
    change for a given ``output_dir``.
    """
    tables = Tables(create_stateful_session(spark), data_dir)
    store = TableStore(spark, output_dir)
    tune_for_join(tables.spark)
    options = source_options(files_per_batch)
    max_lag_micros = within_hours * MICROS_PER_HOUR
    posted_micros = F.unix_micros("posted_at")
    fetched_micros = F.unix_micros("fetched_at")

    listings_df = (
        filter_identified_trials(tables.stream("trials", **options))
        .dropna(subset="posted_at")
        .select(
            "row_ord",
            "trial_id",
            "posted_at",
            floor_div(posted_micros, max_lag_micros + 1).alias("period"),
            F.pmod(F.hash("row_ord"), F.lit(lanes)).alias("lane"),
        )
    )
    records_df = tables.stream("study_records", **options).select(*FETCH_COLUMNS)
    periods = F.sequence(
        floor_div(fetched_micros - max_lag_micros, max_lag_micros + 1),
        floor_div(fetched_micros, max_lag_micros + 1),
    )
    fetches_df = (
        dedupe_stream(records_df, ["fetch_id"])
        .withColumnRenamed("trial_code", "trial_id")
        .withColumn("period", F.explode(periods))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    )
    matches_df = listings_df.join(fetches_df, ["trial_id", "period", "lane"]).filter(
        (fetched_micros - posted_micros).between(0, max_lag_micros)
    )
    lag_seconds = floor_div(fetched_micros - posted_micros, MICROS_PER_SECOND).alias(
        "lag_seconds"
    )
    commit_available_batches(
        matches_df.select("row_ord", "fetch_id", "trial_id", lag_seconds),
        store,
        lambda df: {"matches": df},
    )
    return store.read("matches")
