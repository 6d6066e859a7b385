"""Requested trial codes and their fetch status."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.json_walk import is_json_document
from trialweave.operators import dedupe, documents
from trialweave.operators.ordering import number_rows
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.sources.sinks import publish, write_delimited
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the code list, keeping each trial's last entry at the position of its first occurrence.

    Returns one row per ``trial_code`` with the ``drug`` at its ``last_ord`` and a row number, ``place``, ordered by
    ``first_ord``.
    """
    deduplicated = dedupe.dedupe_keep_last(
        Tables(spark, data_dir).trial_codes, ["trial_code"], first_ord=F.min("row_ord")
    )
    return number_rows(
        deduplicated.select(
            "first_ord", "trial_code", "drug", F.col("row_ord").alias("last_ord")
        ),
        ["first_ord"],
    )


def attach_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed trial code to its most recently fetched registry record, whether or not it is valid.

    Duplicate codes each get a row, and codes that were never fetched are dropped.
    """
    tables = Tables(spark, data_dir)
    joined = documents.attach_documents(tables.trial_codes, tables.study_records)
    return joined.select("row_ord", "trial_code", "fetch_id", "fetched_at", "doc")


def pending_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the codes that have no valid record yet, so that an interrupted or partially failed scrape can resume.

    Overwrites ``pending`` in ``output_dir`` with a headerless list of codes in order of first occurrence. The
    returned ``n_attempts`` and ``last_attempt_at`` let a scraper back off from codes that keep failing.
    """
    tables = Tables(spark, data_dir)
    records = repartition_if_needed(
        documents.fetchable(tables.study_records)
    ).withColumn("usable", is_json_document("doc"))
    attempts = records.groupBy("trial_code").agg(
        F.count_distinct("fetch_id").alias("n_attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.bool_or("usable").alias("done"),
    )
    codes = documents.get_fetchable_codes(tables.trial_codes).join(
        attempts, "trial_code", "left"
    )
    pending = checkpoint(
        codes.fillna({"n_attempts": 0, "done": False})
        .filter(~F.col("done"))
        .drop("done")
    )
    code_list = pending.orderBy("first_ord").select("trial_code")
    publish(
        spark,
        output_dir,
        {"pending": partial(write_delimited, code_list, header=False)},
    )
    return pending
