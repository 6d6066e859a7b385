"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is materialized as
Parquet in the shared directory before the next stage starts, so executor loss never forces a completed stage to rerun.
All stages but the last preserve their input columns, including extra ones, and all return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.llm import (
    decontamination,
    language,
    near_duplicates,
    queries,
    secret_scan,
)
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages, including null, empty and non-alphabetic texts.

    Language prototypes are learned from all rows with a ``lang``; unlabelled rows are classified by text like the rest.
    """
    return language.keep_known_languages(docs, language.learn_prototypes(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` per group. Texts without words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that match the ``benchmark`` table, and drop documents that consist mostly of such spans."""
    return _update_n_chars(
        decontamination.decontaminate(docs, Tables(spark, sf_dir).scan("benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped; null and credential-free texts are unchanged."""
    return _update_n_chars(
        secret_scan.redact_secrets(docs, secret_scan.learn_formats(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows (null text as empty). Return one row per piece with token ids and sequence position."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the edited text for rows where both are non-null."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.when(
        F.col("n_chars").isNotNull(),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
