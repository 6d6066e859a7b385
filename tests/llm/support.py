"""Synthetic documents and helpers for the corpus tests."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa

from tests.support import rows
from trialweave.jobs import load_reference_sql

# Null, empty, blank and non-alphabetic texts, unusual characters, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "123 ... 456"),
    (9005, "naïve\N{NO-BREAK SPACE}café 😀 日本語\x00 \x1cİ"),
    (9006, "one row twice"),
    (9006, "one row twice"),
    (9006, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "found",
    "score",
    "digest",
    "labels",
    "start",
    "n_words",
    "pool",
    "a.b",
)


def random_words(seed, n_words, letters="abcdefghijklmnopqrstuvwxyzé"):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]


def prose(seed, n_words, **options):
    """Return the output of ``random_words`` as a space-separated string."""
    return " ".join(random_words(seed, n_words, **options))


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, records, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding extra columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
        "text": pa.array([text for _, text in records], pa.string()),
        **{
            name: pa.array(["extra"] * len(records), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def unpack_ids(packed):
    """Decode little-endian uint32 token ids from a binary value."""
    return np.frombuffer(packed, "<u4").tolist()


def assert_job_matches_sql(spark, job, data_dir):
    """Assert that a job returns the same columns and rows as its DuckDB reference query."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(load_reference_sql(job))
        result_df = job(spark, str(data_dir))
        assert result_df.columns == expected.columns
        assert sorted(rows(result_df).elements()) == sorted(expected.fetchall())
