"""Jobs that upsert incoming data into stored tables.

``output_dir`` is the path of a ``TableStore``. Merges are idempotent and can be applied in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.json_walk import is_json_document
from trialweave.functions.text import empty_to_null
from trialweave.operators.cleaning import filter_identified_trials
from trialweave.operators.dedupe import dedupe_keep_last
from trialweave.operators.documents import FETCH_COLUMNS, FETCH_ORDER, document_state
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.plans.intake.deliveries import get_input_files
from trialweave.schema import FEED_COLUMNS, ROW_ORDER, SHEET_COLUMNS
from trialweave.sources.feed import parse_feed
from trialweave.sources.lines import LINE_ORDER, accepted, get_quarantined_lines
from trialweave.sources.sheets import parse_sheets
from trialweave.sources.store import TableStore
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize, run_concurrently

# Lineage columns of a version. Seed rows have no file and nulls sort first, so rows from files take precedence.
SOURCE_ORDER = (*LINE_ORDER, ROW_ORDER)
VERSION_ORDER = ("posted_at", *SOURCE_ORDER)
_SOURCE_TYPES = {
    "landed_at": "timestamp",
    "file_path": "string",
    "line_no": "int",
    ROW_ORDER: "long",
}

_FILE_KEY = ("file_path",)

_CATALOG_VALUE_COLUMNS = tuple(
    name for name in SHEET_COLUMNS if name != "compound_name"
)


def merge_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert feed files into the stored trials; a late or replayed file never overwrites a newer version.

    The store is seeded with the data folder's trials. Rows without an ID go to ``unidentified`` and malformed lines
    to ``quarantine``. Without ``landing_dir``, the archived files are merged. Returns the most recently posted
    version of each trial, with an ``outcome`` of ``inserted``, ``updated`` or ``kept``.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(
        spark,
        output_dir,
        {"trials": ["trial_id"]},
        {"unidentified": _FILE_KEY, "quarantine": _FILE_KEY},
    )
    is_missing_id = F.col("raw_id").isNull()

    def seed_store() -> None:
        seed_df = _add_missing_source_columns(
            tables.trials.select(ROW_ORDER, *FEED_COLUMNS)
        )
        latest_df = dedupe_keep_last(
            filter_identified_trials(seed_df), ["trial_id"], VERSION_ORDER
        ).withColumn("seed", F.lit(True))
        store.commit_once(
            "seed", {"trials": latest_df, "unidentified": seed_df.filter(is_missing_id)}
        )

    def parse_files() -> DataFrame:
        return materialize(parse_feed(get_input_files(tables, "feed", landing_dir)))

    _, parsed_df = run_concurrently(spark, seed_store, parse_files)
    incoming_df = _add_missing_source_columns(
        accepted(parsed_df, *LINE_ORDER, *FEED_COLUMNS)
    )
    versions_df = filter_identified_trials(incoming_df).withColumn("seed", F.lit(False))
    store.commit(
        "files",
        {
            "trials": _get_versions_to_upsert(
                store, "trials", "trial_id", versions_df, VERSION_ORDER
            ),
            "unidentified": store.unseen(
                "unidentified",
                incoming_df.filter(is_missing_id),
                ["file_path", "line_no"],
            ),
            "quarantine": store.unseen(
                "quarantine", get_quarantined_lines(parsed_df), ["file_path", "line_no"]
            ),
        },
    )
    outcome = (
        F.when(~F.col("seed"), "inserted")
        .when(F.col("file_path").isNull(), "kept")
        .otherwise("updated")
    )
    return store.read("trials").select(
        "trial_id", *FEED_COLUMNS, outcome.alias("outcome")
    )


def merge_sheet_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert sheet exports into the stored catalog by compound name; the last export to land takes precedence.

    The store is seeded with the data folder's compounds, and ``outcome`` compares each entry with that seed data.
    Without ``landing_dir``, the archived exports are merged.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(
        spark,
        output_dir,
        keys={"catalog": ["compound_name"]},
        partition_by={"quarantine": _FILE_KEY},
    )

    def seed_store() -> None:
        latest_df = _add_missing_source_columns(_get_latest_entries(tables.compounds))
        store.commit_once(
            "seed", {"catalog": latest_df.withColumn("seed", _row_hash())}
        )

    def parse_files() -> DataFrame:
        return materialize(parse_sheets(get_input_files(tables, "sheet", landing_dir)))

    _, parsed_df = run_concurrently(spark, seed_store, parse_files)
    incoming_df = _add_missing_source_columns(
        accepted(parsed_df, *LINE_ORDER, *SHEET_COLUMNS)
    )
    versions_df = incoming_df.withColumn("seed", F.lit(None).cast("string"))
    store.commit(
        "files",
        {
            "catalog": _get_versions_to_upsert(
                store, "catalog", "compound_name", versions_df, SOURCE_ORDER
            ),
            "quarantine": store.unseen(
                "quarantine", get_quarantined_lines(parsed_df), ["file_path", "line_no"]
            ),
        },
    )
    outcome = (
        F.when(F.col("seed").isNull(), "inserted")
        .when(F.col("file_path").isNull(), "kept")
        .when(F.col("seed") == _row_hash(), "unchanged")
        .otherwise("updated")
    )
    return store.read("catalog").select(
        "compound_name", *_CATALOG_VALUE_COLUMNS, outcome.alias("outcome")
    )


def merge_study_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each trial's latest valid registry record; a failed fetch never overwrites a successful one.

    Processed fetches are tracked in ``fetches``, and invalid ones are written to ``quarantine``. Returns one row
    per ``trial_code`` with ``n_fetches`` and ``n_failed``. The record is null until a fetch succeeds.
    """
    store = TableStore(
        spark,
        output_dir,
        keys={"records": ["trial_code"]},
        partition_by={"fetches": ["fetch_id"]},
    )
    fetches_df = repartition_if_needed(
        Tables(spark, data_dir).study_records.select(*FETCH_COLUMNS, "doc")
    )
    new_fetches_df = store.unseen("fetches", fetches_df, ["fetch_id"])
    new_fetches_df = new_fetches_df.withColumn(
        "doc_state", document_state(F.col("doc"), is_json_document("doc"))
    )
    new_fetches_df = materialize(new_fetches_df.dropDuplicates(["fetch_id"]))

    is_valid = F.col("doc_state") == "ok"
    candidates_df = new_fetches_df.select(
        "trial_code",
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("fetch_id", "fetched_at", "doc")
        ),
        F.lit(1).cast("long").alias("n_fetches"),
        (~is_valid).cast("long").alias("n_failed"),
    )
    merged_df = dedupe_keep_last(
        store.with_stored("records", candidates_df).drop("stored"),
        ["trial_code"],
        FETCH_ORDER,
        n_fetches=F.sum("n_fetches"),
        n_failed=F.sum("n_failed"),
    )
    store.commit(
        "fetches",
        {
            "records": merged_df,
            "fetches": new_fetches_df.select("fetch_id"),
            "quarantine": new_fetches_df.filter(~is_valid),
        },
    )
    return store.read("records")


def sheet_cell_changes(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return a cell-level diff of what merging the sheet exports would change in existing catalog entries.

    Curators can review this before running ``merge_sheet_exports``. Each row has a cell's ``old_value`` and
    ``new_value``, and the source line of the new value. Empty cells are treated as null.
    """
    tables = Tables(spark, data_dir)
    exports_df = accepted(
        parse_sheets(get_input_files(tables, "sheet", landing_dir)),
        *LINE_ORDER,
        *SHEET_COLUMNS,
    )
    incoming_df = dedupe_keep_last(exports_df, ["compound_name"], LINE_ORDER)
    incoming_df = incoming_df.select(
        "compound_name", "file_path", "line_no", _cells().alias("new_value")
    )
    existing_df = _get_latest_entries(tables.compounds).select(
        "compound_name", _cells().alias("old_value")
    )
    zipped_cells = F.arrays_zip(
        F.lit(list(_CATALOG_VALUE_COLUMNS)).alias("column_name"),
        "old_value",
        "new_value",
    )
    comparison_df = existing_df.join(incoming_df, "compound_name").select(
        "compound_name", F.inline(zipped_cells), "file_path", "line_no"
    )
    return comparison_df.filter(~F.equal_null("old_value", "new_value"))


def _add_missing_source_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _SOURCE_TYPES.items()
            if name not in df.columns
        }
    )


def _get_versions_to_upsert(
    store: TableStore,
    table: str,
    key: str,
    versions_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest version per key if it is newer than the stored one, carrying over the key's ``seed`` value."""
    latest_df = dedupe_keep_last(
        store.with_stored(table, versions_df),
        [key],
        [*order_by, "stored"],
        seed=F.max("seed"),
    )
    return latest_df.filter(~F.col("stored")).drop("stored")


def _get_latest_entries(compounds_df: DataFrame) -> DataFrame:
    return dedupe_keep_last(
        compounds_df.select(ROW_ORDER, *SHEET_COLUMNS), ["compound_name"]
    )


def _cells() -> Column:
    return F.array(*map(empty_to_null, _CATALOG_VALUE_COLUMNS))


def _row_hash() -> Column:
    return F.sha2(F.to_json(_cells()), 256)
