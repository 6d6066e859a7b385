"""Extract and profile the contents of fetched JSON records. All jobs deduplicate repeated deliveries of a fetch."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.json_walk import path_counts
from trialweave.functions.text import strip
from trialweave.operators import documents
from trialweave.operators.cleaning import (
    extract_drug_mentions,
    filter_identified_trials,
)
from trialweave.operators.documents import FETCH_COLUMNS, INTERVENTION_KEYS
from trialweave.operators.graph import label_groups
from trialweave.operators.ordering import number_rows
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.operators.skew import skew_join
from trialweave.plans.intake.deliveries import get_landing_folder
from trialweave.plans.reporting import preview
from trialweave.schema import ROW_ORDER
from trialweave.sources.lines import accepted, get_quarantined_lines
from trialweave.sources.lists import scan_id_list
from trialweave.sources.sinks import Writer, publish, write_nested_csv
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint, materialize

# JSON key that holds another registry's code for the same study.
SECONDARY_ID_KEY = "SecondaryId"


def export_intervention_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each listed trial's drug interventions from its latest record that has any.

    Overwrites ``interventions`` in ``output_dir`` with one CSV line per trial, holding its (name, description) pairs
    as JSON, and writes unparseable fetches to ``unreadable``. Returns one row per trial and intervention, with its
    position in the record as ``pos``.
    """
    tables = Tables(spark, data_dir)
    table = _publish_interventions(tables, tables.trial_codes, output_dir)
    return documents.explode_interventions(table).select(
        "trial_code", "pos", "first_ord", "name", "description"
    )


def run_interventions_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Extract drug interventions as in ``export_intervention_table``, for a directory of raw trial code lists.

    Lists are ordered by path, and each code is kept at its first occurrence. Lines with malformed quoting go to
    ``quarantine``. Returns one row per trial and intervention, with the trial's position in the output file as
    ``place`` and the ``file_path`` and ``line_no`` of its first occurrence.
    """
    tables = Tables(spark, data_dir)
    parsed = materialize(scan_id_list(get_landing_folder(tables, "codes", landing_dir)))
    codes = accepted(
        parsed, "trial_code", F.struct("file_path", "line_no").alias(ROW_ORDER)
    )
    table = _publish_interventions(
        tables,
        codes,
        output_dir,
        quarantine=get_quarantined_lines(parsed).write.parquet,
    )
    interventions = documents.explode_interventions(table)
    return interventions.select(
        "trial_code", "pos", "place", "first_ord.*", "name", "description"
    )


def extract_json_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = INTERVENTION_KEYS,
) -> DataFrame:
    """Extract all values of the given keys from the records, at any nesting depth.

    Unparseable fetches are written to ``unreadable`` in ``output_dir``. Returns one row per fetch and match, located
    by the JSON pointer ``json_path``; ``text_value`` is null unless the value is a string.
    """
    parsed = documents.search_documents(
        _read_study_records(Tables(spark, data_dir)), keys
    )
    parsed = checkpoint(parsed.dropDuplicates(["fetch_id"]))
    _publish_with_parse_errors(parsed, output_dir)
    members = documents.explode_members(parsed, keys)
    return members.select(
        "fetch_id", "json_path", "trial_code", "key_name", "value_type", "text_value"
    )


def audit_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch, and count its interventions and those missing a type, name or description.

    ``doc_state`` is ``ok``, ``empty`` or ``malformed``. The counts and nesting ``depth`` are populated only for
    ``ok`` records.
    """
    incomplete = F.filter("objects", lambda obj: F.exists(obj["texts"], F.isnull))
    findings = documents.search_documents(
        _read_study_records(Tables(spark, data_dir)), INTERVENTION_KEYS
    ).select(
        "fetch_id",
        "trial_code",
        "doc_state",
        "depth",
        F.array_size("objects").cast("long").alias("n_interventions"),
        F.array_size(incomplete).cast("long").alias("n_incomplete"),
    )
    return findings.distinct()


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the records' JSON paths, value types and frequencies.

    The registry publishes no schema, so this profile is used to detect schema drift. Returns ``n_values`` and
    ``n_docs`` per ``json_path`` (e.g. ``$.a[].b``) and ``value_type``.
    """
    records = _read_study_records(Tables(spark, data_dir)).select("fetch_id", "doc")
    # Detect duplicates by id alone so that only the few duplicated documents are shuffled for deduplication.
    duplicate_ids = materialize(
        records.groupBy("fetch_id").count().filter("count > 1").select("fetch_id")
    )
    deduplicated = skew_join(
        records, duplicate_ids, "fetch_id", "left_semi"
    ).dropDuplicates(["fetch_id"])
    fetches = skew_join(records, duplicate_ids, "fetch_id", "left_anti").unionByName(
        deduplicated
    )
    paths = fetches.select(path_counts("doc").alias("paths")).select(F.inline("paths"))
    return paths.groupBy("json_path", "value_type").agg(
        F.sum("n").alias("n_values"), F.count("*").alias("n_docs")
    )


def compare_feed_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each trial's drugs in the feed with the drug interventions in its latest record.

    Only trials that are in the feed and have a record with at least one drug are compared. For each drug name,
    ``found_in`` is ``feed``, ``record`` or ``both``. Matching ignores case and surrounding whitespace.
    """
    tables = Tables(spark, data_dir)
    interventions = documents.select_interventions(
        documents.extract_json_texts(_read_study_records(tables))
    )
    latest = documents.get_latest_fetches(
        interventions.select(*FETCH_COLUMNS, F.col("interventions.name").alias("names"))
    )
    registry_trials = materialize(
        latest.select(F.col("trial_code").alias("trial_id"), "names")
    )
    feed_trials = filter_identified_trials(tables.trials).select(
        "trial_id", "row_ord", "drugs"
    )

    matched_trials = skew_join(feed_trials, registry_trials, "trial_id", "left_semi")
    feed_drugs = extract_drug_mentions(matched_trials, tables.corrections).select(
        "trial_id", "drug", F.lit(True).alias("listed")
    )
    registry_drugs = registry_trials.join(
        feed_trials.select("trial_id").distinct(), "trial_id"
    ).select("trial_id", F.explode("names"), F.lit(False))
    grouped_names = feed_drugs.union(registry_drugs).groupBy(
        "trial_id", F.lower(strip("drug")).alias("lower_name")
    )
    found_in = (
        F.when(F.bool_and("listed"), "feed")
        .when(F.bool_or("listed"), "both")
        .otherwise("record")
    )
    return grouped_names.agg(found_in.alias("found_in")).filter(
        F.col("lower_name") != ""
    )


def linked_trial_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trial codes that refer to the same study, so that duplicate registrations are counted once.

    Groups are the connected components of the graph linking each record's code to its secondary ids. Returns each
    code with its group's minimum code as ``group_code``, and the ``group_size``.
    """
    parsed = documents.extract_json_texts(
        _read_study_records(Tables(spark, data_dir)), [SECONDARY_ID_KEY]
    )
    secondary_ids = F.filter(F.flatten("texts"), lambda code: code != "")
    edges = materialize(
        parsed.select(
            F.col("trial_code").alias("a"), F.explode_outer(secondary_ids).alias("b")
        ).distinct()
    )
    codes = (
        edges.select(F.explode(F.array("a", "b")).alias("trial_code"))
        .dropna()
        .distinct()
    )
    return label_groups(codes, "trial_code", edges, "group_code")


def _read_study_records(tables: Tables) -> DataFrame:
    """Read all records, including duplicates. Callers parse before deduplicating to shuffle only extracted values."""
    return repartition_if_needed(tables.study_records.select(*FETCH_COLUMNS, "doc"))


def _publish_interventions(
    tables: Tables, codes: DataFrame, output_dir: str | None, **outputs: Writer
) -> DataFrame:
    """Write the ``documents.build_intervention_table`` result in list order; return it with each trial's ``place``."""
    parsed = checkpoint(
        documents.extract_json_texts(documents.fetchable(_read_study_records(tables)))
    )
    table = number_rows(
        documents.build_intervention_table(codes, parsed), ["first_ord"]
    )
    pairs = F.transform(
        "interventions", lambda pair: F.array(pair["name"], pair["description"])
    )
    csv_rows = table.withColumn("pairs", pairs)
    outputs["interventions"] = partial(
        write_nested_csv, csv_rows, key="trial_code", nested_col="pairs"
    )
    _publish_with_parse_errors(parsed, output_dir, **outputs)
    return table


def _publish_with_parse_errors(
    parsed: DataFrame, output_dir: str | None, **outputs: Writer
) -> None:
    """Publish ``outputs`` along with the unparseable fetches, and log a warning if there are any."""
    unreadable = documents.find_unreadable_fetches(parsed)
    folder = publish(
        parsed.sparkSession,
        output_dir,
        {"unreadable": unreadable.write.parquet, **outputs},
    )
    published_errors = parsed.sparkSession.read.schema(unreadable.schema).parquet(
        f"{folder}/unreadable"
    )
    preview(
        f"Unreadable fetches, listed in {folder}/unreadable:",
        published_errors.groupBy("doc_state").count(),
        logging.WARNING,
    )
