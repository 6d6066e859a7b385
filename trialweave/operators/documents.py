"""Operators for registry records: schemaless JSON documents fetched per trial code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.json_walk import find_objects, find_texts, pointer_step
from trialweave.functions.text import named, null_to_empty
from trialweave.operators.audit import distinct_values
from trialweave.operators.cleaning import filter_contains_any
from trialweave.operators.dedupe import dedupe_keep_last
from trialweave.operators.skew import skew_join

# The registry only serves trial codes that contain this substring.
FETCHABLE_MARKER = "NCT0"

# The JSON keys that describe an intervention in a registry record.
INTERVENTION_KEYS = ("InterventionType", "InterventionName", "InterventionDescription")

FETCH_COLUMNS = ("fetch_id", "trial_code", "fetched_at")
FETCH_ORDER = ("fetched_at", "fetch_id")


def fetchable(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``trial_code`` can be fetched from the registry."""
    return filter_contains_any(df, "trial_code", [FETCHABLE_MARKER])


def get_fetchable_codes(codes: DataFrame) -> DataFrame:
    """Return each distinct fetchable ``trial_code`` with its ``first_ord``."""
    return distinct_values(fetchable(codes), "trial_code")


def get_latest_fetches(records: DataFrame, key: str = "trial_code") -> DataFrame:
    """Return the most recently fetched record for each code."""
    return dedupe_keep_last(records, [key], FETCH_ORDER)


def attach_documents(
    codes: DataFrame, records: DataFrame, key: str = "trial_code"
) -> DataFrame:
    """Join ``codes`` to the latest record for each code, dropping codes that were never fetched."""
    return skew_join(codes, get_latest_fetches(records, key), key)


def document_state(doc: Column, well_formed: Column) -> Column:
    """Classify a document as ``ok``, ``empty`` (null or empty string) or ``malformed``."""
    return (
        F.when(well_formed, "ok")
        .when(null_to_empty(doc) == "", "empty")
        .otherwise("malformed")
    )


def search_documents(
    records: DataFrame, keys: Sequence[str], json_col: str = "doc"
) -> DataFrame:
    """Replace the JSON column with ``doc_state``, ``depth`` and the ``objects`` that contain any of ``keys``.

    All rows are retained so that unparseable records can be reported. See ``json_walk.find_objects``.
    """
    parsed = records.withColumn("_found", find_objects(named(json_col), keys))
    state = document_state(named(json_col), F.col("_found.depth").isNotNull())
    return parsed.select("*", state.alias("doc_state"), "_found.*").drop(
        json_col, "_found"
    )


def explode_members(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``search_documents`` output to one row per matched JSON member.

    Adds ``json_path``, ``key_name``, ``value_type`` and ``text_value``.
    """
    members = [
        F.struct(
            F.concat("pointer", F.lit(pointer_step(key))).alias("json_path"),
            F.lit(key).alias("key_name"),
            F.get("types", index).alias("value_type"),
            F.get("texts", index).alias("text_value"),
        )
        for index, key in enumerate(keys)
    ]
    passthrough_cols = [
        named(name)
        for name in parsed.columns
        if name not in ("doc_state", "depth", "objects")
    ]
    objects = parsed.select(*passthrough_cols, F.inline("objects"))
    return objects.select(*passthrough_cols, F.inline(F.array(*members))).filter(
        F.col("value_type").isNotNull()
    )


def extract_json_keys(
    records: DataFrame, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Extract every value stored under one of ``keys`` at any depth, including values nested in another match."""
    return explode_members(search_documents(records, keys, json_col), keys)


def extract_json_texts(
    records: DataFrame, keys: Sequence[str] = INTERVENTION_KEYS, json_col: str = "doc"
) -> DataFrame:
    """Replace the JSON column with ``doc_state`` and ``texts``, the string values of ``keys`` per object that has any.

    Prefer this to ``search_documents`` unless JSON paths or value types are needed.
    """
    parsed = records.withColumn("texts", find_texts(named(json_col), keys))
    return parsed.withColumn(
        "doc_state", document_state(named(json_col), F.col("texts").isNotNull())
    ).drop(json_col)


def select_interventions(parsed: DataFrame, type_contains: str = "Drug") -> DataFrame:
    """Reduce ``extract_json_texts`` output to ``interventions``: ``(name, description)`` pairs in document order.

    Only objects whose type contains ``type_contains`` are kept, and records with none are dropped. Both values
    come from the same object, so a missing description cannot misalign later pairs.
    """
    matches = F.filter("texts", lambda fields: fields[0].contains(type_contains))
    pairs = F.transform(
        matches,
        lambda fields: F.struct(
            fields[1].alias("name"), fields[2].alias("description")
        ),
    )
    with_interventions = parsed.withColumn("interventions", pairs).drop(
        "doc_state", "texts"
    )
    return with_interventions.filter(F.size("interventions") > 0)


def explode_interventions(df: DataFrame) -> DataFrame:
    """Explode to one row per intervention, adding a 0-based ``pos``, ``name`` and ``description``."""
    exploded = df.select("*", F.posexplode("interventions").alias("pos", "_pair"))
    return exploded.select("*", "_pair.*").drop("interventions", "_pair")


def find_unreadable_fetches(records: DataFrame) -> DataFrame:
    """Return the distinct fetches whose ``doc_state`` is empty or malformed."""
    return (
        records.filter(F.col("doc_state") != "ok")
        .select(*FETCH_COLUMNS, "doc_state")
        .distinct()
    )


def build_intervention_table(codes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each fetchable code with its ``first_ord`` and the ``interventions`` of its latest record listing a drug.

    ``parsed`` is the output of ``extract_json_texts``.
    """
    latest = get_latest_fetches(select_interventions(parsed)).select(
        "trial_code", "interventions"
    )
    return get_fetchable_codes(codes).join(latest, "trial_code")
