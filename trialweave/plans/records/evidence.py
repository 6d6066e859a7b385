"""Clinical evidence and dose ranges for each catalog compound, aggregated from registry records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.json_walk import find_values_under
from trialweave.functions.text import strip
from trialweave.operators import documents
from trialweave.operators.aliases import (
    get_alias_compound_pairs,
    link_mentions,
    resolve_aliases,
)
from trialweave.operators.documents import FETCH_COLUMNS
from trialweave.operators.ordering import exact_median
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.operators.skew import skew_join
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize

# JSON key of a study within a record, and the path to each field within a study.
STUDY_KEY = "Study"
STUDY_PATHS = {
    "code": ("Identity", "Code"),
    "sponsor": ("Identity", "Sponsor"),
    "enrolment": ("Design", "Enrollment"),
    "masked": ("Design", "Masked"),
    "phases": ("Design", "Phase"),
}

# Match an amount and its unit. A unit followed by a slash (a rate) or a letter (a different word) is excluded.
MICROGRAMS = "\N{MICRO SIGN}g"
DOSE_PATTERN = rf"(?:\A|[ (])([0-9]{{1,9}}(?:[.][0-9]+)?) ?(mg|{MICROGRAMS}|units)(?:\z|[^A-Za-z/])"


def compound_trial_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each compound's clinical evidence from the registry records of trials that mention any of its aliases.

    Per compound name, ``n_trials`` counts trials and ``n_recorded`` counts those with a study. Across those studies,
    ``n_masked`` counts masked studies, ``n_enrolled`` sums the known enrolments, ``n_sponsors`` counts distinct
    sponsors and ``top_phase`` is the highest phase, if any.
    """
    tables = Tables(spark, data_dir)
    mentions = link_mentions(tables.trials, tables.compounds, tables.corrections)
    compound_trials = mentions.select(
        "compound_name", F.col("trial_id").alias("trial_code")
    ).distinct()
    aggregates = {
        "n_trials": F.count("*"),
        "n_recorded": F.count("fetch_id"),
        "n_masked": F.count_if("masked"),
        "n_enrolled": F.sum("enrolment"),
        "n_sponsors": F.count_distinct("sponsor"),
    }
    evidence = (
        skew_join(
            compound_trials,
            get_latest_studies(_read_study_records(tables)),
            "trial_code",
            "left",
        )
        .groupBy("compound_name")
        .agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            F.max("phase").alias("top_phase"),
        )
    )
    names = tables.scan("compounds").select("compound_name").distinct()
    return names.join(evidence, "compound_name", "left").fillna(0, list(aggregates))


def compound_dose_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compound's dose range from the listed trials' interventions.

    An intervention's dose is the first amount in mg, micrograms or units in its description; micrograms are
    converted to mg. The dose is attributed to every compound that has the intervention's name as an alias. Returns
    one row per compound and ``unit``, with ``n_doses``, ``n_trials`` and the minimum, median and maximum dose.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["compound_name", "unit"]
    parsed = documents.extract_json_texts(
        documents.fetchable(_read_study_records(tables))
    )
    doses = extract_doses(
        documents.explode_interventions(
            documents.build_intervention_table(tables.trial_codes, parsed)
        )
    )
    drug_doses = doses.select(
        "trial_code", strip("name").alias("name"), "unit", "amount"
    )
    compound_doses = materialize(
        resolve_aliases(
            drug_doses, get_alias_compound_pairs(tables.compounds), "name", "inner"
        ).drop("name")
    )
    ranges = compound_doses.groupBy(*group_keys).agg(
        F.count("*").alias("n_doses"),
        F.count_distinct("trial_code").alias("n_trials"),
        F.min("amount").alias("min_dose"),
        F.max("amount").alias("max_dose"),
    )
    with_medians = ranges.join(
        exact_median(compound_doses, group_keys, "amount", "median_dose"), group_keys
    )
    return with_medians.select(
        *group_keys, "n_doses", "n_trials", "min_dose", "median_dose", "max_dose"
    )


def get_latest_studies(records: DataFrame) -> DataFrame:
    """Return, per ``trial_code``, the first study matching that code in the latest record that contains one.

    The result has the fetch columns plus ``sponsor``, ``masked``, the highest ``phase`` and ``enrolment``, which is
    null unless it consists of one to nine digits. Responses that contain only other trials are skipped.
    """
    parsed = records.select(
        *FETCH_COLUMNS,
        find_values_under("doc", STUDY_KEY, STUDY_PATHS).alias("studies"),
    )
    matching_studies = F.filter(
        "studies", lambda study: study["code"]["text"] == F.col("trial_code")
    )
    enrolment = F.coalesce("study.enrolment.text", "study.enrolment.literal")
    phases = F.transform(
        "study.phases.items",
        lambda name: F.regexp_extract(name, r"\APhase ([1-4])\z", 1),
    )
    studies = (
        parsed.withColumn("study", F.get(matching_studies, 0))
        .filter(F.col("study").isNotNull())
        .select(
            *FETCH_COLUMNS,
            F.col("study.sponsor.text").alias("sponsor"),
            F.col("study.masked.literal").eqNullSafe("true").alias("masked"),
            F.array_max(phases).try_cast("int").alias("phase"),
            F.when(enrolment.rlike(r"\A[0-9]{1,9}\z"), enrolment.cast("long")).alias(
                "enrolment"
            ),
        )
    )
    return documents.get_latest_fetches(studies)


def extract_doses(interventions: DataFrame) -> DataFrame:
    """Keep rows whose ``description`` contains a dose, adding the first one's ``amount`` and ``unit`` (mg or units)."""
    amount, unit = (
        F.regexp_extract("description", DOSE_PATTERN, group) for group in (1, 2)
    )
    is_micrograms = unit == MICROGRAMS
    dose_columns = {
        "amount": amount.cast("double") / F.when(is_micrograms, 1000).otherwise(1),
        "unit": F.when(is_micrograms, "mg").otherwise(unit),
    }
    return interventions.filter(F.col("description").rlike(DOSE_PATTERN)).withColumns(
        dose_columns
    )


def _read_study_records(tables: Tables) -> DataFrame:
    return repartition_if_needed(tables.study_records.select(*FETCH_COLUMNS, "doc"))
