"""Consistency checks for the catalog's names, aliases and identifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import numeric_id, split_positional, strip
from trialweave.operators import aliases
from trialweave.operators.graph import label_groups, link_by_shared_key
from trialweave.operators.skew import skew_join
from trialweave.sources.tables import Tables


def build_alias_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every known spelling of each catalog entry, with its lowercase lookup key.

    Returns one row per catalog row and ``spelling``, taken from its name, clinical names and other names. Mentions
    are matched against ``alias``.
    """
    index = aliases.build_alias_index(Tables(spark, data_dir).compounds)
    return index.select("row_ord", "spelling", "compound_name", "alias")


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that map to multiple compounds, making mentions ambiguous.

    Returns one row per conflicting ``alias`` and compound. The compound flagged ``is_own_name`` is usually correct.
    """
    pairs = aliases.get_alias_compound_pairs(Tables(spark, data_dir).compounds)
    conflicts = (
        pairs.groupBy("alias")
        .agg(F.count("*").alias("n_owners"))
        .filter(F.col("n_owners") > 1)
    )
    return skew_join(pairs, conflicts, "alias").withColumn(
        "is_own_name", F.col("alias") == F.lower("compound_name")
    )


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalog row against the constraints that the refresh and the published view rely on.

    Returns one row per catalog row and ``problem``. Checks for duplicate, case-variant or whitespace-padded names;
    malformed or shared identifiers; and affinity values with no types or too many.
    """
    name = F.col("compound_name")
    catalog = Tables(spark, data_dir).compounds.withColumns(
        {"lower_name": F.lower(name), "number": numeric_id("pubchem")}
    )

    def find_violations(key: str, condition: Column, problem: str) -> DataFrame:
        return (
            catalog.dropna(subset=key)
            .groupBy(key)
            .agg(condition.alias(problem))
            .filter(problem)
        )

    names_differ = F.min(name) != F.max(name)
    flagged = skew_join(
        catalog,
        find_violations("compound_name", F.count("*") > 1, "repeated_name"),
        "compound_name",
        "left",
    )
    flagged = skew_join(
        flagged,
        find_violations("lower_name", names_differ, "case_variant"),
        "lower_name",
        "left",
    )
    flagged = skew_join(
        flagged,
        find_violations("number", names_differ, "shared_identifier"),
        "number",
        "left",
    )

    n_types, n_values = (
        F.size(split_positional(column, ", "))
        for column in ("affinity_type", "affinity_nm")
    )
    checks = {
        "repeated_name": F.col("repeated_name"),
        "case_variant": F.col("case_variant"),
        "padded_name": strip(name) != name,
        "bad_identifier": (F.col("pubchem") != "") & F.col("number").isNull(),
        "shared_identifier": F.col("shared_identifier"),
        "untyped_values": (n_values > 0) & (n_types == 0),
        "surplus_types": n_types > n_values,
    }
    violations = F.explode(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return flagged.select(
        "row_ord", violations.alias("problem"), "compound_name"
    ).dropna(subset="problem")


def compound_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group potential duplicate compounds into connected components, linked by shared aliases or identifiers.

    Every row gets the ``group_ord`` of its group's first row and the ``group_size``. Groups with more than one row
    need a merge or a correction.
    """
    compounds = Tables(spark, data_dir).compounds
    alias_keys = aliases.get_valid_aliases(compounds).select(
        "row_ord", F.concat(F.lit("alias:"), "alias").alias("key")
    )
    id_keys = compounds.select(
        "row_ord", F.concat(F.lit("number:"), numeric_id("pubchem"))
    )
    edges = link_by_shared_key(alias_keys.union(id_keys), "row_ord", "key")
    return label_groups(
        compounds.select("row_ord", "compound_name"), "row_ord", edges, "group_ord"
    )
