"""Clean raw feed rows into typed trials and corrected drug mentions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.markup import anchor_text, anchor_url
from trialweave.functions.text import (
    named,
    null_to_empty,
    parse_flag,
    parse_list,
    quoted,
    split_commas,
)
from trialweave.operators.skew import (
    get_most_common_keys,
    broadcast_join_common_keys,
    skew_join,
)
from trialweave.schema import FLAG_COLUMNS, require_columns
from trialweave.workspace import checkpoint

# Name prefixes that the feed uses to mark non-drug interventions.
NON_DRUG_PREFIXES = ("ND:",)

Corrections = DataFrame | Mapping[str, str]


def count_non_nulls(df: DataFrame) -> dict[str, int]:
    """Count the non-null values in each column in a single pass, preserving column order."""
    return dict(
        zip(df.columns, df.agg(*(F.count(named(name)) for name in df.columns)).first())
    )


def drop_empty_columns(
    df: DataFrame,
    keep: Sequence[str] = (),
    non_null_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Drop all-null columns, except those in ``keep``.

    Pass ``non_null_counts`` to reuse an existing ``count_non_nulls`` result.
    """
    non_null_counts = (
        count_non_nulls(df) if non_null_counts is None else non_null_counts
    )
    return df.select(
        *(
            named(name)
            for name, count in non_null_counts.items()
            if count or name in keep
        )
    )


def map_flags(df: DataFrame, cols: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Convert ``Y``/``N`` columns to booleans. Any other value, including ``y``, becomes null."""
    return df.withColumns({name: parse_flag(named(name)) for name in cols})


def extract_anchors(df: DataFrame, col: str = "raw_id") -> DataFrame:
    """Extract ``trial_id`` and ``trial_url`` from a leading HTML link. Plain text is used as the ID, with no URL."""
    return df.withColumns(
        {"trial_id": anchor_text(named(col)), "trial_url": anchor_url(named(col))}
    )


def filter_identified_trials(trials: DataFrame) -> DataFrame:
    """Keep the feed rows with a non-null ``raw_id`` and add their ``trial_id``."""
    # Making the ID non-nullable avoids parsing it again for the null check in each join on it.
    return trials.filter(F.col("raw_id").isNotNull()).withColumn(
        "trial_id", null_to_empty(anchor_text("raw_id"))
    )


def parse_list_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse comma-separated columns into arrays of nonempty tokens. Array columns are left unchanged."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse_list(named(name))
            for name in cols
            if not dtypes[name].startswith("array")
        }
    )


def filter_contains_any(
    df: DataFrame, col: str, substrings: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``col`` contains any of the literal ``substrings`` (case-sensitive)."""
    return df.filter(
        _any_of([named(col).contains(substring) for substring in substrings])
    )


def explode_mentions(
    df: DataFrame, col: str = "drugs", into: str = "drug"
) -> DataFrame:
    """Explode a comma-separated column into one row per token, with its zero-based ``pos``.

    Empty and duplicate tokens are preserved. A null list produces one row with a null token and position.
    """
    return df.select(
        "*", F.posexplode_outer(split_commas(named(col))).alias("pos", into)
    )


def correct_values(
    df: DataFrame, col: str, corrections: Corrections, into: str | None = None
) -> DataFrame:
    """Apply exact-match corrections to ``col``, in place or in a new column ``into``. Corrections are not chained.

    ``corrections`` is a mapping, or a DataFrame of any size that maps each unique ``wrong_name`` to a ``right_name``.
    """
    rules = _corrections_to_df(df, corrections).toDF(col, "_right")
    select_exprs = {name: quoted(name) for name in df.columns}
    select_exprs[into or col] = (
        f"coalesce(_right, {quoted(col)}) AS {quoted(into or col)}"
    )
    return skew_join(df, rules, col, "left").selectExpr(*select_exprs.values())


def filter_mentions(
    df: DataFrame, col: str = "drug", prefixes: Sequence[str] = NON_DRUG_PREFIXES
) -> DataFrame:
    """Drop the rows whose ``col`` is null or starts with any of ``prefixes`` (case-sensitive)."""
    name = named(col)
    return df.filter(
        name.isNotNull() & ~_any_of([name.startswith(prefix) for prefix in prefixes])
    )


def explode_drug_tokens(trials: DataFrame) -> DataFrame:
    """Return one row per uncorrected name in ``drugs``, with the feed's columns, ``pos`` and ``raw_drug``."""
    require_columns(trials, ("drugs",), "trials")
    return explode_mentions(
        trials.filter(F.col("drugs").isNotNull()), "drugs", "raw_drug"
    )


def extract_drug_mentions(trials: DataFrame, corrections: Corrections) -> DataFrame:
    """Return one row per drug mention, with the feed's columns, ``pos``, ``raw_drug`` and the corrected ``drug``."""
    return _correct_and_filter_drugs(explode_drug_tokens(trials), corrections)


def match_mentions(
    trials: DataFrame,
    corrections: Corrections,
    names: DataFrame,
    top_spellings: DataFrame | None = None,
) -> DataFrame:
    """Return the ``extract_drug_mentions`` rows inner-joined to ``names`` on ``drug``, which must be unique there.

    Corrections are applied in reverse to ``names``, so the much larger feed is joined once instead of twice.
    If ``top_spellings`` from ``get_top_spellings`` is given, only mentions of other spellings are shuffled.
    """
    names = filter_mentions(names)
    rules = _corrections_to_df(trials, corrections).toDF("raw_drug", "drug")
    uncorrected_names = names.withColumn("raw_drug", F.col("drug")).join(
        rules.select("raw_drug"), "raw_drug", "left_anti"
    )
    spellings = uncorrected_names.unionByName(skew_join(rules, names, "drug"))
    if top_spellings is None:
        return skew_join(explode_drug_tokens(trials), spellings, "raw_drug")
    return broadcast_join_common_keys(
        explode_drug_tokens(trials), checkpoint(spellings), "raw_drug", top_spellings
    )


def extract_lowercase_mentions(
    trials: DataFrame, corrections: Corrections
) -> DataFrame:
    """Return the nonempty drug mentions with a ``lower_name`` column for case-insensitive analyses."""
    return (
        extract_drug_mentions(trials, corrections)
        .filter(F.col("drug") != "")
        .withColumn("lower_name", F.lower("drug"))
    )


def aggregate_mentions(
    trials: DataFrame,
    corrections: Corrections,
    by: Sequence[Column | str] = (),
    **aggregations: Column,
) -> DataFrame:
    """Compute ``n_mentions`` and any ``aggregations`` per ``raw_drug`` and ``by``, and add the corrected ``drug``.

    Aggregation runs before correction, so tasks shuffle distinct spellings rather than individual mentions.
    Multiple spellings may map to the same ``drug``, so callers must roll up the result.
    """
    aggregated = (
        explode_drug_tokens(trials)
        .groupBy("raw_drug", *by)
        .agg(
            F.count("*").alias("n_mentions"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
    return _correct_and_filter_drugs(aggregated, corrections)


def get_top_spellings(mention_counts: DataFrame) -> DataFrame:
    """Return the most frequent ``raw_drug`` values in materialized ``aggregate_mentions`` output.

    The result is small enough to broadcast regardless of feed size.
    """
    return get_most_common_keys(mention_counts, "raw_drug", "n_mentions")


def count_spellings(trials: DataFrame, corrections: Corrections) -> DataFrame:
    """Return ``n_mentions`` for each distinct corrected ``drug`` spelling."""
    return (
        aggregate_mentions(trials, corrections)
        .groupBy("drug")
        .agg(F.sum("n_mentions").alias("n_mentions"))
    )


def get_distinct_mentioned_names(
    trials: DataFrame, corrections: Corrections
) -> DataFrame:
    """Return the distinct lowercased names of mentioned drugs as ``lower_name``."""
    return (
        aggregate_mentions(trials, corrections)
        .select(F.lower("drug").alias("lower_name"))
        .distinct()
    )


def _corrections_to_df(df: DataFrame, corrections: Corrections) -> DataFrame:
    if not isinstance(corrections, DataFrame):
        return df.sparkSession.createDataFrame(
            list(corrections.items()), "wrong_name string, right_name string"
        )
    require_columns(corrections, ("wrong_name", "right_name"), "corrections")
    return corrections.select("wrong_name", "right_name")


def _correct_and_filter_drugs(tokens: DataFrame, corrections: Corrections) -> DataFrame:
    return filter_mentions(correct_values(tokens, "raw_drug", corrections, into="drug"))


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions) if conditions else F.lit(False)
