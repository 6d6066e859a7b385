"""Utilities for handling data skew, where a single key accounts for a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trialweave.functions.text import quoted
from trialweave.operators.partitioning import n_shuffle_partitions
from trialweave.schema import ROW_ORDER

# Keys with at least this share of the rows are salted, so there are at most 1 / HOT_KEY_MIN_SHARE of them.
HOT_KEY_MIN_SHARE = 0.001
MAX_SALTS = 1024

# Number of rows per key that a single task can join without becoming a straggler.
TASK_ROWS = 100_000

# With two numeric columns, this many rows take about 64 MB as a broadcast hash table.
MAX_BROADCAST_ROWS = 1_000_000

# A key is common if it has more than 1 / MAX_COMMON_KEYS of the rows, which caps the number of common keys.
MAX_COMMON_KEYS = 100_000

# Number of per-task sketches merged by a single task.
SKETCH_FAN_IN = 1024

_SALT_COLUMN = "_lane"


class _SaltingPlan(NamedTuple):
    of_row: Column
    of_partner: Column
    imply_keys: bool = False


class SkewedTable:
    """A table prepared for equi-joins on potentially skewed keys.

    When adaptive query execution (AQE) can detect skewed partitions, it splits them at no extra cost, but only if both
    sides are shuffled solely for the join and nothing downstream relies on that partitioning. Joining on a synthetic
    key derived from the join keys ensures both. Otherwise, hot keys are detected with a fixed-size sketch, their rows
    are salted by ``spread_by``, and only the matching rows on the other side are replicated.

    No broadcast hints are added: Spark broadcasts automatically when a side is below its size threshold. Streaming
    DataFrames cannot be sketched, so their skew must be reduced upstream.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        spread_by: Sequence[str] | None = None,
    ):
        self._keys = [on] if isinstance(on, str) else list(on)
        if df.isStreaming or aqe_handles_skew(df.sparkSession):
            self._lanes = _build_unsalted_plan(df, self._keys)
        else:
            self._lanes = _build_salted_plan(df, self._keys, spread_by)
        self._rows = df.withColumn(_SALT_COLUMN, self._lanes.of_row)

    def join(self, partners: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``partners`` on key columns of the same types; ``how`` is inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return replicated rows")
        right = partners.withColumn(_SALT_COLUMN, self._lanes.of_partner)
        if self._lanes.imply_keys:
            return self._rows.join(right.drop(*self._keys), _SALT_COLUMN, how).drop(
                _SALT_COLUMN
            )
        # Put the salt column first: sorts compare an eight-byte prefix first, and codes often share that prefix.
        return self._rows.join(right, [_SALT_COLUMN, *self._keys], how).drop(
            _SALT_COLUMN
        )


def skew_join(
    rows: DataFrame, partners: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(partners, on, how)``, distributing the hot keys of ``rows`` across many tasks."""
    return SkewedTable(rows, on).join(partners, how)


def get_most_common_keys(counts: DataFrame, on: str, count_col: str) -> DataFrame:
    """Return up to ``MAX_COMMON_KEYS`` of the most common ``on`` values from a materialized table of per-key counts."""
    (total,) = counts.agg(F.zeroifnull(F.sum(count_col))).first()
    return counts.filter(F.col(count_col) > max(1, total / MAX_COMMON_KEYS)).select(
        quoted(on)
    )


def broadcast_join_common_keys(
    rows: DataFrame, partners: DataFrame, on: str, common_keys: DataFrame
) -> DataFrame:
    """Run an inner ``skew_join`` without shuffling rows whose key is in ``common_keys``. Scans both sides twice.

    Those keys and their rows in ``partners`` are broadcast, so get the keys from ``get_most_common_keys`` and ensure
    that ``partners`` is unique by key.
    """
    keys = F.broadcast(common_keys.select(quoted(on)))
    broadcast_joined = rows.join(F.broadcast(partners.join(keys, on, "left_semi")), on)
    return skew_join(rows.join(keys, on, "left_anti"), partners, on).unionByName(
        broadcast_joined
    )


def join_to_aggregate(rows: DataFrame, aggregate: DataFrame, on: str) -> DataFrame:
    """Left-join ``rows`` to a table just grouped by ``on``, without reshuffling its potentially huge values.

    Only the values for hot keys in ``rows`` are reshuffled, to the many tasks that process those keys.
    """
    key = F.xxhash64(quoted(on))
    hot_keys = _find_hot_keys(rows, key, TASK_ROWS)
    if not hot_keys:
        return rows.join(aggregate, on, "left")
    unskewed = rows.filter(~key.isin(hot_keys)).join(
        aggregate.filter(~key.isin(hot_keys)), on, "left"
    )
    return unskewed.unionByName(
        skew_join(
            rows.filter(key.isin(hot_keys)),
            aggregate.filter(key.isin(hot_keys)),
            on,
            "left",
        )
    )


def build_hot_key_condition(rows: DataFrame, on: str) -> Column:
    """Build a predicate matching the few values of ``on`` that have too many rows for a single task.

    Detecting them scans ``rows``, so materialize an expensive input first.
    """
    key = F.xxhash64(quoted(on))
    return key.isin(_find_hot_keys(rows, key, TASK_ROWS))


def fanned_out_join(
    rows: DataFrame, partners: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner ``skew_join`` on exploded rows. Spark uses pre-explode size estimates, so it must not broadcast."""
    return skew_join(rows, partners.hint("merge"), on)


def aqe_handles_skew(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed join partitions in this session.

    Shuffles with many partitions report average block sizes, which hide skew, unless configured to record outliers.
    """
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if any(spark.conf.get(config_key).lower() != "true" for config_key in config_keys):
        return False
    if n_shuffle_partitions(spark) <= int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    ):
        return True
    return float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a narrow numeric table of ``n_rows`` is small enough to broadcast and the session allows it."""
    return n_rows <= MAX_BROADCAST_ROWS and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def estimate_frequent_values(
    df: DataFrame,
    value: Column,
    top_k: int,
    n_counters: int,
    fan_in: int = SKETCH_FAN_IN,
) -> DataFrame:
    """Return up to ``top_k`` most frequent values as ``item``, each with an estimated ``count`` of ``n_total`` rows.

    Each task builds a sketch with ``n_counters`` counters. Sketches are merged in two stages, first in groups of
    ``fan_in`` and then globally, since merging a million sketches in one task would be slow. Null counts as a value,
    and an empty input returns no rows.
    """
    values = df.select(
        value.alias("value"), F.floor(F.spark_partition_id() / fan_in).alias("branch")
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(n_counters)
    )
    partial_sketches = values.groupBy("branch").agg(
        sketch.alias("sketch"), F.count("*").alias("n")
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(n_counters))
    top_items = F.call_function("approx_top_k_estimate", merged, F.lit(top_k))
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    summary = partial_sketches.groupBy(F.lit(True)).agg(
        top_items.alias("top"), F.sum("n").alias("n_total")
    )
    return summary.select(F.inline("top"), "n_total")


def _build_unsalted_plan(df: DataFrame, keys: list[str]) -> _SaltingPlan:
    """Derive one synthetic key per join key. A single long maps one-to-one, so it is replaced for a cheaper join."""
    is_single_long = [df.schema[key].dataType for key in keys] == [LongType()]
    synthetic_key = (
        F.bitwise_not(quoted(keys[0]))
        if is_single_long
        else F.xxhash64(*map(quoted, keys))
    )
    return _SaltingPlan(synthetic_key, synthetic_key, imply_keys=is_single_long)


def _build_salted_plan(
    df: DataFrame, keys: list[str], spread_by: Sequence[str] | None
) -> _SaltingPlan:
    """Salt the hot keys: each left row gets one salt, and matching right rows are replicated across all salts."""
    key = F.xxhash64(*map(quoted, keys))
    n_salts = F.when(
        key.isin(_find_hot_keys(df, key)),
        min(MAX_SALTS, n_shuffle_partitions(df.sparkSession)),
    ).otherwise(1)
    spread_by = spread_by or ([ROW_ORDER] if ROW_ORDER in df.columns else df.columns)
    # Derive the salt from the row's values so it is deterministic across task retries.
    row_salt = F.pmod(F.hash(*map(quoted, spread_by)), n_salts)
    salted_keys = F.transform(
        F.sequence(F.lit(0), n_salts - 1), lambda salt: key.bitwiseXOR(salt)
    )
    return _SaltingPlan(key.bitwiseXOR(row_salt), F.explode(salted_keys))


def _find_hot_keys(df: DataFrame, key: Column, min_rows: int = 2) -> list[int]:
    """Scan ``df`` once for ``key`` values with at least ``min_rows`` rows and ``HOT_KEY_MIN_SHARE`` of all rows."""
    max_hot_keys = round(1 / HOT_KEY_MIN_SHARE)
    frequent = estimate_frequent_values(
        df, key, max_hot_keys, 10 * max_hot_keys
    ).collect()
    return [
        item
        for item, count, total in frequent
        if count >= max(min_rows, HOT_KEY_MIN_SHARE * total)
    ]
