"""Deduplicate rows by key.

These operators use aggregates rather than windows: with partial aggregation, even a heavily skewed key
shuffles only one row per task. Null keys form a group, and nulls sort first in ``order_by``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.text import quoted
from trialweave.schema import ROW_ORDER


def dedupe_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (ROW_ORDER,),
    **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, with any ``aggregates`` computed over all of the key's rows."""
    return _dedupe_by_key(df, keys, order_by, F.min_by, aggregates)


def dedupe_keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (ROW_ORDER,),
    **aggregates: Column
) -> DataFrame:
    """Return the last row for each key, with any ``aggregates`` computed over all of the key's rows."""
    return _dedupe_by_key(df, keys, order_by, F.max_by, aggregates)


def _dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    select_row: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        quoted(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    ]
    key_columns = [quoted(key) for key in keys]
    # This is a sort-based aggregate, and sorting by a hash is much faster than by codes with a common prefix.
    deduped = df.groupBy(F.xxhash64(*key_columns), *key_columns).agg(
        select_row(F.struct(*value_columns), F.struct(*order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduped.select(*key_columns, "_row.*", *aggregates)
