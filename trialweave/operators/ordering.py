"""Order-dependent operations that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.functions.text import literal_array
from trialweave.operators.skew import skew_join
from trialweave.schema import ROW_ORDER
from trialweave.workspace import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the high bits.
_ROW_OFFSET_BITS = 33

# Ordered lists are assembled from blocks of at most 2 ** BLOCK_BITS consecutive source rows.
BLOCK_BITS = 16

# Pages ending at or before this row use a per-partition top-k; deeper pages need a distributed sort.
SHALLOW_PAGE_ROWS = 10_000


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Sort ``df`` and add a 1-based row number as column ``name``. ``order_by`` should have no ties.

    Rows are range-partitioned, and each partition is offset by the sizes of the preceding ones. Only these
    sizes are collected. The sort is checkpointed, so row numbers stay stable if an executor is lost.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(literal_array(offsets, "long"), partition_id)
    return sorted_df.withColumn(
        name, offset + F.col(name).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number per non-null key, like ``row_number`` but sorting hot keys across multiple tasks."""
    numbered = number_rows(df, [*keys, *order_by], name)
    group_offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    return (
        skew_join(numbered, group_offsets, keys)
        .withColumn(name, F.col(name) - F.col("_start") + 1)
        .drop("_start")
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value_col`` over the preceding rows that have the same non-null keys.

    Unlike a window per key, this range-partitions hot keys and offsets each range by the preceding subtotals.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        column: str, partition_by: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(column).over(window))

    range_keys = [*keys, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        F.sum(value_col).alias("_subtotal")
    )
    offsets = subtotals.select(
        *range_keys, sum_preceding("_subtotal", keys, ["_range"]).alias("_base")
    )
    prefix_sum = F.col("_base") + sum_preceding(value_col, range_keys, order_by)
    return (
        partitioned.join(offsets, range_keys)
        .withColumn(name, prefix_sum)
        .drop("_range", "_base")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return the exact, interpolated median of ``value_col`` per non-null key as ``name``, ignoring null values.

    Spark's built-in median collects a group's values in one task. This uses a prefix sum over value counts instead.
    """
    counts = checkpoint(
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    last_indices = counts.groupBy(*keys).agg((F.sum("_n") - 1).alias("_last"))
    ranked = skew_join(
        add_exclusive_prefix_sum(counts, keys, [value_col], "_n", "_before"),
        last_indices,
        keys,
    )
    # Keep the one or two middle values, whose indices are within 0.5 of half the last index.
    middle = ranked.filter(
        "2 * _before <= _last + 1 AND 2 * (_before + _n - 1) >= _last - 1"
    )
    return middle.groupBy(*keys).agg(F.avg(value_col).alias(name))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based row number.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the preceding row for the same key as the struct ``previous``, dropping each key's first row.

    ``lag`` would sort a hot key in one task, so this self-joins on a global row number instead.
    """
    numbered = number_rows(df, [key, *order_by], "_place")
    lagged = numbered.select(
        key,
        (F.col("_place") + 1).alias("_place"),
        F.struct(*df.columns).alias("previous"),
    )
    return numbered.join(lagged, [key, "_place"]).drop("_place")


def sorted_page(
    df: DataFrame, order_by: Sequence[Column | str], page: int, size: int = 25
) -> DataFrame:
    """Return the 0-based ``page`` of sorted rows, with each row's 1-based global row number in ``place``."""
    if page < 0 or size < 1:
        raise ValueError("page must not be negative and size must be positive")
    end = (page + 1) * size
    if end <= SHALLOW_PAGE_ROWS:
        top_rows = df.orderBy(*order_by).limit(end)
        numbered = top_rows.withColumn(
            "place", F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    else:
        numbered = number_rows(df, order_by)
    return numbered.filter(F.col("place").between(end - size + 1, end))


def ordered_list(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Aggregate a group's non-null values into an array, sorted ascending by ``order_by``."""
    entry = F.when(value.isNotNull(), F.struct(*order_by, value.alias("_value")))
    return F.sort_array(F.collect_list(entry))["_value"]


def ordered_join(
    value: Column, order_by: Sequence[Column | str], separator: str
) -> Column:
    """Aggregate a group's ``ordered_list`` into a delimited string; null if there are no values."""
    return F.when(
        F.count(value) > 0, F.array_join(ordered_list(value, order_by), separator)
    )


def row_block(order_column: str = ROW_ORDER) -> Column:
    """Return a block id that groups a bounded number of consecutive rows and increases with row order."""
    return F.shiftright(order_column, BLOCK_BITS)
