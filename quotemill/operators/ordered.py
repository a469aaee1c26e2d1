"""Window operations that scale to groups of any size.

A standard window sorts an entire group in one task. `split_large_groups` range-partitions oversized groups
into consecutive slices. The `with_*` functions then apply the window within each slice and carry one value
between slices. `order_by` must uniquely order the rows within each group.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from quotemill.operators.joins import null_safe_join, prepare_lookup
from quotemill.settings import GROUP_ROWS, get_shuffle_partitions
from quotemill.workspace import pin

SLICE_COL = "_slice"
_CARRY_COL = "_carried"
_SERIAL_COL = "_serial"


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number across all rows, sorted by `order_by`.

    The sort is distributed. Only one summary row per partition is collected, and one offset per partition broadcast.
    """
    position_cols = {
        SLICE_COL: spark_partition_id(),
        _SERIAL_COL: monotonically_increasing_id(),
    }
    sorted_df = pin(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy(SLICE_COL).agg(count("*"), F.max(_SERIAL_COL)).collect()
    )
    cumulative_counts = accumulate(size for _, size, _ in partition_stats)
    offsets = [
        {SLICE_COL: partition_id, _CARRY_COL: cumulative_count - max_row_id}
        for (partition_id, _, max_row_id), cumulative_count in zip(
            partition_stats, cumulative_counts
        )
    ]
    offset_table = pa.Table.from_pylist(
        offsets, pa.schema({SLICE_COL: pa.int32(), _CARRY_COL: pa.int64()})
    )
    joined = sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)), SLICE_COL
    )
    return joined.select(
        *df.columns, (col(_SERIAL_COL) + col(_CARRY_COL)).cast("int").alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`. `df` must be pinned."""
    numbered = with_running_total(
        split_large_groups(df, keys, order_by), keys, order_by, lit(1), output_col
    )
    return numbered.select(*df.columns, col(output_col).cast("int"))


def split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a slice ID to the rows of oversized groups, or return `df` unchanged if there are none. `df` must be pinned."""
    max_group_rows = GROUP_ROWS.get(df.sparkSession)
    large_groups = (
        df.groupBy(*keys).count().filter(col("count") > max_group_rows).drop("count")
    )
    if large_groups.count() == 0:
        return df
    large_groups = prepare_lookup(large_groups)
    num_slices = get_shuffle_partitions(df.sparkSession)
    partitioned = null_safe_join(
        df, large_groups, keys, "left_semi"
    ).repartitionByRange(num_slices, *keys, *order_by)
    # Range boundaries are sampled, so materialise the slice IDs to keep them stable across reads.
    sliced = pin(partitioned.withColumn(SLICE_COL, spark_partition_id()))
    return null_safe_join(df, large_groups, keys, "left_anti").unionByName(
        sliced, allowMissingColumns=True
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` within each group, including the current row."""

    def sum_preceding_slices(total: Column, window: WindowSpec) -> Column:
        return F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1))

    running_window = (
        _slice_window(df, keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum(value_col).over(running_window) + coalesce(_CARRY_COL, lit(0))
    return (
        _aggregate_across_slices(df, keys, F.sum(value_col), sum_preceding_slices)
        .withColumn(output_col, running_total)
        .drop(_CARRY_COL)
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: Column | str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over each row's entire group."""

    def sum_all_slices(total: Column, window: WindowSpec) -> Column:
        return F.sum(total).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    total = coalesce(_CARRY_COL, F.sum(value_col).over(_slice_window(df, keys)))
    return (
        _aggregate_across_slices(df, keys, F.sum(value_col), sum_all_slices)
        .withColumn(output_col, total)
        .drop(_CARRY_COL)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value_col`, or null for a group's first row. `value_col` must not contain nulls."""
    last_value = max_by(value_col, struct(*order_by))
    with_carry = _aggregate_across_slices(
        df, keys, last_value, lambda last, window: lag(last).over(window)
    )
    lag_in_slice = lag(value_col).over(_slice_window(df, keys).orderBy(*order_by))
    return with_carry.withColumn(output_col, coalesce(lag_in_slice, _CARRY_COL)).drop(
        _CARRY_COL
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the next row's `value_col`, or null for a group's last row. `value_col` must not contain nulls."""
    first_value = min_by(value_col, struct(*order_by))
    with_carry = _aggregate_across_slices(
        df, keys, first_value, lambda first, window: lead(first).over(window)
    )
    lead_in_slice = lead(value_col).over(_slice_window(df, keys).orderBy(*order_by))
    return with_carry.withColumn(output_col, coalesce(lead_in_slice, _CARRY_COL)).drop(
        _CARRY_COL
    )


def compute_exact_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column
) -> DataFrame:
    """Compute the exact median of each group as `output_col`, along with any `extra_aggs`.

    `value_counts` must be pinned and list each group's values with their frequency in `count`. The median of an
    even number of values is the mean of the middle two.
    """
    ranked = split_large_groups(value_counts, keys, [value_col])
    ranked = with_running_total(ranked, keys, [value_col], "count", "_reached")
    ranked = with_group_total(ranked, keys, "count", "_total")
    cumulative_count = col("_reached")
    total = col("_total")
    spans_midpoint = (2 * (cumulative_count - col("count")) <= total) & (
        total <= 2 * cumulative_count
    )
    middle_value = when(spans_midpoint, col(value_col).cast("double"))
    return ranked.groupBy(*keys).agg(
        ((F.min(middle_value) + F.max(middle_value)) / 2).alias(output_col), *extra_aggs
    )


def _slice_window(df: DataFrame, keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, SLICE_COL)
        if SLICE_COL in df.columns
        else Window.partitionBy(*keys)
    )


def _aggregate_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_agg: Column,
    combine: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    """Aggregate each slice, apply `combine` across each group's slices and join the result back to the rows."""
    if SLICE_COL not in df.columns:
        return df.withColumn(_CARRY_COL, lit(None))
    partials = (
        df.filter(col(SLICE_COL).isNotNull())
        .groupBy(*keys, SLICE_COL)
        .agg(slice_agg.alias(_CARRY_COL))
    )
    carry_df = partials.withColumn(
        _CARRY_COL,
        combine(col(_CARRY_COL), Window.partitionBy(*keys).orderBy(SLICE_COL)),
    )
    return null_safe_join(df, prepare_lookup(carry_df), [*keys, SLICE_COL], "left")
