"""Ranking and exact order statistics without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.operators.windows import with_running_sum
from knockwatch.sources.scratch import stage

# `monotonically_increasing_id` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33

# Running sums use log-scale bins, each spanning about 1/4096 of its values' magnitude.
_BINS_PER_LOG_UNIT = 4096


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with their `rank_no`. Each task emits only its local top `n`."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's top `n` rows with `rank_no`. Spark applies the limit before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)
    return top_rows.withColumn("rank_no", F.col("rank_no").cast("bigint"))


def add_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global `rank_no` to every row. `order_by` must define a total order.

    The range-partitioned sort is materialized to fix its sampled boundaries. A row's rank is then
    its position within its partition plus the sizes of the preceding partitions.
    """
    staged = stage(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id()),
        "ranks",
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(staged.groupBy(partition_id).count().collect())
    preceding_partitions = range(max(partition_sizes, default=0))
    start_ranks = accumulate(
        (partition_sizes.get(index, 0) for index in preceding_partitions), initial=1
    )
    start_rank_array = F.expr(
        f"array({', '.join(f'{start}L' for start in start_ranks)})"
    )
    rank = F.get(start_rank_array, partition_id) + F.col("_id") % (
        1 << _ROW_OFFSET_BITS
    )
    return staged.select(rank.alias("rank_no"), *df.columns)


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute cumulative counts of each group's distinct non-null values, for use with `value_at`.

    `running` counts the group's rows up to and including the value; `overall` is the group total.
    Unlike Spark's exact percentile, no task has to hold a whole group. `weight` names an optional
    column of frequency weights.
    """
    value = F.col(value_col)
    frequency = F.sum(weight) if weight else F.count("*")
    histogram = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(frequency.alias("count"))
    )
    magnitude_bin = F.floor(F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    signed_bin = F.when(value < 0, -magnitude_bin).otherwise(magnitude_bin)
    return with_running_sum(histogram, group_cols, [value_col], signed_bin, "count")


def value_at(value_col: str, position: Column) -> Column:
    """Return the value at a zero-based `position` in ascending order.

    Use as an aggregate over the output of `compute_cumulative_counts`.
    """
    return F.min(F.when(F.col("running") > position, F.col(value_col)))


def median(value_col: str) -> Column:
    """Return the exact median, averaging the two middle values when the count is even.

    Use as an aggregate over the output of `compute_cumulative_counts`.
    """
    lower = F.expr("(overall - 1) div 2")
    upper = F.expr("overall div 2")
    return (value_at(value_col, lower) + value_at(value_col, upper)) / 2


def nearest_rank_index(percentile: Column | int, size: Column) -> Column:
    """Return the zero-based index of a percentile among `size` values; p50 of 1..100 selects 51."""
    return F.least(
        F.call_function("div", size.cast("bigint") * percentile, F.lit(100)), size - 1
    )
