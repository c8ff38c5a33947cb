"""Skew-resistant window aggregates that spread each key's rows across tasks.

A plain `Window.partitionBy(key)` sends a hot key's whole history to a single task. These operators
split each key's rows into blocks and pass only the necessary overlap or carry-over between them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from knockwatch.functions.columns import alias_columns
from knockwatch.functions.times import floor_div

# Fan-in of a multi-tier running aggregate: this many blocks form one block of the next tier.
_BLOCKS_PER_TIER = 4096


def assign_overlapping_time_blocks(
    rows: DataFrame, time: str, lookback: int, block_width: int
) -> DataFrame:
    """Assign each row a `block` of `block_width` in `time`, with an overlap of `lookback`.

    `lent` is 0 in a row's own block and positive in the later blocks it is replicated to.
    """
    blocks = F.sequence(
        floor_div(F.col(time), block_width),
        floor_div(F.col(time) + lookback, block_width),
    )
    return rows.select("*", F.posexplode(blocks).alias("lent", "block"))


def cumulative_sum_to_offset(
    value: Column | str, window: WindowSpec, offset: int = 0
) -> Column:
    """Sum `value` up to the current ordering value plus `offset`, defaulting to 0."""
    expanding_window = window.rangeBetween(Window.unboundedPreceding, offset)
    return F.coalesce(F.sum(value).over(expanding_window), F.lit(0))


def trailing_sum(value: Column | str, window: WindowSpec, lookback: int) -> Column:
    """Sum `value` over the ordering range [current - `lookback`, current].

    Spark recomputes a sliding frame for every row; two expanding frames take linear time.
    """
    return cumulative_sum_to_offset(value, window) - cumulative_sum_to_offset(
        value, window, -lookback - 1
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback: int,
    block_width: int,
    sum_columns: Mapping[str, str],
) -> DataFrame:
    """Add per-key `trailing_sum` columns, computed in blocks of `block_width`.

    `sum_columns` maps each output column name to the column to sum.
    """
    window = Window.partitionBy(*keys, "block").orderBy(time)
    return (
        assign_overlapping_time_blocks(rows, time, lookback, block_width)
        .withColumns(
            {
                name: trailing_sum(value, window, lookback)
                for name, value in sum_columns.items()
            }
        )
        .filter("lent = 0")
        .drop("lent", "block")
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
) -> DataFrame:
    """Add each key's cumulative sum of `value` (ties included) as `running` and total as `overall`.

    `block` must be non-decreasing with respect to `order`.
    """
    return _with_running_aggregate(rows, keys, order, block, value, F.sum).fillna(
        0, "running"
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    tiers: int = 1,
) -> DataFrame:
    """Like `with_running_sum`, but for the maximum `value`. Millions of blocks need two `tiers`."""
    return _with_running_aggregate(rows, keys, order, block, value, F.max, tiers)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: int,
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals that are at most `gap` apart, computing `aggregates` over them.

    Pre-aggregate the input to one interval per key and `gap`-sized time bucket, so that a key's
    row count is bounded by the time range rather than by its traffic.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", F.col(start) - previous_max_end > gap)
        .withColumn("span_no", F.count_if("opens").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *alias_columns(**aggregates),
        )
        .drop("span_no")
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    aggregate: Callable[[str], Column],
    tiers: int = 1,
    exclusive: bool = False,
) -> DataFrame:
    """Run a prefix scan per block, seeded with a carry row that aggregates all preceding blocks.

    The carry rows are computed recursively as an exclusive scan with one fewer tier.
    """

    def aggregate_over(window: WindowSpec) -> Column:
        frame = (
            window.rowsBetween(Window.unboundedPreceding, -1) if exclusive else window
        )
        return aggregate(value).over(frame)

    if not tiers:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        overall = aggregate(value).over(full_window)
        return rows.withColumns(
            {"running": aggregate_over(key_window), "overall": overall}
        )

    block_col = f"_block_{tiers}"
    data_rows = rows.withColumns({block_col: block, "_is_data": F.lit(True)})
    block_totals = data_rows.groupBy(*keys, block_col).agg(
        aggregate(value).alias(value)
    )
    parent_block = floor_div(F.col(block_col), _BLOCKS_PER_TIER)
    running_totals = _with_running_aggregate(
        block_totals, keys, [block_col], parent_block, value, aggregate, tiers - 1, True
    )
    carry_rows = running_totals.select(
        *keys, block_col, F.col("running").alias(value), "overall"
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(
        F.asc_nulls_first("_is_data"), *order
    )
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                "running": aggregate_over(block_window),
                "overall": F.max("overall").over(block_window),
            }
        )
        .filter("_is_data")
        .drop(block_col, "_is_data")
    )
