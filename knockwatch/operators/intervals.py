"""Interval joins and counts, implemented with equi-joins and running sums."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.times import MINUTE, floor_div
from knockwatch.operators.windows import with_running_sum

_CHUNK_SIZE = 4096

# An interval that would span more cells than this uses cells that are wider by this factor.
_CELLS_PER_INTERVAL = 16.0


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row with `output_col` ranging from `start` to `end`, inclusive.

    Rows with `end` < `start` are dropped. The range is split into chunks and repartitioned before
    it is fully exploded, so even a range spanning centuries does not overload a single task.
    """
    chunk_starts = F.when(start <= end, F.sequence(start, end, F.lit(_CHUNK_SIZE)))
    chunk_start = F.col("_chunk")
    return (
        df.withColumn("_chunk", F.explode(chunk_starts))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_chunk")
        .withColumn(
            output_col,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + (_CHUNK_SIZE - 1), end))
            ),
        )
        .drop("_chunk")
    )


class IntervalIndex:
    """Index for range joins of points (`at`) to intervals (`since` <= `at` < `until`) by `key`.

    Each interval is replicated to every time bin (cell) it overlaps. A point is compared only with
    the intervals in its own cell, and a hot key is spread over as many tasks as it has cells. Cells
    are one minute wide, but longer intervals use wider ones, so even an interval of centuries is
    replicated only a few times. Points are looked up once per cell width in use (at most nine).
    """

    def __init__(self, intervals: DataFrame, key: str):
        minutes = F.greatest(
            (F.unix_seconds("until") - F.unix_seconds("since")) / MINUTE, F.lit(1)
        )
        width = (
            F.pow(_CELLS_PER_INTERVAL, F.floor(F.log(_CELLS_PER_INTERVAL, minutes)))
            * MINUTE
        )
        self._key = key
        self._sized = intervals.filter("since < until").withColumn(
            "_width", width.cast("bigint")
        )
        self._widths = self._sized.agg(F.collect_set("_width")).first()[0]

    def join(self, points: DataFrame) -> DataFrame:
        """Join each point to every interval that contains it."""
        cells = F.explode(F.sequence(_cell("since"), _cell("until")))
        return (
            points.withColumn(
                "_width", F.explode(F.lit(self._widths).cast("array<bigint>"))
            )
            .withColumn("_cell", _cell("at"))
            .join(
                self._sized.withColumn("_cell", cells), [self._key, "_width", "_cell"]
            )
            .filter("since <= at AND at < until")
            .drop("_width", "_cell")
        )

    def reduce(
        self, points: DataFrame, group_col: str, *aggregates: Column
    ) -> DataFrame:
        """Pre-aggregate points by key, `group_col` and minute, splitting at interval boundaries.

        The aggregated points match the same intervals as the originals, but their number is bounded
        by the time range rather than by input volume.
        """
        boundaries = self._sized.select(
            self._key, F.explode(F.array("since", "until")).alias("at")
        )
        events = points.unionByName(
            boundaries.selectExpr("*", "at AS _edge"), allowMissingColumns=True
        )
        minute_window = Window.partitionBy(self._key, "_minute").orderBy("at")
        return (
            events.withColumn("_minute", floor_div(F.unix_seconds("at"), MINUTE))
            .withColumn("_stretch", F.max("_edge").over(minute_window))
            .filter("_edge IS NULL")
            .groupBy(self._key, "_minute", "_stretch", group_col)
            .agg(F.min("at").alias("at"), *aggregates)
            .drop("_minute", "_stretch")
        )


def build_active_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Return each key's `active` interval count at every timestamp (`at`) where it changes.

    An interval runs from `since` (inclusive) to `until` (exclusive, or null if open-ended).
    Intervals with a null start or a non-positive duration are ignored.
    """
    deltas = (
        _to_boundary_events(intervals, key)
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"))
    )
    return _with_running_active_count(deltas.filter("change <> 0"), key).select(
        key, "at", "active"
    )


def with_active_count(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Add the number of intervals that are `active` for each point's key and timestamp (`at`).

    Uses a sweep line over points and interval boundaries, which avoids a range join.
    """
    events = _to_boundary_events(intervals, key).unionByName(
        points, allowMissingColumns=True
    )
    return (
        _with_running_active_count(events, key)
        .filter("change IS NULL")
        .select(*points.columns, "active")
    )


def _cell(time_col: str) -> Column:
    return floor_div(F.unix_seconds(time_col), F.col("_width"))


def _to_boundary_events(intervals: DataFrame, key: str) -> DataFrame:
    valid_intervals = intervals.filter(
        "since IS NOT NULL AND (until IS NULL OR until > since)"
    )
    return valid_intervals.selectExpr(
        key, "stack(2, since, 1, until, -1) AS (at, change)"
    ).dropna()


def _with_running_active_count(events: DataFrame, key: str) -> DataFrame:
    minute = floor_div(F.unix_seconds("at"), MINUTE)
    running_counts = with_running_sum(events, [key], ["at"], minute, "change")
    return running_counts.withColumnRenamed("running", "active")
