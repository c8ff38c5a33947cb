"""A batch view updated incrementally, one day at a time, without rescanning the history.

A ledger stored alongside the view tracks the merged counts per source and day. Each merge applies
only the delta against the ledger, so no record is double-counted and late-arriving records are
counted as soon as they are supplied.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.times import DAY
from knockwatch.operators.reputation import batch_view
from knockwatch.plans.result import JobResult
from knockwatch.schemas import COUNT_COLUMNS
from knockwatch.sources.filesystem import join
from knockwatch.sources.increments import SLOT_SECONDS, IncrementalTable, TableLayout
from knockwatch.sources.scratch import stage_with_metrics
from knockwatch.sources.views import VIEW

LEDGER = TableLayout(
    f"{VIEW.schema}, day_start bigint",
    ("source_ip", "day_start"),
    VIEW.combine,
    "day_start",
)


def is_produced_on(day: date) -> Column:
    return F.col("producer_ts").startswith(day.isoformat())


def start(history: DataFrame, location: str) -> JobResult:
    """Initialize the view from `history` as the base for `merge_day`, unless it already exists."""
    store = _StoredView(history.sparkSession, location)
    source_count = store.add(_aggregate_by_day(history)) if store.view.is_new() else 0
    return JobResult(store.view.read(), {"sources stored": source_count})


def merge_day(
    records: DataFrame, location: str, day: date, earlier_days: int = 1
) -> JobResult:
    """Merge records produced on `day`, plus late arrivals from the preceding `earlier_days`.

    Days can be merged in any order and rerun. For each day, `records` must contain either all
    records to date or none; the job does not pass if a source has fewer records than were
    previously merged. The update is atomic for readers. The result table is the full view, with a
    `merge_action` per source: inserted (seen only on `day`), updated (also seen on `day`) or
    unchanged (not seen on `day`).
    """
    store = _StoredView(records.sparkSession, location)
    days = [day - timedelta(offset) for offset in range(earlier_days + 1)]
    producer_ts = F.col("producer_ts")
    in_range = (producer_ts >= days[-1].isoformat()) & (
        producer_ts < (day + timedelta(1)).isoformat()
    )
    incoming = (
        _aggregate_by_day(records.filter(in_range))
        .dropna(subset="day_start")
        .alias("offered")
    )
    join_condition = (
        "offered.source_ip <=> known.source_ip AND offered.day_start = known.day_start"
    )
    existing = store.days(days).alias("known")
    deltas = incoming.join(existing, F.expr(join_condition), "left").selectExpr(
        *[
            f"offered.{name}"
            for name in ("source_ip", "day_start", "first_seen", "last_seen")
        ],
        *[
            f"offered.{name} - coalesce(known.{name}, 0) AS {name}"
            for name in COUNT_COLUMNS
        ],
    )
    changes, metrics = stage_with_metrics(
        deltas.filter("total <> 0"),
        "changes",
        added=sum_or_zero(F.expr("greatest(total, 0)")),
        missing=sum_or_zero(F.expr("greatest(-total, 0)")),
    )
    report = {
        "day": day.isoformat(),
        "sources merged": (
            store.add(changes.filter("total > 0")) if metrics["added"] else 0
        ),
        "records merged": metrics["added"],
        "records merged before but not offered": metrics["missing"],
    }
    return JobResult(
        _with_merge_action(store, day), report, passed=not metrics["missing"]
    )


class _StoredView:
    """A view with a write-ahead ledger, which is replayed to recover from an interrupted update."""

    def __init__(self, spark: SparkSession, location: str):
        self.view = IncrementalTable(spark, location, VIEW)
        self._ledger = IncrementalTable(spark, join(location, "ledger"), LEDGER)
        if self.view.next_step() > self._ledger.next_step():
            raise FileExistsError(
                f"{location} holds a view without a ledger of its days"
            )
        if self.view.next_step() < self._ledger.next_step():
            self._follow_ledger()

    def days(self, days: list[date]) -> DataFrame:
        day_starts = ((day - date(1970, 1, 1)).days * DAY for day in days)
        return self._ledger.read(
            [day_start // SLOT_SECONDS for day_start in day_starts]
        )

    def add(self, changes: DataFrame) -> int:
        step = self._ledger.next_step()
        for table in (self._ledger, self.view):
            table.roll_up(step)
        self._ledger.add(changes, step)
        return self._follow_ledger()

    def _follow_ledger(self) -> int:
        step = self.view.next_step()
        return self.view.add(VIEW.combined(self._ledger.rows_of(step)), step).size


def _aggregate_by_day(records: DataFrame) -> DataFrame:
    """Aggregate by source and `day_start`, which is null if `producer_ts` has no valid date prefix."""
    date_prefix = F.left("producer_ts", F.lit(10))
    day = F.when(date_prefix.rlike(r"\d{4}-\d\d-\d\d"), date_prefix.try_cast("date"))
    dated_records = records.withColumn(
        "day_start", F.unix_date(day).cast("bigint") * DAY
    )
    return batch_view(dated_records, "day_start")


def _with_merge_action(store: _StoredView, day: date) -> DataFrame:
    day_totals = store.days([day]).selectExpr("source_ip AS active", "total AS on_day")
    action = (
        F.when(F.col("on_day") == F.col("total"), "inserted")
        .when(F.col("on_day") > 0, "updated")
        .otherwise("unchanged")
    )
    joined = store.view.read().join(day_totals, F.expr("source_ip <=> active"), "left")
    return joined.withColumn("merge_action", action).drop(*day_totals.columns)
