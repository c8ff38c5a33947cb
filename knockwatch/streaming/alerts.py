"""Speed layer: incrementally updated bucket counts and sliding-window alerts."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.columns import alias_columns, sum_or_zero
from knockwatch.operators import alerts
from knockwatch.operators.deliveries import (
    LAG_PERCENTS,
    lag_ms,
    flag_failures,
    extract_stream_failures,
)
from knockwatch.operators.log_lines import extract_failures_by_read_time
from knockwatch.schemas import ALERTS_SCHEMA
from knockwatch.settings import DEFAULT_RULE, MIN_FAILED, AlertRule
from knockwatch.sources.increments import (
    Increment,
    IncrementalTable,
    TableLayout,
    newest,
    get_slots_within_margin,
)
from knockwatch.sources.scratch import cached
from knockwatch.sources.views import SourceIndex, read_view
from knockwatch.streaming.consumer import Consumer

BUCKET_COUNTS = TableLayout(
    "source_ip string, bucket bigint, fail_count bigint, first_ms bigint, ttl bigint",
    keys=("source_ip", "bucket"),
    combine={"fail_count": F.sum, "first_ms": F.min, "ttl": F.max},
    time="bucket",
)
# Alerts that are updated by late failures, with the steps that first and last wrote them.
REVISED_ALERTS = TableLayout(
    f"{ALERTS_SCHEMA}, raised_in bigint, revised_in bigint",
    keys=("source_ip", "window_start"),
    combine={
        "window_count": F.max,
        "first_seen_ts": F.min,
        "ttl": F.max,
        "raised_in": F.min,
        "revised_in": F.max,
    },
    time="window_start",
)
# Alerts that are immutable once written.
PUBLISHED_ALERTS = TableLayout(
    ALERTS_SCHEMA, keys=("source_ip", "window_start"), time="window_start"
)
UNREADABLE_RECORDS = TableLayout(
    "batch_id bigint, record_no bigint, sequence_no bigint, outcome string, payload string"
)
ALERTING_SOURCES = TableLayout(
    "source_ip string, category string, history_failed bigint, "
    "latest struct<window_start: bigint, window_count: bigint>, alert_rows bigint",
    keys=("source_ip",),
    combine={
        "category": newest,
        "history_failed": newest,
        "latest": F.max,
        "alert_rows": F.sum,
    },
)


def affected_slots(slots: list[int], rule: AlertRule, offset: int = 0) -> set[int]:
    """Return the time slots of all counts and window starts relevant to changes in `slots`."""
    return get_slots_within_margin(slots, 2 * rule.window_seconds, offset)


class WindowAlerts(Consumer):
    """Maintains exactly one alert per source and window, updated as late failures arrive."""

    alert_layout = REVISED_ALERTS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_stream_failures(stream).select("source_ip", "ms")

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        counts_table = self.table("counts", BUCKET_COUNTS)
        batch_counts = alerts.expiring_counts(batch_df, self.rule)
        increment = counts_table.add(
            batch_counts, step, counted_failed=sum_or_zero("fail_count")
        )
        slots = affected_slots(increment.slots, self.rule)
        if counts_table.has_before(step):
            windows = alerts.find_affected_windows(
                counts_table.read(slots), increment.rows, self.rule
            )
        else:
            windows = alerts.with_window_counts(increment.rows, self.rule)
        written = self.store_alerts(
            alerts.build_threshold_alerts(windows, self.rule), step, slots
        )
        return {**increment.figures, "alerts_written": written.size}

    def store_alerts(
        self, alerts_df: DataFrame, step: int, slots: set[int]
    ) -> Increment:
        """Upsert the alerts triggered in this step; their windows all start in `slots`."""
        versioned_df = alerts_df.withColumns(
            dict.fromkeys(("raised_in", "revised_in"), F.lit(step))
        )
        return self.table("alerts", self.alert_layout).add(versioned_df, step)

    def result(self) -> DataFrame:
        return (
            self.table("alerts", self.alert_layout)
            .read()
            .drop("raised_in", "revised_in")
        )

    def counts(self) -> DataFrame:
        """Return the failure count and its `ttl` for each source and bucket."""
        return self.table("counts", BUCKET_COUNTS).read().drop("first_ms")

    def unexpired(self, now: int) -> DataFrame:
        """Return the alerts and counts that have not expired at `now`, as keyed store rows.

        Filters on the key columns rather than `ttl` so that the scan can prune older files.
        """
        alerts_df = self.result().filter(
            F.col("window_start") > now - self.rule.alert_ttl_seconds
        )
        counts_df = self.counts().filter(
            F.col("bucket") > now - self.rule.count_ttl_seconds
        )
        return alerts.to_store_rows(alerts_df).unionByName(
            counts_df, allowMissingColumns=True
        )

    def deadlines(self) -> dict[IncrementalTable, Column]:
        tables = self.table("counts", BUCKET_COUNTS), self.table(
            "alerts", self.alert_layout
        )
        return dict.fromkeys(tables, F.col("ttl"))


class SpeedLayer(WindowAlerts):
    """`WindowAlerts` that also counts every record and quarantines unreadable ones.

    Logs percentiles of the lag between each failure's event time and processing time. They are exact
    up to thousands of failures per micro-batch, with a relative rank error within 1/10,000 above that.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        record_struct = F.struct(
            "batch_id", "record_no", "sequence_no", "outcome", "payload"
        )
        unreadable = F.when(F.col("outcome") != "ok", record_struct).alias("unreadable")
        failure_source_ip = F.when(F.col("ms").isNotNull(), F.col("source_ip")).alias(
            "source_ip"
        )
        return flag_failures(stream).select(
            failure_source_ip, "ms", "handled_at", unreadable
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        with cached(batch_df):
            unreadable_df = batch_df.filter("unreadable IS NOT NULL").select(
                "unreadable.*"
            )
            quarantined = self.table("unreadable", UNREADABLE_RECORDS).add(
                unreadable_df, step
            )
            metrics = super().absorb(batch_df.filter("ms IS NOT NULL"), step)
            # Add an epsilon so that the median of 1 to 100 is 51, matching `nearest_rank_index`.
            lags = {
                name: F.percentile_approx(lag_ms(), min(percent / 100 + 1e-9, 1.0))
                for name, percent in LAG_PERCENTS.items()
            }
            summary = (
                batch_df.agg(*alias_columns(processed=F.count("*"), **lags))
                .first()
                .asDict()
            )
        return {**summary, "unreadable": quarantined.size, **metrics}

    def unreadable(self) -> DataFrame:
        """Return the quarantined records with their rejection reason and payload."""
        return self.table("unreadable", UNREADABLE_RECORDS).read()


class LogAlerts(WindowAlerts):
    """`WindowAlerts` that reads a stream of raw sshd log lines."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_failures_by_read_time(stream)


class EarlyAlerts(WindowAlerts):
    """Publishes an alert in the micro-batch that triggers it and never updates it."""

    alert_layout = PUBLISHED_ALERTS

    def store_alerts(
        self, alerts_df: DataFrame, step: int, slots: set[int]
    ) -> Increment:
        return self.table("alerts", self.alert_layout).add_absent(
            alerts_df, step, slots
        )


class LivePriority(WindowAlerts):
    """Maintains one row per alerting source, categorized using the batch view stored at `view`.

    A rebuilt view takes effect without a restart. Each version is read once into a two-column
    index, and each micro-batch looks up only its own alerting sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        view: str,
        rule: AlertRule = DEFAULT_RULE,
        min_failed: int = MIN_FAILED,
    ):
        super().__init__(spark, folder, rule)
        self.view, self.min_failed = view, min_failed
        self._history = SourceIndex(
            spark, lambda view: view.select("source_ip", "failed")
        )

    def store_alerts(
        self, alerts_df: DataFrame, step: int, slots: set[int]
    ) -> Increment:
        written = super().store_alerts(alerts_df, step, slots)
        self._history.follow(read_view(self.spark, self.view))
        history = self._history.rows_of(written.rows)
        sources = (
            self.table("alerts", self.alert_layout)
            .read(written.slots)
            .filter(F.col("revised_in") == step)
            .groupBy("source_ip")
            .agg(
                F.max(F.struct("window_start", "window_count")).alias("latest"),
                F.count_if(F.col("raised_in") == step).alias("alert_rows"),
            )
            .join(history, "source_ip", "left")
            .withColumn("history_failed", F.coalesce("failed", F.lit(0)))
            .withColumn(
                "category", alerts.alerting_category(F.col("failed"), self.min_failed)
            )
        )
        self.table("sources", ALERTING_SOURCES).add(sources, step)
        return written

    def result(self) -> DataFrame:
        sources = self.table("sources", ALERTING_SOURCES).read()
        return sources.select(
            "source_ip", "category", "history_failed", "latest.*", "alert_rows"
        )
