"""Serving layer: live alerts from the state store, merged with full-history reputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.times import MINUTE, format_hour_minute, floor_to
from knockwatch.operators.alerts import alerting_category
from knockwatch.operators.ranking import top
from knockwatch.operators.reputation import offenders, offender_sort_order
from knockwatch.schemas import COUNT_COLUMNS
from knockwatch.settings import (
    DEFAULT_RULE,
    HISTORIC,
    MIN_FAILED,
    PANEL_ROWS,
    PRIORITY,
    SPIKING_NEW,
    AlertRule,
)

HISTORY_COLUMNS = (*COUNT_COLUMNS, "first_seen", "last_seen")


def live_alerts(state: DataFrame, now: int) -> DataFrame:
    """Return unexpired alerts. Stores evict rows lazily, so `ttl` is checked here."""
    unexpired = state.filter((F.col("kind") == "alert") & (F.col("ttl") > now))
    return unexpired.select(
        "source_ip", "bucket", "window_start", "window_count", "first_seen_ts"
    )


def get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each source's latest row from `live_alerts`, with its alert count as `alert_rows`."""
    latest_alert = F.max_by(
        F.struct("window_start", "window_count", "first_seen_ts"), "bucket"
    )
    return (
        alerts.groupBy("source_ip")
        .agg(latest_alert.alias("newest"), F.count("*").alias("alert_rows"))
        .select("source_ip", "newest.*", "alert_rows")
    )


def get_current_window_counts(
    state: DataFrame,
    now: int,
    rule: AlertRule = DEFAULT_RULE,
    source_ips: Sequence[str] = (),
) -> DataFrame:
    """Sum stored failures per source in the last complete window before `now`.

    If `source_ips` is given, only those sources are included.
    """
    latest_bucket = now - now % rule.bucket_seconds - rule.bucket_seconds
    buckets = state.filter(
        F.col("bucket").between(latest_bucket - rule.reach_seconds, latest_bucket)
    )
    if source_ips:
        buckets = buckets.filter(F.col("source_ip").isin(*source_ips))
    return (
        buckets.groupBy("source_ip")
        .agg(
            F.count("*").alias("buckets"),
            sum_or_zero("fail_count").alias("window_count"),
        )
        .withColumn("over_threshold", F.col("window_count") >= rule.threshold)
    )


def merge_offenders(
    view: DataFrame, latest_alerts: DataFrame, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Classify every offender in `view` and every source from `get_latest_alerts`.

    Both sides have one row per source, so the join cannot be skewed. Neither is truncated before
    the join, as that would misclassify a known offender as new. History is omitted for sources
    below `min_failed`.
    """
    is_spiking = F.col("alert_rows").isNotNull()
    category = F.when(
        is_spiking, alerting_category(F.col("failed"), min_failed)
    ).otherwise(HISTORIC)
    return (
        offenders(view, min_failed)
        .join(latest_alerts, "source_ip", "full")
        .withColumns({"category": category, "spiking_now": is_spiking})
        .fillna(0, COUNT_COLUMNS)
    )


def urgency_sort_order() -> list[Column]:
    """Return sort keys for merged offenders: category, current window count, then reputation."""
    urgency = F.array_position(
        F.lit([PRIORITY, SPIKING_NEW, HISTORIC]), F.col("category")
    )
    return [urgency.asc(), _window_count_desc(), *offender_sort_order()]


def join_full_history(
    view: DataFrame, latest_alerts: DataFrame, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Enrich alerting sources with their full history, even if they are below `min_failed`."""
    history_label = (
        F.when(F.col("failed") >= min_failed, "offender")
        .when(F.col("total") > 0, "seen")
        .otherwise("unseen")
    )
    return (
        latest_alerts.join(view, "source_ip", "left")
        .fillna(0, COUNT_COLUMNS)
        .select(
            "source_ip",
            *HISTORY_COLUMNS,
            "window_count",
            history_label.alias("history"),
        )
    )


def compute_headline_metrics(merged: DataFrame, repeat_offenders: int) -> DataFrame:
    """Compute the dashboard's summary counts as a single row.

    `merged` must contain at least the alerting sources from `merge_offenders`.
    """
    category = F.col("category")
    return merged.agg(
        F.count_if("spiking_now").alias("spiking_now"),
        F.count_if(category == PRIORITY).alias("priority_offenders"),
        F.count_if(category == SPIKING_NEW).alias("new_attackers"),
        F.lit(repeat_offenders).cast("bigint").alias("repeat_offenders"),
        sum_or_zero("alert_rows").alias("live_alerts"),
    )


def build_priority_panel(merged: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the most urgent of the currently alerting sources."""
    columns = [
        "category",
        "source_ip",
        "window_count",
        "failed",
        "total",
        "first_seen",
        "last_seen",
    ]
    return top(
        merged.filter("spiking_now").select(*columns), urgency_sort_order(), limit
    )


def build_spiking_panel(latest_alerts: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the sources with the highest current window counts."""
    return top(latest_alerts, [_window_count_desc(), "source_ip"], limit).select(
        "rank_no",
        "source_ip",
        "window_count",
        F.col("alert_rows").alias("windows_alerted"),
        format_hour_minute(F.col("window_start")).alias("window_label"),
    )


def get_alert_history(alerts: DataFrame) -> DataFrame:
    """Select the display columns from `live_alerts`, one row per source and window."""
    return alerts.select("source_ip", "window_start", "window_count")


def build_volume_panel(alerts: DataFrame) -> DataFrame:
    """Count `live_alerts` rows by the minute in which their window starts."""
    return (
        alerts.filter("window_start IS NOT NULL")
        .groupBy(floor_to(F.col("window_start"), MINUTE).alias("minute_start"))
        .agg(F.count("*").alias("alerts"))
        .select(
            "minute_start",
            format_hour_minute(F.col("minute_start")).alias("minute_label"),
            "alerts",
        )
    )


def build_all_time_panel(
    view: DataFrame, min_failed: int = MIN_FAILED, limit: int = PANEL_ROWS
) -> DataFrame:
    """Return the top repeat offenders across the full history."""
    return top(
        offenders(view, min_failed).select("source_ip", *COUNT_COLUMNS),
        offender_sort_order(),
        limit,
    )


def sweep_reputation_thresholds(
    view: DataFrame, alerts: DataFrame, step: int = 10, max_threshold: int = 2000
) -> DataFrame:
    """Count sources per category at each reputation threshold from `step` to `max_threshold`.

    Sources are pre-aggregated by the highest threshold they meet, so only that small histogram is
    exploded across thresholds, rather than every source.
    """
    observations = view.selectExpr("source_ip", "failed", "false AS live").unionByName(
        alerts.selectExpr("source_ip", "0L AS failed", "true AS live")
    )
    highest_threshold_met = floor_to(
        F.least(F.max("failed"), F.lit(max_threshold)), step
    )
    histogram = (
        observations.groupBy("source_ip")
        .agg(highest_threshold_met.alias("cleared"), F.bool_or("live").alias("live"))
        .groupBy("cleared", "live")
        .count()
    )
    zero_count_row = view.sparkSession.sql(
        "SELECT 0L AS cleared, false AS live, 0L AS count"
    )
    thresholds = F.sequence(
        F.lit(step).cast("bigint"), F.lit(max_threshold), F.lit(step)
    )
    category_predicates = {
        "priority": "live AND cleared >= min_failed",
        "spiking_new": "live AND cleared < min_failed",
        "historic": "NOT live AND cleared >= min_failed",
    }
    return (
        histogram.unionByName(zero_count_row)
        .withColumn("min_failed", F.explode(thresholds))
        .groupBy("min_failed")
        .agg(
            *[
                F.expr(f"sum(if({predicate}, count, 0)) AS {name}")
                for name, predicate in category_predicates.items()
            ]
        )
    )


def _window_count_desc() -> Column:
    return F.coalesce("window_count", F.lit(0)).desc()
