"""Sliding-window alerting on failed logins.

A *failure* is a row with `source_ip` and `ms`, its event time in epoch milliseconds. Failures are
pre-aggregated per bucket or per millisecond, so the number of rows per source in a window is
bounded by the window length rather than by traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import with_columns_no_pushdown
from knockwatch.functions.times import (
    DAY,
    HOUR,
    floor_div,
    period_start,
    record_millis,
    record_time,
)
from knockwatch.operators.windows import (
    assign_overlapping_time_blocks,
    merge_intervals,
    cumulative_sum_to_offset,
    trailing_sum,
    with_trailing_sums,
)
from knockwatch.settings import (
    ALERT_KEY_OFFSET,
    DEFAULT_RULE,
    MIN_FAILED,
    PRIORITY,
    SPIKING_NEW,
    AlertRule,
)

# Windows per time block. With the default rule, a block spans one day of per-bucket counts or
# one hour of per-millisecond counts.
_BUCKET_BLOCK_WINDOWS = 288
_INSTANT_BLOCK_WINDOWS = 12


def filter_timestamped_records(records: DataFrame) -> DataFrame:
    """Keep records with a valid `producer_ts` and add it as epoch milliseconds in `ms`."""
    return with_columns_no_pushdown(
        records, ms=record_millis(F.col("producer_ts"))
    ).filter("ms IS NOT NULL")


def filter_timestamped_failures(records: DataFrame) -> DataFrame:
    """Keep failed logins with a valid `producer_ts` and add `ms`."""
    return filter_timestamped_records(records.filter("status = 'failed'"))


def failure_bucket_start(rule: AlertRule = DEFAULT_RULE) -> Column:
    """Return the start of a failure's time bucket in epoch seconds, aliased as `bucket`."""
    return period_start(F.col("ms"), rule.bucket_seconds).alias("bucket")


def window_start(rule: AlertRule = DEFAULT_RULE) -> Column:
    """Return the `window_start` of the window that ends with `bucket`."""
    return (F.col("bucket") - rule.reach_seconds).alias("window_start")


def explode_bucket_ages(rule: AlertRule = DEFAULT_RULE) -> Column:
    """Generate one row for each `age`, in seconds, that a bucket can have within a window."""
    ages = F.sequence(F.lit(0), F.lit(rule.reach_seconds), F.lit(rule.bucket_seconds))
    return F.explode(ages).alias("age")


def alerting_category(failure_count: Column, min_failed: int) -> Column:
    """Categorize an alerting source by its historical failure count."""
    return F.when(failure_count >= min_failed, PRIORITY).otherwise(SPIKING_NEW)


def count_failures_by_bucket(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute `fail_count`, `first_ms` and `last_ms` per source and bucket."""
    return failures.groupBy("source_ip", failure_bucket_start(rule)).agg(
        F.count("*").alias("fail_count"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )


def expiring_counts(failures: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return bucket counts with the `ttl` after which live alerting no longer needs them."""
    return count_failures_by_bucket(failures, rule).withColumn(
        "ttl", F.col("bucket") + rule.count_ttl_seconds
    )


def with_window_counts(
    counts: DataFrame, rule: AlertRule = DEFAULT_RULE, **extra_sums: str
) -> DataFrame:
    """Add `window_count` and any `extra_sums` over the window that ends with each row's bucket."""
    block_seconds = rule.window_seconds * _BUCKET_BLOCK_WINDOWS
    sums = {"window_count": "fail_count", **extra_sums}
    return with_trailing_sums(
        counts, ["source_ip"], "bucket", rule.reach_seconds, block_seconds, sums
    )


def count_failures_by_window(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Count failures per source and bucket, and add the sliding `window_count`."""
    return with_window_counts(count_failures_by_bucket(failures, rule), rule)


def find_affected_windows(
    counts: DataFrame, changed_buckets: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the bucket `counts` whose window may contain a changed bucket, with `window_count`.

    Time is split into tiles one window long. A changed bucket affects the windows that end in its
    own tile and the next, and those need no counts from before the previous tile.
    """
    tile = floor_div(F.col("bucket"), rule.window_seconds)
    tiles = (
        changed_buckets.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("source_ip", (tile + F.col("shift")).alias("tile"))
        .agg((F.max("shift") >= 0).alias("affected"))
    )
    nearby_counts = counts.withColumn("tile", tile).join(tiles, ["source_ip", "tile"])
    return (
        with_window_counts(nearby_counts, rule)
        .filter("affected")
        .drop("tile", "affected")
    )


def build_threshold_alerts(
    windows: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Build one alert for each window whose `window_count` reaches the threshold."""
    return windows.filter(F.col("window_count") >= rule.threshold).select(
        "source_ip",
        window_start(rule),
        "window_count",
        record_time(F.col("first_ms")).alias("first_seen_ts"),
        (window_start(rule) + rule.alert_ttl_seconds).alias("ttl"),
    )


def to_store_rows(alerts: DataFrame) -> DataFrame:
    """Add the `bucket` and `kind` columns that identify alerts in the keyed store."""
    key = F.col("window_start") + ALERT_KEY_OFFSET
    return alerts.withColumns({"bucket": key, "kind": F.lit("alert")})


def group_alerts_into_episodes(
    windows: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize each source's alerts into episodes, allowing gaps of up to one window."""
    alert_intervals = (
        windows.filter(F.col("window_count") >= rule.threshold)
        .groupBy("source_ip", floor_div(F.col("bucket"), rule.window_seconds))
        .agg(
            F.min("bucket").alias("first"),
            F.max("bucket").alias("last"),
            F.count("*").alias("alerts"),
            F.max("window_count").alias("peak_count"),
        )
    )
    aggregates = {"alerts": F.sum("alerts"), "peak_count": F.max("peak_count")}
    episodes = merge_intervals(
        alert_intervals,
        ["source_ip"],
        "first",
        "last",
        rule.window_seconds,
        **aggregates,
    )
    return episodes.select(
        "source_ip",
        (F.col("first") - rule.reach_seconds).alias("episode_start"),
        (F.col("last") + rule.bucket_seconds).alias("episode_end"),
        *aggregates,
    )


def alerts_with_prior_reputation(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Return alerts categorized by their source's failure count before the alert's UTC day."""
    counts = count_failures_by_bucket(failures, rule).withColumn(
        "day", floor_div(F.col("bucket"), DAY)
    )
    source_window = Window.partitionBy("source_ip").orderBy("day")
    prior_counts = (
        counts.groupBy("source_ip", "day")
        .agg(F.sum("fail_count").alias("failed"))
        .select(
            "source_ip",
            "day",
            cumulative_sum_to_offset("failed", source_window, -1).alias("prior_failed"),
        )
    )
    return (
        with_window_counts(counts, rule)
        .filter(F.col("window_count") >= rule.threshold)
        .join(prior_counts, ["source_ip", "day"])
        .select("source_ip", window_start(rule), "window_count", "prior_failed")
        .withColumn("category", alerting_category(F.col("prior_failed"), min_failed))
    )


def find_undetected_offenders(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Find sources with at least `min_failed` failures that never reach the alert threshold."""
    return (
        count_failures_by_window(failures, rule)
        .groupBy("source_ip")
        .agg(
            F.sum("fail_count").alias("failures"),
            F.max("window_count").alias("peak_count"),
            F.count_distinct(floor_div(F.col("bucket"), HOUR)).alias("active_hours"),
            record_time(F.min("first_ms")).alias("first_failure_ts"),
            record_time(F.max("last_ms")).alias("last_failure_ts"),
        )
        .filter(
            (F.col("failures") >= min_failed) & (F.col("peak_count") < rule.threshold)
        )
    )


def find_first_threshold_crossings(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the time and window count at which per-event evaluation first triggers each alert."""
    total_after_first = F.min(F.col("running") - F.col("failures") + 1)
    return (
        _compute_running_totals(failures, rule)
        .filter(F.col("running") >= rule.threshold)
        .groupBy("source_ip", "block", "bucket")
        .agg(
            F.greatest(total_after_first, F.lit(rule.threshold)).alias("window_count"),
            record_time(F.min("ms")).alias("first_seen_ts"),
        )
        .select("source_ip", window_start(rule), "window_count", "first_seen_ts")
    )


def compute_detection_delays(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each detected source's time to detection and its failure count before detection."""
    threshold_reached = F.col("running") >= rule.threshold
    block_stats = (
        _compute_running_totals(failures, rule)
        .groupBy("source_ip", "block")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("ms").alias("first_ms"),
            F.min(F.when(threshold_reached, F.col("ms"))).alias("detected_ms"),
            F.min(
                F.when(threshold_reached, F.col("in_block") - F.col("failures"))
            ).alias("before"),
        )
    )
    source_window = Window.partitionBy("source_ip").orderBy("block")
    return (
        block_stats.withColumn(
            "before",
            F.col("before") + cumulative_sum_to_offset("failures", source_window, -1),
        )
        .groupBy("source_ip")
        .agg(
            *[F.min(name).alias(name) for name in ("first_ms", "detected_ms", "before")]
        )
        .filter("detected_ms IS NOT NULL")
        .select(
            "source_ip",
            record_time(F.col("first_ms")).alias("first_failure_ts"),
            record_time(F.col("detected_ms")).alias("detected_ts"),
            F.expr("detected_ms - first_ms AS delay_ms"),
            F.col("before").alias("failures_before"),
        )
    )


def compute_peaks_by_window_type(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each source's peak count for tumbling, bucketed sliding and exact sliding windows.

    Overlap rows copied from the previous block (`lent`) see only a partial window. That cannot
    increase a maximum, so they do not need to be filtered out.
    """
    block_window = Window.partitionBy("source_ip", "block")
    exact_count = trailing_sum(
        "failures", block_window.orderBy("ms"), rule.window_seconds * 1000 - 1
    )
    bucketed_count = trailing_sum(
        "failures", block_window.orderBy("bucket"), rule.reach_seconds
    )
    tumbling_window_id = floor_div(F.col("bucket"), rule.window_seconds)
    tumbling_count = F.sum("failures").over(
        Window.partitionBy("source_ip", "block", tumbling_window_id)
    )
    return (
        _count_failures_by_millisecond(failures, rule)
        .withColumn("exact", exact_count)
        .groupBy("source_ip", "block", "bucket")
        .agg(F.sum("failures").alias("failures"), F.max("exact").alias("exact"))
        .withColumns({"tumbling": tumbling_count, "bucketed": bucketed_count})
        .groupBy("source_ip")
        .agg(
            *[
                F.max(name).alias(f"{name}_peak")
                for name in ("tumbling", "bucketed", "exact")
            ]
        )
    )


def _count_failures_by_millisecond(failures: DataFrame, rule: AlertRule) -> DataFrame:
    """Count failures per source and millisecond, in time blocks aligned to tumbling windows."""
    window_ms = rule.window_seconds * 1000
    counts = failures.groupBy("source_ip", "ms").agg(F.count("*").alias("failures"))
    counts_with_blocks = assign_overlapping_time_blocks(
        counts, "ms", window_ms, window_ms * _INSTANT_BLOCK_WINDOWS
    )
    return counts_with_blocks.withColumn("bucket", failure_bucket_start(rule))


def _compute_running_totals(failures: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute running failure counts per source and millisecond.

    `running` covers the window that ends with the row's bucket; `in_block` covers its time block.
    """
    block_window = Window.partitionBy("source_ip", "block")
    expired_count = cumulative_sum_to_offset(
        "failures", block_window.orderBy("bucket"), -rule.window_seconds
    )
    non_overlap_failures = F.when(F.col("lent") == 0, F.col("failures"))
    totals = {
        "running": cumulative_sum_to_offset("failures", block_window.orderBy("ms"))
        - expired_count,
        "in_block": cumulative_sum_to_offset(
            non_overlap_failures, block_window.orderBy("ms")
        ),
    }
    return (
        _count_failures_by_millisecond(failures, rule)
        .withColumns(totals)
        .filter("lent = 0")
    )
