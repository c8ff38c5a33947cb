"""Batch jobs that compute alerts from historical records rather than from the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.operators.alerts import (
    build_threshold_alerts,
    filter_timestamped_failures,
    count_failures_by_window,
)
from knockwatch.plans.result import JobResult
from knockwatch.settings import DEFAULT_RULE, AlertRule
from knockwatch.sources.outputs import observe_metrics
from knockwatch.sources.tables import read_alerts
from knockwatch.sources.versions import VersionedOutput


def backfill_alerts(
    records: DataFrame, location: str, rule: AlertRule = DEFAULT_RULE
) -> JobResult:
    """Upsert alerts computed from `records` into the alert table at `location`.

    The table has one row per source and window. An existing alert is updated if its window has
    gained failures, and is retained if `records` no longer covers that window.
    """
    spark = records.sparkSession
    versions = VersionedOutput(records.sparkSession, location)
    computed_alerts = build_threshold_alerts(
        count_failures_by_window(filter_timestamped_failures(records), rule), rule
    )
    merged = computed_alerts.withColumn("stored_count", F.lit(None).cast("bigint"))
    if versions.current():
        existing_alerts = read_alerts(spark, location).withColumn(
            "stored_count", F.col("window_count")
        )
        merged = (
            merged.unionByName(existing_alerts)
            .groupBy("source_ip", "window_start")
            .agg(
                F.min("first_seen_ts").alias("first_seen_ts"),
                *[
                    F.max(name).alias(name)
                    for name in ("window_count", "ttl", "stored_count")
                ],
            )
        )
    metric_exprs = {
        "alerts added": F.expr("count_if(stored_count IS NULL)"),
        "alerts revised": F.expr("count_if(window_count > stored_count)"),
    }
    observed, get_metrics = observe_metrics(merged, metric_exprs)
    with versions.new() as version_path:
        observed.select(*computed_alerts.columns).write.parquet(version_path)
    return JobResult(read_alerts(spark, location), dict(get_metrics()))
