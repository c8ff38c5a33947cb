"""The end-to-end pipeline, and reconciliation of its batch and speed layers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.times import record_time
from knockwatch.operators import quality, serving
from knockwatch.operators.alerts import to_store_rows, filter_timestamped_failures
from knockwatch.plans.alerts import backfill_alerts
from knockwatch.plans.loads import IncrementalLogLoader
from knockwatch.plans.result import JobResult, listing
from knockwatch.plans.views import store_view
from knockwatch.session import run_concurrently
from knockwatch.settings import DEFAULT_RULE, MIN_FAILED, PANEL_ROWS, AlertRule
from knockwatch.sources.filesystem import join
from knockwatch.sources.landing import read_landing
from knockwatch.sources.outputs import publish
from knockwatch.sources.scratch import stage_with_metrics
from knockwatch.streaming.consumer import drain_concurrently
from knockwatch.streaming.counts import BucketCounts
from knockwatch.streaming.landing import JsonLinesLanding


def run_all_layers(
    lines: DataFrame,
    base_path: str,
    now: int,
    last_batch_run: int,
    feed: str = "logs",
    rule: AlertRule = DEFAULT_RULE,
    min_failed: int = MIN_FAILED,
) -> JobResult:
    """Ingest log lines under `base_path`, build the batch view and alerts, and merge the two.

    The view covers records read before `last_batch_run` (epoch seconds). Only lines not yet loaded
    from `feed` are ingested, so reruns are idempotent and appended logs load incrementally.
    """
    spark = lines.sparkSession
    landing_path = join(base_path, "landing")
    loader = IncrementalLogLoader(spark, join(base_path, "loads"), landing_path)
    new_record_count = loader.land_new(lines, feed)
    landed = quality.decode_landing_records(read_landing(spark, landing_path))
    batch_records = landed.filter(
        F.col("producer_ts") < record_time(F.lit(last_batch_run * 1000))
    )
    (view, totals), backfill_result = run_concurrently(
        spark,
        partial(store_view, batch_records, join(base_path, "view")),
        partial(backfill_alerts, loader.records(), join(base_path, "alerts"), rule),
    )
    live_alerts = serving.live_alerts(to_store_rows(backfill_result.table), now)
    merged = serving.merge_offenders(
        view, serving.get_latest_alerts(live_alerts), min_failed
    )
    offenders = merged.select(
        "source_ip", "category", "failed", "window_start", "window_count"
    )
    output = join(base_path, "offenders")
    metrics = publish(offenders, output, figures={"offenders": F.count("*")})
    published = spark.read.schema(offenders.schema).parquet(output)
    report = {
        "records landed": new_record_count,
        "records in the view": totals["records"],
        **backfill_result.report,
        **metrics,
        "most urgent": listing(
            published.orderBy(*serving.urgency_sort_order()), PANEL_ROWS
        ),
    }
    return JobResult(published, report)


def run_dual_consumers(
    stream: DataFrame, base_path: str, rule: AlertRule = DEFAULT_RULE
) -> JobResult:
    """Land and count `stream` in two independent queries, then reconcile failures per source."""
    spark = stream.sparkSession
    landing_consumer = JsonLinesLanding(spark, join(base_path, "landing"))
    count_consumer = BucketCounts(spark, join(base_path, "speed"), rule)
    drain_concurrently(stream, landing_consumer, count_consumer)

    landed = quality.decode_landing_records(
        read_landing(spark, landing_consumer.folder)
    ).filter(quality.has_source())
    failures = filter_timestamped_failures(landed).select("source_ip")
    combined = failures.unionByName(count_consumer.result(), allowMissingColumns=True)
    comparison = combined.groupBy("source_ip").agg(
        F.expr("count_if(bucket IS NULL) AS landed_failed"),
        sum_or_zero("fail_count").alias("speed_failed"),
        F.count("bucket").alias("buckets"),
    )
    mismatch_count = F.expr("count_if(landed_failed <> speed_failed)")
    staged, metrics = stage_with_metrics(
        comparison, "both_layers", sources=mismatch_count
    )
    return JobResult(
        staged,
        {"sources that differ": metrics["sources"]},
        passed=not metrics["sources"],
    )
