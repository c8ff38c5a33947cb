"""Queries that run the stream consumers over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators.load_tests import aggregate_latency_by_minute
from knockwatch.operators.reputation import count_failures_by_source
from knockwatch.plans.end_to_end import run_dual_consumers
from knockwatch.settings import DEFAULT_RULE, AlertRule
from knockwatch.sources.outputs import publish
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import load, stream_table, table_path
from knockwatch.sources.text_files import stream_log_lines
from knockwatch.streaming.alerts import EarlyAlerts, LivePriority, LogAlerts, SpeedLayer
from knockwatch.streaming.batch_log import SummarizedAlerts
from knockwatch.streaming.consumer import Consumer
from knockwatch.streaming.counts import DistinctBucketCounts, ExpiringCounts
from knockwatch.streaming.landing import RawLanding
from knockwatch.streaming.self_expiring import SelfExpiringStore
from knockwatch.streaming.store import StoredAlerts, StoredCounts
from knockwatch.streaming.views import AttackSessions, LagMonitor, RunningView
from knockwatch.streaming.watermarked import ClosedBucketCounts, ClosedWindowAlerts


def land_stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to append-only arrival-hour partitions and count the records in each.

    Payloads are stored unmodified, even if they are not JSON, so the history can always be
    reprocessed. Payloads that cannot be decoded go to the `errors` folder.
    """
    return _run_consumer(
        RawLanding(spark, create_scratch_folder(spark, "landing")), data_dir
    )


def speed_layer_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Alert on sources that reach the threshold within a sliding five-minute window.

    There is one alert per source and window. Late failures update it, so the result is independent
    of arrival order and batch boundaries.
    """
    return _run_consumer(
        SpeedLayer(spark, create_scratch_folder(spark, "speed_layer"), rule), data_dir
    )


def stream_logs_to_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Generate sliding-window alerts directly from streaming log lines.

    No intermediate record stream is needed. Lines are timestamped with their ingestion time, since
    host clocks may be skewed by hours.
    """
    lines = stream_log_lines(spark, table_path(data_dir, "sshd_lines"))
    alerts = (
        LogAlerts(spark, create_scratch_folder(spark, "log_alerts"), rule)
        .drain(lines)
        .result()
    )
    return alerts.select("source_ip", "window_start", "window_count")


def stream_early_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Publish each alert once, as soon as the threshold is reached, with the count at that time.

    Published alerts are immutable, which suits pagers and firewalls. An alert's count may therefore
    be lower than the final window count.
    """
    alerts = _run_consumer(
        EarlyAlerts(spark, create_scratch_folder(spark, "early_alerts"), rule), data_dir
    )
    return alerts.select("source_ip", "window_start", "window_count")


def stream_closed_window_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Maintain one alert per source and window, and flag those finalized by the watermark.

    A `closed` alert is immutable, so failures more than six minutes behind the latest event time
    are excluded, as are those timestamped over a minute in the future. The consumer quarantines
    both with a reason.
    """
    consumer = ClosedWindowAlerts(
        spark, create_scratch_folder(spark, "closed_alerts"), rule
    )
    return _run_consumer(consumer, data_dir)


def stream_live_priority(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Classify each alerting source as a known offender or a new attacker as alerts arrive.

    Returns one row per source, with its latest alert, its alert count and its historical failure
    count.
    """
    history_dir = create_scratch_folder(spark, "history")
    publish(count_failures_by_source(load(spark, data_dir, "auth_events")), history_dir)
    return _run_consumer(
        LivePriority(
            spark, create_scratch_folder(spark, "priority"), history_dir, rule
        ),
        data_dir,
    )


def speed_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bucket counts in the existing keyed store, adding the stream's failures.

    Upserted rows get a refreshed `ttl`, and all other rows are unchanged. Returns all count rows
    after the upsert.
    """
    consumer = StoredCounts(spark, create_scratch_folder(spark, "store"))
    return _run_consumer(
        consumer.inherit(load(spark, data_dir, "speed_state")), data_dir
    )


def resume_alerts_from_state(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Resume alerting from the existing state store, inserting only new alerts.

    Window totals include stored counts, so an attack that spans the restart is still detected.
    Existing alerts keep their counts and have `inserted` set to false.
    """
    consumer = StoredAlerts(spark, create_scratch_folder(spark, "store"), rule)
    return _run_consumer(
        consumer.inherit(load(spark, data_dir, "speed_state")), data_dir
    )


def stream_dedup_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain bucket counts, deduplicating records from redelivered batches.

    The deduplication key is the sequence number and payload. A producer retry gets a new sequence
    number and is indistinguishable from a new failure, so it is counted.
    """
    return _run_consumer(
        DistinctBucketCounts(spark, create_scratch_folder(spark, "distinct_counts")),
        data_dir,
    )


def stream_closed_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated bucket counts and flag those finalized by the watermark.

    Every failure is accounted for: `set_aside` counts the deliveries that arrived after their
    bucket was `closed`, or whose event time is over a minute ahead of their processing time.
    """
    return _run_consumer(
        ClosedBucketCounts(spark, create_scratch_folder(spark, "closed_counts")),
        data_dir,
    )


def stream_expiring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per bucket with a six-minute state TTL, tracking late records separately.

    `too_late` counts failures processed after expiry, which shows whether the TTL is long enough.
    """
    return _run_consumer(
        ExpiringCounts(spark, create_scratch_folder(spark, "expiring_counts")), data_dir
    )


def stream_self_expiring_store(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Alert from a store that evicts expired counts and alerts, and return its contents.

    A row is evicted once any batch's processing time is at least an hour past the row's start time.
    Counts are retained as long as alerts, so late failures still update every active alert.
    """
    consumer = SelfExpiringStore(
        spark, create_scratch_folder(spark, "self_expiring"), rule
    )
    return _run_consumer(consumer, data_dir)


def stream_latency_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alerting consumer and report per-minute latency from its batch log.

    Lag is a failure's processing time minus its event time. The metrics are percentiles of
    per-batch percentiles, and are null for minutes without failures.
    """
    consumer = SummarizedAlerts(
        spark, create_scratch_folder(spark, "summarized_alerts")
    )
    return aggregate_latency_by_minute(
        consumer.drain(_read_batch_stream(spark, data_dir)).log()
    )


def stream_dual_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run landing and speed layer consumers on one stream and reconcile their failure counts.

    Each consumer has its own checkpoint and can be stopped independently. Once both have caught up,
    `landed_failed` equals `speed_failed` for every source.
    """
    return run_dual_consumers(
        _read_batch_stream(spark, data_dir), create_scratch_folder(spark, "both_layers")
    ).table


def stream_running_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-source view incrementally between batch runs.

    The result has the same columns as the batch view and covers streamed records with a source.
    """
    return _run_consumer(
        RunningView(spark, create_scratch_folder(spark, "running_view")), data_dir
    )


def stream_attack_sessions(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize each source's failures with a five-minute inactivity gap.

    Returns sessions that reach the alert threshold, including open ones. A late failure can merge
    two sessions.
    """
    return _run_consumer(
        AttackSessions(spark, create_scratch_folder(spark, "sessions"), rule), data_dir
    )


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput and consumer lag per shard and minute.

    A record's age is its processing time minus its arrival time in the stream. Steadily rising ages
    mean that the consumer is falling behind.
    """
    return _run_consumer(
        LagMonitor(spark, create_scratch_folder(spark, "lag")), data_dir
    )


def _read_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "stream_batches"), "stream_batches")


def _run_consumer(consumer: Consumer, data_dir: str) -> DataFrame:
    return consumer.drain(_read_batch_stream(consumer.spark, data_dir)).result()
