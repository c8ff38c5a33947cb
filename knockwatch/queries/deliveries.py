"""Batch analyses of stream deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.times import record_time
from knockwatch.operators import deliveries
from knockwatch.schemas import RECORD_COLUMNS, RECORD_FIELDS
from knockwatch.sources.scratch import stage
from knockwatch.sources.tables import load


def decode_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the batches into typed records and flag those that cannot be decoded.

    Returns one row per record, including redeliveries. `outcome` is bad_payload for invalid base64
    and bad_json for malformed JSON; field values are not validated.
    """
    records = deliveries.decode_batch_records(
        _load_batches(spark, data_dir), RECORD_FIELDS
    )
    return records.select(
        "batch_id", "record_no", "sequence_no", "outcome", *RECORD_COLUMNS
    )


def batch_handler_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch: records, failures, state store calls and latency percentiles.

    A batching consumer needs one update per source and bucket and one lookup per source, while a
    naive one needs two calls per failure. Lag is a failure's processing time minus its event time.
    """
    return deliveries.summarize_batches(_load_batches(spark, data_dir))


def newest_batch_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bucket for each batch and source.

    This is the only bucket that a batching consumer checks. `first_seen_ts` is the timestamp of its
    first failure in record order.
    """
    latest_df = deliveries.batch_buckets(_load_failures(spark, data_dir)).filter(
        "is_newest"
    )
    first_seen = record_time(F.col("first_ms")).alias("first_seen_ts")
    return latest_df.select("batch_id", "source_ip", "bucket", "fail_count", first_seen)


def replay_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alerts of a consumer that checks only the latest buckets of each batch.

    The consumer sees only the records delivered so far, so each alert includes the batch that
    raised it and the running total at that point, not the final total.
    """
    return deliveries.select_raised_alerts(
        deliveries.simulate_window_checks(_stage_batch_buckets(spark, data_dir))
    )


def missed_alerts_by_batching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected alerts that a batching consumer misses.

    Either the bucket was never the latest in a batch (never_checked), or late-arriving failures
    brought the window to the threshold only after the last check (below_threshold).
    """
    return deliveries.select_missed_alerts(
        deliveries.simulate_window_checks(_stage_batch_buckets(spark, data_dir))
    )


def batch_alert_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a batching consumer's attempted alert writes and new alerts per batch.

    The difference is the number of conditional writes rejected by the store. Batches with no
    attempts are omitted.
    """
    return deliveries.count_alert_attempts(_stage_batch_buckets(spark, data_dir))


def redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how redeliveries inflate alert window counts and flag the resulting false positives.

    `distinct_count` deduplicates records by sequence number and payload. An alert is `spurious`
    if that count is below the threshold.
    """
    return deliveries.compute_alert_inflation(_load_failures(spark, data_dir))


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each source's failures arrive.

    Lateness is measured from the maximum event time of the source's previously delivered failures.
    `beyond_ttl` counts failures that would arrive after their bucket's state has expired.
    """
    columns = ["source_ip", "handled_at", "batch_id", "record_no", "ms"]
    return deliveries.measure_out_of_order(
        stage(_load_failures(spark, data_dir).select(*columns), "failures")
    )


def shard_load_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key skew as the top source's share of the load per shard and hour.

    Records are partitioned by source, so adding shards does not fix a hot shard with a high
    `top_share`.
    """
    return deliveries.compute_shard_loads(_load_batches(spark, data_dir))


def _load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stream_batches")


def _load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.extract_stream_failures(_load_batches(spark, data_dir))


def _stage_batch_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        deliveries.batch_buckets(_load_failures(spark, data_dir)), "batch_buckets"
    )
