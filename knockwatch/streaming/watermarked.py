"""Consumers whose results become final once a watermark has passed them.

The watermark trails the latest counted failure by the rule's `count_ttl_seconds`. Failures in a
closed bucket are excluded. So are failures whose event time is well ahead of their batch's
processing time, since one producer with clock skew would otherwise close all windows early. Both
kinds are quarantined with a reason, and results that are still open are flagged as such, so closed,
open and quarantined failures always add up to the input.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.columns import alias_columns, sum_or_zero
from knockwatch.operators.alerts import failure_bucket_start
from knockwatch.operators.deliveries import payload_digest, extract_stream_failures
from knockwatch.settings import DEFAULT_RULE, AlertRule
from knockwatch.sources.increments import TableLayout
from knockwatch.sources.scratch import cached
from knockwatch.streaming.alerts import WindowAlerts
from knockwatch.streaming.consumer import Consumer
from knockwatch.streaming.counts import DistinctBucketCounts

# Default tolerance for how far a producer's clock may run ahead of the consumer's.
CLOCK_SKEW_SECONDS = 60

EXCLUDED_FAILURES = TableLayout(
    "batch_id bigint, record_no bigint, sequence_no bigint, handled_at timestamp, "
    "source_ip string, ms bigint, reason string, payload string"
)


class WatermarkMixin(Consumer):
    """Applies a watermark before delegating to the counting consumer it is mixed into."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = DEFAULT_RULE,
        clock_skew_seconds: int = CLOCK_SKEW_SECONDS,
    ):
        super().__init__(spark, folder, rule)
        self.clock_skew_seconds = clock_skew_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_stream_failures(stream).select(
            "*", failure_bucket_start(self.rule), payload_digest()
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        exceeds_skew = (
            F.col("ms") > F.unix_millis("handled_at") + self.clock_skew_seconds * 1000
        )
        is_late = self._is_closed(F.col("bucket"), step)
        reason = F.when(exceeds_skew, "ahead_of_clock").when(
            is_late, "behind_watermark"
        )
        with cached(batch_df.withColumn("reason", reason)) as flagged_df:
            valid_df = flagged_df.filter("reason IS NULL")
            metrics = super().absorb(valid_df, step)
            self.clock.advance(step, valid_df.agg(F.max("ms")).first()[0])
            excluded_df = flagged_df.filter("reason IS NOT NULL")
            quarantined = self.table("excluded", EXCLUDED_FAILURES).add(
                excluded_df, step
            )
        return {**metrics, "set_aside": quarantined.size}

    def excluded(self) -> DataFrame:
        """Return the quarantined failures with their `reason` and payload."""
        return self.table("excluded", EXCLUDED_FAILURES).read()

    def closed_now(self, bucket: Column) -> Column:
        """Return whether the watermark of the last completed micro-batch has passed `bucket`."""
        return self._is_closed(
            bucket, self.table("excluded", EXCLUDED_FAILURES).next_step()
        )

    def _is_closed(self, bucket: Column, step: int) -> Column:
        max_event_ms = self.clock.before(step)
        closes_at = bucket + self.rule.bucket_seconds + self.rule.count_ttl_seconds
        return (
            F.lit(False) if max_event_ms is None else closes_at * 1000 <= max_event_ms
        )


class ClosedBucketCounts(WatermarkMixin, DistinctBucketCounts):
    """Deduplicated bucket counts, final once `closed`; `set_aside` counts quarantined failures."""

    def result(self) -> DataFrame:
        is_closed = self.closed_now(F.col("bucket"))
        excluded_df = self.excluded().select(
            "source_ip", failure_bucket_start(self.rule), "reason"
        )
        combined_df = (
            super().result().unionByName(excluded_df, allowMissingColumns=True)
        )
        agg_exprs = alias_columns(
            fail_count=sum_or_zero("fail_count"), set_aside=F.count("reason")
        )
        return (
            combined_df.groupBy("source_ip", "bucket")
            .agg(*agg_exprs)
            .withColumn("closed", is_closed)
        )


class ClosedWindowAlerts(WatermarkMixin, WindowAlerts):
    """Maintains one alert per source and window; alerts marked `closed` are final."""

    def result(self) -> DataFrame:
        is_closed = self.closed_now(F.col("window_start") + self.rule.reach_seconds)
        return super().result().withColumn("closed", is_closed)
