"""A detector that evicts state based on stream time, so it can run indefinitely."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.sources.increments import Increment, IncrementalTable
from knockwatch.sources.scratch import cached
from knockwatch.streaming.alerts import BUCKET_COUNTS, WindowAlerts


class SelfExpiringStore(WindowAlerts):
    """Retains each count and alert until a batch's processing time is one alert TTL past its start.

    Counts therefore outlive their `ttl`: every bucket in an unexpired alert's window is retained, so
    late failures update the alert exactly. Stream time is monotonic and expired data is not written,
    so deleted rows never reappear. Each micro-batch writes its alerts before evicting state.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        processing_times = stream.select(F.unix_seconds("handled_at").alias("clock"))
        return (
            super()
            .prepare(stream)
            .unionByName(processing_times, allowMissingColumns=True)
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        with cached(batch_df):
            stream_time = self.clock.advance(
                step, batch_df.agg(F.max("clock")).first()[0]
            )
            if stream_time is None:
                return {}
            cutoff = self._oldest_start(step)
            metrics = super().absorb(
                batch_df.filter(F.col("ms") >= cutoff * 1000), step
            )
        # A running compaction may be reading the folders that are about to be trimmed.
        self.await_upkeep()
        self.table("counts", BUCKET_COUNTS).trim(cutoff, step)
        self.table("alerts", self.alert_layout).trim(cutoff, step)
        return {"clock": stream_time, **metrics}

    def store_alerts(
        self, alerts_df: DataFrame, step: int, slots: set[int]
    ) -> Increment:
        unexpired_df = alerts_df.filter(
            F.col("window_start") >= self._oldest_start(step)
        )
        return super().store_alerts(unexpired_df, step, slots)

    def deadlines(self) -> dict[IncrementalTable, Column]:
        """Disable wall-clock expiry, which could evict counts that an unexpired alert still needs."""
        return {}

    def result(self) -> DataFrame:
        """Return all stored counts and alerts, distinguished by the `kind` column."""
        counts_df = self.counts().selectExpr(
            "source_ip", "'count'", "bucket", "fail_count", "ttl"
        )
        alert_columns = ("source_ip", "'alert'", "window_start", "window_count", "ttl")
        combined_df = counts_df.union(super().result().selectExpr(*alert_columns))
        return combined_df.toDF("source_ip", "kind", "start_second", "failures", "ttl")

    def _oldest_start(self, step: int) -> int:
        """Return the start of the oldest unexpired bucket at the stream time of `step`."""
        expired_through = self.clock.before(step + 1) - self.rule.alert_ttl_seconds
        return (
            expired_through
            - expired_through % self.rule.bucket_seconds
            + self.rule.bucket_seconds
        )
