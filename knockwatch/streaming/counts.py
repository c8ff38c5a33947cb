"""Consumers that count failures per source and bucket: all, deduplicated or on-time only."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.operators.alerts import failure_bucket_start, expiring_counts
from knockwatch.operators.deliveries import payload_digest, extract_stream_failures
from knockwatch.sources.increments import IncrementalTable, TableLayout
from knockwatch.sources.scratch import cached
from knockwatch.streaming.alerts import BUCKET_COUNTS
from knockwatch.streaming.consumer import Consumer

SEEN_FAILURES = TableLayout(
    "source_ip string, bucket bigint, ms bigint, sequence_no bigint, digest binary",
    keys=("sequence_no", "digest"),
    time="bucket",
)
TIMELY_AND_LATE_COUNTS = TableLayout(
    "source_ip string, bucket bigint, fail_count bigint, too_late bigint",
    keys=("source_ip", "bucket"),
    combine={"fail_count": F.sum, "too_late": F.sum},
    time="bucket",
)
LIVE_COUNTS = TableLayout(
    "source_ip string, bucket bigint, fail_count bigint, ttl bigint"
)
LATE_RECORDS = TableLayout(
    "batch_id bigint, record_no bigint, sequence_no bigint, handled_at timestamp, payload string"
)


class BucketCounts(Consumer):
    """Counts every delivered failure, including duplicates and late arrivals."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_stream_failures(stream).select("source_ip", "ms")

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        batch_counts = expiring_counts(batch_df, self.rule)
        counts_table = self.table("counts", BUCKET_COUNTS)
        return counts_table.add(
            batch_counts, step, counted_failed=sum_or_zero("fail_count")
        ).figures

    def result(self) -> DataFrame:
        counts_df = self.table("counts", BUCKET_COUNTS).read()
        return counts_df.select("source_ip", "bucket", "fail_count")

    def deadlines(self) -> dict[IncrementalTable, Column]:
        return {self.table("counts", BUCKET_COUNTS): F.col("ttl")}


class DistinctBucketCounts(BucketCounts):
    """Counts failures deduplicated by sequence number and payload, however late a duplicate is.

    Identical payloads fall in the same bucket, so a micro-batch is compared only with the failures
    already seen in its own time slots.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_stream_failures(stream).select(
            "source_ip",
            failure_bucket_start(self.rule),
            "ms",
            "sequence_no",
            payload_digest(),
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        seen_table = self.table("seen", SEEN_FAILURES)
        with cached(
            batch_df.select("source_ip", "bucket", "ms", *SEEN_FAILURES.keys)
        ) as failures:
            inserted = seen_table.add_absent(
                failures.distinct(), step, seen_table.slots_of(failures)
            )
        return super().absorb(inserted.rows, step)

    def deadlines(self) -> dict[IncrementalTable, Column]:
        ttl = F.col("bucket") + self.rule.count_ttl_seconds
        return {**super().deadlines(), self.table("seen", SEEN_FAILURES): ttl}


class ExpiringCounts(Consumer):
    """Maintains live counts with a TTL and quarantines failures whose bucket had already expired.

    Lateness depends only on the processing time of a failure's own batch, never on earlier input.
    Live state expires by the latest processing time of any batch so far, with or without failures,
    so an expired bucket remains only in the result and never re-enters the live state.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        handled_seconds = F.unix_seconds("handled_at")
        is_expired = (
            handled_seconds
            >= failure_bucket_start(self.rule) + self.rule.count_ttl_seconds
        )
        record_struct = F.struct(
            "batch_id", "record_no", "sequence_no", "handled_at", "payload"
        )
        failures = extract_stream_failures(stream).select(
            "source_ip",
            failure_bucket_start(self.rule),
            F.when(is_expired, record_struct).alias("late"),
        )
        return failures.unionByName(
            stream.select(handled_seconds.alias("clock")), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        with cached(batch_df):
            stream_time = self.clock.advance(
                step, batch_df.agg(F.max("clock")).first()[0]
            )
            late_df = batch_df.filter("late IS NOT NULL").select("late.*")
            quarantined = self.table("late", LATE_RECORDS).add(late_df, step)
            batch_counts = (
                batch_df.filter("bucket IS NOT NULL")
                .groupBy("source_ip", "bucket")
                .agg(
                    F.expr("count_if(late IS NULL) AS fail_count"),
                    F.expr("count(late) too_late"),
                )
            )
            increment = self.table("counts", TIMELY_AND_LATE_COUNTS).add(
                batch_counts, step
            )
        live = self.table("live", LIVE_COUNTS).replace(
            self._alive(increment.rows, stream_time or 0), step
        )
        return {
            "clock": stream_time,
            "too_late": quarantined.size,
            "live_buckets": live.size,
        }

    def deadlines(self) -> dict[IncrementalTable, Column]:
        return {self.table("live", LIVE_COUNTS): F.col("ttl")}

    def result(self) -> DataFrame:
        return self.table("counts", TIMELY_AND_LATE_COUNTS).read()

    def live_state(self) -> DataFrame:
        """Return the counts that have not expired."""
        return self.table("live", LIVE_COUNTS).read()

    def late_records(self) -> DataFrame:
        """Return the raw records of failures processed after their bucket expired."""
        return self.table("late", LATE_RECORDS).read()

    def _alive(self, batch_counts: DataFrame, stream_time: int) -> DataFrame:
        ttl = F.col("bucket") + self.rule.count_ttl_seconds
        return (
            self.live_state()
            .unionByName(batch_counts, allowMissingColumns=True)
            .filter(ttl > stream_time)
            .groupBy("source_ip", "bucket")
            .agg(F.sum("fail_count").alias("fail_count"), ttl.alias("ttl"))
        )
