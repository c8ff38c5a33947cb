"""Consumers that maintain incremental views of the stream: reputation, sessions and lag."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.times import MINUTE, floor_to, period_start, record_time
from knockwatch.operators.deliveries import (
    decode_batch_records,
    extract_stream_failures,
)
from knockwatch.operators.quality import has_source
from knockwatch.operators.reputation import batch_view
from knockwatch.operators.windows import merge_intervals
from knockwatch.sources.increments import IncrementalTable, TableLayout
from knockwatch.sources.views import VIEW
from knockwatch.streaming.consumer import Consumer

BURSTS = TableLayout(
    "source_ip string, period bigint, first_ms bigint, last_ms bigint, failures bigint",
    keys=("source_ip", "period"),
    combine={"first_ms": F.min, "last_ms": F.max, "failures": F.sum},
    time="period",
)
SHARD_MINUTES = TableLayout(
    "shard string, minute_start bigint, batches bigint, records bigint, aged bigint, "
    "age_sum_us decimal(38, 0), age_max_us bigint",
    keys=("shard", "minute_start"),
    combine={
        **dict.fromkeys(("batches", "records", "aged", "age_sum_us"), F.sum),
        "age_max_us": F.max,
    },
    time="minute_start",
)


class RunningView(Consumer):
    """Maintains the per-source reputation view over all records streamed so far."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = decode_batch_records(stream).filter(has_source())
        return records.select("source_ip", "status", "producer_ts")

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        table = self.table("view", VIEW)
        return table.add(
            batch_view(batch_df), step, records=sum_or_zero("total")
        ).figures

    def result(self) -> DataFrame:
        return self.table("view", VIEW).read()


class AttackSessions(Consumer):
    """Sessionizes failures and reports the sessions that reach the rule's threshold.

    A session ends after an inactivity gap of one window. Failures within a fixed period of that
    length always share a session, so the state is just one row per source and period. Periods are
    merged at read time, so a late failure can bridge two sessions without retracting stored rows.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_stream_failures(stream).select("source_ip", "ms")

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        period = period_start(F.col("ms"), self.rule.window_seconds).alias("period")
        bursts = batch_df.groupBy("source_ip", period).agg(
            F.min("ms").alias("first_ms"),
            F.max("ms").alias("last_ms"),
            F.count("*").alias("failures"),
        )
        table = self.table("bursts", BURSTS)
        return table.add(bursts, step, counted_failed=sum_or_zero("failures")).figures

    def result(self) -> DataFrame:
        max_gap_ms = self.rule.window_seconds * 1000 - 1
        bursts = self.table("bursts", BURSTS).read()
        sessions = merge_intervals(
            bursts,
            ["source_ip"],
            "first_ms",
            "last_ms",
            max_gap_ms,
            failures=F.sum("failures"),
        )
        return sessions.filter(F.col("failures") >= self.rule.threshold).select(
            "source_ip",
            record_time(F.col("first_ms")).alias("first_ts"),
            record_time(F.col("last_ms")).alias("last_ts"),
            "failures",
        )

    def deadlines(self) -> dict[IncrementalTable, Column]:
        """Periods expire after the alert TTL; longer sessions are truncated to those retained."""
        return {
            self.table("bursts", BURSTS): F.col("period") + self.rule.alert_ttl_seconds
        }


class LagMonitor(Consumer):
    """Tracks batch count, record count and record age at processing time, per shard and minute."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrivals = F.posexplode_outer("records.arrived_at").alias("place", "arrived_at")
        return stream.select("shard", "handled_at", arrivals).select(
            "shard",
            floor_to(F.unix_seconds("handled_at"), MINUTE).alias("minute_start"),
            "place",
            F.expr("unix_micros(handled_at) - unix_micros(arrived_at) AS age_us"),
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        minute_stats = batch_df.groupBy("shard", "minute_start").agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS batches"),
            F.count("place").alias("records"),
            F.count("age_us").alias("aged"),
            F.sum(F.col("age_us").cast("decimal(28, 0)")).alias("age_sum_us"),
            F.max("age_us").alias("age_max_us"),
        )
        table = self.table("minutes", SHARD_MINUTES)
        return table.add(
            minute_stats, step, age_max_ms=F.max("age_max_us") / 1000
        ).figures

    def result(self) -> DataFrame:
        minute_stats = self.table("minutes", SHARD_MINUTES).read()
        return minute_stats.selectExpr(
            "shard",
            "minute_start",
            "batches",
            "records",
            "try_divide(double(age_sum_us), aged * 1000) AS age_avg_ms",
            "age_max_us / 1000 AS age_max_ms",
        )
