"""Jobs that ingest and analyze raw sshd logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.json_lines import encode_record
from knockwatch.operators import feeds, log_lines
from knockwatch.plans.result import JobResult, collect_listings
from knockwatch.sources.outputs import rebalance_for_write, observe_metrics
from knockwatch.sources.scratch import stage_with_metrics


def write_sharded_records(
    records: DataFrame, output: str | None, num_shards: int = 8
) -> JobResult:
    """Append parsed records to `output` as JSON lines, hash-partitioned by source into `shard=N`.

    All records from a source go to the same shard, though a hot shard is written by several tasks.
    If `output` is None, this is a dry run that only counts the records.
    """
    if output is None:
        return JobResult(records, {"records parsed": records.count()})
    shard = F.pmod(F.xxhash64("source_ip"), F.lit(num_shards)).alias("shard")
    sharded = rebalance_for_write(
        records.select(shard, encode_record().alias("line")), "shard"
    )
    observed, get_metrics = observe_metrics(sharded, {"sent": F.count("*")})
    observed.write.mode("append").partitionBy("shard").text(output)
    return JobResult(records, {"records sent": get_metrics()["sent"]})


def study_threshold(
    lines: DataFrame, window_seconds: int = 300, limit: int = 15
) -> JobResult:
    """Find each source's peak failure window by log timestamp, to help tune the alert threshold."""
    windows, metrics = stage_with_metrics(
        log_lines.count_failures_by_log_window(lines, window_seconds),
        "log_windows",
        failures=sum_or_zero("failures"),
        pairs=F.count("*"),
    )
    peaks = log_lines.get_peak_windows(windows)
    rankings = {
        "busiest windows": log_lines.get_top_windows(windows, limit),
        "highest peaks": log_lines.get_top_peaks(peaks, limit),
    }
    totals = {
        "failures": metrics["failures"],
        "distinct source-window pairs": metrics["pairs"],
    }
    return JobResult(peaks, {**totals, **collect_listings(rankings, limit)})


def audit_feeds(lines: DataFrame, now: int) -> JobResult:
    """Check each host's feed for gaps up to `now` and for clock skew, parsing it only once."""
    readings, metrics = stage_with_metrics(
        feeds.readings(lines), "readings", lines=sum_or_zero("lines")
    )
    return JobResult(feeds.audit(readings, now), {"lines of sshd": metrics["lines"]})
