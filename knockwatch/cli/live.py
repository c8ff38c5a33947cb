"""Subcommands that consume the stream, raise alerts and serve them."""

import time
from argparse import Namespace
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from knockwatch.cli.options import (
    MIN_FAILED_OPTION,
    LOGS,
    NOW,
    OUTPUT,
    RECORDS,
    STATE,
    THRESHOLD,
    TOP,
    VIEW,
    YEAR,
    UsageError,
    clock,
    command,
    number,
    option,
    resolve_now,
)
from knockwatch.functions.times import DAY
from knockwatch.operators.serving import get_current_window_counts
from knockwatch.plans import alerts, end_to_end, serving
from knockwatch.plans.inputs import open_consumer, read_records, read_state
from knockwatch.plans.result import JobResult, listing
from knockwatch.settings import PANEL_ROWS, AlertRule
from knockwatch.sources.filesystem import FileSystem
from knockwatch.sources.messages import STREAM_FORMATS, stream_batches
from knockwatch.sources.outputs import publish, require_disjoint_paths
from knockwatch.sources.tables import read_table
from knockwatch.sources.text_files import read_log_lines, stream_log_lines
from knockwatch.sources.views import read_view
from knockwatch.streaming.alerts import EarlyAlerts, LivePriority, LogAlerts, SpeedLayer
from knockwatch.streaming.batch_log import SummarizedAlerts
from knockwatch.streaming.consumer import Consumer
from knockwatch.streaming.counts import (
    BucketCounts,
    DistinctBucketCounts,
    ExpiringCounts,
)
from knockwatch.streaming.landing import RawLanding
from knockwatch.streaming.self_expiring import SelfExpiringStore
from knockwatch.streaming.store import StoredAlerts, StoredCounts
from knockwatch.streaming.views import AttackSessions, LagMonitor, RunningView
from knockwatch.streaming.watermarked import (
    CLOCK_SKEW_SECONDS,
    ClosedBucketCounts,
    ClosedWindowAlerts,
    WatermarkMixin,
)

CONSUMERS = {
    "landing": RawLanding,
    "alerts": SpeedLayer,
    "summarized-alerts": SummarizedAlerts,
    "self-expiring": SelfExpiringStore,
    "log-alerts": LogAlerts,
    "early-alerts": EarlyAlerts,
    "closed-alerts": ClosedWindowAlerts,
    "priority": LivePriority,
    "stored-counts": StoredCounts,
    "stored-alerts": StoredAlerts,
    "counts": BucketCounts,
    "distinct-counts": DistinctBucketCounts,
    "expiring-counts": ExpiringCounts,
    "closed-counts": ClosedBucketCounts,
    "view": RunningView,
    "sessions": AttackSessions,
    "lag": LagMonitor,
}


@command(
    option("consumer", "one of %(choices)s", choices=CONSUMERS, metavar="consumer"),
    option(
        "input",
        "file or growing folder; logs for log-alerts; host:port/topic for kafka",
    ),
    option("folder", "folder for the consumer's checkpoint and tables"),
    option("--format", "what the input is", choices=STREAM_FORMATS, default="batches"),
    number("--every", "keep running with this many seconds between micro-batches"),
    number(
        "--keep", "with --every, seconds that expired state stays for late records", DAY
    ),
    number(
        "--clock-skew", "seconds a stamp may be ahead, for closed-*", CLOCK_SKEW_SECONDS
    ),
    number("--files-per-trigger", "most input files per micro-batch"),
    option(
        "--inherit",
        "Parquet export of a keyed store, for stored-counts and stored-alerts",
    ),
    option("--view", "batch view that priority takes reputation from"),
    option(
        "--output",
        "folder for the consumer's result as Parquet, once the input is consumed",
    ),
    THRESHOLD,
    MIN_FAILED_OPTION,
    clock("now"),
    YEAR,
)
def stream(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a stream consumer, resuming from its last checkpoint."""
    require_disjoint_paths(
        spark, None if args.format == "kafka" else args.input, args.folder, args.output
    )
    consumer = _build_consumer(spark, args)
    if isinstance(consumer, LogAlerts):
        df = stream_log_lines(
            spark, args.input, args.files_per_trigger, args.clock, args.year
        )
    else:
        df = stream_batches(spark, args.input, args.format, args.files_per_trigger)
    if args.every is None:
        consumer.drain(df)
    else:
        consumer.expiring(args.keep).start(df, args.every).awaitTermination()
    if args.output:
        publish(consumer.result(), args.output)
    return JobResult(consumer.result(), {"folder": args.folder})


@command(RECORDS, option("alerts", "folder of the alert table"), THRESHOLD)
def backfill(spark: SparkSession, args: Namespace) -> JobResult:
    """Backfill alerts by applying the live alert rule to historical records."""
    require_disjoint_paths(spark, args.records, args.alerts)
    records_df = read_records(spark, args.records)
    return alerts.backfill_alerts(records_df, args.alerts, AlertRule(args.threshold))


@command(option("folder", "folder of a stopped consumer"), NOW)
def purge(spark: SparkSession, args: Namespace) -> JobResult:
    """Delete the expired state of a consumer."""
    consumer = open_consumer(spark, args.folder)
    remaining = consumer.purge(resolve_now(args))
    superseded = [{"path": path} for path in consumer.superseded()]
    return JobResult(
        consumer.result(), {"rows remaining": remaining, "safe to delete": superseded}
    )


@command(
    STATE,
    option("sources", "addresses to look up, if not all", nargs="*"),
    NOW,
    THRESHOLD,
    TOP,
)
def lookup(spark: SparkSession, args: Namespace) -> JobResult:
    """Read the current five-minute failure counts from the stored state."""
    now = resolve_now(args)
    rule = AlertRule(args.threshold)
    counts_df = get_current_window_counts(
        read_state(spark, args.state, now), now, rule, args.sources
    )
    sorted_df = counts_df.orderBy(F.desc("window_count"), "source_ip")
    return JobResult(counts_df, {"windows": listing(sorted_df, args.top)})


@command(
    VIEW,
    STATE,
    option("--output", "folder for the whole list, as Parquet"),
    NOW,
    MIN_FAILED_OPTION,
    TOP,
)
def serve(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge reputation and live alerts into the ranked offender list."""
    require_disjoint_paths(spark, args.view, args.state, args.output)
    now = resolve_now(args)
    view_df = read_view(spark, args.view)
    state_df = read_state(spark, args.state, now)
    result = serving.serve_offenders(view_df, state_df, now, args.min_failed, args.top)
    if args.output:
        publish(result.table, args.output)
    return result


@command(
    VIEW,
    STATE,
    OUTPUT,
    NOW,
    MIN_FAILED_OPTION,
    number("--rows", "rows per panel", PANEL_ROWS),
    number("--every", "keep running with this many seconds between refreshes"),
)
def dashboard(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the data for each dashboard panel as JSON."""
    require_disjoint_paths(spark, args.view, args.state, args.output)
    with closing(
        serving.Dashboard(spark, args.output, args.min_failed, args.rows)
    ) as panels:
        while True:
            now = resolve_now(args)
            view_df, state_df = read_view(spark, args.view), read_state(
                spark, args.state, now
            )
            result = panels.refresh(view_df, state_df, now)
            if args.every is None:
                return result
            time.sleep(args.every)


@command(
    LOGS,
    OUTPUT,
    NOW,
    number(
        "--last-batch-run",
        "epoch second up to which the view reaches, if not the present",
    ),
    option(
        "--feed",
        "name under which each line of these logs lands once, if not their path",
    ),
    THRESHOLD,
    MIN_FAILED_OPTION,
    clock("log"),
    YEAR,
)
def run_all(spark: SparkSession, args: Namespace) -> JobResult:
    """Run the end-to-end pipeline: landing, batch view, alerts and offender classification."""
    require_disjoint_paths(spark, args.logs, args.output)
    lines_df = read_log_lines(spark, args.logs, args.clock, args.year)
    now = resolve_now(args)
    batch_cutoff = now if args.last_batch_run is None else args.last_batch_run
    feed = args.feed or FileSystem(spark, args.logs).uri(args.logs)
    return end_to_end.run_all_layers(
        lines_df,
        args.output,
        now,
        batch_cutoff,
        feed,
        AlertRule(args.threshold),
        args.min_failed,
    )


def _build_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    consumer_cls = CONSUMERS[args.consumer]
    rule = AlertRule(args.threshold)
    if (consumer_cls is LivePriority) != bool(args.view):
        raise UsageError("--view goes with the priority consumer, which needs it")
    if args.inherit and not issubclass(consumer_cls, StoredCounts):
        raise UsageError("--inherit goes with stored-counts and stored-alerts")
    if (
        consumer_cls in (DistinctBucketCounts, ClosedBucketCounts)
        and args.format == "records"
    ):
        raise UsageError(
            f"{args.consumer} needs sequence numbers, which plain records lack"
        )
    if consumer_cls is LivePriority:
        return LivePriority(spark, args.folder, args.view, rule, args.min_failed)
    if issubclass(consumer_cls, WatermarkMixin):
        return consumer_cls(spark, args.folder, rule, args.clock_skew)
    consumer = consumer_cls(spark, args.folder, rule)
    if args.inherit:
        consumer.inherit(read_table(spark, args.inherit, "speed_state"))
    return consumer
