"""Subcommands that parse logs, maintain the landing zone and build the batch view."""

from argparse import Namespace

from pyspark.sql import SparkSession

from knockwatch.cli.options import (
    MIN_FAILED_OPTION,
    DAY,
    LOGS,
    OUTPUT,
    RECORDS,
    REQUIRED_DAY,
    TOP,
    VIEW,
    YEAR,
    ZONE,
    UsageError,
    clock,
    command,
    number,
    option,
)
from knockwatch.operators.log_lines import parse_records
from knockwatch.plans import growing_view, ingest, landing, offender_table, views
from knockwatch.plans.inputs import INVALID_RECORD_POLICIES, read_records
from knockwatch.plans.result import JobResult, listing
from knockwatch.sources.filesystem import join
from knockwatch.sources.outputs import publish, require_disjoint_paths
from knockwatch.sources.text_files import read_log_lines
from knockwatch.sources.views import read_view


@command(
    LOGS,
    option("output", "folder to append to", nargs="?"),
    option(
        "--dry-run", "count and show records, but write nothing", action="store_true"
    ),
    number("--shards", "number of shard folders", 8),
    clock("now"),
    YEAR,
    TOP,
)
def ingest_logs(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse sshd logs into JSON login records."""
    if not (args.output or args.dry_run):
        raise UsageError("give an output folder or --dry-run")
    require_disjoint_paths(spark, args.logs, args.output)
    records_df = parse_records(read_log_lines(spark, args.logs, args.clock, args.year))
    if args.dry_run:
        return ingest.write_sharded_records(records_df, None).showing(
            "first records", args.top
        )
    return ingest.write_sharded_records(records_df, args.output, args.shards)


@command(
    LOGS,
    number("--window", "window in seconds", 300),
    number("--top", "rows to report", 15),
)
def study_threshold(spark: SparkSession, args: Namespace) -> JobResult:
    """Report the largest bursts in a log to help tune the alert threshold."""
    return ingest.study_threshold(
        read_log_lines(spark, args.logs), args.window, args.top
    )


@command(
    ZONE,
    OUTPUT,
    option("--csv-out", "folder for an ordered CSV copy"),
    number("--top", "offenders to report", 10),
    DAY,
    option(
        "--on-fault",
        "what to do with faulty lines",
        choices=INVALID_RECORD_POLICIES,
        default="keep",
    ),
    option(
        "--validate-to",
        "validate first, into this folder, and publish only if that passes",
    ),
)
def batch_view(spark: SparkSession, args: Namespace) -> JobResult:
    """Build the per-source reputation view from the landing zone."""
    if args.validate_to:
        require_disjoint_paths(spark, args.validate_to, args.output, args.csv_out)
        validation_result = landing.validate(
            spark, args.zone, args.validate_to, args.day
        )
        if not validation_result.passed:
            return validation_result
    return views.build_view(
        spark, args.zone, args.output, args.csv_out, args.top, args.day, args.on_fault
    )


@command(
    option(
        "input",
        "logs or landed JSON: a file, a folder tree or a Parquet table of lines",
    ),
    OUTPUT,
    option("--format", "what the input is", choices=views.INPUT_FORMATS, default="log"),
    number("--top", "offenders to report", 10),
)
def count_sources(spark: SparkSession, args: Namespace) -> JobResult:
    """Write per-source status counts to a sorted CSV as ground truth for the view."""
    return views.count_sources(spark, args.input, args.format, args.output, args.top)


@command(ZONE, OUTPUT)
def export_counts(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the counts of complete records as tab-separated text."""
    return views.export_counts(spark, args.zone, args.output)


@command(ZONE, OUTPUT)
def reconcile(spark: SparkSession, args: Namespace) -> JobResult:
    """Check that the lenient and strict counts match."""
    return views.reconcile_views(spark, args.zone, args.output)


@command(VIEW, option("csv", "CSV counts with header, such as count-sources writes"))
def compare(spark: SparkSession, args: Namespace) -> JobResult:
    """Compare a stored view with reference counts from a CSV."""
    view_df = read_view(spark, args.view)
    return views.compare_views(
        view_df, views.read_counts_csv(spark, args.csv), ("view", "csv")
    )


@command(
    ZONE,
    option("--output", "folder for the whole lists of fields and statuses, as Parquet"),
)
def smoke_check(spark: SparkSession, args: Namespace) -> JobResult:
    """Check that landed records match the expected schema."""
    require_disjoint_paths(spark, args.zone, args.output)
    result = landing.smoke_check(spark, args.zone)
    if args.output:
        for name, df in {"fields": result.table, **result.side_tables}.items():
            publish(df, join(args.output, name))
    return result


@command(ZONE, OUTPUT, DAY)
def validate(spark: SparkSession, args: Namespace) -> JobResult:
    """Validate landed lines against the record format and write out the invalid ones."""
    return landing.validate(spark, args.zone, args.output, args.day)


@command(ZONE, OUTPUT, DAY)
def compact(spark: SparkSession, args: Namespace) -> JobResult:
    """Compact landed files into typed Parquet partitioned by day."""
    return landing.compact(spark, args.zone, args.output, args.day)


@command(
    ZONE,
    OUTPUT,
    REQUIRED_DAY,
    number("--copies", "number of copies", 100),
    option("--compression", "codec of the copies", default="none"),
)
def replicate(spark: SparkSession, args: Namespace) -> JobResult:
    """Replicate one day of landed data as input for scaling tests."""
    return landing.replicate(
        spark, args.zone, args.output, args.day, args.copies, args.compression
    )


@command(
    VIEW,
    option("--database", "database of the table", default=offender_table.DATABASE),
    option("--table", "name of the table", default=offender_table.TABLE),
    MIN_FAILED_OPTION,
    number("--limit", "offenders to report", 1000),
)
def offenders(spark: SparkSession, args: Namespace) -> JobResult:
    """Register a stored view as an external table and list its top offenders."""
    table_name = offender_table.register_view(
        spark, args.view, args.database, args.table
    )
    top_df = offender_table.get_top_offenders(
        spark, table_name, args.min_failed, args.limit
    )
    return JobResult(
        top_df, {"table": table_name, "offenders": listing(top_df, args.limit)}
    )


@command(RECORDS, option("view", "folder of the growing view"))
def start_view(spark: SparkSession, args: Namespace) -> JobResult:
    """Initialize an incremental view from historical records, for merge-day to update."""
    require_disjoint_paths(spark, args.records, args.view)
    return growing_view.start(read_records(spark, args.records), args.view)


@command(
    RECORDS,
    option("view", "folder of the growing view"),
    REQUIRED_DAY,
    number("--earlier-days", "days before it whose late records are taken in too", 1),
)
def merge_day(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge one day of records into an incremental view."""
    require_disjoint_paths(spark, args.records, args.view)
    records_df = read_records(spark, args.records)
    return growing_view.merge_day(records_df, args.view, args.day, args.earlier_days)
