"""Subcommands for model scoring, performance tests and named queries."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from knockwatch.cli.options import OUTPUT, RECORDS, TOP, command, number, option
from knockwatch.plans import measurements, models
from knockwatch.plans.inputs import read_consumer_log, read_records
from knockwatch.plans.result import JobResult
from knockwatch.queries.catalog import discover_queries
from knockwatch.sources.outputs import publish, require_disjoint_paths
from knockwatch.sources.tables import read_table


@command(
    RECORDS,
    option("verdicts", "Parquet table of analysts' verdicts"),
    OUTPUT,
    number(
        "held_out_from",
        "epoch second from which verdicts test the scores and do not teach",
    ),
)
def score_sources(spark: SparkSession, args: Namespace) -> JobResult:
    """Train on analyst verdicts and score how likely each source is to be an attacker."""
    require_disjoint_paths(spark, args.records, args.verdicts, args.output)
    verdicts_df = read_table(spark, args.verdicts, "source_verdicts")
    holdout_start = datetime.fromtimestamp(args.held_out_from, UTC)
    result = models.score_sources(
        read_records(spark, args.records), verdicts_df, holdout_start
    )
    return _write_result(result, args.output)


@command(RECORDS, OUTPUT, number("--groups", "number of groups", 5))
def group_sources(spark: SparkSession, args: Namespace) -> JobResult:
    """Cluster sources by behavior."""
    require_disjoint_paths(spark, args.records, args.output)
    result = models.group_sources(read_records(spark, args.records), args.groups)
    return _write_result(result, args.output)


@command(
    RECORDS,
    OUTPUT,
    option("--alarm-score", "score that is anomalous", type=float, default=4),
)
def score_rates(spark: SparkSession, args: Namespace) -> JobResult:
    """Score each host's five-minute windows against its baseline failure rate."""
    require_disjoint_paths(spark, args.records, args.output)
    result = models.score_host_rates(
        read_records(spark, args.records), args.alarm_score
    )
    return _write_result(result, args.output)


@command(RECORDS, OUTPUT, TOP)
def sketch_days(spark: SparkSession, args: Namespace) -> JobResult:
    """Store daily sketches, and estimate distinct sources and account names from all of them."""
    require_disjoint_paths(spark, args.records, args.output)
    result = models.estimate_distinct(read_records(spark, args.records), args.output)
    return result.showing("latest estimates", args.top, F.desc("period"))


@command(
    option("steps", "Parquet table of cluster steps"),
    option("nodes", "Parquet table of cluster nodes"),
    OUTPUT,
    number("expected_records", "records that every run should have aggregated"),
)
def recover_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Reconstruct scaling test runs from step output and write them as CSV."""
    require_disjoint_paths(spark, args.steps, args.nodes, args.output)
    steps_df = read_table(spark, args.steps, "cluster_steps")
    nodes_df = read_table(spark, args.nodes, "cluster_nodes")
    return measurements.recover_runs(
        steps_df, nodes_df, args.output, args.expected_records
    )


@command(
    option("runs", "CSV of recovered runs"),
    OUTPUT,
    option("--keep-warmups", "count warm-up runs too", action="store_true"),
    TOP,
)
def summarize_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Write median time, speedup and efficiency per cluster size, as CSV."""
    summary = measurements.summarize_runs(
        spark, args.runs, args.output, args.keep_warmups
    )
    return summary.showing("first sizes", args.top, "cluster_id", "nodes")


@command(
    option("tiers", "Parquet table of load tiers"),
    option("points", "Parquet table of metric points"),
    option(
        "logs", "Parquet table of handler logs, or the log files of an alerts consumer"
    ),
    OUTPUT,
    number("--deployment", "id of the deployment that log files are from", 0),
    TOP,
)
def load_report(spark: SparkSession, args: Namespace) -> JobResult:
    """Write throughput, backlog and latency per load tier, as CSV."""
    require_disjoint_paths(spark, args.tiers, args.points, args.logs, args.output)
    tiers_df = read_table(spark, args.tiers, "load_tiers")
    metrics_df = read_table(spark, args.points, "metric_points")
    logs_df = read_consumer_log(spark, args.logs, args.deployment)
    report = measurements.report_load_test(tiers_df, metrics_df, logs_df, args.output)
    return report.showing("first tiers", args.top, "tier_id")


@command(
    option("name", "one of %(choices)s", choices=discover_queries(), metavar="name"),
    option("data_dir", "folder that holds the input tables"),
    option("--output", "folder for the whole result, as Parquet"),
    TOP,
)
def query(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a named query over a data directory."""
    require_disjoint_paths(spark, args.data_dir, args.output)
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        publish(result_df, args.output)
        result_df = spark.read.schema(result_df.schema).parquet(args.output)
    sort_columns = ["rank_no"] if "rank_no" in result_df.columns else []
    return JobResult(result_df).showing(args.name, args.top, *sort_columns)


def _write_result(result: JobResult, output: str) -> JobResult:
    publish(result.table, output)
    return result
