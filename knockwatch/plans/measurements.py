"""Jobs that turn the raw output of scaling and load tests into CSV reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knockwatch.operators import load_tests, scaling
from knockwatch.plans.result import JobResult
from knockwatch.schemas import (
    LOAD_REPORT_SCHEMA,
    SCALING_RUNS_SCHEMA,
    SCALING_SUMMARY_SCHEMA,
)
from knockwatch.sources.outputs import CSV, publish, read_csv, require_disjoint_paths
from knockwatch.sources.scratch import stage, stage_with_metrics

_SUMMARY_DECIMALS = {
    "median_seconds": 2,
    "min_seconds": 2,
    "max_seconds": 2,
    "speedup": 3,
    "efficiency": 3,
}


def recover_runs(
    steps: DataFrame, nodes: DataFrame, csv_output: str, expected_records: int
) -> JobResult:
    """Write all scaling test runs to CSV, sorted by start time, and report exclusion counts."""
    exclusion_aggs = scaling.build_exclusion_aggs(expected_records)
    runs, metrics = stage_with_metrics(
        scaling.extract_runs_with_node_counts(steps, nodes), "runs", **exclusion_aggs
    )
    _write_csv(runs.orderBy("started", "step_id"), csv_output, SCALING_RUNS_SCHEMA, {})
    return JobResult(runs.drop("started"), metrics)


def summarize_runs(
    spark: SparkSession, runs_csv: str, csv_output: str, keep_warmups: bool = False
) -> JobResult:
    """Write median runtime, speedup and efficiency per cluster size; only the CSV is rounded."""
    require_disjoint_paths(spark, runs_csv, csv_output)
    runs = read_csv(spark, runs_csv, SCALING_RUNS_SCHEMA).fillna(0, "cluster_id")
    summary, metrics = stage_with_metrics(
        scaling.compute_speedups(runs, keep_warmups),
        "summary",
        sizes=F.count("*"),
        runs=F.sum("runs"),
    )
    sorted_df = summary.orderBy("nodes", "cluster_id")
    _write_csv(sorted_df, csv_output, SCALING_SUMMARY_SCHEMA, _SUMMARY_DECIMALS)
    return JobResult(summary, metrics)


def report_load_test(
    tiers: DataFrame, datapoints: DataFrame, logs: DataFrame, csv_output: str
) -> JobResult:
    """Write throughput, backlog and latency per tier; only the CSV is rounded, to one decimal."""
    report, metrics = stage_with_metrics(
        load_tests.build_tier_report(
            tiers, datapoints, stage(load_tests.batch_lags(logs), "batch_lags")
        ),
        "load_report",
        tiers=F.count("*"),
        unmeasured=F.expr("count_if(incoming_records IS NULL)"),
    )
    decimals = {name: 1 for name, dtype in report.dtypes if dtype == "double"}
    _write_csv(report.orderBy("tier_id"), csv_output, LOAD_REPORT_SCHEMA, decimals)
    return JobResult(report, metrics)


def _write_csv(
    df: DataFrame, path: str, schema: str, decimals: Mapping[str, int]
) -> None:
    rounded_df = df.withColumns(
        {name: F.bround(name, scale) for name, scale in decimals.items()}
    )
    publish(rounded_df.select(*StructType.fromDDL(schema).names), path, "csv", CSV)
