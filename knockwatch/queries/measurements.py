"""Queries over the output of scaling tests and load tests."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import load_tests, scaling
from knockwatch.plans import measurements
from knockwatch.queries.snapshot import BENCHMARK_RECORDS
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import load


def recover_scaling_runs(
    spark: SparkSession, data_dir: str, expected_records: int = BENCHMARK_RECORDS
) -> DataFrame:
    """Reconstruct scaling runs from step output and validate them against active node counts.

    A step's name only gives the intended node count. A run is `stable` if its start and end node
    counts match, and `label_correct` if it started with the intended count.
    """
    output_dir = create_scratch_folder(spark, "runs_csv")
    return measurements.recover_runs(
        *_load_cluster_tables(spark, data_dir), output_dir, expected_records
    ).table


def summarize_scaling(
    spark: SparkSession, data_dir: str, keep_warmups: bool = False
) -> DataFrame:
    """Report median run time, speedup and efficiency per cluster size from the valid runs.

    Speedup is measured against the cluster's smallest size, and efficiency is speedup per node. The
    runs are round-tripped through the same CSV export that `recover_scaling_runs` writes.
    """
    runs_dir = create_scratch_folder(spark, "runs_csv")
    output_dir = create_scratch_folder(spark, "summary_csv")
    measurements.recover_runs(
        *_load_cluster_tables(spark, data_dir), runs_dir, BENCHMARK_RECORDS
    )
    return measurements.summarize_runs(spark, runs_dir, output_dir, keep_warmups).table


def scaling_run_exclusions(
    spark: SparkSession, data_dir: str, expected_records: int = BENCHMARK_RECORDS
) -> DataFrame:
    """Count the recovered, excluded and usable runs per cluster.

    A run is contaminated if it did not start and end with the intended node count. Runs with an
    unexpected record count are reported as anomalies, but not excluded.
    """
    return scaling.summarize_exclusions(_runs(spark, data_dir), expected_records)


def warmup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how far warm-up runs would shift the median at each cluster size.

    Run 0 starts with cold caches. A `delta` near zero means that excluding it has little effect.
    """
    return scaling.compute_warmup_effect(_runs(spark, data_dir))


def fit_scaling_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cluster's run time into serial and parallel components.

    Fits Amdahl's law to the valid runs. `serial_seconds` is the lower bound for any node count.
    """
    return scaling.fit_amdahls_law(_runs(spark, data_dir))


def active_nodes_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each cluster's active core node count over time.

    Returns one row per change in the count, which shows when a resize or a lost node affected a
    test.
    """
    return scaling.build_node_timeline(load(spark, data_dir, "cluster_nodes"))


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer's throughput, backlog and latency for each load tier.

    Metrics are published with a delay, so each tier's time range is padded at both ends. Lag
    percentiles are computed over per-batch percentiles, not over individual records.
    """
    table_names = ("load_tiers", "metric_points", "handler_logs")
    tables = [load(spark, data_dir, name) for name in table_names]
    return measurements.report_load_test(
        *tables, create_scratch_folder(spark, "load_csv")
    ).table


def saturation_knee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deployment's saturation point and highest sustained rate.

    `knee_rate` is the lowest target rate that was not achieved, and `sustained_rate` is the highest
    at which no backlog built up.
    """
    tiers_df = load(spark, data_dir, "load_tiers")
    metrics_df = load(spark, data_dir, "metric_points")
    return load_tests.find_saturation_rates(tiers_df, metrics_df)


def metric_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw service metrics into one-minute statistics for charting.

    Returns one row per deployment, metric and minute with at least one finite value.
    """
    return load_tests.aggregate_metrics_by_minute(
        load(spark, data_dir, "metric_points")
    )


def store_call_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many store calls batching saves, based on the consumer's logs.

    Only batch summary messages contribute. `saving_factor` is the ratio of calls needed without
    batching to calls actually made.
    """
    return load_tests.compute_call_savings(load(spark, data_dir, "handler_logs"))


def _load_cluster_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "cluster_steps"), load(
        spark, data_dir, "cluster_nodes"
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.extract_runs_with_node_counts(*_load_cluster_tables(spark, data_dir))
