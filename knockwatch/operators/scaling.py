"""Scaling tests of the batch job: run validation and speedup by cluster size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import alias_columns
from knockwatch.operators.intervals import build_active_timeline, with_active_count
from knockwatch.operators.ranking import median, compute_cumulative_counts

# Patterns for a timed step's name (node count, run index) and the two metrics the batch job prints.
STEP_NAME_PATTERN = r"^exp1-n(\d+)-run(\d+)"
ELAPSED_PATTERN = r"ELAPSED_SECONDS:\s*(\d+(?:\.\d+)?)"
RECORD_COUNT_PATTERN = r"records aggregated\s*:\s*(\d+)"


def build_node_timeline(nodes: DataFrame) -> DataFrame:
    """Build a timeline of changes in each cluster's active core node count."""
    timeline = build_active_timeline(_get_core_node_intervals(nodes), "cluster_id")
    return timeline.selectExpr("cluster_id", "at AS changed_at", "active AS nodes")


def extract_runs_with_node_counts(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Extract runs from `steps`, with the active core node count at each run's start and end."""
    parsed_cols = {
        "labelled_nodes": F.regexp_extract("step_name", STEP_NAME_PATTERN, 1).try_cast(
            "bigint"
        ),
        "run_index": F.regexp_extract("step_name", STEP_NAME_PATTERN, 2).try_cast(
            "bigint"
        ),
        "elapsed_seconds": F.regexp_extract("stdout", ELAPSED_PATTERN, 1).try_cast(
            "double"
        ),
        "records": F.regexp_extract("stdout", RECORD_COUNT_PATTERN, 1).try_cast(
            "bigint"
        ),
    }
    run_boundaries = (
        steps.dropna(subset=["started_at", "ended_at"])
        .filter(F.col("step_name").rlike(STEP_NAME_PATTERN))
        .select(
            "step_id",
            "cluster_id",
            "started_at",
            "ended_at",
            *alias_columns(**parsed_cols),
        )
        .selectExpr(
            "*", "stack(2, started_at, true, ended_at, false) AS (at, is_start)"
        )
    )
    return (
        with_active_count(run_boundaries, _get_core_node_intervals(nodes), "cluster_id")
        .groupBy("step_id", "cluster_id", "started_at")
        .agg(
            *[F.max(name).alias(name) for name in parsed_cols],
            F.expr("max(active) FILTER (WHERE is_start) AS actual_nodes_start"),
            F.expr("max(active) FILTER (WHERE NOT is_start) AS actual_nodes_end"),
        )
        .filter("elapsed_seconds IS NOT NULL")
        .selectExpr(
            "step_id",
            "cluster_id",
            "labelled_nodes",
            "run_index",
            "run_index <=> 0 AS warmup",
            "actual_nodes_start",
            "actual_nodes_end",
            "actual_nodes_start = actual_nodes_end AS stable",
            "labelled_nodes <=> actual_nodes_start AS label_correct",
            "elapsed_seconds",
            "records",
            "started_at AS started",
        )
    )


def build_exclusion_aggs(expected_records: int) -> dict[str, Column]:
    """Build aggregates that count all runs from `extract_runs_with_node_counts` by category."""
    return {
        "recovered": F.count("*"),
        "contaminated": F.count_if(~_is_valid_run()),
        "warmups": F.count_if(_is_valid_run() & F.col("warmup")),
        "usable": F.count_if(_is_valid_run() & ~F.col("warmup")),
        "record_anomalies": F.count_if(~F.col("records").eqNullSafe(expected_records)),
    }


def summarize_exclusions(runs: DataFrame, expected_records: int) -> DataFrame:
    """Compute the `build_exclusion_aggs` counts for each cluster."""
    return runs.groupBy("cluster_id").agg(
        *alias_columns(**build_exclusion_aggs(expected_records))
    )


def compute_speedups(runs: DataFrame, keep_warmups: bool = False) -> DataFrame:
    """Compute run times per cluster size, with speedup and efficiency relative to the smallest."""
    group_cols = ["cluster_id", "nodes"]
    baseline_seconds = F.first("median_seconds").over(
        Window.partitionBy("cluster_id").orderBy("nodes")
    )
    return (
        compute_cumulative_counts(
            _get_run_timings(runs, keep_warmups), group_cols, "seconds"
        )
        .groupBy(*group_cols)
        .agg(
            F.max("overall").alias("runs"),
            median("seconds").alias("median_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .withColumn("speedup", F.try_divide(baseline_seconds, "median_seconds"))
        .withColumn("efficiency", F.try_divide("speedup", "nodes"))
    )


def compute_warmup_effect(runs: DataFrame) -> DataFrame:
    """Compare the median run time per cluster size with and without warm-up runs."""
    group_cols = ["cluster_id", "nodes", "with_warmups"]
    timings = _get_run_timings(runs, keep_warmups=True).withColumn(
        "with_warmups", F.explode(F.expr("if(warmup, array(true), array(true, false))"))
    )
    return (
        compute_cumulative_counts(timings, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(F.max("overall").alias("runs"), median("seconds").alias("middle"))
        .groupBy("cluster_id", "nodes")
        .agg(
            F.expr("max(runs) - min(runs) AS warmups"),
            F.expr("max(middle) FILTER (WHERE with_warmups) AS median_with"),
            F.expr("max(middle) FILTER (WHERE NOT with_warmups) AS median_without"),
        )
        .filter("median_without IS NOT NULL")
        .withColumn("delta", F.expr("median_with - median_without"))
    )


def fit_amdahls_law(runs: DataFrame) -> DataFrame:
    """Fit seconds = serial + parallel / nodes by least squares per cluster run at several sizes."""
    total_seconds = F.expr("serial_seconds + parallel_seconds")
    # If the two terms cancel out, only floating-point error remains; avoid dividing by it.
    single_node_seconds = F.when(
        F.abs(total_seconds) > F.abs("serial_seconds") * 1e-12, total_seconds
    )
    return (
        _get_run_timings(runs, keep_warmups=False)
        .filter("nodes > 0")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("runs"),
            F.expr("regr_intercept(seconds, 1 / nodes) AS serial_seconds"),
            F.expr("regr_slope(seconds, 1 / nodes) AS parallel_seconds"),
            F.expr("min(nodes) < max(nodes) AS several_sizes"),
        )
        .filter("several_sizes")
        .drop("several_sizes")
        .withColumn(
            "serial_fraction", F.try_divide("serial_seconds", single_node_seconds)
        )
    )


def _get_core_node_intervals(nodes: DataFrame) -> DataFrame:
    return nodes.filter("node_group = 'CORE'").selectExpr(
        "cluster_id", "coalesce(ready_at, created_at) AS since", "ended_at AS until"
    )


def _is_valid_run() -> Column:
    return F.col("stable") & F.col("label_correct")


def _get_run_timings(runs: DataFrame, keep_warmups: bool) -> DataFrame:
    usable_runs = runs.filter(
        _is_valid_run() & (F.lit(keep_warmups) | ~F.col("warmup"))
    )
    return usable_runs.withColumnsRenamed(
        {"labelled_nodes": "nodes", "elapsed_seconds": "seconds"}
    )
