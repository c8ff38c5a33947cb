"""Jobs that train models and build summaries from historical records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.operators import anomalies, learning, sketches
from knockwatch.operators.alerts import (
    filter_timestamped_failures,
    filter_timestamped_records,
)
from knockwatch.plans.result import JobResult, listing
from knockwatch.sources.outputs import DYNAMIC_OVERWRITE_OPTIONS, publish
from knockwatch.sources.scratch import stage_with_metrics


def estimate_distinct(records: DataFrame, location: str) -> JobResult:
    """Overwrite the daily sketches for `records`; estimate distinct counts from all stored days."""
    daily_df = sketches.build_daily_sketches(filter_timestamped_failures(records))
    aggs = {"days": F.count("*")}
    metrics = publish(
        daily_df, location, "parquet", DYNAMIC_OVERWRITE_OPTIONS, ["day"], aggs
    )
    stored_df = records.sparkSession.read.schema(daily_df.schema).parquet(location)
    return JobResult(
        sketches.estimate_distinct_counts(stored_df), {"days sketched": metrics["days"]}
    )


def score_sources(
    records: DataFrame, verdicts: DataFrame, holdout_start: datetime
) -> JobResult:
    """Train a reputation model, score every source and evaluate on the holdout verdicts."""
    scores = learning.compute_reputation_scores(records, verdicts, holdout_start)
    return JobResult(scores.drop("label"), learning.evaluate_holdout(scores))


def group_sources(records: DataFrame, num_clusters: int = 5) -> JobResult:
    """Cluster sources by behaviour and report each cluster's size and mean."""
    clustered_df = learning.cluster_by_behaviour(records, num_clusters)
    profiles = listing(
        learning.summarize_clusters(clustered_df).orderBy("group_no"), num_clusters
    )
    return JobResult(clustered_df.select("source_ip", "group_no"), {"groups": profiles})


def score_host_rates(records: DataFrame, alarm_threshold: float = 4.0) -> JobResult:
    """Score each host's five-minute windows against its baseline rate for that time of day."""
    counts_df = anomalies.host_windows(filter_timestamped_records(records))
    scored_count = F.expr("count_if(failures > 0)")
    windows, metrics = stage_with_metrics(
        counts_df, "host_windows", windows=scored_count
    )
    return JobResult(anomalies.score_failure_rates(windows, alarm_threshold), metrics)
