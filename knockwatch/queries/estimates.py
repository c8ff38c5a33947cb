"""Approximate aggregation and machine learning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import sketches
from knockwatch.operators.deliveries import extract_stream_failures
from knockwatch.plans import models
from knockwatch.queries.snapshot import HELD_OUT_FROM
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import load


def approx_distinct_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct failing sources and account names from stored daily sketches.

    Daily distinct counts are not additive, but their sketches are mergeable. The row for period
    'all' is computed by merging the sketches, without rescanning the history.
    """
    records = load(spark, data_dir, "auth_events")
    return models.estimate_distinct(
        records, create_scratch_folder(spark, "sketches")
    ).table


def approx_record_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record-level latency percentiles for each shard.

    Percentiles of batch percentiles overweight small batches, so this query weights every failure
    equally. The count and the maximum are exact.
    """
    return sketches.estimate_lag_percentiles(
        extract_stream_failures(load(spark, data_dir, "stream_batches"))
    )


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (sources with at least 0.5% of all failures) in constant memory.

    There are no false negatives, and no source below 0.4% is reported. The estimation error is at
    most 0.1% of the total failure count.
    """
    return sketches.find_heavy_hitters(load(spark, data_dir, "auth_events"))


def score_source_reputation(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train a model on analyst verdicts and score how likely each source is to be an attacker.

    The model uses only behavioural features, so it also detects attackers with few failures.
    Verdicts from `held_out_from` onwards are held out of training and used for evaluation.
    """
    records = load(spark, data_dir, "auth_events")
    verdicts = load(spark, data_dir, "source_verdicts")
    return models.score_sources(records, verdicts, held_out_from).table


def group_source_behaviour(
    spark: SparkSession, data_dir: str, groups: int = 5
) -> DataFrame:
    """Cluster sources by behaviour using k-means.

    Clustering on status and account name counts tends to separate staff, scanners, and low- and
    high-volume brute-force attackers. Cluster IDs are arbitrary.
    """
    return models.group_sources(load(spark, data_dir, "auth_events"), groups).table


def anomalous_rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's five-minute windows against its time-of-day baseline failure rate.

    A fixed threshold is too low for a busy host and too high for a quiet one. `score` is the number
    of standard deviations above the baseline. Windows without failures are omitted.
    """
    return models.score_host_rates(load(spark, data_dir, "auth_events")).table
