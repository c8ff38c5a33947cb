"""Detection of attack patterns that per-source failure counts miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.times import DAY, HOUR, floor_div, period_start, record_time
from knockwatch.operators.alerts import (
    failure_bucket_start,
    filter_timestamped_failures,
    filter_timestamped_records,
    window_start,
)
from knockwatch.operators.components import connected_components
from knockwatch.operators.ranking import get_top_n_per_group
from knockwatch.operators.windows import assign_overlapping_time_blocks, trailing_sum
from knockwatch.settings import DEFAULT_RULE, MIN_FAILED, AlertRule


def detect_credential_stuffing(
    failures: DataFrame, min_usernames: int = 20, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Find sliding windows where a source failed with at least `min_usernames` distinct usernames.

    An attempt counts only in windows that exclude the previous attempt with the same username.
    Each bucket stores how many of its attempts qualify at every possible bucket age, and a window
    sums the entries for its buckets' current ages. This gives a distinct count without
    materializing a set of usernames.
    """
    lookback_seconds = rule.reach_seconds
    block_seconds = max(DAY, rule.window_seconds)
    username_window = Window.partitionBy("source_ip", "user_name", "block").orderBy(
        "bucket"
    )
    sliding_window = (
        Window.partitionBy("source_ip", "block")
        .orderBy("bucket")
        .rangeBetween(-lookback_seconds, 0)
    )
    new_by_age = [
        F.expr(
            f"count(if(since_previous <= {lookback_seconds - age}, NULL, user_name))"
        )
        for age in range(0, rule.window_seconds, rule.bucket_seconds)
    ]

    def add_new_usernames(acc: Column, entry: Column) -> Column:
        age = floor_div(F.col("bucket") - entry["bucket"], rule.bucket_seconds)
        return acc + entry["new_by_age"][age]

    attempt_counts = failures.groupBy(
        "source_ip", "user_name", failure_bucket_start(rule)
    ).count()
    buckets = (
        assign_overlapping_time_blocks(
            attempt_counts, "bucket", lookback_seconds, block_seconds
        )
        .withColumn(
            "since_previous", F.col("bucket") - F.lag("bucket").over(username_window)
        )
        .filter("lent = 0")
        .groupBy("source_ip", "bucket")
        .agg(
            F.sum("count").alias("fail_count"), F.array(*new_by_age).alias("new_by_age")
        )
    )
    return (
        assign_overlapping_time_blocks(
            buckets, "bucket", lookback_seconds, block_seconds
        )
        .withColumn("failures", F.sum("fail_count").over(sliding_window))
        .withColumn(
            "buckets",
            F.collect_list(F.struct("bucket", "new_by_age")).over(sliding_window),
        )
        .filter((F.col("lent") == 0) & (F.col("failures") >= min_usernames))
        .withColumn(
            "user_names", F.aggregate("buckets", F.expr("0L"), add_new_usernames)
        )
        .filter(F.col("user_names") >= min_usernames)
        .select("source_ip", window_start(rule), "failures", "user_names")
    )


def detect_logins_after_failures(
    records: DataFrame, min_failures: int = 50, lookback_seconds: int = HOUR
) -> DataFrame:
    """Find accepted logins whose source had at least `min_failures` in the lookback period."""
    lookback_ms = lookback_seconds * 1000
    logins = (
        filter_timestamped_records(records.filter("status = 'accepted'"))
        .select("source_ip", "ms", "host", "user_name")
        .distinct()
    )
    period = floor_div(F.col("ms"), lookback_ms)
    lookback_periods = logins.select(
        "source_ip", F.explode(F.array(period - 1, period)).alias("period")
    )
    # Most attackers never log in successfully, so filter out their failures before sorting.
    candidate_failures = (
        filter_timestamped_failures(records)
        .withColumn("period", period)
        .join(lookback_periods.distinct(), ["source_ip", "period"], "left_semi")
    )
    counts_by_ms = (
        candidate_failures.selectExpr("source_ip", "ms", "1 AS failed")
        .unionByName(logins.selectExpr("source_ip", "ms", "0 AS failed"))
        .groupBy("source_ip", "ms")
        .agg(F.sum("failed").alias("failed"), (F.min("failed") == 0).alias("has_login"))
    )
    block_window = Window.partitionBy("source_ip", "block").orderBy("ms")
    preceding_window = block_window.rangeBetween(Window.unboundedPreceding, -1)
    suspicious_logins = (
        assign_overlapping_time_blocks(counts_by_ms, "ms", lookback_ms, 2 * lookback_ms)
        .withColumn(
            "failures",
            trailing_sum("failed", block_window, lookback_ms) - F.col("failed"),
        )
        .withColumn(
            "last_ms", F.max(F.expr("if(failed > 0, ms, NULL)")).over(preceding_window)
        )
        .filter(F.expr("lent = 0 AND has_login") & (F.col("failures") >= min_failures))
    )
    return logins.join(suspicious_logins, ["source_ip", "ms"]).select(
        "source_ip",
        record_time(F.col("ms")).alias("producer_ts"),
        "host",
        "user_name",
        "failures",
        record_time(F.col("last_ms")).alias("last_failure_ts"),
    )


def detect_distributed_attacks(failures: DataFrame, min_sources: int = 10) -> DataFrame:
    """Find accounts with failures from at least `min_sources` sources within one clock hour."""
    group_keys = ["host", "user_name", "hour_start"]
    return (
        failures.filter("user_name IS NOT NULL")
        .withColumn("hour_start", period_start(F.col("ms"), HOUR))
        .groupBy(*group_keys, "source_ip")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sources"),
            F.sum("count").alias("failures"),
            F.max("count").alias("most_by_one_source"),
        )
        .filter(F.col("sources") >= min_sources)
    )


def build_offender_profiles(
    failures: DataFrame, min_failed: int = MIN_FAILED, top_n: int = 3
) -> DataFrame:
    """Return each repeat offender's distinct host, username and day counts and top usernames."""
    day = floor_div(F.col("ms"), DAY * 1000).cast("string")
    unpivot_expr = (
        "stack(3, 'host', host, 'user', user_name, 'day', day) AS (facet, value)"
    )
    facet_counts = (
        failures.withColumn("day", day)
        .selectExpr("source_ip", unpivot_expr)
        .dropna()
        .groupBy("source_ip", "facet", "value")
        .count()
    )
    source_stats = facet_counts.groupBy("source_ip").agg(
        F.expr("sum(count) FILTER (WHERE facet = 'day') AS failures"),
        F.expr("count_if(facet = 'host') AS hosts"),
        F.expr("count_if(facet = 'user') AS user_names"),
        F.expr("count_if(facet = 'day') AS active_days"),
    )
    # Ranking every facet, not just usernames, lets both branches share one scan and shuffle.
    top_values = get_top_n_per_group(
        facet_counts, ["source_ip", "facet"], [F.desc("count"), "value"], top_n
    )
    ranked_users = F.collect_list(
        F.expr("if(facet = 'user', struct(rank_no, value), NULL)")
    )
    top_users = top_values.groupBy("source_ip").agg(
        F.sort_array(ranked_users)["value"].alias("top_users")
    )
    return source_stats.filter(F.col("failures") >= min_failed).join(
        top_users, "source_ip"
    )


def detect_campaigns(records: DataFrame, max_sources: int = 5) -> DataFrame:
    """Cluster sources into campaigns linked by shared rare usernames.

    A username is rare if it appears in failed logins from 2 to `max_sources` sources.
    """
    attempts = (
        records.filter("status = 'failed' AND user_name IS NOT NULL")
        .select("user_name", "source_ip")
        .distinct()
    )
    # Collecting `max_sources + 1` sources is enough to tell that a username is common.
    rare_usernames = (
        get_top_n_per_group(attempts, ["user_name"], ["source_ip"], max_sources + 1)
        .groupBy("user_name")
        .agg(F.collect_list("source_ip").alias("sources"))
        .filter(F.size("sources").between(2, max_sources))
    )
    edges = rare_usernames.select(
        F.array_min("sources").alias("a"), F.explode("sources").alias("b")
    )
    members = connected_components(edges).selectExpr(
        "node AS source_ip", "root AS campaign"
    )
    sizes = members.groupBy("campaign").agg(F.count("*").alias("campaign_size"))
    return members.join(sizes, "campaign").select(
        "source_ip", "campaign", "campaign_size"
    )
