"""Queries that evaluate the alert rule over the full history and detect the attacks it misses."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import alerts, attacks, thresholds
from knockwatch.plans.alerts import backfill_alerts
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import load


def trailing_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per source and bucket, with a trailing five-minute total.

    The alert rule is evaluated on this series. Buckets with no failures are omitted, and
    `window_count` covers the ten consecutive time buckets ending with the current one.
    """
    return _compute_window_counts(spark, data_dir).select(
        "source_ip", "bucket", "fail_count", "window_count"
    )


def backfill_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every alert that the live rule should have raised over the history.

    Run it after a consumer outage or a rule change. Existing alerts are left unchanged, so the
    backfill is idempotent.
    """
    records = load(spark, data_dir, "auth_events")
    return backfill_alerts(records, create_scratch_folder(spark, "alerts")).table.drop(
        "ttl"
    )


def alert_first_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the failure that triggers each alert when the rule is evaluated on every event.

    `first_seen_ts` is the earliest time the alert could have been raised. `window_count` is the
    running total at that time, which exceeds the threshold if the window had already reached it.
    """
    return alerts.find_first_threshold_crossings(_load_failures(spark, data_dir))


def time_to_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the detection delay and the failed attempts before each attacker's first alert.

    `delay_ms` runs from the source's first failure, and `failures_before` counts the attempts
    that went undetected in that time.
    """
    return alerts.compute_detection_delays(_load_failures(spark, data_dir))


def window_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's five-minute peak under tumbling, bucketed and exact sliding windows.

    A burst that spans a boundary is undercounted. The difference between `bucketed_peak` and
    `exact_peak` is the error introduced by bucketing.
    """
    return alerts.compute_peaks_by_window_type(_load_failures(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts into episodes, since one attack raises an alert every 30 seconds.

    Consecutive alerts at most five minutes apart belong to the same episode. An episode spans its
    alerts' windows, and `peak_count` is the highest window count among them.
    """
    return alerts.group_alerts_into_episodes(_compute_window_counts(spark, data_dir))


def alert_reputation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each past alert by its source's point-in-time reputation in the nightly view.

    `prior_failed` is cut off at the midnight before the alert to avoid look-ahead bias, which
    would label a first-time attacker as a known offender.
    """
    return alerts.alerts_with_prior_reputation(_load_failures(spark, data_dir))


def slow_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat offenders whose failure rate is too low to trigger an alert.

    Their total failures qualify them as offenders, but their highest window count, `peak_count`,
    stays below the threshold, so they can only be detected from historical data.
    """
    return alerts.find_undetected_offenders(_load_failures(spark, data_dir))


def credential_stuffing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sliding windows in which a source failed with many distinct usernames.

    Twenty usernames in five minutes suggest a list of stolen credentials, even when the failure
    count is below the alert threshold.
    """
    return attacks.detect_credential_stuffing(_load_failures(spark, data_dir))


def stuffing_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into campaigns by the rare usernames they share.

    A username tried by only two to five sources suggests a shared list. Each connected component
    of sources linked by such usernames is a campaign, identified by its minimum `source_ip`.
    """
    return attacks.detect_campaigns(load(spark, data_dir, "auth_events"))


def login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely account compromises: accepted logins that follow repeated failures.

    A login is flagged if its source failed at least 50 times in the preceding hour, across all
    hosts and accounts.
    """
    return attacks.detect_logins_after_failures(load(spark, data_dir, "auth_events"))


def distributed_account_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts attacked by many sources within the same hour.

    An account on a host is flagged at ten or more distinct sources. A low `most_by_one_source`
    means the attempts were spread across sources to stay below the alert threshold.
    """
    return attacks.detect_distributed_attacks(_load_failures(spark, data_dir))


def offender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each repeat offender's targets, active days and most frequent usernames.

    The distinct hosts, usernames and days in a source's failures distinguish a targeted attack
    from a broad scan. `top_users` holds its three most attempted usernames.
    """
    return attacks.build_offender_profiles(_load_failures(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate thresholds by alert volume, attackers caught and benign sources flagged.

    Returns one row per candidate, using analyst verdicts as labels. An attacker that never alerts
    counts as missed, even if it has no records.
    """
    verdicts = load(spark, data_dir, "source_verdicts")
    return thresholds.sweep_thresholds(
        _compute_window_counts(spark, data_dir), verdicts
    )


def learn_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold that flags at most 1% of the benign sources.

    Returns one row with the threshold and its confusion matrix over the labelled sources. A source
    is flagged if its peak window count reaches the threshold.
    """
    verdicts = load(spark, data_dir, "source_verdicts")
    return thresholds.find_most_sensitive_threshold(
        _compute_window_counts(spark, data_dir), verdicts
    )


def _load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.filter_timestamped_failures(load(spark, data_dir, "auth_events"))


def _compute_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.count_failures_by_window(_load_failures(spark, data_dir))
