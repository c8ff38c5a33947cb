"""Tests for the alert rule and the offender list, using small, easily verified inputs."""

import random
from collections import Counter

import pytest

from knockwatch import AlertRule
from knockwatch.operators import alerts, attacks, deliveries, reputation, serving
from knockwatch.plans.serving import serve_offenders
from knockwatch.schemas import ALERTS_SCHEMA, TABLE_SCHEMAS
from tests.builders import EPOCH, batch, event, frame, sort_rows, record, rows_of, stamp


def make_failures_df(spark, events):
    return alerts.filter_timestamped_failures(
        frame(spark, events, TABLE_SCHEMAS["auth_events"])
    )


def make_batch_buckets_df(spark, batches, rule):
    failures_df = deliveries.extract_stream_failures(
        frame(spark, batches, TABLE_SCHEMAS["stream_batches"])
    )
    return deliveries.batch_buckets(failures_df, rule)


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        pytest.param([0] * 49, [], id="just under the threshold"),
        pytest.param(
            [0] * 50, [(-270, 50)], id="one alert, and none while the window drains"
        ),
        pytest.param([0] * 40 + [400] * 20, [], id="old failures leave the window"),
        pytest.param([0] * 25 + [299.999] * 25, [(0, 50)], id="oldest bucket still in"),
        pytest.param([29.999] * 25 + [300] * 25, [], id="oldest bucket just out"),
        pytest.param(
            [0] * 60 + [30, 400], [(-270, 60), (-240, 61)], id="every bucket is checked"
        ),
    ],
)
def test_alerts(spark, seconds, expected):
    alerts_df = alerts.build_threshold_alerts(
        alerts.count_failures_by_window(make_failures_df(spark, map(event, seconds)))
    )
    assert (
        rows_of(alerts_df, alerts_df.window_start - EPOCH, "window_count") == expected
    )


def test_bucket_counts_include_only_failures_and_exclude_upper_bound(spark):
    non_failures = [
        event(0, status=status)
        for status in ("accepted", "invalid_user", "other", "FAILED")
    ]
    counts_df = alerts.count_failures_by_bucket(
        make_failures_df(spark, [*non_failures, *map(event, (0, 29.999, 30))])
    )
    assert rows_of(counts_df, "bucket", "fail_count") == [(EPOCH, 2), (EPOCH + 30, 1)]


@pytest.mark.parametrize(
    "rule", [AlertRule(4, 7, 3), AlertRule(2, 1, 1), AlertRule(90, 600, 2)]
)
def test_custom_rules_match_brute_force(scattered, rule):
    rng = random.Random(5)
    bucket_seconds = rule.bucket_seconds
    seconds = sorted(EPOCH + rng.randrange(-4000, 4000) for _ in range(700))
    expected_crossings, expected_counts = {}, {}
    for i, second in enumerate(seconds):
        start = second // bucket_seconds * bucket_seconds - rule.reach_seconds
        total = sum(event_time >= start for event_time in seconds[: i + 1])
        if total >= rule.threshold:
            expected_crossings.setdefault(start, (start, total, stamp(second - EPOCH)))
            expected_counts[start] = total

    failures_df = make_failures_df(
        scattered, [event(second - EPOCH) for second in seconds]
    )
    alerts_df = alerts.build_threshold_alerts(
        alerts.count_failures_by_window(failures_df, rule), rule
    )
    assert expected_counts
    assert rows_of(alerts_df, "window_start", "window_count") == sorted(
        expected_counts.items()
    )
    crossings_df = alerts.find_first_threshold_crossings(failures_df, rule).drop(
        "source_ip"
    )
    assert rows_of(crossings_df) == sorted(expected_crossings.values())


@pytest.mark.parametrize("rule", [AlertRule(), AlertRule(1, 7, 3), AlertRule(1, 60, 1)])
def test_distinct_usernames_per_window_match_brute_force_across_midnight(
    scattered, rule
):
    rng = random.Random(14)
    bucket_seconds = rule.bucket_seconds
    attempts = [
        (rng.randrange(-900, 900), rng.choice([None, *"abcdefghijkl"]))
        for _ in range(150)
    ]
    bucketed = [
        ((EPOCH + second) // bucket_seconds * bucket_seconds, username)
        for second, username in attempts
    ]
    expected = []
    for latest_bucket in sorted({bucket for bucket, _ in bucketed}):
        start = latest_bucket - rule.reach_seconds
        usernames = [
            username
            for bucket, username in bucketed
            if start <= bucket <= latest_bucket
        ]
        expected.append((start, len(usernames), len(set(usernames) - {None})))

    failures_df = make_failures_df(
        scattered, [event(second, user=username) for second, username in attempts]
    )
    actual = rows_of(
        attacks.detect_credential_stuffing(failures_df, 3, rule).drop("source_ip")
    )
    assert actual and actual == [window for window in expected if window[2] >= 3]


def test_rule_requires_positive_bucket_seconds():
    with pytest.raises(ValueError, match="bucket_seconds"):
        AlertRule(bucket_seconds=0)


def test_consumer_checking_only_latest_bucket_misses_burst(spark):
    batches = [batch(1, 401, *[record(0)] * 60, record(400))]
    failures_df = deliveries.extract_stream_failures(
        frame(spark, batches, TABLE_SCHEMAS["stream_batches"])
    )
    windows_df = deliveries.simulate_window_checks(
        deliveries.batch_buckets(failures_df)
    )
    assert rows_of(deliveries.select_raised_alerts(windows_df)) == []
    missed_df = deliveries.select_missed_alerts(windows_df)
    assert rows_of(missed_df) == [("192.0.2.1", EPOCH - 270, 60, "never_checked")]


def test_only_late_data_fans_out_to_multiple_windows(spark, monkeypatch):
    def running_sum_spy(df, *args):
        rows_per_batch.update(batch_id for (batch_id,) in rows_of(df, "batch_id"))
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_running_sum(df, *args)

    original_running_sum = deliveries.with_running_sum
    rows_per_batch = Counter()
    plans = []
    monkeypatch.setattr(deliveries, "with_running_sum", running_sum_spy)
    rule = AlertRule(threshold=1)
    on_time_batches = [batch(i, i * 30 + 1, record(i * 30)) for i in range(20)]
    late_batch = batch(20, 900, record(0))
    deliveries.simulate_window_checks(
        make_batch_buckets_df(spark, [*on_time_batches, late_batch], rule), rule
    )
    assert rows_per_batch == {**dict.fromkeys(range(20), 1), 20: rule.window_buckets}
    assert not [plan for plan in plans if "Join" in plan]


@pytest.mark.parametrize("rule", [AlertRule(14, 30, 10), AlertRule(3, 20, 2)])
def test_window_checks_match_replay_with_null_and_duplicate_ids_and_timestamps(
    scattered, rule
):
    rng = random.Random(3)
    bucket_seconds = rule.bucket_seconds
    batches = []
    failures = []
    for i in range(120):
        handled_second = i // 3 * 20 + rng.choice([0, 0, 0.5])
        lags = rng.choices([-40, 0, 1, 2, 35, 200], k=rng.randrange(4))
        events = [
            (handled_second - lag, rng.choice(["a", "a", "b", "", None]))
            for lag in lags
        ]
        _, shard, handled_at, records = batch(
            i, handled_second, *[record(*failure) for failure in events]
        )
        batch_id = rng.choice([None, i // 2, *[i] * 8])
        handled_at = rng.choice([None, *[handled_at] * 9])
        for _ in range(rng.choice([1, 1, 1, 2])):
            batches.append((batch_id, shard, handled_at, records))
            for second, source in events:
                if source:
                    failures.append(
                        (
                            handled_at,
                            batch_id,
                            source,
                            int(EPOCH + second) // bucket_seconds * bucket_seconds,
                        )
                    )

    def count_in_window(processed, source, bucket):
        return sum(
            ip == source and 0 <= bucket - b <= rule.reach_seconds
            for *_, ip, b in processed
        )

    processed, checked_windows, expected_raised, attempts = [], set(), {}, Counter()
    for handled_at, batch_id in sort_rows({failure[:2] for failure in failures}):
        batch_failures = [
            failure for failure in failures if failure[:2] == (handled_at, batch_id)
        ]
        processed += batch_failures
        for *_, source, bucket in set(batch_failures):
            if bucket == max(
                b for _, id_, ip, b in failures if (id_, ip) == (batch_id, source)
            ):
                checked_windows.add((source, bucket))
                if (
                    window_count := count_in_window(processed, source, bucket)
                ) >= rule.threshold:
                    expected_raised.setdefault(
                        (source, bucket), (batch_id, window_count)
                    )
                    attempts[batch_id] += 1
    expected_missed = [
        (
            *key,
            count_in_window(processed, *key),
            "below_threshold" if key in checked_windows else "never_checked",
        )
        for key in {failure[2:] for failure in failures} - set(expected_raised)
        if count_in_window(processed, *key) >= rule.threshold
    ]
    new_alert_counts = Counter(batch_id for batch_id, _ in expected_raised.values())
    assert expected_raised and len({reason for *_, reason in expected_missed}) == 2

    buckets_df = make_batch_buckets_df(scattered, batches, rule)
    windows_df = deliveries.simulate_window_checks(buckets_df, rule)
    key_cols = "source_ip", windows_df.window_start + rule.reach_seconds
    missed_df = deliveries.select_missed_alerts(windows_df)
    assert rows_of(missed_df, *key_cols, "window_count", "reason") == sorted(
        expected_missed
    )
    assert rows_of(
        deliveries.select_raised_alerts(windows_df),
        *key_cols,
        "batch_id",
        "window_count",
    ) == sort_rows(window + alert for window, alert in expected_raised.items())
    assert rows_of(deliveries.count_alert_attempts(buckets_df, rule)) == sort_rows(
        (batch_id, count, new_alert_counts[batch_id])
        for batch_id, count in attempts.items()
    )


def test_batch_lag_percentiles_use_nearest_rank(spark):
    batches = [
        batch(1, 10, *[record(10 - lag / 1000) for lag in range(1, 101)]),
        batch(2, 10),
    ]
    summaries_df = deliveries.summarize_batches(
        frame(spark, batches, TABLE_SCHEMAS["stream_batches"])
    )
    assert rows_of(summaries_df) == [
        (1, 100, 100, 2, 200, 51, 96, 100),
        (2, 0, 0, 0, 0, *[None] * 3),
    ]


def test_offenders_are_classified_by_history_and_live_alerts(spark):
    failure_counts = {
        "both": 50,
        "historic": 70,
        "under the bar": 49,
        "quiet": 49,
        "expired": 70,
    }
    events = [
        event(0, source)
        for source, count in failure_counts.items()
        for _ in range(count)
    ]
    view_df = reputation.batch_view(frame(spark, events, TABLE_SCHEMAS["auth_events"]))
    active_alerts = [
        ("both", 30, 99),
        ("both", 60, 51),
        ("under the bar", 30, 60),
        ("new", 30, 80),
    ]
    alert_rows = [
        (*alert, None, alert[1] + 3600)
        for alert in [*active_alerts, ("expired", 0, 500)]
    ]
    state_df = alerts.to_store_rows(frame(spark, alert_rows, ALERTS_SCHEMA))

    ranked_df = serve_offenders(view_df, state_df, now=3600).table
    assert rows_of(
        ranked_df, "rank_no", "source_ip", "category", "failed", "window_count"
    ) == [
        (1, "both", "PRIORITY", 50, 51),
        (2, "new", "SPIKING NEW", 0, 80),
        (3, "under the bar", "SPIKING NEW", 0, 60),
        (4, "expired", "HISTORIC", 70, None),
        (5, "historic", "HISTORIC", 70, None),
    ]
    latest_alerts_df = serving.get_latest_alerts(serving.live_alerts(state_df, 3600))
    full_history_df = serving.join_full_history(view_df, latest_alerts_df).select(
        "failed", "history"
    )
    assert rows_of(full_history_df) == [(0, "unseen"), (49, "seen"), (50, "offender")]
    assert serve_offenders(view_df, state_df, now=9999).report["spiking now"] == 0
