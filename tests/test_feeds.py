"""Tests for the log feed audit. The log lines are synthetic."""

from datetime import UTC, datetime

import pytest

from knockwatch.functions.times import DAY
from knockwatch.operators import feeds
from tests.builders import EPOCH, frame, log_line, timestamp_at, rows_of


def readings(spark, *timestamp_pairs):
    rows = [
        (log_line("Connection closed", syslog_ts), read_at)
        for syslog_ts, read_at in timestamp_pairs
    ]
    return feeds.readings(frame(spark, rows, "line string, read_at timestamp"))


@pytest.mark.parametrize(
    ("clock", "read_at", "offset"),
    [
        ("Dec 31 23:59:50", (2026, 1, 1), -10),
        ("Jan  1 00:00:05", (2025, 12, 31, 23, 59, 59, 999_999), 6),
        ("Feb 29 00:00:00", (2025, 3, 1), -366 * DAY),
        ("Feb 29 00:00:00", (2026, 3, 1), None),
        ("Jan  1 00:00:00", (2026, 7, 2, 12), -365 * DAY // 2),
        ("jan  1 00:00:00", (2026, 1, 1), None),
        ("Jan  1 0:00:00", (2026, 1, 1), None),
        ("Jan  1 00:00:60", (2026, 1, 1), None),
        ("Jan  1 00:00:00:00", (2026, 1, 1), None),
        ("Jan  ١ 00:00:00", (2026, 1, 1), None),
    ],
)
def test_syslog_timestamp_resolves_to_nearest_valid_year(spark, clock, read_at, offset):
    readings_df = readings(spark, (clock, datetime(*read_at, tzinfo=UTC)))
    assert rows_of(readings_df, "offset") == [(offset,)]


@pytest.mark.parametrize(("now", "silence"), [(0, 2 * DAY - 40), (9 * DAY, 7 * DAY)])
def test_longest_gap_can_span_days_or_extend_to_now(spark, now, silence):
    readings_df = readings(
        spark,
        *[("Jan  5 00:00:01", timestamp_at(0))] * 2,
        ("Jan  5 00:00:44", timestamp_at(40)),
        ("Jan  7 00:00:09", timestamp_at(2 * DAY)),
        ("Jan 32 00:00:00", timestamp_at(2 * DAY)),
    )
    audit_df = feeds.audit(readings_df, EPOCH + now)
    assert rows_of(audit_df) == [("gate", 5, 1, 2.5, EPOCH + 2 * DAY, silence)]
