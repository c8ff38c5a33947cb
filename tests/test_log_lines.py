"""Tests for the sshd log parser. All lines, valid or malformed, are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from knockwatch.functions import sshd
from knockwatch.operators import log_lines
from knockwatch.schemas import TABLE_SCHEMAS
from tests.builders import (
    failed_line,
    frame,
    log_line,
    timestamp_at,
    mutate_text,
    rows_of,
)

# Maps each log line to its expected outcome, source IP, user and port.
CASES = {
    failed_line(): ("failed", "192.0.2.1", "root", 22),
    log_line(
        "Failed password for invalid user  0101 from 192.0.2.2 port 36279 ssh2\r"
    ): (
        "failed",
        "192.0.2.2",
        "0101",
        36279,
    ),
    failed_line().replace("root", "invalid user "): ("other", "192.0.2.1", None, None),
    failed_line().replace("port 22", f"port {10**20}"): (
        "failed",
        "192.0.2.1",
        "root",
        None,
    ),
    failed_line("١.2.3.4").replace("port 22", "port\u00a0٢٢"): (
        "failed",
        "١.2.3.4",
        "root",
        22,
    ),
    failed_line().replace("root", "x from 10.0.0.1 port 1"): (
        "failed",
        "10.0.0.1",
        "x",
        1,
    ),
    failed_line().replace("Failed", "Accepted"): ("accepted", "192.0.2.1", "root", 22),
    log_line("Accepted publickey for a from 192.0.2.3 port 22"): (
        "other",
        "192.0.2.3",
        None,
        None,
    ),
    log_line("Invalid user web from 192.0.2.4 port 7"): (
        "invalid_user",
        "192.0.2.4",
        "web",
        None,
    ),
    log_line("Connection closed by 1234.5.6.7 [preauth]"): (
        "other",
        "234.5.6.7",
        None,
        None,
    ),
    log_line("Bad banner 'a\rb\u2028' from 192.0.2.5"): (
        "other",
        "192.0.2.5",
        None,
        None,
    ),
    failed_line().replace("Failed", "message repeated 2 times: [ Failed"): ("skipped",),
    log_line("pam_unix(sshd:auth): authentication failure; rhost=192.0.2.6"): (
        "skipped",
    ),
    log_line("Server listening on port 22."): ("no_ip",),
    failed_line("2001:db8::5"): ("no_ip",),
    log_line(""): ("no_ip",),
    failed_line().replace("sshd", "cron"): ("bad_header",),
    "\r": ("empty",),
}


def make_log_lines_df(spark, lines):
    rows = [(i, "auth.log", timestamp_at(0.9999), line) for i, line in enumerate(lines)]
    return frame(spark, rows, TABLE_SCHEMAS["sshd_lines"])


def parse_with_spark(spark, lines):
    lines_df = make_log_lines_df(spark, lines)
    outcomes_df = log_lines.classify_lines(lines_df).select("line", "outcome")
    records_df = log_lines.parse_records(lines_df, "line")
    parsed_df = records_df.select("line", "status", "source_ip", "user_name", "port")
    return {
        line: tuple(values)
        for line, *values in outcomes_df.collect() + parsed_df.collect()
    }


def reference_parse_line(line):
    """Match a line against all sshd patterns in Python and return the first result."""
    text = line.rstrip("\r\n")
    header_match = re.match(sshd.HEADER_PATTERN, text)
    message = header_match[2] if header_match else ""
    redundant_match = re.search(sshd.REDUNDANT_MESSAGE_PATTERN, message)
    drop_reasons = {
        "empty": not text,
        "bad_header": not header_match,
        "skipped": redundant_match,
    }
    candidates = [(reason,) for reason, applies in drop_reasons.items() if applies]
    for status, pattern in sshd.ATTEMPT_PATTERNS.items():
        for user, ip, *ports in re.findall(pattern, message):
            port = next((int(port) for port in ports if int(port) < 2**63), None)
            candidates.append((status, ip, user, port))
    candidates += [
        ("other", ip, None, None) for ip in re.findall(sshd.IPV4_PATTERN, message)
    ]
    return [*candidates, ("no_ip",)][0]


def test_parses_known_lines(spark):
    assert parse_with_spark(spark, CASES) == CASES


def test_fuzzed_lines_match_reference_parser(spark):
    rng = random.Random(4)
    snippets = [
        *" \t\r.:7ä٣\u2003",
        " from 10.0.0.9",
        "Invalid user q from 10.0.0.8 ",
        " port 5",
    ]
    lines = {mutate_text(rng, rng.choice(list(CASES)), snippets) for _ in range(8000)}
    assert parse_with_spark(spark, lines) == {
        line: reference_parse_line(line) for line in lines
    }


def test_parses_very_long_lines_without_truncation(spark):
    fillers = ["9", " ", "1.", "Failed password for ", "Invalid user "]
    attempt = " Failed password for root from 192.0.2.1 port 22"
    lines = [log_line(filler * 200_000 + attempt) for filler in fillers]
    assert (
        list(parse_with_spark(spark, lines).values())
        == [("failed", "192.0.2.1", "root", 22)] * 5
    )


def test_records_include_host_and_read_time_truncated_to_millis(spark):
    records_df = log_lines.parse_records(make_log_lines_df(spark, [failed_line()]))
    assert rows_of(records_df, "producer_ts", "host") == [
        ("2026-01-05T00:00:00.999Z", "gate")
    ]


@pytest.mark.parametrize(
    ("clock", "second"),
    [
        ("Jan  1 00:05:00", 1514765100),
        ("Dec 31 23:59:59", 1546300799),
        ("Feb 29 00:00:00", None),
        ("Jan 1 23:59:60", None),
        ("jan 1 00:00:00", None),
        ("Jan 1 00:00:00:00", None),
        ("Jan 99999999999999999999 00:00:00", None),
    ],
)
def test_syslog_timestamp_is_parsed_with_default_year(spark, clock, second):
    timestamp_col = sshd.timestamp_from_parts(
        sshd.extract_timestamp_parts(F.col("line"))
    )
    lines_df = make_log_lines_df(spark, [failed_line(clock=clock)])
    assert rows_of(lines_df, F.unix_seconds(timestamp_col)) == [(second,)]


def test_collapsed_lines_inflate_naive_count_and_are_skipped_by_parser(spark):
    collapsed_line = failed_line().replace(
        "Failed", "message repeated 5 times: [ Failed"
    )
    lines_df = make_log_lines_df(spark, [failed_line(), collapsed_line])
    assert rows_of(log_lines.compare_naive_and_parsed_counts(lines_df)) == [
        ("192.0.2.1", 2, 1, 1)
    ]
    assert rows_of(log_lines.count_collapsed_failures(lines_df)) == [
        ("192.0.2.1", 1, 1, 5, 6)
    ]
