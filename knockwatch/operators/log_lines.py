"""Parse raw sshd log lines into login records and report on what the parser drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions import sshd
from knockwatch.functions.columns import (
    top_label_by_count,
    alias_columns,
    sum_or_zero,
    with_columns_no_pushdown,
)
from knockwatch.functions.text import strip_line_end, whole_number
from knockwatch.functions.times import floor_to, record_time
from knockwatch.operators.ranking import top
from knockwatch.settings import STATUSES

# What a naive grep of the log would match as the source IP.
_NAIVE_ADDRESS_PATTERN = r"from ([0-9.]+)"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `text`, `message`, `outcome` and, if it has a status, `source_ip`.

    The outcome is a status or a drop reason: empty, bad_header, skipped or no_ip. Each status gets
    a temporary column with the address its pattern matches, or '', and the first status with an
    address takes precedence. Each pattern is evaluated only on lines that contain its keyword.
    """
    text, message = F.col("text"), F.col("message")
    address_cols = {
        f"_{status}": F.when(
            message.contains(sshd.STATUS_KEYWORDS[status]),
            sshd.extract_group(message, pattern, sshd.ADDRESS_GROUP),
        ).otherwise("")
        for status, pattern in sshd.ATTEMPT_PATTERNS.items()
    }
    may_be_redundant = message.contains(sshd.REPEAT_KEYWORD) | message.contains(
        sshd.PAM_KEYWORD
    )
    is_unmatched = ~F.col("_echo") & (F.concat(*address_cols) == "")
    matched = (
        lines.withColumn("text", strip_line_end(F.col("line")))
        .withColumn(
            "message", sshd.extract_group(text, sshd.HEADER_PATTERN, sshd.MESSAGE_GROUP)
        )
        .withColumns(
            {
                **address_cols,
                "_echo": may_be_redundant
                & sshd.contains_pattern(message, sshd.REDUNDANT_MESSAGE_PATTERN),
            }
        )
        .withColumn(
            "_other",
            F.when(is_unmatched, sshd.extract_group(message, sshd.IPV4_PATTERN, 1)),
        )
    )

    outcome = (
        F.when(text == "", "empty")
        .when(
            (message == "") & ~sshd.contains_pattern(text, sshd.HEADER_PATTERN),
            "bad_header",
        )
        .when(F.col("_echo"), "skipped")
    )
    source_ip = F.when(F.col("_echo"), None)
    for status in STATUSES:
        address = F.col(f"_{status}")
        outcome = outcome.when(address != "", status)
        source_ip = source_ip.when(address != "", address)
    classified = with_columns_no_pushdown(
        matched, outcome=outcome.otherwise("no_ip"), source_ip=source_ip
    )
    return classified.drop(*address_cols, "_echo", "_other")


def parse_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line that has a status into the six record columns, keeping `passthrough_cols`."""
    return (
        classify_lines(lines)
        .filter(F.col("outcome").isin(*STATUSES))
        .withColumn(
            "port_digits", _extract_attempt_group(sshd.PORT_GROUP, "failed", "accepted")
        )
        .select(
            *passthrough_cols,
            record_time(F.unix_millis("read_at")).alias("producer_ts"),
            "source_ip",
            F.col("outcome").alias("status"),
            _extract_attempt_group(sshd.USER_GROUP, *sshd.ATTEMPT_PATTERNS).alias(
                "user_name"
            ),
            whole_number(F.col("port_digits")).alias("port"),
            sshd.extract_group(
                F.col("text"), sshd.HEADER_PATTERN, sshd.HOST_GROUP
            ).alias("host"),
        )
    )


def extract_failures_by_read_time(lines: DataFrame) -> DataFrame:
    """Return the `source_ip` and read time (`ms`, in epoch milliseconds) of every failed login."""
    return _filter_failure_lines(lines).select(
        "source_ip", F.unix_millis("read_at").alias("ms")
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines per log file and outcome."""
    return (
        classify_lines(lines)
        .groupBy("log_file", "outcome")
        .agg(F.count("*").alias("lines"))
    )


def compare_naive_and_parsed_counts(lines: DataFrame) -> DataFrame:
    """Compare per-IP failure counts from a naive text search and the parser, in a single pass."""
    naive_ips = F.regexp_extract_all("line", F.lit(_NAIVE_ADDRESS_PATTERN), 1)
    parsed_ip = F.when(F.col("outcome") == "failed", F.col("source_ip"))
    exploded_ips = F.posexplode(F.array_prepend(naive_ips, parsed_ip)).alias(
        "place", "source_ip"
    )
    return (
        _classify_failure_candidates(lines)
        .select(exploded_ips)
        .dropna()
        .groupBy("source_ip")
        .agg(
            *alias_columns(
                naive=F.expr("count_if(place > 0)"),
                parsed=F.expr("count_if(place = 0)"),
            )
        )
        .withColumn("gap", F.expr("naive - parsed"))
    )


def count_collapsed_failures(lines: DataFrame) -> DataFrame:
    """Count each source's parsed failures and those collapsed into repeated-message lines.

    Sources with no collapsed lines are omitted.
    """
    message = F.col("message")
    repeat_count = whole_number(
        sshd.extract_group(message, sshd.REPEAT_COUNT_PATTERN, 1)
    )
    is_collapsed = (F.col("outcome") == "skipped") & ~message.contains(sshd.PAM_KEYWORD)
    embedded_ip = sshd.extract_group(
        message, sshd.ATTEMPT_PATTERNS["failed"], sshd.ADDRESS_GROUP
    )
    failure_lines = with_columns_no_pushdown(
        _classify_failure_candidates(lines).filter(
            F.col("outcome").isin("failed", "skipped")
        ),
        address=F.coalesce("source_ip", embedded_ip),
        times=F.when(is_collapsed, repeat_count),
    )
    return (
        failure_lines.filter("address <> ''")
        .groupBy(F.col("address").alias("source_ip"))
        .agg(
            F.count_if(F.col("outcome") == "failed").alias("counted"),
            F.count("times").alias("folded_lines"),
            sum_or_zero("times").alias("hidden"),
        )
        .filter("folded_lines > 0")
        .withColumn("true_failures", F.expr("counted + hidden"))
    )


def count_failures_by_log_window(
    lines: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Count failures per source and tumbling window, using the log timestamp as event time."""
    failure_lines = _filter_failure_lines(lines).withColumn(
        "stamp", sshd.extract_timestamp_parts(F.col("text"))
    )
    timestamped = with_columns_no_pushdown(
        failure_lines, second=F.unix_seconds(sshd.timestamp_from_parts(F.col("stamp")))
    )
    return (
        timestamped.filter("second IS NOT NULL")
        .groupBy(
            "source_ip", floor_to(F.col("second"), window_seconds).alias("window_start")
        )
        .agg(F.count("*").alias("failures"))
    )


def get_top_windows(window_counts: DataFrame, n: int) -> DataFrame:
    """Return the `n` windows from `count_failures_by_log_window` with the most failures."""
    return top(window_counts, [F.desc("failures"), "source_ip", "window_start"], n)


def get_peak_windows(window_counts: DataFrame) -> DataFrame:
    """Return each source's peak window from `count_failures_by_log_window` (earliest on ties)."""
    return window_counts.groupBy("source_ip").agg(
        F.sum("failures").alias("failures"),
        F.count("*").alias("windows"),
        F.max("failures").alias("peak_count"),
        top_label_by_count("failures", "window_start").alias("peak_start"),
    )


def get_top_peaks(peaks: DataFrame, n: int) -> DataFrame:
    """Return the `n` sources from `get_peak_windows` with the highest `peak_count`."""
    ranked = top(peaks, [F.desc("peak_count"), "source_ip"], n)
    return ranked.select("rank_no", "source_ip", "peak_count", "peak_start")


def _classify_failure_candidates(lines: DataFrame) -> DataFrame:
    """Classify only lines containing the failure keyword; the filter is pushed down to the scan."""
    return classify_lines(
        lines.filter(F.col("line").contains(sshd.STATUS_KEYWORDS["failed"]))
    )


def _filter_failure_lines(lines: DataFrame) -> DataFrame:
    return _classify_failure_candidates(lines).filter("outcome = 'failed'")


def _extract_attempt_group(group_index: int, *statuses: str) -> Column:
    """Extract a capture group using the pattern for the line's status, if it is in `statuses`."""
    message = F.col("message")
    captures = [
        F.when(
            F.col("outcome") == status,
            sshd.extract_group(message, sshd.ATTEMPT_PATTERNS[status], group_index),
        )
        for status in statuses
    ]
    return F.coalesce(*captures)
