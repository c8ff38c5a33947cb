"""Queries over raw sshd log lines."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import log_lines
from knockwatch.plans import end_to_end, ingest, views
from knockwatch.queries.snapshot import LAST_BATCH_RUN, NOW
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import table_path
from knockwatch.sources.text_files import read_log_lines


def ingest_sshd_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into login records and write them as JSON Lines, sharded by source.

    These records feed all downstream jobs. Each line with an address yields one record, timestamped
    with its ingestion time. Duplicate PAM messages and 'message repeated' lines are dropped to
    avoid double counting logins.
    """
    records = log_lines.parse_records(_load_log_lines(spark, data_dir), "line_id")
    return ingest.write_sharded_records(
        records, create_scratch_folder(spark, "records")
    ).table


def parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's lines by parsed status or drop reason.

    Every line is counted exactly once, so a log format change shows up as a spike in `bad_header`
    or `no_ip` for the affected files.
    """
    return log_lines.count_line_outcomes(_load_log_lines(spark, data_dir))


def build_view_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses per source directly from the logs to cross-check the batch view.

    This bypasses the stream and landing zone, so a mismatch with the view means that the pipeline
    lost or duplicated records. The counts are also written as CSV, top offenders first.
    """
    logs_path = table_path(data_dir, "sshd_lines")
    return views.count_sources(
        spark, logs_path, "log", create_scratch_folder(spark, "counts_csv")
    ).table


def naive_vs_parsed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-address failure counts from a naive text search with those from the parser.

    The search also matches collapsed lines, other daemons and addresses injected into user names.
    `gap` is the overcount, which explains why ad hoc rankings differ from the view.
    """
    return log_lines.compare_naive_and_parsed_counts(_load_log_lines(spark, data_dir))


def folded_failure_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures in skipped 'message repeated' lines for each source.

    Syslog collapses identical lines into one, which the parser skips. `true_failures` is each
    affected source's failure count with those repeats included.
    """
    return log_lines.count_collapsed_failures(_load_log_lines(spark, data_dir))


def find_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's peak five-minute failure count, using syslog timestamps.

    A replay compresses time, so only the original timestamps reflect actual attack rates. Set the
    threshold below the `peak_count` of the sources it should detect.
    """
    return ingest.study_threshold(_load_log_lines(spark, data_dir)).table


def busiest_log_windows(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the top per-source five-minute windows by failure count, using syslog timestamps.

    Windows are tumbling, not sliding, and a source can appear more than once.
    """
    return log_lines.get_top_windows(
        log_lines.count_failures_by_log_window(_load_log_lines(spark, data_dir)), count
    )


def highest_log_peaks(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the top distinct sources by peak five-minute failure count, using syslog timestamps.

    This shows whether many attackers reach a similar rate or a single one dominates the top windows.
    """
    peaks = log_lines.get_peak_windows(
        log_lines.count_failures_by_log_window(_load_log_lines(spark, data_dir))
    )
    return log_lines.get_top_peaks(peaks, count)


def audit_log_feeds(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Audit each host's log feed for gaps and clock skew.

    Missing or misdated lines can be mistaken for inactivity. `clock_offset_seconds` is the median
    of syslog timestamp minus ingestion time. The interval from a host's last line to `now` also
    counts as a gap.
    """
    return ingest.audit_feeds(_load_log_lines(spark, data_dir), now).table


def logs_to_priority_list(
    spark: SparkSession,
    data_dir: str,
    now: int = NOW,
    last_batch_run: int = LAST_BATCH_RUN,
) -> DataFrame:
    """Build the classified offender list from logs via the landing, batch and alerting stages.

    The view covers only lines ingested before `last_batch_run`, while alerts extend to `now`,
    simulating the state between two nightly runs. The list merges the two stored results.
    """
    output_dir = create_scratch_folder(spark, "all_layers")
    return end_to_end.run_all_layers(
        _load_log_lines(spark, data_dir), output_dir, now, last_batch_run
    ).table


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, "sshd_lines"))
