"""DuckDB SQL for the raw log queries."""

from knockwatch.queries.shared_sql import (
    ALERT_CTES,
    STATUS_COUNTS_SQL,
    FAILED_PATTERN,
    LOG_FAILURE_CTES,
    LOG_RECORD_CTES,
    floor_to_multiple_sql,
)
from knockwatch.queries.snapshot import LAST_BATCH_RUN, NOW

_LOG_WINDOW_CTES = rf"""{LOG_FAILURE_CTES},
stamped AS (
    SELECT source_ip, epoch(try_strptime(
        '2018 ' || regexp_extract(text, '^[A-Z][a-z][a-z]\s+\d+\s[\d:]+'), '%Y %b %d %H:%M:%S'))
            AS t
    FROM failures),
log_windows AS (
    SELECT source_ip, {floor_to_multiple_sql("t", 300)} AS window_start, count(*) AS failures
    FROM stamped WHERE t IS NOT NULL GROUP BY ALL),
peaks AS (
    SELECT source_ip, sum(failures)::BIGINT AS failures, count(*) AS windows,
        max(failures) AS peak_count,
        first(window_start ORDER BY failures DESC, window_start) AS peak_start
    FROM log_windows GROUP BY source_ip)"""

INGEST_SSHD_LOGS = f"""
WITH {LOG_RECORD_CTES}
SELECT line_id, producer_ts, source_ip, status, user_name, port, host FROM logged"""

PARSE_REPORT = f"""
WITH {LOG_RECORD_CTES}
SELECT log_file, status AS outcome, count(*) AS lines FROM judged GROUP BY ALL"""

BUILD_VIEW_FROM_LOGS = f"""
WITH {LOG_RECORD_CTES}
SELECT source_ip, {STATUS_COUNTS_SQL}, count(*) AS total FROM logged GROUP BY source_ip"""

NAIVE_VS_PARSED_FAILURES = f"""
WITH {LOG_FAILURE_CTES},
searched AS (
    SELECT source_ip, count(*) AS n
    FROM (
        SELECT unnest(regexp_extract_all(line, 'from ([0-9.]+)', 1)) AS source_ip
        FROM sshd_lines WHERE contains(line, 'Failed password'))
    GROUP BY ALL),
counted AS (SELECT source_ip, count(*) AS n FROM failures GROUP BY ALL)
SELECT source_ip, coalesce(searched.n, 0) AS naive, coalesce(counted.n, 0) AS parsed,
    naive - parsed AS gap
FROM searched FULL JOIN counted USING (source_ip)"""

FOLDED_FAILURE_UNDERCOUNT = rf"""
WITH {LOG_FAILURE_CTES},
folds AS (
    SELECT regexp_extract(message, '{FAILED_PATTERN}', 2) AS source_ip,
        try_cast(regexp_extract(message, '^message repeated (\d{{1,9}}) times', 1) AS BIGINT) AS n
    FROM judged WHERE NOT contains(message, 'authentication failure')),
folded AS (
    SELECT source_ip, count(*) AS folded_lines, sum(n)::BIGINT AS hidden
    FROM folds WHERE source_ip <> '' AND n IS NOT NULL GROUP BY ALL),
parsed AS (SELECT source_ip, count(*) AS n FROM failures GROUP BY ALL)
SELECT source_ip, coalesce(n, 0) AS counted, folded_lines, hidden, counted + hidden AS true_failures
FROM folded LEFT JOIN parsed USING (source_ip)"""

FIND_ALERT_THRESHOLD = f"WITH {_LOG_WINDOW_CTES} SELECT * FROM peaks"

BUSIEST_LOG_WINDOWS = f"""
WITH {_LOG_WINDOW_CTES}
SELECT row_number() OVER (ORDER BY failures DESC, source_ip, window_start) AS rank_no, *
FROM log_windows QUALIFY rank_no <= 15"""

HIGHEST_LOG_PEAKS = f"""
WITH {_LOG_WINDOW_CTES}
SELECT row_number() OVER (ORDER BY peak_count DESC, source_ip) AS rank_no,
    source_ip, peak_count, peak_start
FROM peaks QUALIFY rank_no <= 15"""

LOGS_TO_PRIORITY_LIST = f"""
WITH {LOG_FAILURE_CTES}, {ALERT_CTES},
offenders AS (
    SELECT source_ip, count(*) AS n FROM failures WHERE ms < {LAST_BATCH_RUN * 1000}
    GROUP BY source_ip HAVING n >= 50),
live AS (
    SELECT * FROM alerts WHERE window_start + 3600 > {NOW}
    QUALIFY bucket = max(bucket) OVER (PARTITION BY source_ip))
SELECT source_ip,
    CASE WHEN n IS NULL THEN 'SPIKING NEW' WHEN bucket IS NULL THEN 'HISTORIC' ELSE 'PRIORITY' END
        AS category,
    coalesce(n, 0) AS failed, window_start, window_count
FROM offenders FULL JOIN live USING (source_ip)"""

AUDIT_LOG_FEEDS = rf"""
WITH headed AS (
    SELECT regexp_extract(line, '^(\w{{3}}\s+\d+\s[\d:]+)\s(\S+)\ssshd\[\d+\]:\s',
            ['stamp', 'host']) AS head,
        epoch_us(date_trunc('second', read_at)) // 1000000 AS read_time,
        year(make_timestamp(epoch_us(read_at))) AS read_year
    FROM sshd_lines),
timed AS (
    SELECT head.host AS host, read_time,
        read_time - lag(read_time) OVER (PARTITION BY head.host ORDER BY read_time) AS step,
        [epoch(try_strptime(y || ' ' || head.stamp, '%Y %b %d %H:%M:%S')) - read_time
            FOR y IN range(read_year - 1, read_year + 2)
            IF regexp_matches(head.stamp, '^[A-Z][a-z][a-z].*\s\d\d:\d\d:[0-5]\d$')] AS shifts,
        list_min([[abs(s), s] FOR s IN shifts IF s IS NOT NULL])[2] AS shift
    FROM headed WHERE head.host <> '')
SELECT host, count(*) AS lines, count(*) - count(shift) AS bad_stamps,
    median(shift) AS clock_offset_seconds, max(read_time) AS last_read,
    greatest(max(step), {NOW} - last_read, 0) AS longest_silence_seconds
FROM timed GROUP BY host"""
