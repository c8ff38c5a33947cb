"""DuckDB SQL for the reputation queries."""

from knockwatch.queries.shared_sql import (
    STATUS_COUNTS_SQL,
    HISTORY_FAILURE_CTES,
    HISTORY_VIEW_CTE,
    IS_KNOWN_STATUS,
    STREAM_FAILURE_CTES,
    VIEW_COLUMNS,
    floor_to_multiple_sql,
)
from knockwatch.queries.snapshot import LAST_DAY

SOURCE_REPUTATION_VIEW = f"WITH {HISTORY_VIEW_CTE} SELECT * FROM history"

EVENT_TOTALS = f"""
SELECT count(*) AS records, count(DISTINCT source_ip) AS sources, {STATUS_COUNTS_SQL},
    count(*) FILTER (NOT {IS_KNOWN_STATUS}) AS unknown_status
FROM auth_events"""

STATUS_DISTRIBUTION = """
SELECT status, count(*) AS records, row_number() OVER (ORDER BY count(*) DESC, status) AS rank_no
FROM auth_events GROUP BY status"""

TOP_FAILED_SOURCES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, source_ip) AS rank_no, source_ip,
    count(*) AS failed_count
FROM auth_events WHERE status = 'failed' GROUP BY source_ip QUALIFY rank_no <= 10"""

TOP_TARGETED_ACCOUNTS = """
SELECT host, user_name, count(*) AS failures, count(DISTINCT source_ip) AS sources,
    row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, user_name) AS rank_no
FROM auth_events WHERE status = 'failed' AND user_name IS NOT NULL
GROUP BY host, user_name QUALIFY rank_no <= 10"""

SUBNET_REPUTATION = rf"""
WITH {HISTORY_VIEW_CTE}
SELECT regexp_replace(source_ip, '\d+$', '0/24') AS subnet, sum(h.failed)::BIGINT AS failed,
    count(*) AS failing_sources, count(*) FILTER (h.failed >= 50) AS offenders,
    first(source_ip ORDER BY h.failed DESC, source_ip) AS top_source
FROM history h WHERE h.failed > 0 AND regexp_full_match(source_ip, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
GROUP BY subnet HAVING sum(h.failed) >= 50"""

HOURLY_STATUS_TREND = f"""
WITH {HISTORY_FAILURE_CTES},
hourly AS (SELECT *, {floor_to_multiple_sql("ms / 1000", 3600)} AS hour_start FROM timed),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), 3600)) AS hour_start
    FROM hourly)
SELECT hour_start, {STATUS_COUNTS_SQL}, count(ms) AS total,
    count(DISTINCT source_ip) FILTER (status = 'failed') AS failing_sources
FROM hours LEFT JOIN hourly USING (hour_start) GROUP BY hour_start"""

PUBLISH_OFFENDER_TABLE = f"""
WITH {HISTORY_VIEW_CTE}
SELECT row_number() OVER (ORDER BY failed DESC, source_ip) AS rank_no, *
FROM history WHERE failed >= 50 QUALIFY rank_no <= 1000"""

INCREMENTAL_VIEW_MERGE = f"""
SELECT source_ip, {VIEW_COLUMNS},
    CASE WHEN bool_and(starts_with(producer_ts, '{LAST_DAY}')) THEN 'inserted'
        WHEN bool_or(starts_with(producer_ts, '{LAST_DAY}')) THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM auth_events GROUP BY source_ip"""

FRESH_FAILURE_TOTALS = f"""
WITH {HISTORY_VIEW_CTE}, {STREAM_FAILURE_CTES},
recent AS (SELECT source_ip, count(*) AS n FROM failures GROUP BY ALL),
sides AS (
    SELECT source_ip, coalesce(failed, 0) AS history_failed, coalesce(n, 0) AS stream_failed
    FROM history FULL JOIN recent USING (source_ip))
SELECT *, history_failed + stream_failed AS failed,
    history_failed < 50 AND failed >= 50 AS newly_offender
FROM sides WHERE failed > 0"""
