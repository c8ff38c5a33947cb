"""DuckDB reference SQL for the serving queries."""

from knockwatch.queries.shared_sql import HISTORY_VIEW_CTE, floor_to_multiple_sql
from knockwatch.queries.snapshot import NOW

_LIVE_ALERT_CTES = f"""
live AS (SELECT * FROM speed_state WHERE kind = 'alert' AND ttl > {NOW}),
newest AS (
    SELECT source_ip, window_start, window_count, first_seen_ts,
        count(*) OVER (PARTITION BY source_ip) AS alert_rows
    FROM live QUALIFY bucket = max(bucket) OVER (PARTITION BY source_ip))"""

_COALESCED_HISTORY_COLUMNS = """
    coalesce(failed, 0) AS failed, coalesce(accepted, 0) AS accepted,
    coalesce(invalid_user, 0) AS invalid_user, coalesce(other, 0) AS other,
    coalesce(total, 0) AS total, first_seen, last_seen"""

_MERGED_OFFENDER_CTES = f"""{_LIVE_ALERT_CTES}, {HISTORY_VIEW_CTE},
offenders AS (SELECT * FROM history WHERE failed >= 50),
merged AS (
    SELECT if(alert_rows IS NULL, 3, 1) AS urgency, *
    FROM offenders LEFT JOIN newest USING (source_ip)
    UNION ALL BY NAME
    SELECT 2 AS urgency, * FROM newest ANTI JOIN offenders USING (source_ip)),
ranked AS (
    SELECT row_number() OVER (
            ORDER BY urgency, coalesce(window_count, 0) DESC, merged.failed DESC, source_ip)
            AS rank_no,
        ['PRIORITY', 'SPIKING NEW', 'HISTORIC'][urgency] AS category, source_ip,
        {_COALESCED_HISTORY_COLUMNS}, urgency < 3 AS spiking_now, window_start, window_count
    FROM merged)"""

SERVE_MERGED_OFFENDERS = f"WITH {_MERGED_OFFENDER_CTES} SELECT * FROM ranked"

REFRESH_DASHBOARD = f"""
WITH {_MERGED_OFFENDER_CTES}
SELECT (SELECT count(*) FROM newest) AS spiking_now,
    (SELECT count(*) FROM merged WHERE urgency = 1) AS priority_offenders,
    (SELECT count(*) FROM merged WHERE urgency = 2) AS new_attackers,
    (SELECT count(*) FROM offenders) AS repeat_offenders,
    (SELECT count(*) FROM live) AS live_alerts"""

STATE_WINDOW_LOOKUP = f"""
SELECT source_ip, count(*) AS buckets, sum(coalesce(fail_count, 0))::BIGINT AS window_count,
    sum(coalesce(fail_count, 0)) >= 50 AS over_threshold
FROM speed_state WHERE bucket BETWEEN {NOW - 300} AND {NOW - 30} GROUP BY source_ip"""

PURGE_EXPIRED_STATE = f"SELECT * FROM speed_state WHERE ttl > {NOW}"

LATEST_ALERTS = f"WITH {_LIVE_ALERT_CTES} SELECT * FROM newest"

LIVE_ALERT_HISTORY = (
    f"WITH {_LIVE_ALERT_CTES} SELECT source_ip, window_start, window_count FROM live"
)

PANEL_SPIKING_NOW = f"""
WITH {_LIVE_ALERT_CTES}
SELECT row_number() OVER (ORDER BY coalesce(window_count, 0) DESC, source_ip) AS rank_no,
    source_ip, window_count, alert_rows AS windows_alerted,
    strftime(epoch_ms(window_start * 1000), '%H:%M') AS window_label
FROM newest QUALIFY rank_no <= 15"""

PANEL_PRIORITY_OFFENDERS = f"""
WITH {_MERGED_OFFENDER_CTES}
SELECT rank_no, category, source_ip, window_count, failed, total, first_seen, last_seen
FROM ranked WHERE spiking_now AND rank_no <= 15"""

PANEL_ALERT_VOLUME = f"""
WITH {_LIVE_ALERT_CTES}
SELECT {floor_to_multiple_sql("window_start", 60)} AS minute_start,
    strftime(epoch_ms(minute_start * 1000), '%H:%M') AS minute_label, count(*) AS alerts
FROM live WHERE window_start IS NOT NULL GROUP BY minute_start"""

PANEL_ALL_TIME_OFFENDERS = f"""
WITH {HISTORY_VIEW_CTE}
SELECT row_number() OVER (ORDER BY failed DESC, source_ip) AS rank_no,
    * EXCLUDE (first_seen, last_seen)
FROM history WHERE failed >= 50 QUALIFY rank_no <= 15"""

ALERTING_SOURCES_TRUE_HISTORY = f"""
WITH {_LIVE_ALERT_CTES}, {HISTORY_VIEW_CTE}
SELECT source_ip, {_COALESCED_HISTORY_COLUMNS}, window_count,
    CASE WHEN h.failed >= 50 THEN 'offender' WHEN h.total > 0 THEN 'seen'
        ELSE 'unseen' END AS history
FROM newest LEFT JOIN history h USING (source_ip)"""

REPUTATION_BAR_SWEEP = f"""
WITH {_LIVE_ALERT_CTES}, {HISTORY_VIEW_CTE},
sources AS (
    SELECT coalesce(failed, 0) AS n, alert_rows IS NOT NULL AS alerting
    FROM history FULL JOIN newest USING (source_ip))
SELECT min_failed,
    (SELECT count(*) FROM sources WHERE alerting AND n >= min_failed) AS priority,
    (SELECT count(*) FROM sources WHERE alerting AND n < min_failed) AS spiking_new,
    (SELECT count(*) FROM sources WHERE NOT alerting AND n >= min_failed) AS historic
FROM generate_series(10, 2000, 10) bars(min_failed)"""
