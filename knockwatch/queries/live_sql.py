"""DuckDB SQL for each stream consumer's expected result after processing the entire stream."""

from knockwatch.queries.deliveries_sql import BATCH_HANDLER_SUMMARY
from knockwatch.queries.shared_sql import (
    ALERT_CTES,
    HISTORY_VIEW_CTE,
    EXPLODED_RECORDS_CTE,
    LOG_FAILURE_CTES,
    STREAM_FAILURE_CTES,
    STREAM_RECORD_CTES,
    VIEW_COLUMNS,
    floor_to_multiple_sql,
)

LAND_STREAM_TO_RAW = f"""
WITH {EXPLODED_RECORDS_CTE}
SELECT if(content IS NULL, 'errors',
        strftime(make_timestamp(epoch_us(coalesce(arrived_at, handled_at))), 'raw/%Y/%m/%d/%H'))
            AS folder,
    count(*) AS records, coalesce(sum(octet_length(content)), 0)::BIGINT AS decoded_bytes
FROM listed GROUP BY folder"""

SPEED_LAYER_ALERTS = f"""
WITH {STREAM_FAILURE_CTES}, {ALERT_CTES}
SELECT source_ip, window_start, window_count, first_seen_ts, window_start + 3600 AS ttl
FROM alerts"""

STREAM_LOGS_TO_ALERTS = f"""
WITH {LOG_FAILURE_CTES}, {ALERT_CTES} SELECT source_ip, window_start, window_count FROM alerts"""

# These assume the stream is processed in a single micro-batch, so no record is behind the watermark.
_WITHIN_CLOCK_SKEW = "ms * 1000 <= epoch_us(handled_at) + 60000000"
_CLOSED_COLUMN = f"(bucket + 390) * 1000 <= (SELECT max(ms) FROM failures WHERE {_WITHIN_CLOCK_SKEW}) AS closed"

STREAM_CLOSED_WINDOW_ALERTS = f"""
WITH failures AS (WITH {STREAM_FAILURE_CTES} SELECT * FROM failures WHERE {_WITHIN_CLOCK_SKEW}), {ALERT_CTES}
SELECT source_ip, window_start, window_count, first_seen_ts, window_start + 3600 AS ttl, {_CLOSED_COLUMN}
FROM alerts"""

STREAM_CLOSED_BUCKET_COUNTS = f"""
WITH {STREAM_FAILURE_CTES}
SELECT source_ip, bucket,
    count(DISTINCT (sequence_no, payload)) FILTER ({_WITHIN_CLOCK_SKEW}) AS fail_count,
    count(*) FILTER (NOT {_WITHIN_CLOCK_SKEW}) AS set_aside, {_CLOSED_COLUMN}
FROM failures GROUP BY source_ip, bucket"""

STREAM_LIVE_PRIORITY = f"""
WITH {STREAM_FAILURE_CTES}, {ALERT_CTES}, {HISTORY_VIEW_CTE}
SELECT source_ip, if(failed >= 50, 'PRIORITY', 'SPIKING NEW') AS category,
    coalesce(failed, 0) AS history_failed, max(window_start) AS window_start,
    arg_max(window_count, bucket) AS window_count, count(*) AS alert_rows
FROM alerts LEFT JOIN history USING (source_ip) GROUP BY source_ip, failed"""

SPEED_STATE_UPSERT = f"""
WITH {STREAM_FAILURE_CTES}, {ALERT_CTES}
SELECT source_ip, bucket,
    coalesce(b.fail_count + coalesce(s.fail_count, 0), s.fail_count) AS fail_count,
    if(b.fail_count IS NULL, s.ttl, bucket + 360) AS ttl
FROM speed_state s FULL JOIN buckets b USING (source_ip, bucket) WHERE bucket < 10000000000"""

RESUME_ALERTS_FROM_STATE = f"""
WITH {STREAM_FAILURE_CTES}, {ALERT_CTES},
totals AS (
    SELECT w.source_ip, w.window_start,
        (w.window_count + coalesce(sum(s.fail_count), 0))::BIGINT AS total
    FROM windows w LEFT JOIN speed_state s
        ON s.source_ip = w.source_ip AND s.bucket BETWEEN w.bucket - 270 AND w.bucket
    GROUP BY w.source_ip, w.window_start, w.window_count)
SELECT t.source_ip, t.window_start, if(s.bucket IS NULL, total, s.window_count) AS window_count,
    s.bucket IS NULL AS inserted
FROM totals t LEFT JOIN speed_state s
    ON s.source_ip = t.source_ip AND s.bucket = 10000000000 + t.window_start
WHERE total >= 50"""

STREAM_DEDUP_BUCKET_COUNTS = f"""
WITH {STREAM_FAILURE_CTES}
SELECT source_ip, bucket, count(*) AS fail_count
FROM (SELECT DISTINCT source_ip, bucket, sequence_no, payload FROM failures) GROUP BY ALL"""

STREAM_EXPIRING_COUNTS = f"""
WITH {STREAM_FAILURE_CTES}
SELECT source_ip, bucket, count(*) FILTER (epoch(handled_at) < bucket + 360) AS fail_count,
    count(*) - fail_count AS too_late
FROM failures GROUP BY source_ip, bucket"""

STREAM_DUAL_CONSUMER = f"""
WITH {STREAM_FAILURE_CTES}
SELECT source_ip, count(*) AS landed_failed, count(*) AS speed_failed,
    count(DISTINCT bucket) AS buckets
FROM failures GROUP BY source_ip"""

STREAM_RUNNING_VIEW = f"""
WITH {STREAM_RECORD_CTES}
SELECT source_ip, {VIEW_COLUMNS} FROM streamed WHERE source_ip <> '' GROUP BY source_ip"""

STREAM_ATTACK_SESSIONS = f"""
WITH {STREAM_FAILURE_CTES},
openers AS (
    SELECT source_ip, ms FROM failures
    QUALIFY coalesce(ms - lag(ms) OVER (PARTITION BY source_ip ORDER BY ms) >= 300000, true))
SELECT f.source_ip, min(producer_ts) AS first_ts, max(producer_ts) AS last_ts, count(*) AS failures
FROM failures f ASOF JOIN openers o ON f.source_ip = o.source_ip AND f.ms >= o.ms
GROUP BY f.source_ip, o.ms HAVING count(*) >= 50"""

STREAM_LAG_MONITOR = f"""
WITH {EXPLODED_RECORDS_CTE}
SELECT b.shard, {floor_to_multiple_sql("epoch(b.handled_at)", 60)} AS minute_start,
    count(DISTINCT batch_id) AS batches, count(record_no) AS records,
    avg(epoch_us(b.handled_at) - epoch_us(arrived_at)) / 1000 AS age_avg_ms,
    max(epoch_us(b.handled_at) - epoch_us(arrived_at)) / 1000 AS age_max_ms
FROM stream_batches b LEFT JOIN listed USING (batch_id) GROUP BY ALL"""

STREAM_SELF_EXPIRING_STORE = f"""
WITH {STREAM_FAILURE_CTES}, {ALERT_CTES},
written AS (
    SELECT source_ip, 'count' AS kind, bucket AS start_second, fail_count AS failures,
        bucket + 360 AS ttl
    FROM buckets
    UNION ALL
    SELECT source_ip, 'alert', window_start, window_count, window_start + 3600 FROM alerts)
SELECT * FROM written
WHERE (start_second + 3600) * 1000000 > (SELECT max(epoch_us(handled_at)) FROM stream_batches)"""

STREAM_LATENCY_LOG_REPORT = f"""
SELECT {floor_to_multiple_sql("epoch(handled_at)", 60)} AS minute_start, count(*) AS summaries,
    sum(processed)::BIGINT AS processed, sum(counted_failed)::BIGINT AS counted_failed,
    list(lag_ms_p50 ORDER BY lag_ms_p50)[50 * count(lag_ms_p50) // 100 + 1] AS batch_lag_p50_ms,
    list(lag_ms_p95 ORDER BY lag_ms_p95)[95 * count(lag_ms_p95) // 100 + 1] AS batch_lag_p95_ms,
    max(lag_ms_max) AS batch_lag_max_ms
FROM ({BATCH_HANDLER_SUMMARY}) JOIN stream_batches USING (batch_id) GROUP BY minute_start"""
