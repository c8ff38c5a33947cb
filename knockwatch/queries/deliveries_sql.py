"""DuckDB reference SQL for the stream delivery queries."""

from knockwatch.queries.shared_sql import (
    ALERT_CTES,
    EXPLODED_RECORDS_CTE,
    STREAM_FAILURE_CTES,
    STREAM_RECORD_CTES,
    floor_to_multiple_sql,
)

_BATCH_CHECK_CTES = f"""{STREAM_FAILURE_CTES}, {ALERT_CTES},
added AS (
    SELECT batch_id, handled_at, source_ip, bucket, count(*) AS fail_count,
        arg_min(producer_ts, record_no) AS first_seen_ts
    FROM failures GROUP BY ALL),
newest AS (
    SELECT * FROM added QUALIFY bucket = max(bucket) OVER (PARTITION BY batch_id, source_ip)),
checks AS (
    SELECT n.source_ip, n.bucket, n.handled_at, n.batch_id, n.first_seen_ts,
        sum(a.fail_count)::BIGINT AS seen
    FROM newest n JOIN added a
        ON a.source_ip = n.source_ip AND a.bucket BETWEEN n.bucket - 270 AND n.bucket
        AND (a.handled_at, a.batch_id) <= (n.handled_at, n.batch_id)
    GROUP BY ALL)"""

DECODE_STREAM_RECORDS = f"""
WITH {STREAM_RECORD_CTES}
SELECT batch_id, record_no, sequence_no,
    CASE WHEN content IS NULL THEN 'bad_payload' WHEN doc IS NULL THEN 'bad_json'
        ELSE 'ok' END AS outcome,
    producer_ts, source_ip, status, user_name, port, host
FROM streamed"""

BATCH_HANDLER_SUMMARY = f"""
WITH {STREAM_FAILURE_CTES},
failing AS (
    SELECT batch_id, count(*) AS n,
        count(DISTINCT (source_ip, bucket)) + count(DISTINCT source_ip) AS calls,
        list_sort(list((epoch_us(handled_at) - ms * 1000) / 1000)) AS lags
    FROM failures GROUP BY batch_id)
SELECT batch_id, len(records) AS processed, coalesce(n, 0) AS counted_failed,
    coalesce(calls, 0) AS store_calls, 2 * counted_failed AS store_calls_unbatched,
    lags[50 * n // 100 + 1] AS lag_ms_p50, lags[95 * n // 100 + 1] AS lag_ms_p95,
    lags[n] AS lag_ms_max
FROM stream_batches LEFT JOIN failing USING (batch_id)"""

NEWEST_BATCH_BUCKETS = f"""
WITH {_BATCH_CHECK_CTES} SELECT batch_id, source_ip, bucket, fail_count, first_seen_ts FROM newest"""

REPLAY_BATCH_ALERTS = f"""
WITH {_BATCH_CHECK_CTES}
SELECT source_ip, bucket - 270 AS window_start, batch_id, seen AS window_count, first_seen_ts
FROM checks WHERE seen >= 50
QUALIFY row_number() OVER (PARTITION BY source_ip, bucket ORDER BY handled_at, batch_id) = 1"""

MISSED_ALERTS_BY_BATCHING = f"""
WITH {_BATCH_CHECK_CTES}
SELECT source_ip, window_start, window_count,
    if(count(seen) = 0, 'never_checked', 'below_threshold') AS reason
FROM alerts LEFT JOIN checks USING (source_ip, bucket)
GROUP BY source_ip, window_start, window_count HAVING coalesce(max(seen), 0) < 50"""

BATCH_ALERT_ATTEMPTS = f"""
WITH {_BATCH_CHECK_CTES}
SELECT batch_id, count(*) AS alerts_checked, count(*) FILTER (attempt = 1) AS alerts_raised
FROM (
    SELECT batch_id,
        row_number() OVER (PARTITION BY source_ip, bucket ORDER BY handled_at, batch_id) AS attempt
    FROM checks WHERE seen >= 50)
GROUP BY batch_id"""

REDELIVERY_INFLATION = f"""
WITH {STREAM_FAILURE_CTES}, {ALERT_CTES},
once AS (
    SELECT DISTINCT source_ip, bucket,
        count(*) OVER (PARTITION BY source_ip ORDER BY bucket RANGE 270 PRECEDING) AS distinct_count
    FROM (SELECT DISTINCT source_ip, bucket, sequence_no, payload FROM failures))
SELECT source_ip, window_start, window_count, distinct_count, distinct_count < 50 AS spurious
FROM alerts JOIN once USING (source_ip, bucket)"""

OUT_OF_ORDER_PROFILE = f"""
WITH {STREAM_FAILURE_CTES}
SELECT source_ip, count(*) AS failures, count(*) FILTER (lateness > 0) AS out_of_order,
    count(*) FILTER (lateness > 360000) AS beyond_ttl, max(lateness) AS max_lateness_ms
FROM (
    SELECT source_ip, greatest(0, max(ms) OVER (
        PARTITION BY source_ip ORDER BY handled_at, batch_id, record_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms) AS lateness
    FROM failures)
GROUP BY source_ip"""

SHARD_LOAD_SKEW = f"""
WITH {EXPLODED_RECORDS_CTE},
keyed AS (
    SELECT shard, {floor_to_multiple_sql("epoch(handled_at)", 3600)} AS hour_start, shard_key, count(*) AS n
    FROM listed GROUP BY ALL)
SELECT shard, hour_start, sum(n)::BIGINT AS records, count(shard_key) AS shard_keys,
    first(shard_key ORDER BY n DESC, shard_key) FILTER (shard_key IS NOT NULL) AS top_key,
    coalesce(max(n) FILTER (shard_key IS NOT NULL), 0) AS top_key_records,
    top_key_records / records AS top_share
FROM keyed GROUP BY shard, hour_start"""
