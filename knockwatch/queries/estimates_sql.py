"""DuckDB SQL for anomaly scores, the only model output with a closed-form expression."""

from knockwatch.queries.shared_sql import HISTORY_FAILURE_CTES, floor_to_multiple_sql

ANOMALOUS_RATE_SCORES = f"""
WITH {HISTORY_FAILURE_CTES},
rates AS (
    SELECT host, {floor_to_multiple_sql("bucket", 300)} AS window_start, count(*) AS failures,
        2 * sqrt(count(*) + 0.375) - 2 * sqrt(0.375) AS y,
        floor(window_start / 86400) AS day, floor(window_start / 3600) - 24 * day AS hour
    FROM failures GROUP BY host, window_start),
watched AS (
    SELECT DISTINCT host, floor(ms / 86400000) AS day,
        min(floor(ms / 3600000)) OVER (PARTITION BY host) AS first_hour,
        max(floor(ms / 3600000)) OVER (PARTITION BY host) AS last_hour
    FROM timed),
compared AS (
    SELECT d.host, d.hour, d.day, coalesce(w.day, d.day) AS other_day
    FROM (SELECT DISTINCT host, hour, day FROM rates) d LEFT JOIN watched w
        ON w.host = d.host AND w.day <> d.day
            AND 24 * w.day + d.hour BETWEEN first_hour AND last_hour),
usual AS (
    SELECT c.host, c.hour, c.day, 12 * count(DISTINCT other_day) AS n,
        coalesce(sum(o.y), 0) / n AS mean, coalesce(sum(o.y * o.y), 0) / n AS mean_square
    FROM compared c LEFT JOIN rates o ON o.host = c.host AND o.hour = c.hour AND o.day = other_day
    GROUP BY c.host, c.hour, c.day)
SELECT host, window_start, failures, pow(mean / 2 + sqrt(0.375), 2) - 0.375 AS expected_failures,
    (y - mean) / sqrt(greatest(mean_square - mean * mean, 1)) AS score, score >= 4 AS anomalous
FROM rates JOIN usual USING (host, hour, day)"""
