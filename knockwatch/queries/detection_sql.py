"""DuckDB reference SQL for the detection queries."""

from knockwatch.queries.shared_sql import (
    ALERT_CTES,
    HISTORY_FAILURE_CTES,
    floor_to_multiple_sql,
)

_HISTORY_ALERT_CTES = f"{HISTORY_FAILURE_CTES}, {ALERT_CTES}"

_THRESHOLD_CROSSING_CTES = f"""{_HISTORY_ALERT_CTES},
crossed AS (
    SELECT source_ip, window_start, ms, producer_ts,
        window_count - fail_count + row_number() OVER (PARTITION BY source_ip, bucket ORDER BY ms)
            AS running
    FROM failures JOIN alerts USING (source_ip, bucket) QUALIFY running >= 50)"""

_LABELLED_PEAK_CTES = f"""{_HISTORY_ALERT_CTES},
labelled AS (
    SELECT source_ip, verdict, coalesce(max(window_count), 0) AS peak
    FROM source_verdicts LEFT JOIN windows USING (source_ip) GROUP BY ALL)"""

TRAILING_WINDOW_COUNTS = f"""
WITH {_HISTORY_ALERT_CTES} SELECT source_ip, bucket, fail_count, window_count FROM windows"""

BACKFILL_WINDOW_ALERTS = f"""
WITH {_HISTORY_ALERT_CTES} SELECT source_ip, window_start, window_count, first_seen_ts FROM alerts"""

ALERT_FIRST_CROSSING = f"""
WITH {_THRESHOLD_CROSSING_CTES}
SELECT source_ip, window_start, min(running) AS window_count, min(producer_ts) AS first_seen_ts
FROM crossed GROUP BY ALL"""

TIME_TO_DETECT = f"""
WITH {_THRESHOLD_CROSSING_CTES},
detected AS (
    SELECT source_ip, min(ms) AS t, min(producer_ts) AS detected_ts FROM crossed GROUP BY ALL)
SELECT source_ip, min(producer_ts) AS first_failure_ts, detected_ts, t - min(ms) AS delay_ms,
    count(*) FILTER (ms < t) AS failures_before
FROM failures JOIN detected USING (source_ip) GROUP BY source_ip, detected_ts, t"""

WINDOW_SCHEME_COMPARISON = f"""
WITH {HISTORY_FAILURE_CTES}
SELECT source_ip, max(a) AS tumbling_peak, max(b) AS bucketed_peak, max(c) AS exact_peak
FROM (
    SELECT source_ip, count(*) OVER (PARTITION BY source_ip, {floor_to_multiple_sql("bucket", 300)}) AS a,
        count(*) OVER (PARTITION BY source_ip ORDER BY bucket RANGE 270 PRECEDING) AS b,
        count(*) OVER (PARTITION BY source_ip ORDER BY ms RANGE 299999 PRECEDING) AS c
    FROM failures)
GROUP BY source_ip"""

ATTACK_EPISODES = f"""
WITH {_HISTORY_ALERT_CTES},
openers AS (
    SELECT source_ip, bucket FROM alerts
    QUALIFY coalesce(
        bucket - lag(bucket) OVER (PARTITION BY source_ip ORDER BY bucket) > 300, true))
SELECT a.source_ip, o.bucket - 270 AS episode_start, max(a.bucket) + 30 AS episode_end,
    count(*) AS alerts, max(window_count) AS peak_count
FROM alerts a ASOF JOIN openers o ON a.source_ip = o.source_ip AND a.bucket >= o.bucket
GROUP BY ALL"""

ALERT_REPUTATION_AS_OF = f"""
WITH {_HISTORY_ALERT_CTES}
SELECT *, if(prior_failed >= 50, 'PRIORITY', 'SPIKING NEW') AS category
FROM (
    SELECT source_ip, window_start, window_count,
        (SELECT count(*) FROM failures f WHERE f.source_ip = a.source_ip AND f.bucket < a.midnight)
            AS prior_failed
    FROM (SELECT *, {floor_to_multiple_sql("bucket", 86400)} AS midnight FROM alerts) a)"""

SLOW_ATTACKERS = f"""
WITH {_HISTORY_ALERT_CTES}
SELECT source_ip, count(*) AS failures, max(window_count) AS peak_count,
    count(DISTINCT left(producer_ts, 13)) AS active_hours,
    min(producer_ts) AS first_failure_ts, max(producer_ts) AS last_failure_ts
FROM failures JOIN windows USING (source_ip, bucket)
GROUP BY source_ip HAVING count(*) >= 50 AND peak_count < 50"""

CREDENTIAL_STUFFING_WINDOWS = f"""
WITH {_HISTORY_ALERT_CTES},
spread AS (
    SELECT source_ip, user_name, unnest(range(bucket, bucket + 300, 30)) AS bucket FROM failures)
SELECT source_ip, window_start, count(*) AS failures, count(DISTINCT user_name) AS user_names
FROM windows JOIN spread USING (source_ip, bucket)
GROUP BY source_ip, window_start HAVING user_names >= 20"""

STUFFING_CAMPAIGNS = """
WITH RECURSIVE rare AS (
    SELECT user_name, source_ip FROM auth_events WHERE status = 'failed' AND user_name IS NOT NULL
    GROUP BY user_name, source_ip QUALIFY count(*) OVER (PARTITION BY user_name) BETWEEN 2 AND 5),
links AS (
    SELECT DISTINCT x.source_ip AS a, y.source_ip AS b FROM rare x JOIN rare y USING (user_name)),
reached(source_ip, origin) AS (
    SELECT a, a FROM links
    UNION SELECT b, origin FROM reached JOIN links ON a = source_ip WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY campaign) AS campaign_size
FROM (SELECT source_ip, min(origin) AS campaign FROM reached GROUP BY source_ip)"""

LOGIN_AFTER_FAILURES = f"""
WITH {HISTORY_FAILURE_CTES},
logins AS (
    SELECT DISTINCT source_ip, producer_ts, host, user_name, ms FROM timed
    WHERE status = 'accepted')
SELECT l.source_ip, l.producer_ts, l.host, l.user_name, count(*) AS failures,
    max(f.producer_ts) AS last_failure_ts
FROM logins l JOIN failures f
    ON f.source_ip = l.source_ip AND f.ms >= l.ms - 3600000 AND f.ms < l.ms
GROUP BY ALL HAVING count(*) >= 50"""

DISTRIBUTED_ACCOUNT_ATTACKS = f"""
WITH {HISTORY_FAILURE_CTES}
SELECT host, user_name, hour_start, count(DISTINCT source_ip) AS sources, count(*) AS failures,
    max(own) AS most_by_one_source
FROM (
    SELECT *, {floor_to_multiple_sql("bucket", 3600)} AS hour_start,
        count(*) OVER (PARTITION BY host, user_name, hour_start, source_ip) AS own
    FROM failures WHERE user_name IS NOT NULL)
GROUP BY host, user_name, hour_start HAVING sources >= 10"""

OFFENDER_PROFILES = f"""
WITH {HISTORY_FAILURE_CTES},
favourites AS (
    SELECT source_ip, list(user_name ORDER BY n DESC, user_name)[:3] AS names
    FROM (
        SELECT source_ip, user_name, count(*) AS n FROM failures
        WHERE user_name IS NOT NULL GROUP BY ALL)
    GROUP BY source_ip),
reach AS (
    SELECT source_ip, count(*) AS failures, count(DISTINCT host) AS hosts,
        count(DISTINCT user_name) AS user_names,
        count(DISTINCT left(producer_ts, 10)) AS active_days
    FROM failures GROUP BY source_ip HAVING count(*) >= 50)
SELECT reach.*, coalesce(names, []) AS top_users
FROM reach LEFT JOIN favourites USING (source_ip)"""

ALERT_THRESHOLD_SWEEP = f"""
WITH {_LABELLED_PEAK_CTES}
SELECT t::BIGINT AS threshold,
    (SELECT count(*) FROM windows WHERE window_count >= t) AS alerts,
    (SELECT count(DISTINCT source_ip) FROM windows WHERE window_count >= t) AS sources,
    (SELECT count(*) FROM labelled WHERE verdict = 'attacker' AND peak >= t) AS attackers_caught,
    (SELECT count(*) FROM labelled WHERE verdict = 'benign' AND peak >= t) AS benign_flagged,
    (SELECT count(*) FROM labelled WHERE verdict = 'attacker' AND peak < t) AS attackers_missed
FROM (VALUES (10), (25), (50), (100), (150)) candidates(t)"""

LEARN_ALERT_THRESHOLD = f"""
WITH {_LABELLED_PEAK_CTES},
chosen AS (
    SELECT min(t) AS t FROM (SELECT peak + 1 AS t FROM labelled UNION SELECT 1)
    WHERE 100 * (SELECT count(*) FROM labelled WHERE verdict = 'benign' AND peak >= t)
        <= (SELECT count(*) FROM labelled WHERE verdict = 'benign'))
SELECT t AS threshold,
    (SELECT count(*) FROM labelled WHERE verdict = 'attacker' AND peak >= t) AS attackers_caught,
    (SELECT count(*) FROM labelled WHERE verdict = 'attacker' AND peak < t) AS attackers_missed,
    (SELECT count(*) FROM labelled WHERE verdict = 'benign' AND peak >= t) AS benign_flagged,
    (SELECT count(*) FROM labelled WHERE verdict = 'benign' AND peak < t) AS benign_passed
FROM chosen"""
