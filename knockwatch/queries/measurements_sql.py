"""DuckDB reference SQL for the scaling test and load test queries."""

from knockwatch.queries.shared_sql import floor_to_multiple_sql, json_object_sql
from knockwatch.queries.snapshot import BENCHMARK_RECORDS

_CORE_NODES_CTE = """
core AS (
    SELECT cluster_id, coalesce(ready_at, created_at) AS since, ended_at
    FROM cluster_nodes WHERE node_group = 'CORE')"""


def _node_count_sql(time_col: str) -> str:
    return f"""(
        SELECT count(*) FROM core c WHERE c.cluster_id = s.cluster_id AND c.since <= {time_col}
            AND (c.ended_at IS NULL OR c.ended_at > {time_col}))"""


def _in_tier_sql(time_col: str) -> str:
    return f"""r.deployment_id = t.deployment_id
        AND epoch_us(r.{time_col}) >= epoch_us(t.started_at) - 30000000
        AND epoch_us(r.{time_col}) < epoch_us(t.ended_at) + 90000000"""


def _json_field_sql(name: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', '{sql_type}')
        THEN try_cast(doc ->> '{name}' AS {sql_type}) END"""


_RUN_CTES = rf"""{_CORE_NODES_CTE},
runs AS (
    SELECT step_id, cluster_id, labelled_nodes, run_index, run_index = 0 AS warmup,
        actual_nodes_start, actual_nodes_end, actual_nodes_start = actual_nodes_end AS stable,
        labelled_nodes = actual_nodes_start AS label_correct, elapsed_seconds, records
    FROM (
        SELECT step_id, cluster_id,
            try_cast(regexp_extract(step_name, '^exp1-n(\d+)-run(\d+)', 1) AS BIGINT)
                AS labelled_nodes,
            try_cast(regexp_extract(step_name, '^exp1-n(\d+)-run(\d+)', 2) AS BIGINT) AS run_index,
            try_cast(regexp_extract(stdout, 'ELAPSED_SECONDS:\s*(\d+(?:\.\d+)?)', 1) AS DOUBLE)
                AS elapsed_seconds,
            try_cast(regexp_extract(stdout, 'records aggregated\s*:\s*(\d+)', 1) AS BIGINT)
                AS records,
            {_node_count_sql("s.started_at")} AS actual_nodes_start,
            {_node_count_sql("s.ended_at")} AS actual_nodes_end
        FROM cluster_steps s WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)
    WHERE labelled_nodes IS NOT NULL AND elapsed_seconds IS NOT NULL),
valid AS (
    SELECT cluster_id, labelled_nodes AS nodes, warmup, elapsed_seconds AS s
    FROM runs WHERE stable AND label_correct)"""

_MESSAGES_CTE = (
    f"messages AS (SELECT *, {json_object_sql('message')} AS doc FROM handler_logs)"
)

_TIER_METRIC_CTES = f"""
tier_points AS (
    SELECT tier_id, metric_name AS name, metric_value AS v,
        avg(v) OVER (PARTITION BY tier_id, name, {floor_to_multiple_sql("epoch(observed_at)", 60)}) AS minute_mean
    FROM load_tiers t JOIN metric_points r ON {_in_tier_sql("observed_at")}
    WHERE isfinite(metric_value)),
figures AS (
    SELECT deployment_id, tier_id, target_rate, hold_seconds,
        sum(v) FILTER (name = 'IncomingRecords') AS incoming_records,
        nullif(incoming_records, 0) / nullif(hold_seconds, 0) AS achieved_rate,
        max(v) FILTER (name = 'GetRecords.IteratorAgeMilliseconds') AS iterator_age_max_ms,
        max(minute_mean) FILTER (name = 'Duration') AS duration_avg_ms,
        max(v) FILTER (name = 'Duration') AS duration_max_ms,
        max(v) FILTER (name = 'ConcurrentExecutions') AS concurrent_max,
        sum(v) FILTER (name = 'Invocations') AS invocations,
        sum(v) FILTER (name = 'Throttles') AS throttles,
        sum(v) FILTER (name = 'Errors') AS errors
    FROM load_tiers LEFT JOIN tier_points USING (tier_id)
    GROUP BY deployment_id, tier_id, target_rate, hold_seconds)"""

RECOVER_SCALING_RUNS = f"WITH {_RUN_CTES} SELECT * FROM runs"

SUMMARIZE_SCALING = f"""
WITH {_RUN_CTES},
sizes AS (
    SELECT cluster_id, nodes, count(*) AS runs, median(s) AS median_seconds,
        min(s) AS min_seconds, max(s) AS max_seconds
    FROM valid WHERE NOT warmup GROUP BY ALL)
SELECT *,
    arg_min(median_seconds, nodes) OVER (PARTITION BY cluster_id) / nullif(median_seconds, 0)
        AS speedup,
    speedup / nullif(nodes, 0) AS efficiency
FROM sizes"""

SCALING_RUN_EXCLUSIONS = f"""
WITH {_RUN_CTES}
SELECT cluster_id, count(*) AS recovered,
    count(*) FILTER (NOT (stable AND label_correct)) AS contaminated,
    count(*) FILTER (stable AND label_correct AND warmup) AS warmups,
    recovered - contaminated - warmups AS usable,
    count(*) FILTER (records IS DISTINCT FROM {BENCHMARK_RECORDS}) AS record_anomalies
FROM runs GROUP BY cluster_id"""

WARMUP_EFFECT = f"""
WITH {_RUN_CTES}
SELECT cluster_id, nodes, count(*) FILTER (warmup) AS warmups, median(s) AS median_with,
    median(s) FILTER (NOT warmup) AS median_without, median_with - median_without AS delta
FROM valid GROUP BY cluster_id, nodes HAVING NOT bool_and(warmup)"""

FIT_SCALING_LAW = f"""
WITH {_RUN_CTES},
fits AS (
    SELECT cluster_id, count(*) AS runs, covar_pop(s, 1 / nodes) / var_pop(1 / nodes) AS b,
        avg(s) - b * avg(1 / nodes) AS a
    FROM valid WHERE NOT warmup AND nodes > 0 GROUP BY cluster_id HAVING count(DISTINCT nodes) > 1)
SELECT cluster_id, runs, a AS serial_seconds, b AS parallel_seconds,
    a / nullif(a + b, 0) AS serial_fraction
FROM fits"""

ACTIVE_NODES_TIMELINE = f"""
WITH {_CORE_NODES_CTE},
edges AS (
    SELECT cluster_id, since AS changed_at FROM core UNION SELECT cluster_id, ended_at FROM core)
SELECT * FROM (
    SELECT *, {_node_count_sql("s.changed_at")} AS nodes FROM edges s WHERE changed_at IS NOT NULL)
QUALIFY nodes <> lag(nodes, 1, 0) OVER (PARTITION BY cluster_id ORDER BY changed_at)"""

LOAD_TEST_REPORT = f"""
WITH {_TIER_METRIC_CTES}, {_MESSAGES_CTE},
summaries AS (
    SELECT deployment_id, logged_at, {_json_field_sql("lag_ms_p50", "DOUBLE")} AS p50,
        {_json_field_sql("lag_ms_p95", "DOUBLE")} AS p95, {_json_field_sql("lag_ms_max", "DOUBLE")} AS worst
    FROM messages WHERE p50 IS NOT NULL),
lags AS (
    SELECT tier_id, list(p50 ORDER BY p50) AS p50s,
        list(p95 ORDER BY p95) FILTER (p95 IS NOT NULL) AS p95s,
        max(worst) AS worst
    FROM load_tiers t JOIN summaries r ON {_in_tier_sql("logged_at")} GROUP BY tier_id)
SELECT figures.* EXCLUDE deployment_id, p50s[50 * len(p50s) // 100 + 1] AS batch_lag_p50_ms,
    p95s[95 * len(p95s) // 100 + 1] AS batch_lag_p95_ms, worst AS batch_lag_max_ms
FROM figures LEFT JOIN lags USING (tier_id)"""

SATURATION_KNEE = f"""
WITH {_TIER_METRIC_CTES}
SELECT deployment_id, min(target_rate) FILTER (achieved_rate < target_rate) AS knee_rate,
    max(target_rate) FILTER (iterator_age_max_ms = 0) AS sustained_rate,
    max(achieved_rate) AS peak_achieved
FROM figures GROUP BY deployment_id"""

METRIC_MINUTE_ROLLUP = f"""
SELECT deployment_id, metric_name, {floor_to_multiple_sql("epoch(observed_at)", 60)} AS minute_start,
    count(*) AS points,
    sum(metric_value) AS value_sum, avg(metric_value) AS value_avg, max(metric_value) AS value_max
FROM metric_points WHERE isfinite(metric_value) GROUP BY ALL"""

STORE_CALL_SAVINGS = f"""
WITH {_MESSAGES_CTE},
counted AS (
    SELECT deployment_id, {_json_field_sql("processed", "BIGINT")} AS a,
        {_json_field_sql("counted_failed", "BIGINT")} AS b,
        {_json_field_sql("ddb_calls", "BIGINT")} AS c,
        {_json_field_sql("ddb_calls_before_optimisation", "BIGINT")} AS d,
        list_count([a, b, c, d]) = 4 AS whole
    FROM messages)
SELECT deployment_id, count(*) FILTER (whole) AS summaries,
    count(*) FILTER (NOT whole) AS other_messages,
    sum(if(whole, a, 0))::BIGINT AS processed, sum(if(whole, b, 0))::BIGINT AS counted_failed,
    sum(if(whole, c, 0))::BIGINT AS store_calls,
    sum(if(whole, d, 0))::BIGINT AS store_calls_unbatched,
    store_calls_unbatched / nullif(store_calls, 0) AS saving_factor
FROM counted GROUP BY deployment_id"""
