"""Explicit schemas. Readers never infer a schema, avoiding an extra scan and schema drift."""

# JSON field names and their column names; `user` is a reserved word in SQL.
RECORD_FIELDS = ("producer_ts", "source_ip", "status", "user", "port", "host")
RECORD_COLUMNS = ("producer_ts", "source_ip", "status", "user_name", "port", "host")

BATCH_VIEW_SCHEMA = (
    "source_ip string, failed bigint, accepted bigint, invalid_user bigint, other bigint, "
    "total bigint, first_seen string, last_seen string"
)
COUNT_COLUMNS = ("failed", "accepted", "invalid_user", "other", "total")

ALERTS_SCHEMA = "source_ip string, window_start bigint, window_count bigint, first_seen_ts string, ttl bigint"

# `cluster_id` is the last column so that single-cluster files can omit it.
SCALING_RUNS_SCHEMA = (
    "labelled_nodes bigint, run_index bigint, warmup boolean, actual_nodes_start bigint, "
    "actual_nodes_end bigint, stable boolean, label_correct boolean, elapsed_seconds double, "
    "records bigint, step_id string, started timestamp, cluster_id bigint"
)

SCALING_SUMMARY_SCHEMA = (
    "nodes bigint, runs bigint, median_seconds double, min_seconds double, max_seconds double, "
    "speedup double, efficiency double, cluster_id bigint"
)

LOAD_REPORT_SCHEMA = (
    "target_rate int, hold_seconds int, incoming_records double, achieved_rate double, "
    "iterator_age_max_ms double, duration_avg_ms double, duration_max_ms double, "
    "concurrent_max double, invocations double, throttles double, errors double, "
    "batch_lag_p50_ms double, batch_lag_p95_ms double, batch_lag_max_ms double, tier_id bigint"
)

TABLE_SCHEMAS = {
    "auth_events": (
        "producer_ts string, source_ip string, status string, user_name string, port bigint, "
        "host string"
    ),
    "sshd_lines": "line_id bigint, log_file string, read_at timestamp, line string",
    "landing_lines": "object_key string, line_no bigint, line string",
    "stream_batches": (
        "batch_id bigint, shard string, handled_at timestamp, records array<struct<"
        "sequence_no: bigint, shard_key: string, arrived_at: timestamp, payload: string>>"
    ),
    "speed_state": (
        "source_ip string, bucket bigint, fail_count bigint, kind string, window_start bigint, "
        "window_count bigint, first_seen_ts string, ttl bigint"
    ),
    "source_verdicts": "source_ip string, verdict string, reviewed_at timestamp",
    "cluster_steps": (
        "step_id bigint, cluster_id bigint, step_name string, step_state string, "
        "started_at timestamp, ended_at timestamp, stdout string"
    ),
    "cluster_nodes": (
        "node_id bigint, cluster_id bigint, node_group string, created_at timestamp, "
        "ready_at timestamp, ended_at timestamp"
    ),
    "load_tiers": (
        "tier_id bigint, deployment_id bigint, target_rate int, hold_seconds int, "
        "started_at timestamp, ended_at timestamp"
    ),
    "metric_points": (
        "deployment_id bigint, metric_name string, observed_at timestamp, metric_value double"
    ),
    "handler_logs": "deployment_id bigint, logged_at timestamp, message string",
}
