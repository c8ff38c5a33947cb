"""Common table expressions shared by the DuckDB statements that the queries are tested against.

These statements are written for plainness, not for speed, and share no code with the queries.
"""

STATUS_COUNTS_SQL = """
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'invalid_user') AS invalid_user,
    count(*) FILTER (status = 'other') AS other"""

VIEW_COLUMNS = f"""{STATUS_COUNTS_SQL},
    count(*) AS total, min(producer_ts) AS first_seen, max(producer_ts) AS last_seen"""

IS_KNOWN_STATUS = "status IN ('failed', 'accepted', 'invalid_user', 'other')"

# `producer_ts` in epoch milliseconds, null unless it is valid.
RECORD_EPOCH_MS = r"""
    CASE WHEN producer_ts >= '0001' AND regexp_full_match(
        producer_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
    THEN epoch_ms(try_strptime(producer_ts, '%Y-%m-%dT%H:%M:%S.%gZ')) END"""


def floor_to_multiple_sql(value: str, step: int) -> str:
    """SQL for the greatest multiple of `step` that is not above `value`."""
    return f"(floor(({value}) / {step})::BIGINT * {step})"


def json_object_sql(text: str) -> str:
    """SQL for `text` as JSON if it is exactly one object, else null."""
    return (
        f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN try_cast({text} AS JSON) END"
    )


BUCKET = floor_to_multiple_sql("ms / 1000", 30)

# The six record columns out of a JSON column `doc`.
RECORD_FIELDS = """
    doc ->> 'producer_ts' AS producer_ts, doc ->> 'source_ip' AS source_ip,
    doc ->> 'status' AS status, doc ->> 'user' AS user_name,
    CASE WHEN json_type(doc, '$.port') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'port' AS BIGINT) END AS port,
    doc ->> 'host' AS host"""

HISTORY_VIEW_CTE = (
    f"history AS (SELECT source_ip, {VIEW_COLUMNS} FROM auth_events GROUP BY source_ip)"
)

HISTORY_FAILURE_CTES = f"""
timed AS (SELECT *, {RECORD_EPOCH_MS} AS ms FROM auth_events WHERE ms IS NOT NULL),
failures AS (SELECT *, {BUCKET} AS bucket FROM timed WHERE status = 'failed')"""

EXPLODED_RECORDS_CTE = """
listed AS (
    SELECT batch_id, shard, handled_at, record_no, r.sequence_no, r.shard_key, r.arrived_at,
        r.payload,
        CASE WHEN length(r.payload) % 4 = 0 AND regexp_full_match(r.payload, '[A-Za-z0-9+/]*={0,2}')
            THEN try(from_base64(r.payload)) END AS content
    FROM (
        SELECT batch_id, shard, handled_at, unnest(records) AS r,
            generate_subscripts(records, 1) AS record_no
        FROM stream_batches))"""

STREAM_RECORD_CTES = f"""{EXPLODED_RECORDS_CTE},
streamed AS (
    SELECT *, {RECORD_FIELDS}
    FROM (SELECT *, {json_object_sql("try(decode(content))")} AS doc FROM listed))"""

STREAM_FAILURE_CTES = f"""{STREAM_RECORD_CTES},
failures AS (
    SELECT *, {BUCKET} AS bucket FROM (SELECT *, {RECORD_EPOCH_MS} AS ms FROM streamed)
    WHERE status = 'failed' AND source_ip <> '' AND ms IS NOT NULL)"""

# Follows any definition of `failures`.
ALERT_CTES = """
buckets AS (
    SELECT source_ip, bucket, count(*) AS fail_count, min(producer_ts) AS first_seen_ts
    FROM failures GROUP BY ALL),
windows AS (
    SELECT *, bucket - 270 AS window_start,
        sum(fail_count) OVER (PARTITION BY source_ip ORDER BY bucket RANGE 270 PRECEDING)::BIGINT
            AS window_count
    FROM buckets),
alerts AS (SELECT * FROM windows WHERE window_count >= 50)"""

_IPV4_PATTERN = r"(\d{1,3}(?:\.\d{1,3}){3})"
_HEADER_PATTERN = r"^\w{3}\s+\d+\s[\d:]+\s(\S+)\ssshd\[\d+\]:\s(.*)$"
FAILED_PATTERN = rf"Failed password for (?:invalid user\s+)?(\S+)\s+from\s+{_IPV4_PATTERN}\s+port\s+(\d+)"
_ACCEPTED_PATTERN = FAILED_PATTERN.replace("Failed", "Accepted")
_INVALID_PATTERN = rf"Invalid user\s+(\S+)\s+from\s+{_IPV4_PATTERN}()"

# DuckDB's character classes are ASCII only; the Unicode cases have tests of their own.
LOG_RECORD_CTES = f"""
judged AS (
    SELECT *, rtrim(line, chr(13) || chr(10)) AS text,
        regexp_extract(text, '{_HEADER_PATTERN}', 1) AS host,
        regexp_extract(text, '{_HEADER_PATTERN}', 2) AS message,
        CASE WHEN text = '' THEN 'empty'
            WHEN host = '' THEN 'bad_header'
            WHEN regexp_matches(message, 'message repeated [0-9]+ times|authentication failure')
                THEN 'skipped'
            WHEN regexp_matches(message, '{FAILED_PATTERN}') THEN 'failed'
            WHEN regexp_matches(message, '{_ACCEPTED_PATTERN}') THEN 'accepted'
            WHEN regexp_matches(message, '{_INVALID_PATTERN}') THEN 'invalid_user'
            WHEN regexp_matches(message, '{_IPV4_PATTERN}') THEN 'other'
            ELSE 'no_ip' END AS status
    FROM sshd_lines),
logged AS (
    SELECT line_id, text, status, host, epoch_ms(date_trunc('millisecond', read_at)) AS ms,
        strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS producer_ts,
        found.ip AS source_ip, nullif(found.name, '') AS user_name,
        try_cast(found.port AS BIGINT) AS port
    FROM (
        SELECT *, CASE status
            WHEN 'failed' THEN regexp_extract(message, '{FAILED_PATTERN}', ['name', 'ip', 'port'])
            WHEN 'accepted'
                THEN regexp_extract(message, '{_ACCEPTED_PATTERN}', ['name', 'ip', 'port'])
            WHEN 'invalid_user'
                THEN regexp_extract(message, '{_INVALID_PATTERN}', ['name', 'ip', 'port'])
            ELSE regexp_extract(message, '(){_IPV4_PATTERN}()', ['name', 'ip', 'port']) END AS found
        FROM judged WHERE {IS_KNOWN_STATUS}))"""

LOG_FAILURE_CTES = f"""{LOG_RECORD_CTES},
failures AS (SELECT *, {BUCKET} AS bucket FROM logged WHERE status = 'failed')"""
