"""DuckDB SQL for the landing zone queries."""

from knockwatch.queries.shared_sql import (
    STATUS_COUNTS_SQL,
    IS_KNOWN_STATUS,
    RECORD_FIELDS,
    RECORD_EPOCH_MS,
    VIEW_COLUMNS,
    json_object_sql,
)
from knockwatch.queries.snapshot import LAST_DAY

_LANDING_CTES = rf"""
all_lines AS (
    SELECT *, {RECORD_FIELDS}, coalesce(source_ip <> '' AND status <> '', false) AS complete
    FROM (
        SELECT *, {json_object_sql("line")} AS doc, regexp_full_match(line, '\s*') AS is_blank,
            regexp_matches(object_key, '(^|/)[._][^/]*$|_\$folder\$$') AS ignored
        FROM landing_lines)),
landed AS (SELECT * FROM all_lines WHERE NOT ignored AND NOT is_blank),
last_day AS (
    SELECT * FROM landed
    WHERE starts_with(object_key, 'raw/{LAST_DAY:%Y/%m/%d}/') AND source_ip <> ''),
lenient AS (SELECT source_ip, {VIEW_COLUMNS} FROM landed GROUP BY source_ip),
strict AS (
    SELECT source_ip, {STATUS_COUNTS_SQL}, count(*) FILTER ({IS_KNOWN_STATUS}) AS total
    FROM landed WHERE complete GROUP BY source_ip)"""

BUILD_BATCH_VIEW = f"WITH {_LANDING_CTES} SELECT * FROM lenient"

BUILD_COUNTS_TSV = f"WITH {_LANDING_CTES} SELECT * FROM strict"

REPLAY_DAY_VIEW = f"""
WITH {_LANDING_CTES} SELECT source_ip, {VIEW_COLUMNS} FROM last_day GROUP BY source_ip"""

RECONCILE_BATCH_VIEWS = f"""
WITH {_LANDING_CTES}
SELECT coalesce(l.source_ip, s.source_ip) AS source_ip,
    CASE WHEN s.total IS NULL THEN 'lenient_only' WHEN l.total IS NULL THEN 'strict_only'
        ELSE 'counts_differ' END AS difference,
    l.total AS lenient_total, s.total AS strict_total
FROM lenient l FULL JOIN strict s ON l.source_ip IS NOT DISTINCT FROM s.source_ip
WHERE [l.failed, l.accepted, l.invalid_user, l.other, l.total]
    IS DISTINCT FROM [s.failed, s.accepted, s.invalid_user, s.other, s.total]"""

SMOKE_CHECK_LANDING = f"""
WITH {_LANDING_CTES},
fields AS (
    SELECT f.key AS field_name,
        CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS json_type
    FROM landed, json_each(doc) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY object_key, line_no, f.key))
SELECT field_name, json_type, count(*) AS lines,
    (field_name IN ('producer_ts', 'source_ip', 'status', 'host', 'user') AND json_type = 'string')
    OR (field_name IN ('user', 'port') AND json_type = 'null')
    OR (field_name = 'port' AND json_type = 'number') AS expected
FROM fields GROUP BY field_name, json_type"""

VALIDATE_LANDING_STRICT = rf"""
WITH {_LANDING_CTES}
SELECT object_key, line_no,
    CASE WHEN doc IS NULL THEN 'bad_json'
        WHEN NOT complete OR coalesce(producer_ts, '') = '' THEN 'missing_field'
        WHEN NOT {IS_KNOWN_STATUS} THEN 'unknown_status'
        WHEN {RECORD_EPOCH_MS} IS NULL THEN 'bad_time' END AS problem,
    left(regexp_replace(line, '^\s+|\s+$', '', 'g'), 120) AS excerpt
FROM landed WHERE problem IS NOT NULL"""

LANDING_QUALITY_COUNTERS = f"""
WITH {_LANDING_CTES}
SELECT regexp_replace(object_key, '/?[^/]*$', '') AS folder,
    count(DISTINCT object_key) FILTER (NOT ignored) AS objects,
    count(DISTINCT object_key) FILTER (ignored) AS ignored_objects,
    count(*) FILTER (NOT ignored AND is_blank) AS blank,
    count(*) FILTER (NOT ignored AND NOT is_blank AND doc IS NULL) AS skipped_bad_json,
    count(*) FILTER (NOT ignored AND doc IS NOT NULL AND NOT complete) AS skipped_missing_field,
    count(*) FILTER (NOT ignored AND complete AND NOT {IS_KNOWN_STATUS}) AS unknown_status,
    count(*) FILTER (NOT ignored AND complete AND {IS_KNOWN_STATUS}) AS good
FROM all_lines GROUP BY folder"""

COMPACT_LANDING_ZONE = rf"""
WITH {_LANDING_CTES}
SELECT coalesce(nullif(regexp_extract(object_key, '^raw/(\d{{4}}/\d\d/\d\d)', 1), ''), 'unknown')
        AS landing_day,
    count(DISTINCT object_key) AS objects,
    count(*) FILTER (source_ip <> '') AS records,
    count(*) - records AS rejected,
    count(DISTINCT source_ip) FILTER (source_ip <> '') AS sources,
    count(user_name) FILTER (source_ip <> '') AS with_user,
    count(port) FILTER (source_ip <> '') AS with_port
FROM landed GROUP BY landing_day"""

REPLICATE_BENCHMARK_INPUT = f"""
WITH {_LANDING_CTES},
original AS (SELECT source_ip, {STATUS_COUNTS_SQL}, count(*) AS total FROM last_day GROUP BY source_ip)
SELECT source_ip, 100 * COLUMNS(* EXCLUDE source_ip) FROM original"""

LANDING_ROUND_TRIP = "SELECT *, count(*) AS copies FROM auth_events GROUP BY ALL"
