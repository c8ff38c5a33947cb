"""Decoding of stream batches, and the effects of batching, redelivery and late data on counts.

Everything up to `extract_stream_failures` is stateless and also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import (
    top_label_by_count,
    evaluate_once,
    alias_columns,
    with_columns_no_pushdown,
)
from knockwatch.functions.json_lines import (
    CORE_FIELDS,
    decode_records,
    decode_record_struct,
)
from knockwatch.functions.text import is_padded_base64, decode_base64_lenient
from knockwatch.functions.times import (
    HOUR,
    floor_to,
    period_start,
    record_millis,
    record_time,
)
from knockwatch.operators.alerts import (
    explode_bucket_ages,
    failure_bucket_start,
    window_start,
    with_window_counts,
)
from knockwatch.operators.ranking import nearest_rank_index
from knockwatch.operators.windows import with_running_max, with_running_sum
from knockwatch.settings import DEFAULT_RULE, AlertRule
from knockwatch.sources.scratch import stage

# Maps each lag column in the batch summary to its percentile.
LAG_PERCENTS = {"lag_ms_p50": 50, "lag_ms_p95": 95, "lag_ms_max": 100}

# Sentinel epoch second that makes batches with a null `handled_at` sort first.
_BEFORE_ALL = -(2**63)


def explode_records(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with the batch columns and a 1-based `record_no`."""
    exploded = batches.select(
        "batch_id", "shard", "handled_at", F.posexplode("records")
    )
    return exploded.selectExpr(
        "batch_id", "shard", "handled_at", "pos + 1L AS record_no", "col.*"
    )


def decode_payloads(batches: DataFrame) -> DataFrame:
    """Explode records and add decoded `content` bytes, null unless the payload is padded base64."""
    payload = F.col("payload")
    content = F.col("content")
    return (
        explode_records(batches)
        .withColumn("content", decode_base64_lenient(payload))
        .withColumn("content", F.when(is_padded_base64(payload, content), content))
    )


def decode_batch_records(
    batches: DataFrame, fields: Sequence[str] = CORE_FIELDS
) -> DataFrame:
    """Explode records, parse their `fields` and add an `outcome`: ok, bad_json or bad_payload."""
    text_records = decode_payloads(batches).withColumn(
        "text", F.expr("try_validate_utf8(string(content))")
    )
    outcome = (
        F.when(F.col("is_record"), "ok")
        .when(F.col("content").isNull(), "bad_payload")
        .otherwise("bad_json")
    )
    decoded = decode_records(text_records, "text", fields)
    return decoded.withColumn("outcome", outcome).drop("text", "content")


def flag_failures(batches: DataFrame) -> DataFrame:
    """Decode records and set `ms` on failures that have a source IP and a valid timestamp."""
    event_ms = _failure_millis(*map(F.col, CORE_FIELDS))
    return with_columns_no_pushdown(decode_batch_records(batches), ms=event_ms)


def extract_stream_failures(batches: DataFrame) -> DataFrame:
    """Extract failed logins from batches, including redelivered and late records."""
    return flag_failures(batches).filter("ms IS NOT NULL")


def lag_ms(event_ms: Column | None = None) -> Column:
    """Return the lag in milliseconds from `event_ms` (default: the `ms` column) to `handled_at`."""
    return (
        F.unix_micros("handled_at")
        - (F.col("ms") if event_ms is None else event_ms) * 1000
    ) / 1000


def payload_digest() -> Column:
    """Hash the payload into a deduplication key for redeliveries, about a sixth of its size."""
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def aggregate_batch_failures(
    batches: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute `processed`, `counted_failed`, lag percentiles and a `failures` array per batch.

    Each failure has a `lag`, a store `key` (source and bucket) and an `ms`. A batch is a single
    row, so it is aggregated with array functions and needs no shuffle.
    """

    def extract_failure(record: Column) -> Column:
        def build_failure_struct(event_ms: Column) -> Column:
            bucket = period_start(event_ms, rule.bucket_seconds)
            key = F.struct(*alias_columns(source_ip=record["source_ip"], bucket=bucket))
            fields = alias_columns(lag=lag_ms(event_ms), key=key, ms=event_ms)
            return F.when(event_ms.isNotNull(), F.struct(*fields))

        return evaluate_once(
            _failure_millis(*[record[field] for field in CORE_FIELDS]),
            build_failure_struct,
        )

    records = F.transform(
        F.transform("records.payload", _decode_payload_text),
        lambda text: decode_record_struct(text),
    )
    failures = F.sort_array(F.array_compact(F.transform(records, extract_failure)))
    failure_count = F.size("failures").cast("bigint")
    return with_columns_no_pushdown(batches, failures=failures).select(
        "batch_id",
        "handled_at",
        "failures",
        F.size("records").cast("bigint").alias("processed"),
        failure_count.alias("counted_failed"),
        *[
            F.get(
                "failures.lag",
                nearest_rank_index(percentile, failure_count).cast("int"),
            ).alias(name)
            for name, percentile in LAG_PERCENTS.items()
        ],
    )


def summarize_batches(batches: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Report records, failures, batched and unbatched store calls and lag percentiles per batch."""
    update_count = F.size(F.array_distinct("failures.key"))
    lookup_count = F.size(F.array_distinct("failures.key.source_ip"))
    return aggregate_batch_failures(batches, rule).select(
        "batch_id",
        "processed",
        "counted_failed",
        (update_count + lookup_count).cast("bigint").alias("store_calls"),
        (F.col("counted_failed") * 2).alias("store_calls_unbatched"),
        *LAG_PERCENTS,
    )


def batch_buckets(failures: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Compute each batch's failure count increments per source and bucket.

    `is_newest` flags the source's latest bucket in the batch. `first_ms` is the event time of the
    group's first failure in record order.
    """
    batch_source_window = Window.partitionBy("batch_id", "source_ip")
    return (
        failures.groupBy(
            "batch_id", "handled_at", "source_ip", failure_bucket_start(rule)
        )
        .agg(
            F.count("*").alias("fail_count"),
            F.min_by("ms", "record_no").alias("first_ms"),
        )
        .withColumn(
            "is_newest", F.col("bucket") == F.max("bucket").over(batch_source_window)
        )
    )


def simulate_window_checks(
    increments: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Simulate a consumer that checks only each source's latest bucket in every batch.

    `increments` is the output of `batch_buckets`. The result has one row per expected alert:
    `checked` indicates whether the consumer ever evaluates the window, and `raised` is the first
    check that finds the threshold reached, if any.
    """
    window_check = F.struct("handled_at", "batch_id", "running", "first_ms")
    return (
        _compute_running_window_totals(increments, rule)
        .groupBy("source_ip", "window_start")
        .agg(
            F.max("window_count").alias("window_count"),
            F.bool_or("is_newest").alias("checked"),
            F.min(F.when(F.col("found_full"), window_check)).alias("raised"),
        )
    )


def count_alert_attempts(
    increments: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Count the simulated consumer's alert attempts and newly raised alerts per batch.

    An attempt is a check that finds the threshold reached. Batches without one are omitted.
    """
    attempts = _compute_running_window_totals(increments, rule).filter("found_full")
    first_batch_id = F.min(F.struct("handled_at", "batch_id"))["batch_id"]
    raised_alerts = attempts.groupBy("source_ip", "window_start").agg(
        first_batch_id.alias("batch_id")
    )
    return (
        attempts.selectExpr("batch_id", "false AS is_new")
        .unionByName(raised_alerts.selectExpr("batch_id", "true AS is_new"))
        .groupBy("batch_id")
        .agg(
            F.expr("count_if(NOT is_new) AS alerts_checked"),
            F.expr("count_if(is_new) AS alerts_raised"),
        )
    )


def select_raised_alerts(windows: DataFrame) -> DataFrame:
    """Select raised alerts from `simulate_window_checks`, with their values at trigger time."""
    return windows.filter("raised IS NOT NULL").select(
        "source_ip",
        "window_start",
        "raised.batch_id",
        F.col("raised.running").alias("window_count"),
        record_time(F.col("raised.first_ms")).alias("first_seen_ts"),
    )


def select_missed_alerts(windows: DataFrame) -> DataFrame:
    """Select missed alerts from `simulate_window_checks`, with the reason each was missed."""
    reason_expr = "if(checked, 'below_threshold', 'never_checked') AS reason"
    missed_alerts = windows.filter("raised IS NULL")
    return missed_alerts.selectExpr(
        "source_ip", "window_start", "window_count", reason_expr
    )


def compute_alert_inflation(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return each alert with its deduplicated count, flagging alerts caused by redeliveries."""
    counts = (
        failures.groupBy(
            "source_ip", failure_bucket_start(rule), "sequence_no", payload_digest()
        )
        .count()
        .groupBy("source_ip", "bucket")
        .agg(F.sum("count").alias("fail_count"), F.count("*").alias("originals"))
    )
    return (
        with_window_counts(counts, rule, distinct_count="originals")
        .filter(F.col("window_count") >= rule.threshold)
        .select("source_ip", window_start(rule), "window_count", "distinct_count")
        .withColumn("spurious", F.col("distinct_count") < rule.threshold)
    )


def measure_out_of_order(
    failures: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Measure failure lateness per source, relative to its latest event time delivered so far."""
    order_cols = ["handled_at", "batch_id", "record_no"]
    lateness = F.col("running") - F.col("ms")
    return (
        with_running_max(
            failures, ["source_ip"], order_cols, _delivery_block(), "ms", tiers=2
        )
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("failures"),
            F.count_if(lateness > 0).alias("out_of_order"),
            F.count_if(lateness > rule.count_ttl_seconds * 1000).alias("beyond_ttl"),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def compute_shard_loads(batches: DataFrame) -> DataFrame:
    """Compute the record count and hottest key's share per shard and hour. Payloads are not read."""
    hour_start = floor_to(F.unix_seconds("handled_at"), HOUR).alias("hour_start")
    return (
        batches.select(
            "shard", hour_start, F.explode("records.shard_key").alias("shard_key")
        )
        .groupBy("shard", "hour_start", "shard_key")
        .count()
        .groupBy("shard", "hour_start")
        .agg(
            F.sum("count").alias("records"),
            F.count("shard_key").alias("shard_keys"),
            top_label_by_count("count", "shard_key").alias("top_key"),
            F.expr("max(if(shard_key IS NULL, 0, count)) AS top_key_records"),
        )
        .withColumn("top_share", F.expr("top_key_records / records"))
    )


def _decode_payload_text(payload: Column) -> Column:
    content = evaluate_once(
        decode_base64_lenient(payload),
        lambda c: F.when(is_padded_base64(payload, c), c),
    )
    return F.try_validate_utf8(content.cast("string"))


def _failure_millis(producer_ts: Column, source_ip: Column, status: Column) -> Column:
    return F.when((status == "failed") & (source_ip != ""), record_millis(producer_ts))


def _compute_running_window_totals(increments: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute each alerting window's `running` total after every increment to its latest bucket.

    Only windows that eventually reach the threshold are tracked per batch, starting from the second
    their latest bucket first receives data (`opened`). The initial total is `window_count` minus
    the tracked increments, so an increment fans out to other windows only if it is out of order.
    """
    delivery_second = F.coalesce(_delivery_block(), F.lit(_BEFORE_ALL))
    counts = increments.groupBy("source_ip", "bucket").agg(
        F.sum("fail_count").alias("fail_count"), F.min(delivery_second).alias("opened")
    )
    window_buckets = (
        with_window_counts(counts, rule)
        .filter(F.col("window_count") >= rule.threshold)
        .select("*", window_start(rule), explode_bucket_ages(rule))
        .withColumn("bucket", F.expr("bucket - age"))
        .drop("fail_count")
    )
    tracked_increments = increments.join(
        window_buckets, ["source_ip", "bucket"]
    ).filter(delivery_second >= F.col("opened"))
    # Materialize first: the running sum reads its input twice, which would repeat the join and
    # its shuffles.
    staged_increments = stage(
        tracked_increments.drop("bucket", "opened"), "window_additions"
    )
    partition_cols = ["source_ip", "window_start"]
    order_cols = ["handled_at", "batch_id"]
    initial_total = F.col("window_count") - F.col("overall")
    return (
        with_running_sum(
            staged_increments,
            partition_cols,
            order_cols,
            _delivery_block(),
            "fail_count",
        )
        .filter("age = 0")
        .withColumn("running", initial_total + F.col("running"))
        .withColumn(
            "found_full", F.col("is_newest") & (F.col("running") >= rule.threshold)
        )
    )


def _delivery_block() -> Column:
    """Return a block key that limits running-total partitions to one second of a source's data."""
    return F.unix_seconds("handled_at")
