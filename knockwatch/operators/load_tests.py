"""Load tests of the stream consumer: throughput, backlog and latency per tier of steady load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import (
    is_finite,
    sum_or_zero,
    with_columns_no_pushdown,
)
from knockwatch.functions.json_lines import (
    json_field,
    json_integer,
    json_number,
    with_json_values,
)
from knockwatch.functions.times import MINUTE, floor_to
from knockwatch.operators.intervals import IntervalIndex
from knockwatch.operators.ranking import nearest_rank_index, compute_cumulative_counts

# Metrics are published late, so each tier's time range is padded on both sides.
LEAD_SECONDS = 30
TAIL_SECONDS = 90

# Tiers that match on these columns share the same metrics, which are computed only once.
_PERIOD_COLUMNS = ["deployment_id", "started_at", "ended_at"]

# Output column -> (metric name, per-minute statistic, aggregate function across minutes).
TIER_METRICS = {
    "incoming_records": ("IncomingRecords", "value_sum", "sum"),
    "iterator_age_max_ms": ("GetRecords.IteratorAgeMilliseconds", "value_max", "max"),
    "duration_avg_ms": ("Duration", "value_avg", "max"),
    "duration_max_ms": ("Duration", "value_max", "max"),
    "concurrent_max": ("ConcurrentExecutions", "value_max", "max"),
    "invocations": ("Invocations", "value_sum", "sum"),
    "throttles": ("Throttles", "value_sum", "sum"),
    "errors": ("Errors", "value_sum", "sum"),
}

# Output column -> (field in the consumer's batch summaries, percentile to compute).
TIER_LAG_PERCENTILES = {
    "batch_lag_p50_ms": ("lag_ms_p50", 50),
    "batch_lag_p95_ms": ("lag_ms_p95", 95),
    "batch_lag_max_ms": ("lag_ms_max", 100),
}

# Output column -> field to sum from the consumer's batch summaries.
SUMMARY_COUNTS = {
    "processed": "processed",
    "counted_failed": "counted_failed",
    "store_calls": "ddb_calls",
    "store_calls_unbatched": "ddb_calls_before_optimisation",
}


def aggregate_metrics_by_minute(datapoints: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and max of finite values per deployment, metric and minute."""
    minute_start = floor_to(F.unix_seconds("observed_at"), MINUTE).alias("minute_start")
    return (
        datapoints.filter(is_finite(F.col("metric_value")))
        .groupBy("deployment_id", "metric_name", minute_start)
        .agg(
            F.count("*").alias("points"),
            F.sum("metric_value").alias("value_sum"),
            F.avg("metric_value").alias("value_avg"),
            F.max("metric_value").alias("value_max"),
        )
    )


def batch_lags(logs: DataFrame) -> DataFrame:
    """Extract the lag metrics from every logged batch summary that has a median lag."""
    lag_cols = _logged_lag_columns()
    summaries = with_columns_no_pushdown(
        _parse_log_fields(logs, *lag_cols), **lag_cols
    ).filter("lag_ms_p50 IS NOT NULL")
    return summaries.select("deployment_id", "logged_at", *lag_cols)


def aggregate_latency_by_minute(logs: DataFrame) -> DataFrame:
    """Compute the count, totals and `TIER_LAG_PERCENTILES` of logged batch summaries per minute."""
    count_cols = {
        field: json_integer(json_field(field))
        for field in ("processed", "counted_failed")
    }
    lag_cols = _logged_lag_columns()
    summaries = (
        with_columns_no_pushdown(
            _parse_log_fields(logs, *count_cols, *lag_cols), **count_cols, **lag_cols
        )
        .dropna(subset=list(count_cols))
        .withColumn("minute_start", floor_to(F.unix_seconds("logged_at"), MINUTE))
    )
    totals = summaries.groupBy("minute_start").agg(
        F.count("*").alias("summaries"),
        *[F.sum(field).alias(field) for field in count_cols],
    )
    return totals.join(
        _lag_percentiles(summaries, "minute_start"), "minute_start", "left"
    )


def build_tier_report(
    tiers: DataFrame, datapoints: DataFrame, lags: DataFrame
) -> DataFrame:
    """Report `TIER_METRICS` and `TIER_LAG_PERCENTILES` per tier, with nulls where there is no data.

    `lags` is the output of `batch_lags`.
    """
    incoming_metric, *other_metrics = TIER_METRICS
    report_cols = [
        incoming_metric,
        "achieved_rate",
        *other_metrics,
        *TIER_LAG_PERCENTILES,
    ]
    period_index = _build_period_index(tiers)
    period_lags = period_index.join(lags.withColumnRenamed("logged_at", "at"))
    return (
        _with_tier_metrics(tiers, period_index, datapoints, *TIER_METRICS)
        .join(_lag_percentiles(period_lags, *_PERIOD_COLUMNS), _PERIOD_COLUMNS, "left")
        .select("tier_id", "target_rate", "hold_seconds", *report_cols)
    )


def find_saturation_rates(tiers: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Find each deployment's lowest missed target, highest backlog-free target and peak rate."""
    return (
        _with_tier_metrics(
            tiers,
            _build_period_index(tiers),
            datapoints,
            "incoming_records",
            "iterator_age_max_ms",
        )
        .groupBy("deployment_id")
        .agg(
            F.expr(
                "min(target_rate) FILTER (WHERE achieved_rate < target_rate) AS knee_rate"
            ),
            F.expr(
                "max(target_rate) FILTER (WHERE iterator_age_max_ms = 0) AS sustained_rate"
            ),
            F.max("achieved_rate").alias("peak_achieved"),
        )
    )


def compute_call_savings(logs: DataFrame) -> DataFrame:
    """Compare each deployment's actual store calls with the number needed without batching."""
    count_cols = {
        name: json_integer(json_field(field)) for name, field in SUMMARY_COUNTS.items()
    }
    is_summary = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in count_cols))
    return (
        with_columns_no_pushdown(
            _parse_log_fields(logs, *SUMMARY_COUNTS.values()), **count_cols
        )
        .groupBy("deployment_id")
        .agg(
            F.count_if(is_summary).alias("summaries"),
            F.count_if(~is_summary).alias("other_messages"),
            *[
                sum_or_zero(F.when(is_summary, F.col(name))).alias(name)
                for name in count_cols
            ],
        )
        .withColumn(
            "saving_factor", F.try_divide("store_calls_unbatched", "store_calls")
        )
    )


def _parse_log_fields(logs: DataFrame, *fields: str) -> DataFrame:
    return with_json_values(logs, F.col("message"), fields)


def _logged_lag_columns() -> dict[str, Column]:
    return {
        field: json_number(json_field(field))
        for field, _ in TIER_LAG_PERCENTILES.values()
    }


def _build_period_index(tiers: DataFrame) -> IntervalIndex:
    def add_seconds(timestamp_col: str, seconds: int) -> Column:
        return F.timestamp_micros(F.unix_micros(timestamp_col) + seconds * 1_000_000)

    periods = tiers.select(
        *_PERIOD_COLUMNS,
        add_seconds("started_at", -LEAD_SECONDS).alias("since"),
        add_seconds("ended_at", TAIL_SECONDS).alias("until"),
    )
    return IntervalIndex(periods.distinct(), "deployment_id")


def _with_tier_metrics(
    tiers: DataFrame,
    period_index: IntervalIndex,
    datapoints: DataFrame,
    *metric_cols: str,
) -> DataFrame:
    """Add the requested `TIER_METRICS` columns and `achieved_rate` to each tier."""
    metric_specs = {name: TIER_METRICS[name] for name in metric_cols}
    selected_datapoints = datapoints.filter(
        F.col("metric_name").isin([metric for metric, _, _ in metric_specs.values()])
    )
    metric_aggs = [
        F.expr(
            f"{agg_func}({statistic}) FILTER (WHERE metric_name = '{metric}') AS {name}"
        )
        for name, (metric, statistic, agg_func) in metric_specs.items()
    ]
    segment_stats = period_index.reduce(
        selected_datapoints.filter(is_finite(F.col("metric_value"))).withColumnRenamed(
            "observed_at", "at"
        ),
        "metric_name",
        *[
            F.expr(f"{name}(metric_value) AS {name}")
            for name in ("count", "sum", "max")
        ],
    )
    minute_stats = (
        period_index.join(segment_stats)
        .groupBy(
            *_PERIOD_COLUMNS, "metric_name", floor_to(F.unix_seconds("at"), MINUTE)
        )
        .agg(
            F.sum("sum").alias("value_sum"),
            (F.sum("sum") / F.sum("count")).alias("value_avg"),
            F.max("max").alias("value_max"),
        )
    )
    achieved_rate = F.expr("try_divide(nullif(incoming_records, 0), hold_seconds)")
    period_metrics = minute_stats.groupBy(*_PERIOD_COLUMNS).agg(*metric_aggs)
    return tiers.join(period_metrics, _PERIOD_COLUMNS, "left").withColumn(
        "achieved_rate", achieved_rate
    )


def _lag_percentiles(lags: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `TIER_LAG_PERCENTILES` per group as exact percentiles of per-batch percentiles."""
    stack_args = ", ".join(
        f"{percentile}, {field}" for field, percentile in TIER_LAG_PERCENTILES.values()
    )
    samples = lags.selectExpr(
        *group_cols,
        f"stack({len(TIER_LAG_PERCENTILES)}, {stack_args}) AS (percent, lag)",
    )
    reaches_percentile = F.col("running") > nearest_rank_index(
        F.col("percent"), F.col("overall")
    )
    percentile_aggs = [
        F.expr(f"min(lag) FILTER (WHERE percent = {percentile}) AS {name}")
        for name, (_, percentile) in TIER_LAG_PERCENTILES.items()
    ]
    cumulative_counts = compute_cumulative_counts(
        samples.filter(is_finite(F.col("lag"))), [*group_cols, "percent"], "lag"
    )
    return (
        cumulative_counts.filter(reaches_percentile)
        .groupBy(*group_cols)
        .agg(*percentile_aggs)
    )
