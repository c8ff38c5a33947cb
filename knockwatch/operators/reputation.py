"""Full-history aggregates of login records. All of them combine map-side before any shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import top_label_by_count, alias_columns, sum_or_zero
from knockwatch.functions.times import HOUR, floor_div, record_millis, record_time
from knockwatch.operators.alerts import filter_timestamped_records
from knockwatch.operators.intervals import explode_range
from knockwatch.operators.ranking import add_global_rank, top, get_top_n_per_group
from knockwatch.schemas import COUNT_COLUMNS
from knockwatch.settings import MIN_FAILED, STATUSES

_IPV4_PATTERN = r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def build_status_count_aggs() -> list[Column]:
    """Build one count per known status; unlike a pivot, this always produces all four columns."""
    return [F.expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES]


def offender_sort_order() -> list[Column]:
    """Return the sort order of published offender lists: most failures first, ties broken by IP."""
    return [F.desc("failed"), F.asc("source_ip")]


def count_statuses_by_source(records: DataFrame) -> DataFrame:
    """Count each source's records by status and in `total`."""
    return records.groupBy("source_ip").agg(
        *build_status_count_aggs(), F.count("*").alias("total")
    )


def batch_view(records: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute per-source status counts and the min and max `producer_ts` string, valid or not.

    String min/max forces Spark into a sort-based aggregation, which spills on large splits. Valid
    timestamps sort like their epoch milliseconds, so they are hash-aggregated as numbers first,
    and only the few remaining rows per source are compared as strings.
    """
    invalid_time = F.when(F.col("ms").isNull(), F.col("producer_ts")).alias(
        "invalid_time"
    )

    def to_timestamp_string(millis_col: str) -> Column:
        return F.coalesce("invalid_time", record_time(F.col(millis_col)))

    return (
        records.withColumn("ms", record_millis(F.col("producer_ts")))
        .groupBy("source_ip", *extra_group_cols, invalid_time)
        .agg(
            *build_status_count_aggs(),
            *alias_columns(total=F.count("*"), first=F.min("ms"), last=F.max("ms")),
        )
        .groupBy("source_ip", *extra_group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            F.min(to_timestamp_string("first")).alias("first_seen"),
            F.max(to_timestamp_string("last")).alias("last_seen"),
        )
    )


def build_view_total_aggs() -> dict[str, Column]:
    """Build the aggregate expressions for the grand totals of a per-source view."""
    return {
        "sources": F.count("*"),
        "records": sum_or_zero("total"),
        **{status: sum_or_zero(status) for status in STATUSES},
    }


def offenders(view: DataFrame, min_failed: int = MIN_FAILED) -> DataFrame:
    """Return the rows of a view with at least `min_failed` failures."""
    return view.filter(F.col("failed") >= min_failed)


def count_failures_by_source(records: DataFrame) -> DataFrame:
    """Count failed logins per source, omitting sources with none."""
    return (
        records.filter("status = 'failed'")
        .groupBy("source_ip")
        .agg(F.count("*").alias("failed"))
    )


def compute_event_totals(records: DataFrame) -> DataFrame:
    """One row of records, distinct sources and status counts, rolled up from `source_counts`."""
    totals = count_statuses_by_source(records).agg(
        *alias_columns(**build_view_total_aggs())
    )
    unknown_count = F.expr(f"records - ({' + '.join(STATUSES)}) AS unknown_status")
    return totals.select("records", "sources", *STATUSES, unknown_count)


def rank_statuses(records: DataFrame) -> DataFrame:
    """Rank every distinct status value by its record count."""
    counts = records.groupBy("status").agg(F.count("*").alias("records"))
    return add_global_rank(counts, [F.desc("records"), "status"]).select(
        "status", "records", "rank_no"
    )


def get_top_failed_sources(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` sources with the most failures."""
    ranked = top(count_failures_by_source(records), offender_sort_order(), n)
    return ranked.withColumnRenamed("failed", "failed_count")


def get_top_targeted_accounts(records: DataFrame, n: int = 10) -> DataFrame:
    """Return each host's top `n` accounts by failures, with their distinct source counts."""
    account_failures = (
        records.filter("status = 'failed' AND user_name IS NOT NULL")
        .groupBy("host", "user_name")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("source_ip").alias("sources"),
        )
    )
    return get_top_n_per_group(
        account_failures, ["host"], [F.desc("failures"), "user_name"], n
    )


def find_offending_subnets(
    records: DataFrame, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Find the /24 subnets with at least `min_failed` failures across all their sources."""
    subnet = F.concat(F.substring_index("source_ip", ".", 3), F.lit(".0/24"))
    return (
        count_failures_by_source(records)
        .filter(F.col("source_ip").rlike(_IPV4_PATTERN))
        .groupBy(subnet.alias("subnet"))
        .agg(
            F.sum("failed").alias("failed"),
            F.count("*").alias("failing_sources"),
            F.count_if(F.col("failed") >= min_failed).alias("offenders"),
            top_label_by_count("failed", "source_ip").alias("top_source"),
        )
        .filter(F.col("failed") >= min_failed)
    )


def compute_hourly_trend(records: DataFrame) -> DataFrame:
    """Count statuses and distinct failing sources per hour, zero-filling gaps between records."""
    failing_source = F.when(F.col("status") == "failed", F.col("source_ip"))
    metric_cols = [*COUNT_COLUMNS, "failing_sources"]
    hourly_counts = (
        filter_timestamped_records(records)
        .groupBy(floor_div(F.col("ms"), HOUR * 1000).alias("busy"))
        .agg(
            *build_status_count_aggs(),
            F.count("*").alias("total"),
            F.count_distinct(failing_source).alias("failing_sources"),
        )
    )
    # The unpartitioned window is safe: it has at most one row per hour, regardless of input size.
    gap_end = F.coalesce(F.lead("busy").over(Window.orderBy("busy")) - 1, F.col("busy"))
    hour_ranges = hourly_counts.withColumn("quiet_until", gap_end)
    return explode_range(
        hour_ranges, "hour", F.col("busy"), F.col("quiet_until")
    ).selectExpr(
        f"hour * {HOUR} AS hour_start",
        *[f"if(hour = busy, {name}, 0) AS {name}" for name in metric_cols],
    )


def add_recent_failures(
    history: DataFrame, recent: DataFrame, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Add `recent` failures (one row per failure) to the `failed` counts in `history`."""
    history_counts = history.selectExpr("source_ip", "failed AS history_failed")
    stream_counts = recent.selectExpr("source_ip", "1L AS stream_failed")
    is_new_offender = (F.col("history_failed") < min_failed) & (
        F.col("failed") >= min_failed
    )
    return (
        history_counts.unionByName(stream_counts, allowMissingColumns=True)
        .groupBy("source_ip")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("history_failed", "stream_failed")
            ]
        )
        .withColumn("failed", F.expr("history_failed + stream_failed"))
        .withColumn("newly_offender", is_new_offender)
    )
