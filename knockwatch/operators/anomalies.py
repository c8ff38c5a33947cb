"""Anomaly scoring of each host's failure rate against its hour-of-day baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.times import DAY, HOUR, floor_div, period_start

WINDOW_SECONDS = 300


def host_windows(records: DataFrame) -> DataFrame:
    """Count `failures` (possibly 0) per host and five-minute window with any timestamped record."""
    window_start = period_start(F.col("ms"), WINDOW_SECONDS).alias("window_start")
    return records.groupBy("host", window_start).agg(
        F.expr("count_if(status = 'failed') failures")
    )


def score_failure_rates(windows: DataFrame, score_threshold: float = 4.0) -> DataFrame:
    """Score `host_windows` rows that have failures against the same host and hour on other days.

    The score is the z-score of the Anscombe-transformed count. On that scale Poisson noise has
    variance 1 at any rate, which is also used as the variance floor, and past attacks weigh less.
    A host's baseline covers only days on which it has records, from its first observed hour to its
    last, so neither other hosts nor an outlier timestamp dilute it. Windows without failures on
    those days count as zeros. A window's own day is excluded so that a long-running attack cannot
    inflate its own baseline, unless that hour of day was observed only once for the host. Each
    host has at most 288 rows per day.
    """
    anscombe_zero = 2 * (3 / 8) ** 0.5
    hour = floor_div(F.col("window_start"), HOUR)
    host_window = Window.partitionBy("host")
    hour_of_day_window = Window.partitionBy("host", "hour_of_day")
    hour_window = Window.partitionBy("host", "hour_of_day", "hour")
    active_days = F.size(
        F.collect_set(floor_div(F.col("window_start"), DAY)).over(host_window)
    )
    first_hour, last_hour = (
        F.pmod(agg_fn("hour").over(host_window), F.lit(24)) for agg_fn in (F.min, F.max)
    )
    hour_of_day = F.pmod(hour, F.lit(24))
    unobserved_days = (hour_of_day < first_hour).cast("int") + (
        hour_of_day > last_hour
    ).cast("int")

    def compute_baseline_mean(value: Column) -> Column:
        current_hour_sum = F.sum(value).over(hour_window)
        other_days = F.col("other_days")
        other_days_sum = F.greatest(
            F.sum(value).over(hour_of_day_window) - current_hour_sum, F.lit(0.0)
        )
        hourly_mean = F.when(other_days > 0, other_days_sum / other_days).otherwise(
            current_hour_sum
        )
        return hourly_mean / (HOUR // WINDOW_SECONDS)

    level, mean = F.col("level"), F.col("mean")
    stddev = F.sqrt(F.greatest(F.col("mean_square") - mean * mean, F.lit(1.0)))
    return (
        windows.withColumns(
            {
                "hour": hour,
                "hour_of_day": hour_of_day,
                "level": 2 * F.sqrt(F.col("failures") + 3 / 8) - anscombe_zero,
            }
        )
        .withColumn("other_days", active_days - unobserved_days - 1)
        .filter("failures > 0")
        .withColumns(
            {
                "mean": compute_baseline_mean(level),
                "mean_square": compute_baseline_mean(level * level),
            }
        )
        .select(
            *windows.columns,
            (mean * (mean + 2 * anscombe_zero) / 4).alias("expected_failures"),
            ((level - mean) / stddev).alias("score"),
        )
        .withColumn("anomalous", F.col("score") >= score_threshold)
    )
