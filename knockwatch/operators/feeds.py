"""Health checks for each host's log feed: gaps and clock skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions import sshd
from knockwatch.functions.columns import sum_or_zero, with_columns_no_pushdown
from knockwatch.functions.times import DAY, floor_div
from knockwatch.operators.ranking import median, compute_cumulative_counts


def readings(lines: DataFrame) -> DataFrame:
    """Count sshd `lines` per `host`, ingestion time (`read`, in epoch seconds) and clock `offset`.

    The offset is the log timestamp minus the ingestion time. Log timestamps have no year, so the
    previous, current or next year is used, whichever gives the closest time (the earlier on ties).
    The offset is null if the timestamp is malformed or invalid in all three years.
    """
    line, read_time = F.col("line"), F.col("read")
    parsed_lines = with_columns_no_pushdown(
        lines.select("line", F.unix_seconds("read_at").alias("read")),
        host=sshd.extract_group(
            line, sshd.TIMESTAMP_HOST_PATTERN, sshd.HOST_CAPTURE_GROUP
        ),
        stamp=sshd.extract_timestamp_parts(line, sshd.STRICT_TIMESTAMP_PATTERN),
    )
    year = F.year(F.date_from_unix_date(floor_div(read_time, DAY).cast("int")))
    offsets = {
        name: F.unix_seconds(
            sshd.timestamp_from_parts(F.col("stamp"), year + year_delta)
        )
        - read_time
        for name, year_delta in (("last_year", -1), ("this_year", 0), ("next_year", 1))
    }
    return (
        with_columns_no_pushdown(parsed_lines.filter("host <> ''"), **offsets)
        .groupBy("host", "read", _nearest_zero(*map(F.col, offsets)).alias("offset"))
        .agg(F.count("*").alias("lines"))
    )


def audit(line_counts: DataFrame, now: int) -> DataFrame:
    """Summarize `readings` per host: line counts, median clock offset and longest gap.

    The time from a host's last line to `now` also counts as a gap, which exposes stale feeds.
    """
    totals = line_counts.groupBy("host").agg(
        F.sum("lines").alias("lines"),
        sum_or_zero(F.when(F.isnull("offset"), F.col("lines"))).alias("bad_stamps"),
    )
    offset_counts = compute_cumulative_counts(
        line_counts, ["host"], "offset", weight="lines"
    )
    median_offsets = offset_counts.groupBy("host").agg(
        median("offset").alias("clock_offset_seconds")
    )
    return totals.join(median_offsets, "host", "left").join(
        _find_feed_gaps(line_counts, now), "host"
    )


def _find_feed_gaps(line_counts: DataFrame, now: int) -> DataFrame:
    """Find each host's last ingestion time and longest gap.

    Gaps are computed within days, then across days, so a task sorts only one row per second or
    per day for a host.
    """
    host_day_window = Window.partitionBy("host", "day").orderBy("read")
    host_window = Window.partitionBy("host").orderBy("day")
    longest_gap = F.greatest(
        F.max("step"), F.max("overnight"), now - F.max("last_read"), F.lit(0)
    )
    return (
        line_counts.select("host", "read")
        .distinct()
        .withColumn("day", floor_div(F.col("read"), DAY))
        .withColumn("step", F.col("read") - F.lag("read").over(host_day_window))
        .groupBy("host", "day")
        .agg(
            F.min("read").alias("first_read"),
            F.max("read").alias("last_read"),
            F.max("step").alias("step"),
        )
        .withColumn(
            "overnight", F.col("first_read") - F.lag("last_read").over(host_window)
        )
        .groupBy("host")
        .agg(
            F.max("last_read").alias("last_read"),
            longest_gap.alias("longest_silence_seconds"),
        )
    )


def _nearest_zero(*values: Column) -> Column:
    """Return the non-null value closest to zero, preferring the negative one on ties."""
    candidates = [
        F.when(
            value.isNotNull(),
            F.struct(F.abs(value).alias("size"), value.alias("value")),
        )
        for value in values
    ]
    return F.least(*candidates)["value"]
