"""UTC time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_RECORD_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ\z"


def floor_to(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def period_start(millis: Column, seconds: int) -> Column:
    """Return the start, in epoch seconds, of the `seconds`-long window containing `millis`."""
    return floor_div(millis, seconds * 1000) * seconds


def record_millis(text: Column) -> Column:
    """Epoch milliseconds of a real time written like 2026-01-04T09:30:00.123Z, else null."""
    is_well_formed = text.rlike(_RECORD_TIME_PATTERN)
    return F.when(is_well_formed, F.unix_millis(text.try_cast("timestamp_ltz")))


def record_time(millis: Column) -> Column:
    """Format epoch milliseconds as an ISO 8601 timestamp; the inverse of `record_millis`."""
    # The extra microsecond stops Spark from trimming trailing zeros from the milliseconds.
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00.000001'")
    text = F.timestamp_add("MILLISECOND", millis, epoch).cast("string")
    return F.concat(
        F.replace(F.substring(text, 1, 23), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def format_date(seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int")).cast("string")


def format_hour_minute(seconds: Column) -> Column:
    """Format epoch seconds as HH:mm."""
    hour = floor_div(seconds, HOUR)
    minute = floor_div(seconds, MINUTE)
    return F.concat(
        _format_time_part(hour, 24), F.lit(":"), _format_time_part(minute, 60)
    )


def hour_path(seconds: Column) -> Column:
    """Format epoch seconds as yyyy/MM/dd/HH."""
    date_path = F.replace(format_date(seconds), F.lit("-"), F.lit("/"))
    return F.concat(
        date_path, F.lit("/"), _format_time_part(floor_div(seconds, HOUR), 24)
    )


def _format_time_part(value: Column, modulus: int) -> Column:
    return F.lpad(F.pmod(value, F.lit(modulus)).cast("string"), 2, "0")
