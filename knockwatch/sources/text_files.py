"""Line readers for plain or gzipped text files and folder trees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions import sshd
from knockwatch.functions.times import DAY, format_date
from knockwatch.sources import tables

FOLDER_MARKER = "_$folder$"

# Supported sources for a log line's `read_at` timestamp.
CLOCKS = ("now", "file", "log")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path` into `file`, `split`, `modified_at` and `line` columns.

    Hidden files and folder markers are skipped and invalid UTF-8 is replaced.
    """
    return _select_lines_with_metadata(spark.read.text(path, recursiveFileLookup=True))


def read_log_lines(
    spark: SparkSession, path: str, clock: str = "now", year: int | None = None
) -> DataFrame:
    """Read `log_file`, `read_at` and `line` from log files or a Parquet table of log lines.

    A table already has `read_at`. For files, `clock` selects the current time, the file's
    modification time, or the line's own timestamp, which replays an old log with its original
    timing. Log timestamps have no year; unless `year` is given, it is inferred as the latest year
    that does not put the line after the file's modification time.
    """
    if tables.is_parquet(spark, path):
        return tables.read_table(spark, path, "sshd_lines")
    return _to_log_lines(read_lines(spark, path), clock, year)


def stream_lines(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming version of `read_lines` that picks up files as they arrive."""
    reader = tables.rate_limited_reader(spark, files_per_trigger)
    return _select_lines_with_metadata(
        reader.text(tables.as_stream_path(spark, path), recursiveFileLookup=True)
    )


def stream_log_lines(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = None,
    clock: str = "now",
    year: int | None = None,
) -> DataFrame:
    """Streaming version of `read_log_lines`."""
    if tables.is_parquet(spark, path):
        return tables.stream_table(spark, path, "sshd_lines", files_per_trigger)
    return _to_log_lines(stream_lines(spark, path, files_per_trigger), clock, year)


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.filter(~F.col("_metadata.file_name").endswith(FOLDER_MARKER)).select(
        _decode_uri(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8("value").alias("line"),
    )


def _decode_uri(uri: Column) -> Column:
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def _to_log_lines(lines: DataFrame, clock: str, year: int | None) -> DataFrame:
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, not {clock!r}")
    read_at = F.current_timestamp() if clock == "now" else F.col("modified_at")
    if clock == "log":
        lines = lines.withColumn("stamp", sshd.extract_timestamp_parts(F.col("line")))
        read_at = F.coalesce(_parse_log_timestamp(year), read_at)
    return lines.select(
        F.col("file").alias("log_file"), read_at.alias("read_at"), "line"
    )


def _parse_log_timestamp(year: int | None) -> Column:
    if year:
        return sshd.timestamp_from_parts(F.col("stamp"), year)
    # Allow one day of tolerance, since the host's clock may be in any time zone.
    upper_bound = F.unix_seconds("modified_at") + DAY
    max_year = F.year(format_date(upper_bound).cast("date"))
    candidate_ts, fallback_ts = (
        sshd.timestamp_from_parts(F.col("stamp"), max_year - offset)
        for offset in (0, 1)
    )
    return F.when(F.unix_seconds(candidate_ts) <= upper_bound, candidate_ts).otherwise(
        fallback_ts
    )
