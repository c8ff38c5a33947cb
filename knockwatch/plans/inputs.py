"""Readers that detect the input format, so a job can consume any upstream job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.operators import quality
from knockwatch.operators.alerts import to_store_rows
from knockwatch.schemas import RECORD_COLUMNS, RECORD_FIELDS
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.landing import LandingError, is_landing_zone, read_landing
from knockwatch.sources.tables import is_parquet, read_alerts, read_table
from knockwatch.sources.text_files import read_lines
from knockwatch.sources.versions import VersionedOutput
from knockwatch.streaming.alerts import WindowAlerts
from knockwatch.streaming.batch_log import LOG_TABLE, SummarizedAlerts
from knockwatch.streaming.consumer import Consumer
from knockwatch.streaming.counts import (
    BucketCounts,
    DistinctBucketCounts,
    ExpiringCounts,
)
from knockwatch.streaming.store import StoredCounts
from knockwatch.streaming.views import AttackSessions

# How to handle an invalid landed line: keep it as parsed, drop it, or fail the job.
INVALID_RECORD_POLICIES = ("keep", "drop", "fail")

# Consumer classes with expiring state. Order matters: the first table present selects the class.
_CONSUMER_BY_TABLE = {
    "store": StoredCounts,
    "alerts": WindowAlerts,
    "seen": DistinctBucketCounts,
    "live": ExpiringCounts,
    "bursts": AttackSessions,
    "counts": BucketCounts,
}


def decode_with_policy(lines: DataFrame, on_fault: str) -> DataFrame:
    """Decode landed lines using one of the `INVALID_RECORD_POLICIES`.

    The `fail` policy raises a `LandingError` identifying the first invalid line.
    """
    if on_fault not in INVALID_RECORD_POLICIES:
        raise ValueError(
            f"on_fault must be one of {INVALID_RECORD_POLICIES}, not {on_fault!r}"
        )
    if on_fault == "fail":
        first_invalid = (
            quality.problems(lines, check_time=False)
            .orderBy("object_key", "line_no")
            .first()
        )
        if first_invalid:
            location = f"{first_invalid.object_key}:{first_invalid.line_no}"
            raise LandingError(
                f"{location}: {first_invalid.problem}: {first_invalid.excerpt!r}"
            )
    records = quality.decode_landing_records(lines)
    return (
        records.filter(quality.get_validation_error().isNull())
        if on_fault == "drop"
        else records
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records that have a source from a Parquet table, compacted zone or landing zone.

    Raises `LandingError` if the input has lines but no records, so that malformed input is not
    mistaken for a period of no activity.
    """
    compacted_path = join(path, "kind=records")
    if FileSystem(spark, path).exists(compacted_path):
        path = compacted_path
    if not is_landing_zone(spark, path) and is_parquet(spark, path):
        return read_table(spark, path, "auth_events").select(*RECORD_COLUMNS)
    landed = quality.decode_landing_records(read_landing(spark, path), RECORD_FIELDS)
    records = landed.filter(quality.has_source()).select(*RECORD_COLUMNS)
    if records.isEmpty() and not landed.isEmpty():
        raise LandingError(f"{path} has lines, but none of them is a record")
    return records


def read_consumer_log(spark: SparkSession, path: str, deployment_id: int) -> DataFrame:
    """Read handler logs from a Parquet table, a consumer directory or a text log.

    Rows from a consumer directory or text log are tagged with `deployment_id`.
    """
    if FileSystem(spark, path).exists(join(path, LOG_TABLE)):
        return SummarizedAlerts(spark, path).log(deployment_id)
    if is_parquet(spark, path):
        return read_table(spark, path, "handler_logs")
    message = F.regexp_extract("line", r"\{.*", 0)
    epoch_seconds = F.get_json_object(message, "$.logged_at").try_cast("double")
    return read_lines(spark, path).select(
        F.lit(deployment_id).cast("bigint").alias("deployment_id"),
        F.timestamp_seconds(epoch_seconds).alias("logged_at"),
        message.alias("message"),
    )


def open_consumer(spark: SparkSession, path: str) -> Consumer:
    """Return a consumer that can read and purge the state at `path`."""
    tables = FileSystem(spark, path).names(path)
    for table, consumer_cls in _CONSUMER_BY_TABLE.items():
        if table in tables:
            return consumer_cls(spark, path)
    raise FileNotFoundError(
        f"{path} holds neither a store nor alerts, counts or sessions"
    )


def read_state(spark: SparkSession, path: str, now: int) -> DataFrame:
    """Read state store rows from a Parquet export, backfilled alerts or a consumer directory.

    The result may include rows that have expired by `now`. Reading from a running consumer returns
    the state as of its last completed micro-batch.
    """
    if VersionedOutput(spark, path).current():
        return to_store_rows(read_alerts(spark, path)).selectExpr(
            "*", "bigint(NULL) AS fail_count"
        )
    tables = FileSystem(spark, path).names(path)
    if "store" in tables:
        return StoredCounts(spark, path).rows()
    if "alerts" in tables:
        return WindowAlerts(spark, path).unexpired(now)
    if is_parquet(spark, path):
        return read_table(spark, path, "speed_state")
    raise FileNotFoundError(f"{path} holds neither a store nor alerts")
