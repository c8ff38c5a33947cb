"""Adapters that normalize each record stream format to the `stream_batches` schema.

The adapters are stateless, so their output works with every consumer and delivery analysis.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.columns import alias_columns, with_columns_no_pushdown
from knockwatch.sources.tables import stream_table
from knockwatch.sources.text_files import stream_lines

STREAM_FORMATS = ("batches", "records", "envelopes", "kafka")

# The event that a Kinesis trigger passes to a serverless function: a list of base64 records.
_ENVELOPE_SCHEMA = (
    "Records array<struct<eventID: string, kinesis: struct<sequenceNumber: string, "
    "partitionKey: string, approximateArrivalTimestamp: double, data: string>>>"
)


def stream_batches(
    spark: SparkSession,
    source: str,
    stream_format: str = "batches",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet batches, JSON records, captured trigger events, or Kafka (`host:port/topic`).

    Kafka requires Spark's Kafka connector on the classpath and starts from the latest offsets.
    """
    if stream_format == "batches":
        return stream_table(spark, source, "stream_batches", files_per_trigger)
    if stream_format == "records":
        return batches_from_records(stream_lines(spark, source, files_per_trigger))
    if stream_format == "envelopes":
        return batches_from_envelopes(stream_lines(spark, source, files_per_trigger))
    if stream_format == "kafka":
        servers, _, topic = source.partition("/")
        options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
        return batches_from_messages(
            spark.readStream.format("kafka").options(**options).load()
        )
    raise ValueError(
        f"stream_format must be one of {STREAM_FORMATS}, not {stream_format!r}"
    )


def batches_from_records(lines: DataFrame) -> DataFrame:
    """Convert each line from `read_lines` to a single-record batch.

    `handled_at` is the current time, and the record has no sequence number.
    """
    record_fields = alias_columns(
        sequence_no=F.lit(None).cast("bigint"),
        shard_key=F.lit(None).cast("string"),
        arrived_at=F.col("modified_at"),
        payload=_encode_base64("line"),
    )
    return lines.select(
        F.xxhash64("file", "line").alias("batch_id"),
        F.regexp_extract("file", "([^/]*)/[^/]*$", 1).alias("shard"),
        F.current_timestamp().alias("handled_at"),
        F.array(F.struct(*record_fields)).alias("records"),
    )


def batches_from_messages(messages: DataFrame) -> DataFrame:
    """Convert each Kafka source row to a single-record batch; `handled_at` is the current time."""
    record_fields = alias_columns(
        sequence_no=F.col("offset"),
        shard_key=F.col("key").cast("string"),
        arrived_at=F.col("timestamp"),
        payload=_encode_base64("value"),
    )
    # Batch IDs increase with the offset, which preserves delivery order within a partition.
    batch_id = F.shiftleft("offset", 16) + F.col("partition")
    return messages.select(
        batch_id.alias("batch_id"),
        F.concat_ws("-", "topic", "partition").alias("shard"),
        F.current_timestamp().alias("handled_at"),
        F.array(F.struct(*record_fields)).alias("records"),
    )


def batches_from_envelopes(lines: DataFrame) -> DataFrame:
    """Convert each captured trigger event from `read_lines` to a batch.

    `handled_at` is the file's modification time.
    """

    def to_record(item: Column) -> Column:
        kinesis = item["kinesis"]
        sequence_number = kinesis["sequenceNumber"]
        return F.struct(
            # Sequence numbers overflow a bigint; a hash identifies redeliveries just as well.
            F.when(sequence_number.isNotNull(), F.xxhash64(sequence_number)).alias(
                "sequence_no"
            ),
            kinesis["partitionKey"].alias("shard_key"),
            kinesis["approximateArrivalTimestamp"]
            .try_cast("timestamp")
            .alias("arrived_at"),
            kinesis["data"].alias("payload"),
        )

    events = with_columns_no_pushdown(
        lines, items=F.from_json("line", _ENVELOPE_SCHEMA)["Records"]
    )
    shard = F.substring_index(F.get("items.eventID", 0), ":", 1)
    return events.filter("items IS NOT NULL").select(
        F.xxhash64("file", "line").alias("batch_id"),
        F.coalesce(shard, F.lit("unknown")).alias("shard"),
        F.col("modified_at").alias("handled_at"),
        F.transform("items", to_record).alias("records"),
    )


def _encode_base64(column: str) -> Column:
    """Encode `column` as standard base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(column), F.lit("\r\n"))
