"""Consumers that ingest the record stream into the master dataset."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.json_lines import replace_line_breaks
from knockwatch.operators.deliveries import decode_payloads
from knockwatch.sources.increments import TableLayout
from knockwatch.sources.landing import ERROR_FOLDER, hour_folder, land_lines
from knockwatch.sources.scratch import cached
from knockwatch.streaming.consumer import Consumer

LEDGER = TableLayout(
    "folder string, records bigint, decoded_bytes bigint",
    keys=("folder",),
    combine={"records": F.sum, "decoded_bytes": F.sum},
)
_ERROR_RECORD_COLUMNS = (
    "batch_id",
    "record_no",
    "sequence_no",
    "shard_key",
    "arrived_at",
    "payload",
)


class RawLanding(Consumer):
    """Writes every payload byte for byte to a landing zone in its folder, partitioned by arrival hour.

    Records without a decodable payload are written to the error folder as JSON. The result is a
    ledger of record and byte counts per folder.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_hour = hour_folder(
            F.unix_seconds(F.coalesce("arrived_at", "handled_at"))
        )
        folder = F.when(F.col("line").isNull(), ERROR_FOLDER).otherwise(arrival_hour)
        error_json = F.to_json(F.struct(*_ERROR_RECORD_COLUMNS), {"timeZone": "UTC"})
        return (
            decode_payloads(stream)
            .withColumn("line", self.line())
            .select(
                folder.alias("folder"),
                F.coalesce("line", error_json).alias("line"),
                F.octet_length("content").alias("decoded_bytes"),
            )
        )

    def line(self) -> Column:
        """Return `content` without its trailing newline, since the text writer adds one."""
        newline_length = "int(substring(content, -1) = X'0A')"
        return F.expr(
            f"string(substring(content, 1, length(content) - {newline_length}))"
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        with cached(batch_df):
            land_lines(batch_df, self.folder, f"stream-{step}")
            folder_totals = batch_df.groupBy("folder").agg(
                F.count("*").alias("records"),
                sum_or_zero("decoded_bytes").alias("decoded_bytes"),
            )
            ledger = self.table("_ledger", LEDGER)
            return ledger.add(
                folder_totals, step, landed=sum_or_zero("records")
            ).figures

    def result(self) -> DataFrame:
        return self.table("_ledger", LEDGER).read()


class JsonLinesLanding(RawLanding):
    """A `RawLanding` whose output parses to the same records that stream consumers see.

    Multi-line records are written on a single line. Invalid UTF-8 goes to the error folder, since
    a file reader would otherwise replace the malformed bytes.
    """

    def line(self) -> Column:
        return replace_line_breaks(F.try_validate_utf8(super().line()))
