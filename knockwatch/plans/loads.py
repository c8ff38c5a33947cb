"""Incremental ingestion of log files that are re-read as they grow and rotate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knockwatch.operators.log_lines import parse_records
from knockwatch.schemas import RECORD_COLUMNS, TABLE_SCHEMAS
from knockwatch.sources.increments import IncrementalTable, TableLayout
from knockwatch.sources.landing import land_records

LOADED_RECORDS = TableLayout(
    f"{TABLE_SCHEMAS['auth_events']}, feed string, line_digest binary"
)


class IncrementalLogLoader:
    """Loads log lines into the landing `zone`, tracking the ingested records in a table at `path`.

    Lines are deduplicated by feed and content hash, not by file, so renaming, compressing or
    appending to a log creates no duplicates. If a line occurs more often in a feed than before,
    only the additional occurrences are ingested.
    """

    def __init__(self, spark: SparkSession, path: str, zone: str):
        self._loads = IncrementalTable(spark, path, LOADED_RECORDS)
        self._zone = zone

    def land_new(self, lines: DataFrame, feed: str) -> int:
        """Ingest the `lines` not yet loaded for `feed` and return the number of new records."""
        hashed_df = lines.withColumn(
            "line_digest", F.unhex(F.sha2("line", 256)).substr(1, 16)
        )
        records = parse_records(hashed_df, "line_digest").withColumn(
            "feed", F.lit(feed)
        )
        step = self._loads.next_step()
        if step:
            # The previous run may have failed after recording its lines but before landing them.
            self._land(step - 1)
            records = self._unknown(records, feed)
        increment = self._loads.add(records, step)
        self._land(step)
        return increment.size

    def records(self) -> DataFrame:
        """Return the typed records from all loads."""
        return self._loads.read().select(*RECORD_COLUMNS)

    def _unknown(self, records: DataFrame, feed: str) -> DataFrame:
        seen_counts = (
            self._loads.read()
            .filter(F.col("feed") == feed)
            .groupBy("line_digest")
            .count()
        )
        occurrence = F.row_number().over(
            Window.partitionBy("line_digest").orderBy("producer_ts")
        )
        numbered_df = records.join(seen_counts, "line_digest", "left").withColumn(
            "copy", occurrence
        )
        return numbered_df.filter("copy > coalesce(count, 0)")

    def _land(self, step: int) -> None:
        land_records(self._loads.rows_of(step), self._zone, f"logs-{step}")
