"""The keyed store that holds bucket counts and alerts in one table, and its consumers."""

from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.operators import alerts
from knockwatch.operators.deliveries import extract_stream_failures
from knockwatch.schemas import TABLE_SCHEMAS
from knockwatch.settings import ALERT_KEY_OFFSET
from knockwatch.sources.increments import IncrementalTable, TableLayout, newest
from knockwatch.sources.scratch import cached
from knockwatch.streaming.alerts import affected_slots
from knockwatch.streaming.consumer import INITIAL_STEP, Consumer

_KEY_COLUMNS = ["source_ip", "bucket"]
_OVERWRITE_COLUMNS = ("kind", "window_start", "window_count", "first_seen_ts", "ttl")
_INTERNAL_COLUMNS = ("first_ms", "inherited", "due")

# Internal columns: `first_ms` is the time of a bucket's first streamed failure, `inherited` marks
# rows from the initial state, and `due` marks alerts triggered by the stream.
STORE = TableLayout(
    f"{TABLE_SCHEMAS['speed_state']}, first_ms bigint, inherited boolean, due boolean",
    keys=tuple(_KEY_COLUMNS),
    combine={
        "fail_count": F.sum,
        **dict.fromkeys(_OVERWRITE_COLUMNS, newest),
        "first_ms": F.min,
        "inherited": F.bool_or,
        "due": F.bool_or,
    },
    time="bucket",
)


class StoredCounts(Consumer):
    """Adds the stream's failures to the bucket counts of a store that may already hold rows."""

    @property
    def store(self) -> IncrementalTable:
        return self.table("store", STORE)

    def inherit(self, initial_state: DataFrame) -> Self:
        """Bootstrap from an export of an existing store. No-op unless the folder is new."""
        if self.store.is_new():
            self.store.add(
                initial_state.withColumn("inherited", F.lit(True)), INITIAL_STEP
            )
        return self

    def deadlines(self) -> dict[IncrementalTable, Column]:
        return {self.store: F.col("ttl")}

    def rows(self) -> DataFrame:
        """Return all rows in the store, using the export schema."""
        return self.store.read().drop(*_INTERNAL_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_stream_failures(stream).select("source_ip", "ms")

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        batch_counts = alerts.expiring_counts(batch_df, self.rule)
        return self.store.add(
            batch_counts, step, counted_failed=sum_or_zero("fail_count")
        ).figures

    def result(self) -> DataFrame:
        counts_df = self.rows().filter(F.col("bucket") < ALERT_KEY_OFFSET)
        return counts_df.select(*_KEY_COLUMNS, "fail_count", "ttl")


class StoredAlerts(StoredCounts):
    """`StoredCounts` that also raises alerts, without overwriting those from the initial state.

    A micro-batch stores its counts and alerts in a single write. The result lists the alerts
    triggered at buckets with a streamed failure, and flags the new ones as `inserted`.
    """

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        metrics = {
            "counted_failed": sum_or_zero("fail_count"),
            "alerts_due": F.count("due"),
        }
        with cached(alerts.expiring_counts(batch_df, self.rule)) as batch_counts:
            slots = self.store.slots_of(batch_counts)
            alerts_df = self._sparing_inherited(self._due(batch_counts, slots), slots)
            updates_df = batch_counts.unionByName(alerts_df, allowMissingColumns=True)
            return self.store.add(updates_df, step, **metrics).figures

    def result(self) -> DataFrame:
        alerts_df = self.store.read().filter("due")
        return alerts_df.selectExpr(
            "source_ip",
            f"bucket - {ALERT_KEY_OFFSET} AS window_start",
            "window_count",
            "inherited IS NULL AS inserted",
        )

    def _due(self, batch_counts: DataFrame, slots: list[int]) -> DataFrame:
        counts_df = (
            self.store.read(affected_slots(slots, self.rule))
            .unionByName(batch_counts, allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.sum("fail_count").alias("fail_count"),
                F.min("first_ms").alias("first_ms"),
            )
        )
        windows = alerts.find_affected_windows(counts_df, batch_counts, self.rule)
        alerts_df = alerts.build_threshold_alerts(
            windows.filter("first_ms IS NOT NULL"), self.rule
        )
        return alerts.to_store_rows(alerts_df).withColumn("due", F.lit(True))

    def _sparing_inherited(self, alerts_df: DataFrame, slots: list[int]) -> DataFrame:
        """Null out updates to alerts from the initial state; nulls never overwrite stored values."""
        stored_df = self.store.read(affected_slots(slots, self.rule, ALERT_KEY_OFFSET))
        inherited_keys = stored_df.filter("inherited").select(
            *_KEY_COLUMNS, "inherited"
        )
        is_new = F.col("inherited").isNull()
        masked_columns = {
            name: F.when(is_new, F.col(name)) for name in _OVERWRITE_COLUMNS
        }
        return alerts_df.join(inherited_keys, _KEY_COLUMNS, "left").withColumns(
            masked_columns
        )
