"""Base class for stream consumers: state storage, checkpointing and query lifecycle."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Thread
from typing import Any, Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from knockwatch.settings import DEFAULT_RULE, AlertRule
from knockwatch.sources import increments
from knockwatch.sources.filesystem import join
from knockwatch.sources.increments import IncrementalTable, TableLayout
from knockwatch.streaming.clock import MonotonicClock

log = logging.getLogger(__name__)

# Step reserved for a table's initial state; micro-batches use the subsequent steps.
INITIAL_STEP = 0


class Consumer(ABC):
    """A streaming query that stores its checkpoint and tables under `folder`.

    Spark replays an interrupted micro-batch, and every table tracks which ones it has committed.
    A new consumer on the same folder therefore resumes without data loss or double counting.
    A micro-batch reads only the state near its own time range and writes only its own changes;
    compaction and state expiry run in a background thread.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: AlertRule = DEFAULT_RULE
    ):
        self.spark = spark
        self.folder = folder
        self.rule = rule
        self.clock = MonotonicClock(spark, join(folder, "_clock"))
        self._tables: dict[str, IncrementalTable] = {}
        self._horizon: Callable[[], int] | None = None
        self._upkeep: Thread | None = None

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. Implementations should select only the columns `absorb` needs."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        """Write one prepared micro-batch idempotently and return the metrics to log."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables. Safe to call while the query runs."""

    def deadlines(self) -> dict[IncrementalTable, Column]:
        """Map each table whose rows expire to its expiry time expression, in epoch seconds."""
        return {}

    def expiring(
        self, grace_seconds: int, now_fn: Callable[[], float] = time.time
    ) -> Self:
        """Enable automatic eviction of state `grace_seconds` after expiry while the query runs.

        Records that arrive later are still counted, but are not merged with the evicted state.
        """
        self._horizon = lambda: int(now_fn()) - grace_seconds
        return self

    def purge(self, now: int) -> int:
        """Delete expired rows and return the remaining row count. Call only while no query runs."""
        return sum(
            table.retain(expires_at > now)
            for table, expires_at in self.deadlines().items()
        )

    def table(self, name: str, layout: TableLayout) -> IncrementalTable:
        """Return the named table in this consumer's folder, opening it on first use."""
        if name not in self._tables:
            self._tables[name] = IncrementalTable(
                self.spark, join(self.folder, name), layout
            )
        return self._tables[name]

    def superseded(self) -> list[str]:
        """Return the obsolete folders of all tables opened so far."""
        return [path for table in self._tables.values() for path in table.superseded()]

    def start(
        self, stream: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval, or with `availableNow` if it is None."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._handle)
        writer = writer.option("checkpointLocation", join(self.folder, "_checkpoint"))
        if every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def drain(self, stream: DataFrame) -> Self:
        """Process all data currently available in `stream`, blocking until done."""
        drain_concurrently(stream, self)
        return self

    def await_upkeep(self) -> None:
        """Wait for any running compaction and state expiry to finish."""
        if self._upkeep:
            self._upkeep.join()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        step = INITIAL_STEP + 1 + batch_id
        start_time = time.time()
        metrics = self.absorb(batch_df, step)
        timing = {
            "logged_at": time.time(),
            "duration_ms": round(1000 * (time.time() - start_time)),
        }
        log.info(
            json.dumps(
                {
                    "consumer": type(self).__name__,
                    "batch": batch_id,
                    **metrics,
                    **timing,
                }
            )
        )
        if step % increments.ROLL_UP_STEPS == 0 and not (
            self._upkeep and self._upkeep.is_alive()
        ):
            self._upkeep = Thread(
                target=self._tidy, args=(step,), name="knockwatch-upkeep"
            )
            self._upkeep.start()

    def _tidy(self, step: int) -> None:
        """Compact and expire state. Errors must not stop alerting; the next run catches up."""
        try:
            for table in list(self._tables.values()):
                table.roll_up(step)
            if self._horizon:
                for table, expires_at in self.deadlines().items():
                    table.expire(expires_at, self._horizon(), step)
        except Exception:
            log.exception("could not tidy %s before step %d", self.folder, step)


def drain_concurrently(stream: DataFrame, *consumers: Consumer) -> None:
    """Run consumers concurrently over the data currently available in `stream`.

    A failed consumer does not stop the others; the first error is raised once all have finished.
    """
    errors = []
    for query in [consumer.start(stream) for consumer in consumers]:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            errors.append(error)
    for consumer in consumers:
        consumer.await_upkeep()
    if errors:
        raise errors[0]
