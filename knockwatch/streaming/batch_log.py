"""Alerting consumer that writes a structured log entry for every delivered batch."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.operators.deliveries import LAG_PERCENTS, aggregate_batch_failures
from knockwatch.sources.increments import TableLayout
from knockwatch.sources.scratch import cached
from knockwatch.streaming.alerts import WindowAlerts

LOG_TABLE = "batch_log"
LOG_LINES = TableLayout("logged_at timestamp, message string")


class SummarizedAlerts(WindowAlerts):
    """`WindowAlerts` that logs one JSON summary per delivered batch, including empty batches.

    The log is one of the consumer's tables, so a restart neither loses nor duplicates a summary.
    Each payload is decoded once, for both the alerts and the log.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        summary = F.struct("batch_id", "processed", "counted_failed", *LAG_PERCENTS)
        return aggregate_batch_failures(stream, self.rule).select(
            F.col("handled_at").alias("logged_at"),
            F.to_json(summary, {"ignoreNullFields": "true"}).alias("message"),
            "failures",
        )

    def absorb(self, batch_df: DataFrame, step: int) -> dict[str, Any]:
        with cached(batch_df):
            failures = batch_df.select(F.inline("failures")).select(
                "key.source_ip", "ms"
            )
            metrics = super().absorb(failures, step)
            log_increment = self.table(LOG_TABLE, LOG_LINES).add(batch_df, step)
        return {"summaries": log_increment.size, **metrics}

    def log(self, deployment_id: int = 0) -> DataFrame:
        """Return the summaries as a deployment's handler logs. Batches without failures omit lags."""
        lines = self.table(LOG_TABLE, LOG_LINES).read()
        return lines.select(
            F.lit(deployment_id).cast("bigint").alias("deployment_id"), "*"
        )
