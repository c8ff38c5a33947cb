"""The result type and reporting helpers for batch jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame

from knockwatch.session import run_concurrently

log = logging.getLogger(__name__)

Listing = list[dict[str, Any]]


@dataclass(frozen=True)
class JobResult:
    """A job's uncollected output `table`, a summary `report`, and whether its checks `passed`.

    The report is also logged, so it stays visible when a caller only uses the table.
    `side_tables` holds the full DataFrames of any secondary results previewed in the report.
    """

    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)
    passed: bool = True
    side_tables: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        log.info("report: %s", self.report)
        if not self.passed:
            metrics = {
                name: value
                for name, value in self.report.items()
                if isinstance(value, int)
            }
            log.warning("check failed: %s", metrics)

    def showing(self, title: str, count: int, *sort_cols: Column | str) -> "JobResult":
        """Return a copy with the first `count` rows of the table added to the report."""
        df = self.table.orderBy(*sort_cols) if sort_cols else self.table
        return replace(self, report={**self.report, title: listing(df, count)})


def listing(rows: DataFrame, count: int) -> Listing:
    """Collect the first `count` rows of a sorted DataFrame as dicts for a report."""
    return [row.asDict() for row in rows.take(count)]


def collect_listings(tables: Mapping[str, DataFrame], count: int) -> dict[str, Listing]:
    """Collect a `listing` of each table concurrently, keyed by title."""
    spark = next(iter(tables.values())).sparkSession
    actions = [partial(listing, df, count) for df in tables.values()]
    return dict(zip(tables, run_concurrently(spark, *actions)))
