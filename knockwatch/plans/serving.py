"""Jobs that merge the batch view with live alerts, for the offender list and the dashboard."""

import time
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import reputation, serving
from knockwatch.operators.ranking import add_global_rank
from knockwatch.plans.result import JobResult, listing
from knockwatch.session import run_concurrently
from knockwatch.settings import MIN_FAILED, PANEL_ROWS
from knockwatch.sources.filesystem import join
from knockwatch.sources.outputs import JSON_OPTIONS, publish
from knockwatch.sources.scratch import staged
from knockwatch.sources.versions import VersionedOutput
from knockwatch.sources.views import SourceIndex

_ALERT_COLUMNS = ("spiking_now", "window_start", "window_count")
_MERGED_COLUMNS = ("category", "source_ip", *serving.HISTORY_COLUMNS, *_ALERT_COLUMNS)


def serve_offenders(
    view: DataFrame,
    state: DataFrame,
    now: int,
    min_failed: int = MIN_FAILED,
    top: int = 20,
) -> JobResult:
    """Rank all repeat offenders in the stored `view` and all sources with a live alert at `now`."""
    start_time = time.perf_counter()
    latest_alerts = serving.get_latest_alerts(serving.live_alerts(state, now))
    merged_df = serving.merge_offenders(view, latest_alerts, min_failed).select(
        *_MERGED_COLUMNS
    )
    ranked_df = add_global_rank(merged_df, serving.urgency_sort_order())
    preview_df = ranked_df.orderBy("rank_no").select(
        "category", "source_ip", "failed", "window_count"
    )
    totals_df = ranked_df.selectExpr("count(*)", "count_if(spiking_now)")
    (row_count, spiking_count), most_urgent = run_concurrently(
        view.sparkSession, totals_df.first, partial(listing, preview_df, top)
    )
    report = {
        "merged rows": row_count,
        "spiking now": spiking_count,
        "merge seconds": round(time.perf_counter() - start_time, 2),
        "most urgent": most_urgent,
    }
    return JobResult(ranked_df, report)


class Dashboard:
    """Writes all panels as JSON to a new version of `output` on each refresh.

    The state store is read once per refresh, so all panels share one snapshot of the alerts.
    Historical results are cached per view version; a refresh looks up only the alerting sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_failed: int = MIN_FAILED,
        rows: int = PANEL_ROWS,
    ):
        self._spark = spark
        self._min_failed = min_failed
        self._rows = rows
        self._versions = VersionedOutput(spark, output)
        self._offenders = SourceIndex(
            spark, partial(reputation.offenders, min_failed=min_failed)
        )

    def refresh(self, view: DataFrame, state: DataFrame, now: int) -> JobResult:
        """Publish the panels for the stored `view` and the alerts live at `now`."""
        if self._offenders.follow(view):
            offenders = self._offenders.rows
            all_time_df = serving.build_all_time_panel(
                offenders, self._min_failed, self._rows
            )
            self._count, self._all_time = run_concurrently(
                self._spark, offenders.count, all_time_df.toArrow
            )
        with staged(serving.live_alerts(state, now), "live_alerts") as alerts:
            matched_df = self._offenders.rows_of(alerts)
            latest_alerts = serving.get_latest_alerts(alerts)
            merged_df = serving.merge_offenders(
                matched_df, latest_alerts, self._min_failed
            )
            with staged(merged_df, "active") as active_df:
                panels = self._panels(alerts, active_df)
                folder = self._publish(panels)
        headline = self._spark.read.schema(panels["headline"].schema).json(
            join(folder, "headline")
        )
        return JobResult(headline, {"panels": ", ".join(panels), "output": folder})

    def close(self) -> None:
        """Remove the scratch copy of the offenders."""
        self._offenders.close()

    def _panels(self, alerts: DataFrame, active_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "headline": serving.compute_headline_metrics(active_df, self._count),
            "priority": serving.build_priority_panel(active_df, self._rows),
            "spiking_now": serving.build_spiking_panel(active_df, self._rows),
            "live_alerts": serving.get_alert_history(alerts),
            "alert_volume": serving.build_volume_panel(alerts),
            "all_time": self._spark.createDataFrame(self._all_time),
        }

    def _publish(self, panels: dict[str, DataFrame]) -> str:
        with self._versions.new() as folder:
            writes = [
                partial(publish, panel, join(folder, name), "json", JSON_OPTIONS)
                for name, panel in panels.items()
            ]
            run_concurrently(self._spark, *writes)
        return folder


def refresh_panels(
    view: DataFrame,
    state: DataFrame,
    now: int,
    output: str,
    min_failed: int = MIN_FAILED,
    rows: int = PANEL_ROWS,
) -> JobResult:
    """Refresh a `Dashboard` once and return the headline row as the result table."""
    with closing(Dashboard(view.sparkSession, output, min_failed, rows)) as dashboard:
        return dashboard.refresh(view, state, now)
