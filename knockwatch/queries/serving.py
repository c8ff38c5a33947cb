"""Serving queries over the state store, on its own or merged with the batch history."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import reputation, serving
from knockwatch.plans.serving import refresh_panels, serve_offenders
from knockwatch.plans.views import store_view
from knockwatch.queries.snapshot import NOW
from knockwatch.settings import MIN_FAILED, PANEL_ROWS
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import load
from knockwatch.streaming.store import StoredCounts


def serve_merged_offenders(
    spark: SparkSession, data_dir: str, now: int = NOW, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Rank priority, newly spiking and historic offenders from the stored view and live alerts.

    Active known offenders rank first, then new attackers, then inactive offenders. Sources below
    `min_failed` are reported as having no history.
    """
    view_df = _materialize_view(spark, data_dir)
    state_df = _load_state(spark, data_dir)
    return serve_offenders(view_df, state_df, now, min_failed).table


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: int = NOW,
    min_failed: int = MIN_FAILED,
    rows: int = PANEL_ROWS,
) -> DataFrame:
    """Write all dashboard panels from a single read of the store and return the summary row.

    The single read keeps the panels consistent. A refresh only reads the batch view: this query
    builds it first, while the `dashboard` command uses a stored one.
    """
    view_df = _materialize_view(spark, data_dir)
    output_dir = create_scratch_folder(spark, "dashboard")
    return refresh_panels(
        view_df, _load_state(spark, data_dir), now, output_dir, min_failed, rows
    ).table


def state_window_lookup(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Read every source's current five-minute failure count from the store.

    Sums the ten complete buckets before `now`, so it also shows sources close to the threshold.
    """
    return serving.get_current_window_counts(_load_state(spark, data_dir), now)


def purge_expired_state(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Delete expired counts and alerts from a writable copy of the store.

    A row expires once `now` reaches its `ttl`. Returns the remaining rows.
    """
    store = StoredCounts(spark, create_scratch_folder(spark, "store")).inherit(
        _load_state(spark, data_dir)
    )
    store.purge(now)
    return store.rows()


def latest_alerts(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Return the latest live alert for each source.

    A sustained attack raises an alert every 30 seconds, so `alert_rows` indicates its duration.
    """
    return serving.get_latest_alerts(_load_live_alerts(spark, data_dir, now))


def live_alert_history(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """List every live alert, one row per source and window.

    An alert expires at its `ttl`, even if the store has not purged it yet.
    """
    return serving.get_alert_history(_load_live_alerts(spark, data_dir, now))


def panel_spiking_now(
    spark: SparkSession, data_dir: str, now: int = NOW, rows: int = PANEL_ROWS
) -> DataFrame:
    """Rank the sources with the highest current window counts.

    Each source is shown with its latest live alert, regardless of its history.
    """
    return serving.build_spiking_panel(latest_alerts(spark, data_dir, now), rows)


def panel_priority_offenders(
    spark: SparkSession,
    data_dir: str,
    now: int = NOW,
    min_failed: int = MIN_FAILED,
    rows: int = PANEL_ROWS,
) -> DataFrame:
    """Rank the most urgent active sources, known offenders first.

    Returns the top rows of the merged offender list, excluding inactive sources.
    """
    view_df = _view(spark, data_dir)
    latest_alerts_df = latest_alerts(spark, data_dir, now)
    return serving.build_priority_panel(
        serving.merge_offenders(view_df, latest_alerts_df, min_failed), rows
    )


def panel_alert_volume(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Count the live alerts per minute.

    Alerts are grouped by the minute their window starts. Minutes with no alerts are omitted.
    """
    return serving.build_volume_panel(_load_live_alerts(spark, data_dir, now))


def panel_all_time_offenders(
    spark: SparkSession,
    data_dir: str,
    min_failed: int = MIN_FAILED,
    rows: int = PANEL_ROWS,
) -> DataFrame:
    """Rank the top repeat offenders across the full history.

    Sources are ordered by failure count, whether or not they are currently active.
    """
    counts_df = reputation.count_statuses_by_source(
        load(spark, data_dir, "auth_events")
    )
    return serving.build_all_time_panel(counts_df, min_failed, rows)


def alerting_sources_true_history(
    spark: SparkSession, data_dir: str, now: int = NOW, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Return each alerting source's full history, even if it is below the reputation threshold.

    The merged list labels every source below the threshold as new. Here the `history` column
    distinguishes unseen sources from previously seen ones.
    """
    view_df = _view(spark, data_dir)
    latest_alerts_df = latest_alerts(spark, data_dir, now)
    return serving.join_full_history(view_df, latest_alerts_df, min_failed)


def reputation_bar_sweep(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Count the sources in each of the three categories for reputation thresholds from 10 to 2000.

    Returns one row per `min_failed` value in steps of 10, computed in a single pass, so a threshold
    can be chosen without a separate run for each candidate.
    """
    failure_counts_df = reputation.count_failures_by_source(
        load(spark, data_dir, "auth_events")
    )
    return serving.sweep_reputation_thresholds(
        failure_counts_df, _load_live_alerts(spark, data_dir, now)
    )


def _load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "speed_state")


def _load_live_alerts(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    return serving.live_alerts(_load_state(spark, data_dir), now)


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation.batch_view(load(spark, data_dir, "auth_events"))


def _materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_view(
        load(spark, data_dir, "auth_events"), create_scratch_folder(spark, "view")
    )[0]
