"""Jobs that build, export and reconcile the per-source batch view."""

import time
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.operators import quality, reputation
from knockwatch.operators.log_lines import parse_records
from knockwatch.plans.inputs import decode_with_policy
from knockwatch.plans.result import JobResult, listing
from knockwatch.schemas import BATCH_VIEW_SCHEMA
from knockwatch.session import run_concurrently
from knockwatch.settings import STATUSES
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.landing import LandingError, read_landing
from knockwatch.sources.outputs import (
    CSV,
    TSV_OPTIONS,
    rebalance_for_write,
    publish,
    read_csv,
    require_disjoint_paths,
)
from knockwatch.sources.scratch import stage_with_metrics
from knockwatch.sources.text_files import read_log_lines
from knockwatch.sources.versions import VersionedOutput
from knockwatch.sources.views import read_view

INPUT_FORMATS = ("log", "json")


def build_view(
    spark: SparkSession,
    landing: str,
    output: str,
    csv_output: str | None = None,
    top: int = 10,
    day: date | None = None,
    on_fault: str = "keep",
) -> JobResult:
    """Aggregate the landing zone, or one `day` of it, and replace the view at `output`.

    Readers see the previous version until the new one is complete. Empty input almost always
    means a wrong path or day, so the job fails its check and never replaces an existing view.
    """
    require_disjoint_paths(spark, landing, output, csv_output)
    start_time = time.perf_counter()
    records = decode_with_policy(read_landing(spark, landing, day), on_fault)
    if FileSystem(spark, output).names(output) and records.isEmpty():
        raise LandingError(
            f"no record was found in {landing}, so {output} stays as it is"
        )
    view, totals = store_view(records, output)
    elapsed = time.perf_counter() - start_time
    if csv_output:
        publish(view.orderBy(*reputation.offender_sort_order()), csv_output, "csv", CSV)
    report = {
        **_build_view_report(view, totals, top),
        "ELAPSED_SECONDS": round(elapsed, 3),
    }
    if stale_paths := VersionedOutput(spark, output).outdated():
        report["safe to delete"] = [{"path": path} for path in stale_paths]
    return JobResult(view, report, passed=totals["records"] > 0)


def store_view(records: DataFrame, output: str) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new view version; return the stored view and its `build_view_total_aggs` metrics."""
    view = rebalance_for_write(reputation.batch_view(records))
    with VersionedOutput(records.sparkSession, output).new() as folder:
        totals = publish(view, folder, figures=reputation.build_view_total_aggs())
    return read_view(records.sparkSession, output), totals


def build_daily_view(spark: SparkSession, landing: str, day: date) -> DataFrame:
    """Build the view from records that have a source, reading only the partitions for `day`."""
    records = quality.decode_landing_records(read_landing(spark, landing, day))
    return reputation.batch_view(records.filter(quality.has_source()))


def count_sources(
    spark: SparkSession,
    input_path: str,
    input_format: str,
    csv_output: str,
    top: int = 10,
) -> JobResult:
    """Count statuses per source in raw logs or landed JSON, as ground truth for the batch view.

    Counts must be exact, so an invalid JSON line fails the job, reporting its file and line number.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    require_disjoint_paths(spark, input_path, csv_output)
    if input_format == "log":
        records = parse_records(read_log_lines(spark, input_path))
    else:
        records = decode_with_policy(read_landing(spark, input_path), on_fault="fail")
    status_counts = reputation.count_statuses_by_source(records)
    staged_df, totals = stage_with_metrics(
        status_counts, "counts", **reputation.build_view_total_aggs()
    )
    publish(
        staged_df.orderBy(*reputation.offender_sort_order()), csv_output, "csv", CSV
    )
    return JobResult(staged_df, _build_view_report(staged_df, totals, top))


def export_counts(spark: SparkSession, landing: str, output: str) -> JobResult:
    """Write the counts of valid records as TSV; invalid lines are only counted in the report."""
    require_disjoint_paths(spark, landing, output)
    quality_counts, metrics = stage_with_metrics(
        quality.compute_source_quality_counts(
            quality.decode_landing_records(read_landing(spark, landing))
        ),
        "tallies",
        skipped_bad_json=sum_or_zero("bad_json"),
        skipped_missing_field=sum_or_zero("missing_field"),
        unknown_status=sum_or_zero("unknown_status"),
    )
    valid_counts = quality.get_valid_record_counts(quality_counts)
    publish(valid_counts, output, "csv", TSV_OPTIONS)
    return JobResult(valid_counts, metrics)


def reconcile_views(spark: SparkSession, landing: str, output: str) -> JobResult:
    """Write the lenient and strict counts under `output` and return their mismatches.

    They are computed independently: lenient as in `build_view`, strict as in `export_counts`.
    """
    require_disjoint_paths(spark, landing, output)
    records = quality.decode_landing_records(read_landing(spark, landing))
    views = {
        "lenient": reputation.batch_view(records),
        "strict": quality.get_valid_record_counts(
            quality.compute_source_quality_counts(records)
        ),
    }
    run_concurrently(
        spark, *[partial(publish, views[name], join(output, name)) for name in views]
    )
    lenient_df, strict_df = (read_view(spark, join(output, name)) for name in views)
    return compare_views(lenient_df, strict_df, ("lenient", "strict"))


def read_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the view, with or without its two timestamp columns."""
    return read_csv(spark, path, BATCH_VIEW_SCHEMA)


def compare_views(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")
) -> JobResult:
    """Return the sources whose counts differ between two views; passes if there are none."""
    diff_df = quality.diff_views(left, right, names)
    staged_df, metrics = stage_with_metrics(
        diff_df, "differences", sources=F.count("*")
    )
    views_match = metrics["sources"] == 0
    return JobResult(
        staged_df,
        {"views agree": views_match, "sources that differ": metrics["sources"]},
        views_match,
    )


def _build_view_report(
    view: DataFrame, totals: dict[str, Any], top: int
) -> dict[str, Any]:
    sorted_df = view.orderBy(*reputation.offender_sort_order()).select(
        "source_ip", "failed"
    )
    return {
        "distinct sources": totals["sources"],
        "records aggregated": totals["records"],
        **{status: totals[status] for status in STATUSES},
        "top offenders": listing(sorted_df, top),
    }
