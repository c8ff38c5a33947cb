"""Queries over the landing zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import quality
from knockwatch.plans import landing, views
from knockwatch.queries.snapshot import LAST_DAY
from knockwatch.sources.landing import read_landing
from knockwatch.sources.scratch import create_scratch_folder
from knockwatch.sources.tables import load, table_path


def build_batch_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-source reputation view from the entire landing zone.

    Only blank lines are dropped. Malformed lines are grouped under a null source and unknown
    statuses count towards `total`, so the totals account for the whole zone.
    """
    return views.build_view(
        spark, _zone(data_dir), create_scratch_folder(spark, "view")
    ).table


def replay_day_view(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Build the view from a single day's partitions, excluding older test records.

    Records are selected by landing date, regardless of event time. Lines without a source are
    dropped.
    """
    return views.build_daily_view(spark, _zone(data_dir), day)


def build_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status counts of complete records as TSV.

    Only records with a source and a status are counted, and `total` sums only the four known
    statuses. Skipped lines are reported and never fail the job.
    """
    return views.export_counts(
        spark, _zone(data_dir), create_scratch_folder(spark, "counts_tsv")
    ).table


def reconcile_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources whose lenient and strict counts differ.

    The batch view counts every line, while the export counts only complete records. They match on
    clean input, so each row identifies a source with invalid lines.
    """
    return views.reconcile_views(
        spark, _zone(data_dir), create_scratch_folder(spark, "views")
    ).table


def smoke_check_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the landing zone and flag schema drift.

    No schema is assumed, so a producer's field rename or type change shows up here rather than as
    silent nulls in the view. Raises an error if the zone contains no records.
    """
    return landing.smoke_check(spark, _zone(data_dir)).table


def validate_landing_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """List record format violations in the landing zone by file and line number.

    Each row has an excerpt of the line and its first matching `problem`, checked in this order:
    bad_json, missing_field, unknown_status, bad_time.
    """
    return landing.validate(
        spark, _zone(data_dir), create_scratch_folder(spark, "problems")
    ).table


def landing_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, valid records and skipped lines by reason for each landing folder.

    Each folder is an arrival-hour partition, so this shows when a producer began sending bad data.
    Ignored objects, such as hidden files and folder markers, are counted, but their lines are not.
    """
    return quality.compute_folder_metrics(
        read_landing(spark, _zone(data_dir), with_leftovers=True)
    )


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landing files into typed Parquet partitioned by day, and summarize each day.

    Downstream scans then avoid listing thousands of files and parsing JSON. Lines without a source
    are quarantined as rejected, with their file and line number.
    """
    return landing.compact(
        spark, _zone(data_dir), create_scratch_folder(spark, "compacted")
    ).table


def replicate_benchmark_input(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY, copies: int = 100
) -> DataFrame:
    """Replicate one day of landing data for scaling tests and return per-source counts.

    The counts are read back from the output, and the job fails unless it contains exactly `copies`
    times the day's records.
    """
    output_dir = create_scratch_folder(spark, "copies")
    return landing.replicate(
        spark, _zone(data_dir), output_dir, day, copies, compression="lz4"
    ).table


def landing_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a landing zone, read it back, and verify the round trip is lossless.

    Returns each distinct record read back, with its occurrence count in `copies`. Raises an error
    on any mismatch with the input.
    """
    records = load(spark, data_dir, "auth_events")
    return landing.verify_round_trip(
        records, create_scratch_folder(spark, "landing")
    ).table


def _zone(data_dir: str) -> str:
    return table_path(data_dir, "landing_lines")
