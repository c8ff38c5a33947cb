"""Published outputs: Parquet, CSV and text folders that are overwritten on each run."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from knockwatch.functions.columns import alias_columns
from knockwatch.sources.filesystem import FileSystem

# Standard quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}
TSV_OPTIONS = {**CSV, "header": "false", "sep": "\t"}
JSON_OPTIONS = {"ignoreNullFields": "false"}
DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


class PathOverlapError(ValueError):
    """Raised when one of a job's paths equals or is nested inside another."""


def observe_metrics(
    rows: DataFrame, figures: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach aggregate metrics to the next action on `rows`; the callable returns them afterwards.

    Call this immediately before a write: Spark counts each task of the final stage only once, even
    if the task is retried.
    """
    if not figures:
        return rows, dict
    observation = Observation()
    return rows.observe(observation, *alias_columns(**figures)), lambda: observation.get


def rebalance_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows for well-sized files: one for small partitions, several for large ones."""
    return rows.hint("rebalance", *partition_columns)


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise `PathOverlapError` if any paths overlap, so an output cannot overwrite an input."""
    uris = sorted(FileSystem(spark, path).uri(path) + "/" for path in paths if path)
    for outer, inner in zip(uris, uris[1:]):
        if inner.startswith(outer):
            raise PathOverlapError(f"{inner} must lie outside {outer}")


def publish(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    figures: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Overwrite the output at `path` with `rows` and return the metrics defined by `figures`.

    Raises `FileExistsError` if `path` contains anything but a previous output with this layout.
    """
    expected_prefix = f"{partition_by[0]}=" if partition_by else "part-"
    for name in FileSystem(rows.sparkSession, path).names(path):
        if not name.startswith(expected_prefix):
            raise FileExistsError(f"{path} holds {name}, which is no earlier output")
    observed_df, get_metrics = observe_metrics(rows, figures or {})
    writer = observed_df.write.format(file_format).option(
        "partitionOverwriteMode", "static"
    )
    writer.options(**(options or {})).partitionBy(*partition_by).mode("overwrite").save(
        path
    )
    return get_metrics()


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files that have a header row, mapping columns to `schema` by position."""
    return spark.read.schema(schema).options(**CSV).csv(path)
