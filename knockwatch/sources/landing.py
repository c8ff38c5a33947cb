"""The landing zone: append-only JSON lines in `raw/yyyy/MM/dd/HH` folders."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knockwatch.functions.json_lines import encode_record
from knockwatch.functions.times import floor_div, hour_path, record_millis
from knockwatch.schemas import TABLE_SCHEMAS
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.outputs import rebalance_for_write
from knockwatch.sources.scratch import stage
from knockwatch.sources.tables import is_parquet, read_table
from knockwatch.sources.text_files import FOLDER_MARKER, read_lines

RAW_FOLDER = "raw"
ERROR_FOLDER = "errors"
UNDATED_FOLDER = f"{RAW_FOLDER}/undated"

_ZONE_SUBPATH_PATTERN = re.compile(rf"/{RAW_FOLDER}(/\d{{4}}(/\d\d){{0,3}}(/[^/]+)?)?$")
_LOADS, _INCOMING = "_loads", "_incoming"
_FILE_MOVE_THREADS = 8


class LandingError(RuntimeError):
    """Raised when landing zone data fails validation."""


def hour_folder(epoch_seconds: Column) -> Column:
    """Return the hourly landing folder for a timestamp in epoch seconds."""
    return F.concat(F.lit(f"{RAW_FOLDER}/"), hour_path(epoch_seconds))


def is_upload_artifact() -> Column:
    """Return whether `object_key` is a leftover upload file or a folder marker rather than data."""
    name = F.substring_index("object_key", "/", -1)
    return F.left(name, F.lit(1)).isin(".", "_") | F.col("object_key").endswith(
        FOLDER_MARKER
    )


def is_landing_zone(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a landing zone root, regardless of what else it contains."""
    return any(
        FileSystem(spark, path).exists(join(path, name))
        for name in (RAW_FOLDER, _LOADS)
    )


def read_landing(
    spark: SparkSession,
    path: str,
    day: date | None = None,
    with_leftovers: bool = False,
) -> DataFrame:
    """Read landed data as `object_key`, `line`, `split` and `position`, optionally for one `day`.

    `path` is a landing zone, any other folder or file of JSON lines, or a Parquet table of landed
    lines. Only a table has `line_no`, and only a table can include upload artifacts
    (`with_leftovers`), because Spark never lists hidden files.
    """
    prefix = f"{RAW_FOLDER}/{day:%Y/%m/%d}/" if day else RAW_FOLDER
    if not is_landing_zone(spark, path) and is_parquet(spark, path):
        lines = read_table(spark, path, "landing_lines")
        lines = lines.filter(F.lit(with_leftovers) | ~is_upload_artifact())
        lines = lines.selectExpr("*", "0L AS split", "line_no AS position")
    else:
        lines = _read_files(spark, path, prefix)
    return lines.filter(F.col("object_key").startswith(prefix)) if day else lines


def select_with_line_numbers(
    lines: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Select `object_key`, `line_no` and `columns` for the lines that match `condition`.

    `lines` must be the unfiltered output of `read_landing`. Large files stay split across tasks and
    are scanned once: non-matching lines are reduced to a count per split, and the counts give the
    starting line number of each split.
    """
    if "line_no" in lines.columns:
        return lines.filter(condition).select("object_key", "line_no", *columns)
    split_keys = ["object_key", "split"]
    matched_line = F.when(condition, F.struct("position", *columns)).alias("kept")
    agg_exprs = F.count("*").alias("lines"), F.min("position").alias("first")
    counts_df = stage(
        lines.groupBy(*split_keys, matched_line).agg(*agg_exprs), "line_numbers"
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("object_key").orderBy("split")
    )
    offsets_df = (
        counts_df.groupBy(*split_keys)
        .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"))
        .select(
            *split_keys,
            (running_total - F.col("lines") + 1 - F.col("first")).alias("shift"),
        )
    )
    return (
        counts_df.filter("kept IS NOT NULL")
        .select(*split_keys, "kept.*")
        .join(offsets_df, split_keys)
        .select("object_key", F.expr("position + shift AS line_no"), *columns)
    )


def land_records(records: DataFrame, zone: str, load_id: str) -> None:
    """Write records as JSON lines, partitioned by the hour of `producer_ts`.

    Records without a valid timestamp go to `UNDATED_FOLDER`.
    """
    df = records.withColumn("ms", record_millis(F.col("producer_ts")))
    folder = F.coalesce(
        hour_folder(floor_div(F.col("ms"), 1000)), F.lit(UNDATED_FOLDER)
    )
    land_lines(
        df.select(folder.alias("folder"), encode_record().alias("line")), zone, load_id
    )


def land_lines(lines: DataFrame, zone: str, load_id: str) -> None:
    """Append each `line` to a new file in its `folder`, exactly once per `load_id`.

    Executors write the load to a hidden staging folder, a marker commits that attempt, and its
    files are then renamed into place. A retry finds the commit marker and only finishes the
    renames. Landed files are never modified.
    """
    fs = FileSystem(lines.sparkSession, zone)
    marker_folder = join(zone, _LOADS)
    marker_name = quote(load_id, safe="")
    if not fs.exists(join(marker_folder, marker_name)):
        attempt_path = fs.claim_unique(join(zone, _INCOMING), "load")
        rebalanced_df = rebalance_for_write(lines.select("folder", "line"), "folder")
        rebalanced_df.write.partitionBy("folder").text(attempt_path)
        fs.write_marker(marker_folder, marker_name, attempt_path.rpartition("/")[2])
    staging_path = join(
        zone, _INCOMING, fs.read_marker(join(marker_folder, marker_name))
    )
    _move_partitions_to_zone(fs, staging_path, zone)
    fs.discard(staging_path)


def _read_files(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Read lines with object keys relative to the zone root. In a zone, only `prefix` is listed."""
    fs = FileSystem(spark, path)
    scan_path = fs.uri(path)
    zone = _ZONE_SUBPATH_PATTERN.sub("", scan_path)
    prefix_path = join(zone, prefix)
    if is_landing_zone(spark, zone) and prefix_path.startswith(f"{scan_path}/"):
        if not fs.exists(prefix_path):
            reader = spark.read.schema(
                f"{TABLE_SCHEMAS['landing_lines']}, split bigint, position bigint"
            )
            return reader.parquet()
        scan_path = prefix_path
    has_root = fs.exists(zone) and not fs.is_file(zone)
    object_key = F.substr("file", F.lit(len(zone) + 2)) if has_root else F.col("file")
    position = F.monotonically_increasing_id()
    return read_lines(spark, scan_path).select(
        object_key.alias("object_key"), "line", "split", position.alias("position")
    )


def _move_partitions_to_zone(fs: FileSystem, staging_path: str, zone: str) -> None:
    """Move Spark's `folder=<escaped path>` partitions to plain nested folders in `zone`."""
    targets = {
        join(staging_path, name): join(zone, unquote(name.partition("=")[2]))
        for name in fs.names(staging_path)
    }
    for parent in {target.rpartition("/")[0] for target in targets.values()}:
        fs.make_folder(parent)

    def move_partition(source: str) -> None:
        try:
            fs.move(source, targets[source])
        except FileExistsError:
            for name in fs.names(source):
                fs.move(join(source, name), join(targets[source], name))

    with ThreadPoolExecutor(_FILE_MOVE_THREADS) as pool:
        list(pool.map(move_partition, targets))
