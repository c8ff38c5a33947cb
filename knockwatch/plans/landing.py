"""Jobs that validate, compact and replicate the landing zone without modifying it."""

from datetime import date
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero
from knockwatch.functions.json_lines import decode_records, replace_line_breaks
from knockwatch.functions.times import floor_div
from knockwatch.operators import quality, reputation
from knockwatch.plans.result import JobResult, collect_listings
from knockwatch.schemas import RECORD_COLUMNS, RECORD_FIELDS
from knockwatch.session import overridden
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.landing import (
    RAW_FOLDER,
    LandingError,
    land_records,
    select_with_line_numbers,
    read_landing,
)
from knockwatch.sources.outputs import (
    DYNAMIC_OVERWRITE_OPTIONS,
    rebalance_for_write,
    publish,
    require_disjoint_paths,
)
from knockwatch.sources.scratch import stage, stage_with_metrics

# Maximum number of field types or statuses per report. Longer lists are marked as truncated.
_REPORT_ROWS = 100

_KINDS = ("records", "rejected")

# Maximum number of lines per chunk during replication.
_LINES_PER_PIECE = 1000

# Chunks are large rows, so Spark's default reader batch size would use hundreds of megabytes.
_PIECES_PER_BATCH = 32


def smoke_check(spark: SparkSession, landing: str) -> JobResult:
    """Profile the fields and types of landed records; passes if all match the expected schema.

    The result table lists every field and type, and the `statuses` side table lists every status.
    """
    if not landing:
        raise ValueError("no input path was given")
    schema_counts = quality.count_record_schemas(read_landing(spark, landing))
    staged_counts, record_metrics = stage_with_metrics(
        schema_counts, "shapes", records=sum_or_zero("count")
    )
    if not record_metrics["records"]:
        raise LandingError(f"no record was found in {landing}")
    fields, schema_metrics = stage_with_metrics(
        quality.count_field_types(staged_counts),
        "fields",
        unexpected=F.count_if(~F.col("expected")),
    )
    failures = staged_counts.filter("status = 'failed'")
    failures_by_source = failures.groupBy("source_ip").agg(
        F.sum("count").alias("failed")
    )
    statuses = staged_counts.groupBy("status").agg(F.sum("count").alias("records"))
    sections = {
        "schema found": fields.orderBy(F.desc("lines"), "field_name", "json_type"),
        "top failed sources": failures_by_source.orderBy(
            *reputation.offender_sort_order()
        ).limit(10),
        "status distribution": statuses.orderBy(F.desc("records"), "status"),
    }
    report = {**record_metrics, "unexpected fields": schema_metrics["unexpected"]}
    for title, rows in collect_listings(sections, _REPORT_ROWS + 1).items():
        truncation_note = (
            f" (first {_REPORT_ROWS} of {sections[title].count()})"
            if rows[_REPORT_ROWS:]
            else ""
        )
        report[title + truncation_note] = rows[:_REPORT_ROWS]
    return JobResult(
        fields, report, not schema_metrics["unexpected"], {"statuses": statuses}
    )


def validate(
    spark: SparkSession, landing: str, output: str, day: date | None = None
) -> JobResult:
    """Write lines that violate the record format to `output`; passes only if there are none."""
    require_disjoint_paths(spark, landing, output)
    invalid_lines = quality.problems(read_landing(spark, landing, day))
    invalid_count = publish(
        rebalance_for_write(invalid_lines), output, figures={"lines": F.count("*")}
    )["lines"]
    written = spark.read.schema(invalid_lines.schema).parquet(output)
    return JobResult(
        written, {"offending lines": invalid_count}, passed=not invalid_count
    )


def compact(
    spark: SparkSession, landing: str, output: str, day: date | None = None
) -> JobResult:
    """Rewrite landed lines as Parquet under `kind=records/day=D` and `kind=rejected/day=D`.

    Only partitions for the days read are overwritten. The result summarizes the compacted days.
    """
    require_disjoint_paths(spark, landing, output)
    rows = _classify_lines(read_landing(spark, landing, day))
    _overwrite_day_partitions(rows, output)

    written = spark.read.schema(rows.schema).parquet(output)
    if day:
        written = written.filter(F.col("day") == day.isoformat())
    summary = written.groupBy(F.expr("replace(day, '-', '/') AS landing_day")).agg(
        F.count_distinct("object_key").alias("objects"),
        F.expr("count_if(kind = 'records') AS records"),
        F.expr("count_if(kind = 'rejected') AS rejected"),
        F.expr("count(DISTINCT if(kind = 'records', source_ip, NULL)) AS sources"),
        F.expr("count_if(kind = 'records' AND user_name IS NOT NULL) AS with_user"),
        F.expr("count_if(kind = 'records' AND port IS NOT NULL) AS with_port"),
    )
    return JobResult(summary, {"output": output})


def replicate(
    spark: SparkSession,
    landing: str,
    output: str,
    day: date,
    copies: int = 100,
    compression: str = "none",
) -> JobResult:
    """Write one day's lines `copies` times under `copy=N`, and verify the output record count."""
    if copies < 1:
        raise ValueError(f"copies must be at least 1, not {copies}")
    require_disjoint_paths(spark, landing, output)
    chunks, input_metrics = stage_with_metrics(
        _chunk_lines(read_landing(spark, landing, day)),
        "pieces",
        records=sum_or_zero("records"),
    )
    _write_copies(chunks, output, copies, compression)

    replicated = quality.decode_landing_records(read_landing(spark, output)).filter(
        quality.has_source()
    )
    status_counts = reputation.count_statuses_by_source(replicated)
    staged_counts, totals = stage_with_metrics(
        status_counts, "counts", **reputation.build_view_total_aggs()
    )
    expected_count = copies * input_metrics["records"]
    if totals["records"] != expected_count:
        raise LandingError(
            f"{output} holds {totals['records']} records, not {expected_count}"
        )
    return JobResult(
        staged_counts,
        {"copies": copies, "original records": input_metrics["records"], **totals},
    )


def verify_round_trip(records: DataFrame, landing: str) -> JobResult:
    """Write `records` to a new landing zone and verify they all read back, including duplicates."""
    land_records(records, landing, "round-trip")
    reloaded = quality.decode_landing_records(
        read_landing(records.sparkSession, landing), RECORD_FIELDS
    )
    comparison, metrics = stage_with_metrics(
        quality.compare_row_counts(
            records.select(*RECORD_COLUMNS), reloaded.select(*RECORD_COLUMNS)
        ),
        "round_trip",
        records=sum_or_zero("in_right"),
        lost=sum_or_zero(F.expr("greatest(in_left - in_right, 0)")),
        invented=sum_or_zero(F.expr("greatest(in_right - in_left, 0)")),
    )
    missing_count = metrics["lost"]
    extra_count = metrics["invented"]
    if missing_count or extra_count:
        raise LandingError(
            f"{landing} lost {missing_count} records and invented {extra_count}"
        )
    return JobResult(
        comparison.selectExpr(*RECORD_COLUMNS, "in_right AS copies"), metrics
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Classify lines as typed records or rejected lines, adding `kind` and `day` partition columns.

    Rejected lines retain their file and line number.
    """
    decoded = decode_records(lines, "line", RECORD_FIELDS)
    is_record = quality.has_source()
    is_rejected = ~is_record & ~quality.is_blank_line()
    if "line_no" in lines.columns:
        rows = decoded.filter(is_record | is_rejected)
    else:
        # Numbering rejected lines needs a second pass; stage so files are read and decoded once.
        staged = stage(
            decoded.withColumn("line", F.when(is_rejected, F.col("line"))), "decoded"
        )
        rejected_lines = select_with_line_numbers(
            staged, F.col("line").isNotNull(), "line"
        )
        rows = staged.filter(is_record).unionByName(
            rejected_lines, allowMissingColumns=True
        )
    date_path = F.regexp_extract(
        "object_key", rf"\A{RAW_FOLDER}/(\d{{4}}/\d\d/\d\d)", 1
    )
    day = F.nullif(F.replace(date_path, F.lit("/"), F.lit("-")), F.lit(""))
    return rows.select(
        *RECORD_COLUMNS,
        "object_key",
        *[F.when(~is_record, F.col(name)).alias(name) for name in ("line_no", "line")],
        F.when(is_record, "records").otherwise("rejected").alias("kind"),
        F.coalesce(day, F.lit("unknown")).alias("day"),
    )


def _overwrite_day_partitions(rows: DataFrame, output: str) -> None:
    """Overwrite both `kind` partitions of each day in `rows`, clearing any that now have no rows."""
    partition_cols = ("kind", "day")
    rebalanced = rebalance_for_write(rows, *partition_cols)
    metric_exprs = {"pairs": F.collect_set(F.struct(*partition_cols))}
    metrics = publish(
        rebalanced,
        output,
        "parquet",
        DYNAMIC_OVERWRITE_OPTIONS,
        partition_cols,
        metric_exprs,
    )
    written_partitions = set(map(tuple, metrics["pairs"]))
    fs = FileSystem(rows.sparkSession, output)
    for kind, day in {
        (kind, day) for kind in _KINDS for _, day in written_partitions
    } - written_partitions:
        partition_path = join(output, f"kind={kind}", f"day={day}")
        if fs.exists(partition_path):
            publish(rows.drop(*partition_cols).limit(0), partition_path)


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group each object's consecutive lines into text chunks (`piece`) with a `records` count."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    return (
        decode_records(lines, "line")
        .withColumn("line", replace_line_breaks(F.col("line")))
        .groupBy("object_key", "split", floor_div(F.col("position"), _LINES_PER_PIECE))
        .agg(
            F.array_join(sorted_lines, "\n").alias("piece"),
            F.count_if(quality.has_source()).alias("records"),
        )
        .select("piece", "records")
    )


def _write_copies(
    pieces: DataFrame, output: str, copies: int, compression: str
) -> None:
    """Write every chunk to each `copy=N` partition without a shuffle or sort.

    The chunks are scanned once per group of copies, and a task keeps one file open per copy in its
    group. A group size of sqrt(`copies`) keeps both the scan count and the open file count low.
    """
    group_size = isqrt(copies)

    def build_copy_group(first_copy: int) -> DataFrame:
        copy_ids = F.sequence(
            F.lit(first_copy), F.lit(min(first_copy + group_size - 1, copies))
        )
        return pieces.select("piece", F.explode(copy_ids).alias("copy"))

    replicated = reduce(
        DataFrame.union, map(build_copy_group, range(1, copies + 1, group_size))
    )
    conf_overrides = {
        # A task falls back to sorting its remaining rows once it has this many files open.
        "spark.sql.maxConcurrentOutputFileWriters": str(group_size + 1),
        "spark.sql.parquet.columnarReaderBatchSize": str(_PIECES_PER_BATCH),
    }
    with overridden(pieces.sparkSession, conf_overrides):
        publish(replicated, output, "text", {"compression": compression}, ["copy"])
