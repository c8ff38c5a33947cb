"""Data quality checks for landing data: decoding, validation, metrics and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_or_zero, with_columns_no_pushdown
from knockwatch.functions.json_lines import (
    CORE_FIELDS,
    decode_records,
    json_field,
    json_text,
    json_type,
    with_json_values,
)
from knockwatch.functions.text import strip
from knockwatch.functions.times import record_millis
from knockwatch.operators.reputation import build_status_count_aggs
from knockwatch.schemas import COUNT_COLUMNS
from knockwatch.settings import STATUSES
from knockwatch.sources.landing import is_upload_artifact, select_with_line_numbers

MAX_EXCERPT_LENGTH = 120

# The JSON types that the record schema allows for each field.
EXPECTED_TYPES = {
    "producer_ts": ("string",),
    "source_ip": ("string",),
    "status": ("string",),
    "user": ("string", "null"),
    "port": ("number", "null"),
    "host": ("string",),
}


def is_blank_line() -> Column:
    return ~F.col("line").startswith("{") & (strip(F.col("line")) == "")


def has_source() -> Column:
    return F.coalesce(F.col("source_ip") != "", F.lit(False))


def get_validation_error(*extra_required_fields: str) -> Column:
    """Return a decoded record's error: bad_json, missing_field, unknown_status or null if valid."""
    missing_field_sql = " OR ".join(
        f"coalesce({name}, '') = ''"
        for name in ("source_ip", "status", *extra_required_fields)
    )
    return (
        F.when(~F.col("is_record"), "bad_json")
        .when(F.expr(missing_field_sql), "missing_field")
        .when(~F.col("status").isin(*STATUSES), "unknown_status")
    )


def decode_landing_records(
    lines: DataFrame, fields: Sequence[str] = CORE_FIELDS
) -> DataFrame:
    """Decode non-blank lines; all `fields` are null for a malformed line."""
    return decode_records(lines.filter(~is_blank_line()), "line", fields)


def problems(lines: DataFrame, check_time: bool = True) -> DataFrame:
    """Return the file, line number, `problem` and excerpt of every line that fails validation."""
    timestamp_error = F.when(record_millis(F.col("producer_ts")).isNull(), "bad_time")
    error = (
        F.coalesce(get_validation_error("producer_ts"), timestamp_error)
        if check_time
        else get_validation_error()
    )
    validated = with_columns_no_pushdown(
        decode_records(lines, "line"), problem=F.when(~is_blank_line(), error)
    )
    invalid_lines = select_with_line_numbers(
        validated, F.col("problem").isNotNull(), "problem", "line"
    )
    excerpt = F.substring(strip(F.col("line")), 1, MAX_EXCERPT_LENGTH)
    return invalid_lines.withColumn("excerpt", excerpt).drop("line")


def compute_folder_metrics(lines: DataFrame) -> DataFrame:
    """Count each landing folder's objects, and its lines by validation outcome."""
    outcome_by_metric = {
        "blank": "blank",
        "skipped_bad_json": "bad_json",
        "skipped_missing_field": "missing_field",
        "unknown_status": "unknown_status",
        "good": "good",
    }
    line_outcome = F.when(is_blank_line(), "blank").otherwise(
        F.coalesce(get_validation_error(), F.lit("good"))
    )
    object_counts = (
        with_columns_no_pushdown(decode_records(lines, "line"), verdict=line_outcome)
        .groupBy("object_key")
        .agg(
            *[
                F.count_if(F.col("verdict") == outcome).alias(name)
                for name, outcome in outcome_by_metric.items()
            ]
        )
    )
    is_data_object = ~is_upload_artifact()
    folder = F.regexp_extract("object_key", r"(?s)\A(.*)/", 1)
    return object_counts.groupBy(folder.alias("folder")).agg(
        F.count_if(is_data_object).alias("objects"),
        F.count_if(~is_data_object).alias("ignored_objects"),
        *[
            sum_or_zero(F.when(is_data_object, F.col(name))).alias(name)
            for name in outcome_by_metric
        ],
    )


def count_record_schemas(lines: DataFrame) -> DataFrame:
    """Count JSON objects by their field `names` and `types`, without a predefined schema.

    The count is also broken down by `status` and, for failures, by `source_ip`.
    """
    status = json_text(json_field("status"))
    record_schemas = with_columns_no_pushdown(
        with_json_values(lines, F.col("line")),
        names=F.transform(F.map_keys("object"), json_text),
        types=F.transform(F.map_values("object"), json_type),
        status=status,
        source_ip=F.when(status == "failed", json_text(json_field("source_ip"))),
    )
    return (
        record_schemas.dropna(subset="names")
        .groupBy("names", "types", "status", "source_ip")
        .count()
    )


def count_field_types(schema_counts: DataFrame) -> DataFrame:
    """Count lines per field and JSON type from the output of `count_record_schemas`.

    If a line has duplicate keys, only the last occurrence is counted.
    """
    allowed_pairs = [
        f"{type_name} {name}"
        for name, type_names in EXPECTED_TYPES.items()
        for type_name in type_names
    ]
    return (
        schema_counts.select("*", F.posexplode("names").alias("place", "field_name"))
        .filter("array_position(reverse(names), field_name) = size(names) - place")
        .groupBy("field_name", F.expr("types[place] AS json_type"))
        .agg(F.sum("count").alias("lines"))
        .withColumn(
            "expected", F.concat_ws(" ", "json_type", "field_name").isin(allowed_pairs)
        )
    )


def compute_source_quality_counts(records: DataFrame) -> DataFrame:
    """Compute status counts, `total` and validation error counts per raw `source_ip` value."""
    error_types = ("bad_json", "missing_field", "unknown_status")
    return (
        with_columns_no_pushdown(records, fault=get_validation_error())
        .groupBy("source_ip")
        .agg(
            *build_status_count_aggs(),
            F.count("*").alias("total"),
            *[F.expr(f"count_if(fault = '{name}') AS {name}") for name in error_types],
        )
    )


def get_valid_record_counts(quality_counts: DataFrame) -> DataFrame:
    """Return the counts of complete records from `compute_source_quality_counts`.

    The returned `total` includes only known statuses.
    """
    valid_sources = quality_counts.filter("total > bad_json + missing_field")
    return valid_sources.selectExpr(
        "source_ip", *STATUSES, f"{' + '.join(STATUSES)} AS total"
    )


def diff_views(
    left: DataFrame, right: DataFrame, view_names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the sources that appear in only one view or whose counts differ between the two."""
    left_counts, right_counts = (
        view.select("source_ip", F.struct(*COUNT_COLUMNS).alias("counts")).alias(alias)
        for view, alias in ((left, "one"), (right, "two"))
    )
    diff_type = (
        F.when(F.col("two.counts").isNull(), f"{view_names[0]}_only")
        .when(F.col("one.counts").isNull(), f"{view_names[1]}_only")
        .otherwise("counts_differ")
    )
    return (
        left_counts.join(
            right_counts, F.expr("one.source_ip <=> two.source_ip"), "full"
        )
        .filter("NOT one.counts <=> two.counts")
        .select(
            F.coalesce("one.source_ip", "two.source_ip").alias("source_ip"),
            diff_type.alias("difference"),
            F.col("one.counts.total").alias(f"{view_names[0]}_total"),
            F.col("two.counts.total").alias(f"{view_names[1]}_total"),
        )
    )


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row `in_left` and `in_right`, giving both set differences in one pass."""
    tagged = left.selectExpr("*", "true AS _left")
    tagged = tagged.unionByName(right.selectExpr("*", "false AS _left"))
    return tagged.groupBy(*left.columns).agg(
        F.expr("count_if(_left) AS in_left"), F.expr("count_if(NOT _left) AS in_right")
    )
