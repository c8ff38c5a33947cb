"""Strict parsing and lossless serialization of JSON Lines (one object per line).

Each line is validated as a single object with all values read as strings, which cannot fail on
valid JSON. Values are cast afterwards, so a bad value never invalidates its line or another field.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import (
    evaluate_once,
    alias_columns,
    with_columns_no_pushdown,
)
from knockwatch.functions.text import strip
from knockwatch.schemas import RECORD_COLUMNS, RECORD_FIELDS

# Record fields required for counting and alerting.
CORE_FIELDS = ("producer_ts", "source_ip", "status")

_FIELD_TO_COLUMN = dict(zip(RECORD_FIELDS, RECORD_COLUMNS))
_FRAME, _SEAL = (f"{prefix}_{secrets.token_hex(12)}" for prefix in ("frame", "seal"))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}

# Prefixed to the content of every JSON string to distinguish "22" from 22 when read as strings.
_STRING_MARKER = "_"

# A plain record uses the producers' format: all six fields in order, with no escapes. The capture
# group is the record's prefix, from the start of the timestamp to the end of the status.
_PLAIN_STRING_PATTERN = r'[^"\\\x00-\x1f]*'
_PLAIN_RECORD_PATTERN = (
    rf'\A\{{"producer_ts": ?"({_PLAIN_STRING_PATTERN}", ?"source_ip": ?"{_PLAIN_STRING_PATTERN}", ?"status": ?"{_PLAIN_STRING_PATTERN})",'
    rf' ?"user": ?(?:null|"{_PLAIN_STRING_PATTERN}"), ?"port": ?(?:null|[1-9]\d*), ?"host": ?"{_PLAIN_STRING_PATTERN}"\}}\n?\z'
)


def decode_records(
    df: DataFrame, text_col: str, fields: Sequence[str] = CORE_FIELDS
) -> DataFrame:
    """Add `is_record` and the `fields` parsed from `text_col`; `user` is renamed to `user_name`.

    All fields are null unless the text is exactly one JSON object. Missing fields and ports that
    are not 64-bit integers are null. Other non-string values are returned as JSON text. Nearly all
    records are plain and take a fast path that skips the JSON parser.
    """
    line = F.col(text_col)
    prefix = F.col("_head")
    json_obj = _unwrap_single_object(F.col("_frame"))
    temp_columns = {"_object": json_obj, "_user": _extract_plain_user(line)}
    if "port" in fields:
        # Including this parse in the no-pushdown columns would disable codegen for all of them.
        temp_columns["_port"] = _extract_raw_port(line, prefix, json_obj)
    parsed_df = (
        df.withColumn("_head", _extract_plain_prefix(line))
        .withColumn("_frame", F.when(prefix == "", _parse_wrapped_json(line, fields)))
        .withColumns(temp_columns)
    )
    columns = _build_record_columns(
        line, prefix, F.col("_object"), F.col("_user"), F.col("_port"), fields
    )
    return with_columns_no_pushdown(parsed_df, **columns).drop(
        "_head", "_frame", *temp_columns
    )


def decode_record_struct(line: Column, fields: Sequence[str] = CORE_FIELDS) -> Column:
    """Return the columns that `decode_records` adds as one struct, for use on array elements."""

    def decode_with_prefix(prefix: Column) -> Column:
        def build_struct(json_obj: Column) -> Column:
            user = _extract_plain_user(line)
            port = _extract_raw_port(line, prefix, json_obj)
            return F.struct(
                *alias_columns(
                    **_build_record_columns(line, prefix, json_obj, user, port, fields)
                )
            )

        json_obj = F.when(
            prefix == "",
            evaluate_once(_parse_wrapped_json(line, fields), _unwrap_single_object),
        )
        return evaluate_once(json_obj, build_struct)

    return evaluate_once(_extract_plain_prefix(line), decode_with_prefix)


def with_json_values(
    df: DataFrame, text: Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Add an `object` column for the `json_*` helpers; null unless `text` is exactly one object.

    The column is a struct of the given `fields`, or a map of all fields if none are given.
    """
    marked_fields = [_STRING_MARKER + field for field in fields]
    wrapped_df = df.withColumn(
        "object", _parse_wrapped_json(_mark_strings(text), marked_fields)
    )
    return wrapped_df.withColumn("object", _unwrap_single_object(F.col("object")))


def json_field(name: str) -> Column:
    """Return the named field of the `object` column."""
    return F.col("object")[_STRING_MARKER + name]


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(first_char == _STRING_MARKER, "string")
        .when(value.isNull(), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )


def json_text(value: Column) -> Column:
    """Return the content of a string or field name, or the JSON text of any other value."""
    unmarked = F.regexp_replace(
        value, rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+")', '"$1'
    )
    return F.when(
        value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
    ).otherwise(unmarked)


def json_integer(value: Column) -> Column:
    """Cast a value to bigint if it is a 64-bit integer literal; otherwise return null."""
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a value to double if it is a JSON number; otherwise return null."""
    return F.when(
        json_type(value) == "number", F.btrim(value, F.lit('"')).try_cast("double")
    )


def encode_record() -> Column:
    """Serialize the six record columns as a JSON object, including null fields."""
    record = F.struct(
        *[F.col(column).alias(field) for field, column in _FIELD_TO_COLUMN.items()]
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs. JSON allows both in the same places, preserving validity."""
    return F.regexp_replace(text, r"[\r\n]", "\t")


def _parse_wrapped_json(text: Column, fields: Sequence[str]) -> Column:
    """Parse `text` as the first element of a wrapper array, followed by a sentinel object.

    Spark's parser stops after the first value, so it would otherwise accept concatenated records
    and trailing garbage. The wrapper and sentinel keys are random, so a producer can neither close
    the array early nor forge the sentinel.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_FRAME}":['), strip(text), F.lit(f',{{"{_SEAL}":""}}]}}')
    )
    fields_ddl = ", ".join(f"{name}: string" for name in (*fields, _SEAL))
    item_type = f"struct<{fields_ddl}>" if fields else "map<string, string>"
    return F.from_json(
        wrapped, f"{_FRAME} array<{item_type}>, broken string", _STRICT_JSON_OPTIONS
    )


def _unwrap_single_object(frame: Column) -> Column:
    is_valid = frame["broken"].isNull() & F.get(frame[_FRAME], 1)[_SEAL].isNotNull()
    return F.when(is_valid, F.get(frame[_FRAME], 0))


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1')


def _extract_plain_prefix(line: Column) -> Column:
    return F.regexp_extract(line, _PLAIN_RECORD_PATTERN, 1)


def _substring_between(
    text: Column, start: str, end: str, nth_from_end: int = 1
) -> Column:
    return F.substring_index(F.substring_index(text, start, -nth_from_end), end, 1)


def _extract_plain_user(line: Column) -> Column:
    """Return the substring of a plain record containing its user: a quoted name or `null`."""
    return _substring_between(line, '"user":', '"port":')


def _extract_raw_port(line: Column, prefix: Column, json_obj: Column) -> Column:
    """Return the raw port for `json_integer`. Distinguishing "22" from 22 needs a second parse."""
    marked = F.from_json(
        _mark_strings(strip(line)), f"{_STRING_MARKER}port string", _STRICT_JSON_OPTIONS
    )
    parsed = F.when(json_obj["port"].isNotNull(), marked[f"{_STRING_MARKER}port"])
    return F.when(
        prefix != "", F.ltrim(_substring_between(line, '"port":', ","))
    ).otherwise(parsed)


def _build_record_columns(
    line: Column,
    prefix: Column,
    json_obj: Column,
    user: Column,
    port: Column,
    fields: Sequence[str],
) -> dict[str, Column]:
    """Build record columns from substrings of a plain `line`, falling back to `json_obj`."""
    is_plain = F.coalesce(prefix != "", F.lit(False))
    fast_path = {
        "producer_ts": F.substring_index(prefix, '"', 1),
        "source_ip": _substring_between(prefix, '"', '"', 5),
        "status": F.substring_index(prefix, '"', -1),
        "user": F.when(user.contains('"'), _substring_between(user, '"', '"', 2)),
        "host": _substring_between(line, '"', '"', 2),
    }
    columns = {
        field: F.when(is_plain, expr).otherwise(json_obj[field])
        for field, expr in fast_path.items()
    }
    columns["port"] = json_integer(port)
    return {
        "is_record": is_plain | json_obj.isNotNull(),
        **{_FIELD_TO_COLUMN[f]: columns[f] for f in fields},
    }
