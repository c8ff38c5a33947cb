"""Test column expressions against the Python standard library. Invalid values are synthetic."""

import base64
import itertools
import json
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from knockwatch.functions import json_lines, text, times
from knockwatch.schemas import RECORD_COLUMNS, RECORD_FIELDS, TABLE_SCHEMAS
from tests.builders import frame, mutate_text, record, rows_of, stamp
from tests.odd_tables import INVALID_TIMESTAMPS, EDGE_CASE_USERNAMES, EDGE_CASE_JSON

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def evaluate(spark, values, data_type, column_fn):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def reference_epoch_millis(value):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", value, re.ASCII):
        return None
    try:
        timestamp = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
    return (timestamp - UNIX_EPOCH) // timedelta(milliseconds=1)


def reference_parse_record(line):
    try:
        parsed = json.loads(line.strip())
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, *[None] * len(RECORD_FIELDS)

    def extract_field(field):
        value = parsed.get(field)
        if field == "port":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        is_str_or_null = value is None or isinstance(value, str)
        return value if is_str_or_null else json.dumps(value, separators=(",", ":"))

    return True, *map(extract_field, RECORD_FIELDS)


def test_record_millis_accepts_only_valid_timestamps_in_exact_format(spark):
    rng = random.Random(1)
    dates = [
        "2024-02-29",
        "2100-02-29",
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
    ]
    values = [*INVALID_TIMESTAMPS, *[f"{day}T23:59:59.999Z" for day in dates]]
    values += [
        mutate_text(rng, stamp(rng.uniform(-2e9, 2e9)), "0169 -+:٣")
        for _ in range(4000)
    ]
    expected = {value: reference_epoch_millis(value) for value in values}
    assert evaluate(spark, values, "string", times.record_millis) == expected


def test_timestamps_are_formatted_in_utc_including_before_epoch(spark):
    rng = random.Random(2)
    values = [-1, 0, 999, *[rng.randrange(-(10**12), 4 * 10**12) for _ in range(500)]]
    formatted = evaluate(spark, values, "bigint", times.record_time)
    assert all(reference_epoch_millis(ts) == millis for millis, ts in formatted.items())
    assert evaluate(spark, [-1], "bigint", times.hour_path) == {-1: "1969/12/31/23"}


def test_period_start_floors_positive_and_negative_timestamps(spark):
    expected = {-30001: -60, -30000: -30, -1: -30, 0: 0, 29999: 0, 30000: 30}
    assert (
        evaluate(spark, expected, "bigint", lambda ms: times.period_start(ms, 30))
        == expected
    )


def test_whole_number_accepts_unicode_digits(spark):
    expected = dict.fromkeys(["022", "\u0662\u0662", "2\uff12"], 22)
    expected |= {str(2**63 - 1): 2**63 - 1, str(2**63): None, "": None}
    assert evaluate(spark, expected, "string", text.whole_number) == expected


def test_only_standard_padded_base64_is_accepted(spark):
    suffixes = (
        chars
        for size in range(6)
        for chars in itertools.product("Q/= \n-", repeat=size)
    )
    values = [
        start + "".join(end)
        for end in suffixes
        for start in ("", "QUJD", "QQ==", "QUJ")
    ]
    base64_pattern = r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

    def decode_strict(value):
        decoded = text.decode_base64_lenient(value)
        return F.when(text.is_padded_base64(value, decoded), decoded)

    assert evaluate(spark, values, "string", decode_strict) == {
        value: re.fullmatch(base64_pattern, value) and base64.b64decode(value)
        for value in values
    }


@pytest.mark.parametrize("fields", [json_lines.CORE_FIELDS, RECORD_FIELDS])
def test_record_decoding_matches_strict_json_parser(spark, fields):
    rng = random.Random(3)
    snippets = [*'{}[]",:\\ \t\n\x00ä0', "null", "\\u00e4", "},{", "'", "/**/"]
    seed_lines = [
        record(1),
        record(2, user=None, port=None),
        record(3).replace(" ", ""),
    ]
    lines = {
        *EDGE_CASE_JSON,
        record(1, host={"a": [1, None]}),
        record(1)[:-1] + ', "status": "other"}',
    }
    lines |= {
        f"{record(1)},{record(2)}",
        f"{record(1)},",
        f"{record(1)}]}}",
        f"\u2003{record(1)}",
    }
    lines |= {record(1, user=char * 1_000_000) for char in 'x"'}
    lines |= {mutate_text(rng, rng.choice(seed_lines), snippets) for _ in range(6000)}
    suffixes = [
        *"[]{}",
        ",null",
        ",{}",
        ',"x":',
        "{}",
        ',"seal":""',
        '"frame":[',
        "\u2003",
    ]
    lines |= {
        record(1) + "".join(rng.choices(suffixes, k=rng.randrange(7)))
        for _ in range(3000)
    }
    lines |= {
        record(1) + ',null],"x":[{}',
        record(1, user="port", host="user"),
        record(1, user=""),
    }
    df = frame(spark, [(line,) for line in lines], "line string")
    df = df.withColumn(
        "as_struct", json_lines.decode_record_struct(F.col("line"), fields)
    )
    for line, as_struct, *actual in json_lines.decode_records(
        df, "line", fields
    ).collect():
        assert (
            tuple(actual)
            == as_struct
            == reference_parse_record(line)[: len(fields) + 1]
        ), line


@pytest.mark.parametrize("fields", [("user",), ("port",), ("port", "user")])
def test_edge_case_users_and_ports_match_reference_across_line_formats(spark, fields):
    users = [None, "", "null", "user", "port", ":", "a, b", '"port": 1,', "ä"]
    ports = [None, 0, -1, 22, "22", "", 2.5, True, [22], 2**63 - 1, 2**63]
    records = [record(0, user=user, port=port) for user in users for port in ports]
    lines = [
        None,
        "",
        "{}",
        *[form for line in records for form in (line, f" {line}", line[:-1])],
    ]
    df = frame(spark, [(line,) for line in lines], "line string")
    for line, *actual in json_lines.decode_records(df, "line", fields).collect():
        is_record, *values = reference_parse_record(line or "")
        assert actual == [
            is_record,
            *[values[RECORD_FIELDS.index(name)] for name in fields],
        ], line


def test_records_encode_with_all_six_fields_in_order(spark):
    rows = [
        ("", "192.0.2.1", "other", name, None, "gate") for name in EDGE_CASE_USERNAMES
    ]
    records_df = frame(spark, rows, TABLE_SCHEMAS["auth_events"])
    for *values, line in rows_of(
        records_df, *RECORD_COLUMNS, json_lines.encode_record()
    ):
        assert list(json.loads(line).items()) == list(zip(RECORD_FIELDS, values))
        assert "\n" not in line
