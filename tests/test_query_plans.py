"""Tests for physical query plans: filter pushdown, column pruning, shuffles and write skew."""

import random
import re

import pytest

from knockwatch.operators.quality import decode_landing_records
from knockwatch.queries.catalog import discover_queries
from knockwatch.schemas import RECORD_FIELDS
from knockwatch.sources.landing import land_lines, read_landing
from knockwatch.sources.tables import load
from tests import odd_tables
from tests.builders import record, write_lines


@pytest.fixture
def plan_of(scattered, odd_dir):
    def get_final_plan(name):
        df = discover_queries()[name](scattered, odd_dir)
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("top_failed_sources", "EqualTo(status,failed)", "source_ip status"),
        (
            "trailing_window_counts",
            "EqualTo(status,failed)",
            "producer_ts source_ip status",
        ),
        ("busiest_log_windows", "StringContains(line,Failed password)", "line"),
        (
            "state_window_lookup",
            "GreaterThanOrEqual(bucket,",
            "source_ip bucket fail_count",
        ),
        ("panel_alert_volume", "GreaterThan(ttl,", "kind window_start ttl"),
        ("shard_load_skew", "", "shard handled_at records shard_key"),
    ],
)
def test_scan_applies_filter_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    ((filters, schema),) = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(name)
    )
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_stream_records", 0),
        ("batch_handler_summary", 0),
        ("parse_report", 1),
        ("source_reputation_view", 2),
        ("top_failed_sources", 1),
        ("trailing_window_counts", 2),
        ("alert_first_crossing", 2),
        ("active_nodes_timeline", 4),
        ("offender_profiles", 4),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange") == shuffles


def test_loading_large_file_does_not_add_shuffle(spark, tmp_path):
    lines = [
        (line_no, "auth.log", None, random.randbytes(500).hex())
        for line_no in range(1500)
    ]
    df = load(
        spark, odd_tables.write_tables(tmp_path, {"sshd_lines": lines}), "sshd_lines"
    )
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_reputation_view_hash_aggregates_before_sorting(plan_of):
    pre_shuffle_plan = plan_of("source_reputation_view").rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


@pytest.mark.parametrize("name", ["replay_day_view", "landing_quality_counters"])
def test_filters_do_not_duplicate_parsing_expressions(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == plan.count("regexp_extract(line") == 1


def test_full_record_is_parsed_once_with_whole_stage_codegen(spark, tmp_path):
    lines_df = read_landing(spark, write_lines(tmp_path / "lines", [record(0)]))
    plan = (
        decode_landing_records(lines_df, RECORD_FIELDS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count('"user":, -1') == plan.count('"port":, -1') == 1
    assert plan.count("from_json(StructField(_port,") == 1
    assert re.search(r"\*\(\d+\) Generate", plan)


def test_skewed_landing_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    folder_expr = "if(id % 3 = 0, 'raw/hot', concat('raw/', id % 50)) AS folder"
    lines_df = session.range(0, 30_000, 1, 8).selectExpr(
        folder_expr, "sha(string(id)) AS line"
    )
    land_lines(lines_df, str(tmp_path), "load")
    assert len(list(tmp_path.glob("raw/hot/part-*"))) >= 4
