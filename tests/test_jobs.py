"""Tests for batch job outputs and reports. All input, valid or malformed, is synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import date

import pytest
from pyspark.errors import PySparkException

from knockwatch.operators.log_lines import parse_records
from knockwatch.plans import (
    alerts,
    end_to_end,
    growing_view,
    ingest,
    landing,
    measurements,
    views,
)
from knockwatch.plans.inputs import read_records
from knockwatch.plans.offender_table import register_view, get_top_offenders
from knockwatch.plans.serving import Dashboard, refresh_panels
from knockwatch.queries.catalog import discover_queries
from knockwatch.schemas import TABLE_SCHEMAS
from knockwatch.sources.landing import LandingError
from knockwatch.sources.tables import FormatError, load, table_path
from knockwatch.sources.text_files import read_log_lines
from knockwatch.sources.views import read_view
from tests import odd_tables
from tests.builders import (
    EPOCH,
    batch,
    event,
    failed_line,
    fingerprint,
    frame,
    sort_rows,
    record,
    rows_of,
    stamp,
    write_lines,
    read_output_lines,
)
from tests.comparison import assert_same_table, expected_table

DAY = date(2026, 1, 4)
LANDING_JOBS = {
    "build_batch_view": views.build_view,
    "build_counts_tsv": views.export_counts,
    "reconcile_batch_views": views.reconcile_views,
    "validate_landing_strict": landing.validate,
    "compact_landing_zone": landing.compact,
    "smoke_check_landing": lambda spark, zone, output: landing.smoke_check(spark, zone),
    "replicate_benchmark_input": lambda *args: landing.replicate(*args, DAY),
}


@pytest.fixture
def zone(tmp_path):
    zone_dir = tmp_path / "zone"
    write_lines(
        zone_dir / "raw/2026/01/03/23/a",
        [record(1, "192.0.2.9"), record(2, "192.0.2.10")],
    )
    invalid_lines = ["", "junk", record(3, status="FAILED"), record(4, None)]
    write_lines(
        zone_dir / "raw/2026/01/04/00/b.gz", [record(5), *invalid_lines, record(6)]
    )
    return str(zone_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def odd_zone(spark, tmp_path_factory):
    """Return a directory with the same edge-case landing lines as raw files and as a table."""
    zone_dir = tmp_path_factory.mktemp("odd_zone")
    rows = [
        row
        for row in odd_tables.build_tables()["landing_lines"]
        if row[0].startswith("raw/2")
    ]
    for key in {key for key, _, _ in rows}:
        write_lines(
            zone_dir / key, [line for row_key, _, line in rows if row_key == key]
        )
    return odd_tables.write_tables(zone_dir, {"landing_lines": rows})


def history(spark, *events):
    return frame(spark, events, TABLE_SCHEMAS["auth_events"])


@pytest.mark.parametrize("name", LANDING_JOBS)
def test_jobs_on_raw_files_match_reference_and_preserve_input(
    spark, odd_zone, output, name
):
    before = fingerprint(odd_zone)
    result_df = LANDING_JOBS[name](spark, odd_zone, output).table
    assert_same_table(result_df.toArrow(), expected_table(name, odd_zone))
    assert fingerprint(odd_zone) == before


def test_ingest_shards_by_source_ip(spark, tmp_path, output):
    source_ips = [f"192.0.2.{i % 9}" for i in range(40)]
    log_path = write_lines(
        tmp_path / "auth.log.gz", [*map(failed_line, source_ips), "junk"]
    )
    records_df = parse_records(read_log_lines(spark, log_path))
    assert ingest.write_sharded_records(records_df, None).report == {
        "records parsed": 40
    }
    assert ingest.write_sharded_records(records_df, output, 3).report == {
        "records sent": 40
    }
    shards = [
        [json.loads(line)["source_ip"] for line in read_output_lines(shard)]
        for shard in (tmp_path / "output").glob("shard=*")
    ]
    assert sorted(sum(shards, [])) == sorted(source_ips)
    assert len(shards) > 1 and sum(len(set(shard)) for shard in shards) == 9


def test_build_view_produces_sorted_csv_and_report(spark, zone, output):
    result = views.build_view(
        spark, zone, output, output + "-csv", top=1, on_fault="drop"
    )
    assert len(result.table.inputFiles()) == 1
    assert read_output_lines(output + "-csv") == [
        "source_ip,failed,accepted,invalid_user,other,total,first_seen,last_seen",
        f"192.0.2.1,2,0,0,0,2,{stamp(5)},{stamp(6)}",
        f"192.0.2.10,1,0,0,0,1,{stamp(2)},{stamp(2)}",
        f"192.0.2.9,1,0,0,0,1,{stamp(1)},{stamp(1)}",
    ]
    assert (result.report["distinct sources"], result.report["records aggregated"]) == (
        3,
        4,
    )
    assert result.report["top offenders"] == [{"source_ip": "192.0.2.1", "failed": 2}]
    assert views.compare_views(
        result.table, views.read_counts_csv(spark, output + "-csv")
    ).passed


def test_strict_build_reports_first_invalid_line_and_preserves_view(
    spark, zone, output
):
    assert views.build_view(spark, zone, output).report["records aggregated"] == 7
    before = fingerprint(output)
    with pytest.raises(
        LandingError, match="raw/2026/01/04/00/b.gz:3: bad_json: 'junk'"
    ):
        views.build_view(spark, zone, output, on_fault="fail")
    assert fingerprint(output) == before


def test_empty_day_does_not_overwrite_view(spark, zone, output):
    empty_day = date(2026, 1, 9)
    assert not views.build_view(spark, zone, output, day=empty_day).passed
    assert views.build_view(spark, zone, output, day=DAY).passed
    before = fingerprint(output)
    with pytest.raises(LandingError, match="no record"):
        views.build_view(spark, zone, output, day=empty_day)
    assert fingerprint(output) == before


def test_tsv_export_skips_and_counts_invalid_lines(spark, zone, output):
    report = views.export_counts(spark, zone, output).report
    assert report == {
        "skipped_bad_json": 1,
        "skipped_missing_field": 1,
        "unknown_status": 1,
    }
    assert min(read_output_lines(output)) == "192.0.2.1\t2\t0\t0\t0\t2"


def test_checks_pass_on_clean_input_only(spark, zone, output):
    for path, is_clean in ((zone, False), (f"{zone}/raw/2026/01/03", True)):
        assert views.reconcile_views(spark, path, output).passed is is_clean
        assert landing.validate(spark, path, output + "-problems").passed is is_clean
        assert landing.smoke_check(spark, path).passed is is_clean


def test_smoke_check_uses_last_value_of_duplicate_json_key(spark, tmp_path):
    lines = ['{"port": "ssh", "Port": [], "port": 22}', "[" * 5000, record(0)]
    result = landing.smoke_check(spark, write_lines(tmp_path / "records", lines))
    ports_df = result.table.filter("lower(field_name) = 'port'")
    assert rows_of(ports_df) == [
        ("Port", "array", 1, False),
        ("port", "number", 2, True),
    ]
    assert result.report["top failed sources"] == [
        {"source_ip": "192.0.2.1", "failed": 1}
    ]


def test_recompacting_one_day_preserves_other_partitions(spark, tmp_path, zone, output):
    landing.compact(spark, zone, output)
    other_day = fingerprint(f"{output}/kind=records/day=2026-01-03")
    write_lines(tmp_path / "zone/raw/2026/01/04/05/late", [record(7)])
    assert rows_of(landing.compact(spark, zone, output, DAY).table, "records") == [(4,)]
    assert (
        other_day and fingerprint(f"{output}/kind=records/day=2026-01-03") == other_day
    )
    rejected_df = spark.read.parquet(f"{output}/kind=rejected")
    assert rows_of(rejected_df, "line_no", "line") == [
        (3, "junk"),
        (5, record(4, None)),
    ]
    assert rows_of(read_records(spark, output)) == rows_of(read_records(spark, zone))


def test_recompacting_corrected_day_clears_rejected_lines(
    spark, tmp_path, zone, output
):
    landing.compact(spark, zone, output)
    write_lines(tmp_path / "zone/raw/2026/01/04/00/b.gz", [record(5)])
    daily_counts_df = landing.compact(spark, zone, output).table
    assert rows_of(daily_counts_df, "records", "rejected") == [(1, 0), (2, 0)]


def test_replicate_writes_full_copies_only_outside_landing_zone(
    spark, tmp_path, zone, output
):
    report = landing.replicate(spark, zone, output, date(2026, 1, 3), copies=3).report
    assert (report["original records"], report["records"], report["sources"]) == (
        2,
        6,
        2,
    )
    original_lines = (tmp_path / "zone/raw/2026/01/03/23/a").read_text().splitlines()
    assert read_output_lines(output) == original_lines * 3
    with pytest.raises(ValueError, match="must lie outside"):
        landing.replicate(spark, zone, f"{zone}/raw/copies", DAY)


@pytest.mark.parametrize("copies", [1, 11])
def test_replicate_writes_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch, zone, output, copies
):
    def check_and_publish(df, *args):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        files_df = df.selectExpr("spark_partition_id() AS task", "copy").distinct()
        max_files_per_task = max(
            row["count"] for row in files_df.groupBy("task").count().collect()
        )
        assert max_files_per_task < int(spark.conf.get(conf_key))
        return original_publish(df, *args)

    original_publish = landing.publish
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_max_writers = spark.conf.get(conf_key)
    monkeypatch.setattr(landing, "publish", check_and_publish)
    landing.replicate(spark, zone, output, date(2026, 1, 3), copies)
    original_lines = (tmp_path / "zone/raw/2026/01/03/23/a").read_text().splitlines()
    actual = {
        path.name: read_output_lines(path) for path in tmp_path.glob("output/copy=*")
    }
    assert actual == {f"copy={i + 1}": original_lines for i in range(copies)}
    assert spark.conf.get(conf_key) == original_max_writers


def test_replicate_does_not_split_records_on_embedded_line_breaks(
    spark, tmp_path, output
):
    lines = [record(0).replace(", ", ",\r"), f"{record(1)}\n{record(2)}"]
    rows = [
        ("raw/2026/01/04/00/a", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    path = table_path(
        odd_tables.write_tables(tmp_path, {"landing_lines": rows}), "landing_lines"
    )
    assert landing.replicate(spark, path, output, DAY, copies=2).report["records"] == 2


def test_round_trip_detects_extra_record(spark, tmp_path):
    write_lines(tmp_path / "raw/2026/01/05/00/stray", [record(0)])
    with pytest.raises(LandingError, match="lost 0 records and invented 1"):
        landing.verify_round_trip(history(spark, event(0)), str(tmp_path))


def test_round_trip_preserves_nulls_empty_strings_and_duplicates(spark, tmp_path):
    dupes = [
        (None,) * 6,
        ("", "", "", "", 0, ""),
        (stamp(0), "null", "null", "null", -1, "null"),
    ]
    events = [
        *dupes,
        *[event(0, user=name) for name in (None, "", "null", '"port": 1,')],
    ]
    result_df = landing.verify_round_trip(
        history(spark, *events, *dupes), str(tmp_path)
    ).table
    assert rows_of(result_df) == sort_rows((*row, 1 + (row in dupes)) for row in events)


def test_publishing_is_idempotent_and_rejects_conflicting_table(spark, output):
    records_df = history(spark, event(0), event(1), event(2, "192.0.2.2"))
    for _ in range(2):
        views.store_view(records_df, output)
        offenders_df = get_top_offenders(
            spark, register_view(spark, output, "threats", "view"), 2
        )
        assert rows_of(offenders_df, "rank_no", "source_ip") == [(1, "192.0.2.1")]
    assert spark.catalog.getTable("threats.view").tableType == "EXTERNAL"
    views.store_view(records_df, output + "-other")
    with pytest.raises(ValueError, match="already exists"):
        register_view(spark, output + "-other", "threats", "view")


def test_merge_day_is_idempotent_and_preserves_view_on_failure(spark, output):
    growing_view.start(
        history(spark, event(-999999, "old"), event(-999999, "both")), output
    )
    new_df = history(spark, event(-5, "both"), event(-5, "new"), event(5, "both"))
    with pytest.raises(PySparkException):
        growing_view.merge_day(
            new_df.filter("assert_true(source_ip <> 'new') IS NULL"), output, DAY
        )
    assert rows_of(read_view(spark, output), "total") == [(1,), (1,)]
    for _ in range(2):
        merged_df = growing_view.merge_day(new_df, output, DAY).table
        expected = [
            ("both", 2, "updated"),
            ("new", 1, "inserted"),
            ("old", 1, "unchanged"),
        ]
        assert rows_of(merged_df, "source_ip", "total", "merge_action") == expected
    for day in (date(2026, 1, 5), DAY):
        growing_view.merge_day(new_df, output, day)
    assert rows_of(read_view(spark, output), "total") == [(1,), (1,), (3,)]


def test_late_records_are_merged_without_double_counting(spark, output):
    def run_merge(day, *seconds):
        result = growing_view.merge_day(
            history(spark, *map(event, seconds)), output, day
        )
        return result.table.first().total, result.passed

    growing_view.start(history(spark, event(-999999), event(-5)), output)
    assert run_merge(DAY, -999999, -5) == (2, True)
    assert run_merge(DAY, -5, -4) == (3, True)
    assert run_merge(date(2026, 1, 5), -5, -4, -3, 5) == (5, True)
    assert run_merge(DAY, -5) == (5, False)


def test_view_catches_up_with_ledger_after_interrupted_merge(spark, tmp_path, output):
    growing_view.merge_day(history(spark, event(-5)), output, DAY)
    next(tmp_path.glob("output/steps-*/_SUCCESS")).unlink()
    result = growing_view.merge_day(history(spark, event(-5), event(-4)), output, DAY)
    assert rows_of(result.table, "total") == [(2,)]


def test_backfill_inserts_missing_alerts_and_updates_increased_counts(spark, output):
    burst = [event(1)] * 50
    all_events = [*burst, *[event(0)] * 50, event(30)]
    for events, added, revised in (
        (burst, 1, 0),
        (burst, 0, 0),
        (all_events, 1, 1),
        ([], 0, 0),
    ):
        result = alerts.backfill_alerts(history(spark, *events), output)
        assert result.report == {"alerts added": added, "alerts revised": revised}
    full_load_df = alerts.backfill_alerts(
        history(spark, *all_events), output + "-at-once"
    ).table
    assert rows_of(result.table) == rows_of(full_load_df)
    assert rows_of(full_load_df, "window_count") == [(100,), (101,)]


def test_incremental_load_of_rotated_logs_matches_full_load(spark, tmp_path, output):
    def run_pipeline(output_dir):
        lines_df = read_log_lines(spark, str(tmp_path / "logs"), "log", 2026)
        result = end_to_end.run_all_layers(lines_df, output_dir, EPOCH + 30, EPOCH + 30)
        return result.report["records landed"], rows_of(result.table)

    old_line, new_line = (
        failed_line(ip, "Jan  5 00:00:01") for ip in ("192.0.2.1", "192.0.2.2")
    )
    write_lines(tmp_path / "logs/auth.log", [old_line] * 50)
    assert run_pipeline(output)[0] == 50
    write_lines(tmp_path / "logs/auth.log.1.gz", [old_line] * 80)
    write_lines(tmp_path / "logs/auth.log", [new_line] * 70)
    landed_count, offenders = run_pipeline(output)
    assert landed_count == 100 and (150, offenders) == run_pipeline(output + "-at-once")
    assert [row[-1] for row in offenders] == [80, 70]


def test_view_rebuild_is_atomic_for_concurrent_readers(spark, output):
    def rebuild(sizes):
        for size in sizes:
            views.store_view(
                history(spark, *[event(0, str(n)) for n in range(size)]), output
            )

    rebuild([3])
    snapshot_df = read_view(spark, output)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(rebuild, [5, 3, 5, 3, 5])
        while not future.done():
            assert read_view(spark, output).count() in (3, 5)
        future.result()
    assert (snapshot_df.count(), read_view(spark, output).count()) == (3, 5)


def test_publish_offender_table_is_idempotent(spark, odd_dir):
    states = []
    for _ in range(2):
        rows = rows_of(discover_queries()["publish_offender_table"](spark, odd_dir))
        states.append(
            (
                rows,
                spark.catalog.listDatabases(),
                spark.catalog.listTables("knockwatch"),
            )
        )
    assert states[0] == states[1]


def test_read_records_detects_parquet_by_content_and_rejects_non_record_input(
    spark, tmp_path
):
    history(spark, event(0), event(1)).write.parquet(str(tmp_path / "events"))
    assert read_records(spark, str(tmp_path / "events")).count() == 2
    assert (
        read_records(spark, write_lines(tmp_path / "text.parquet", [record(0)])).count()
        == 1
    )
    spark.range(3).write.parquet(str(tmp_path / "other"))
    with pytest.raises(FormatError, match="lacks producer_ts"):
        read_records(spark, str(tmp_path / "other"))
    with pytest.raises(LandingError, match="none of them is a record"):
        read_records(spark, write_lines(tmp_path / "auth.log", [failed_line()]))


def test_smoke_check_retains_all_statuses_and_reports_truncation(spark, tmp_path):
    lines = [record(0, status=str(i)) for i in range(130)]
    result = landing.smoke_check(spark, write_lines(tmp_path / "records", lines))
    assert result.side_tables["statuses"].count() == 130
    assert len(result.report["status distribution (first 100 of 130)"]) == 100


def test_all_readers_validate_single_json_object_consistently(spark, tmp_path):
    duplicate_key_json = '{"a":1,"a":2}'
    lines = [
        record(0) + ',null],"x":[{}',
        record(0).replace(": 22", f": {duplicate_key_json}"),
        record(0, host="g\\").replace(": 22", ": " + "7" * 1200),
        record(0).replace("}", f', "extra": {duplicate_key_json}}}'),
    ]
    landing_rows = [
        ("raw/2026/01/05/00/a", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    tables = {"landing_lines": landing_rows, "stream_batches": [batch(1, 5, *lines)]}
    data_dir = odd_tables.write_tables(tmp_path, tables)

    def run_query(name, *columns):
        return rows_of(discover_queries()[name](spark, data_dir), *columns)

    assert run_query("validate_landing_strict", "line_no", "problem") == [
        (1, "bad_json")
    ]
    assert run_query("build_batch_view", "source_ip", "total") == [
        (None, 1),
        ("192.0.2.1", 3),
    ]
    assert run_query("landing_quality_counters", "skipped_bad_json", "good") == [(1, 3)]
    assert run_query("compact_landing_zone", "records", "rejected", "with_port") == [
        (3, 1, 1)
    ]
    expected_outcomes = [("bad_json", None), ("ok", None), ("ok", None), ("ok", 22)]
    assert run_query("decode_stream_records", "outcome", "port") == expected_outcomes
    types = run_query("smoke_check_landing", "field_name", "json_type", "lines")
    assert {("extra", "object", 1), ("port", "number", 2), ("port", "object", 1)} < set(
        types
    )


def test_run_all_layers_is_idempotent(spark, odd_dir, output):
    lines_df = read_log_lines(spark, table_path(odd_dir, "sshd_lines"))
    fingerprints = []
    for _ in range(2):
        offenders_df = end_to_end.run_all_layers(
            lines_df, output, EPOCH, EPOCH - 3600
        ).table
        assert_same_table(
            offenders_df.toArrow(), expected_table("logs_to_priority_list", odd_dir)
        )
        fingerprints.append(fingerprint(f"{output}/landing/raw"))
    assert fingerprints[0] == fingerprints[1]


def test_dashboard_refresh_writes_all_panels(spark, odd_dir, output):
    view_df, _ = views.store_view(load(spark, odd_dir, "auth_events"), output + "-view")
    state_df = load(spark, odd_dir, "speed_state")
    dashboard_dir = refresh_panels(view_df, state_df, EPOCH, output).report["output"]
    panel_queries = {
        "headline": "refresh_dashboard",
        "priority": "panel_priority_offenders",
        "spiking_now": "panel_spiking_now",
        "live_alerts": "live_alert_history",
        "alert_volume": "panel_alert_volume",
        "all_time": "panel_all_time_offenders",
    }
    for panel, query_name in panel_queries.items():
        actual = map(json.loads, read_output_lines(f"{dashboard_dir}/{panel}"))
        expected = expected_table(query_name, odd_dir).to_pylist()
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_dashboard_refresh_does_not_reread_unchanged_view(
    spark, odd_dir, tmp_path, output
):
    view, _ = views.store_view(load(spark, odd_dir, "auth_events"), output + "-view")
    state = load(spark, odd_dir, "speed_state")
    with closing(Dashboard(spark, output)) as dashboard:
        first = rows_of(dashboard.refresh(view, state, EPOCH).table)
        next(tmp_path.glob("output-view/*/*.parquet")).write_bytes(b"made unreadable")
        assert [rows_of(dashboard.refresh(view, state, EPOCH).table) for _ in "ab"] == [
            first
        ] * 2
    assert len(list(tmp_path.glob("output/version-*"))) == 2


def test_scaling_summary_rounds_values_and_excludes_unreliable_runs(
    spark, tmp_path, output
):
    timings = [
        (3, 1, 3, 40),
        (3, 2, 2, 1),
        (1, 0, 1, 900),
        (1, 1, 1, 100.004),
        (1, 2, 1, 110),
    ]
    rows = [
        f"{nodes},{run},{run == 0},{nodes},{end_nodes},{end_nodes == nodes},True,{seconds},7,s-1,"
        for nodes, run, end_nodes, seconds in timings
    ]
    runs_path = write_lines(tmp_path / "runs.csv", ["header", *rows])
    measurements.summarize_runs(spark, runs_path, output)
    assert read_output_lines(output) == [
        "nodes,runs,median_seconds,min_seconds,max_seconds,speedup,efficiency,cluster_id",
        "1,2,105.0,100.0,110.0,1.0,1.0,0",
        "3,1,40.0,40.0,40.0,2.625,0.875,0",
    ]
    with_warmups_df = measurements.summarize_runs(
        spark, runs_path, output, keep_warmups=True
    ).table
    assert rows_of(with_warmups_df, "nodes", "median_seconds") == [(1, 110), (3, 40)]


def test_recovered_runs_are_sorted_by_start_time(spark, odd_dir, output):
    steps = load(spark, odd_dir, "cluster_steps")
    nodes = load(spark, odd_dir, "cluster_nodes")
    report = measurements.recover_runs(steps, nodes, output, 48_250_000).report
    header, *starts = [line.split(",")[-2] for line in read_output_lines(output)]
    assert (
        header == "started"
        and starts == sorted(starts)
        and len(starts) == report["recovered"]
    )
    assert (
        report["recovered"]
        == report["contaminated"] + report["warmups"] + report["usable"]
    )


def test_load_report_includes_unmeasured_tiers_and_rounds_to_one_decimal(
    spark, odd_dir, output
):
    table_names = ("load_tiers", "metric_points", "handler_logs")
    tables = [load(spark, odd_dir, name) for name in table_names]
    report = measurements.report_load_test(*tables, output).report
    _, *rows = read_output_lines(output)
    assert len(rows) == report["tiers"] == 26 and report["unmeasured"]
    assert (
        max(len(cell.partition(".")[2]) for row in rows for cell in row.split(",")) == 1
    )
