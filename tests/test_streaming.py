"""Tests for streaming consumers: micro-batch boundaries, out-of-order data and crash recovery.

All records, valid or malformed, are synthetic.
"""

import json
import logging
import os
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from knockwatch import AlertRule
from knockwatch.operators import alerts, deliveries, load_tests
from knockwatch.plans.end_to_end import run_dual_consumers
from knockwatch.plans.inputs import open_consumer, read_consumer_log
from knockwatch.plans.views import store_view
from knockwatch.schemas import TABLE_SCHEMAS
from knockwatch.settings import ALERT_KEY_OFFSET
from knockwatch.sources import increments
from knockwatch.sources.tables import load, stream_table, table_path
from knockwatch.sources.text_files import stream_log_lines
from knockwatch.streaming.alerts import EarlyAlerts, LivePriority, LogAlerts, SpeedLayer
from knockwatch.streaming.batch_log import SummarizedAlerts
from knockwatch.streaming.consumer import drain_concurrently
from knockwatch.streaming.counts import (
    BucketCounts,
    DistinctBucketCounts,
    ExpiringCounts,
)
from knockwatch.streaming.landing import JsonLinesLanding, RawLanding
from knockwatch.streaming.self_expiring import SelfExpiringStore
from knockwatch.streaming.store import StoredAlerts, StoredCounts
from knockwatch.streaming.views import AttackSessions, LagMonitor, RunningView
from knockwatch.streaming.watermarked import ClosedBucketCounts, ClosedWindowAlerts
from tests.builders import (
    EPOCH,
    arrow_table,
    batch,
    event,
    failed_line,
    frame,
    timestamp_at,
    payload,
    record,
    rows_of,
    stamp,
    write_lines,
)
from tests.comparison import assert_same_table, expected_table

CONSUMERS = {
    "speed_layer_alerts": SpeedLayer,
    "stream_live_priority": LivePriority,
    "stream_expiring_counts": ExpiringCounts,
    "stream_self_expiring_store": SelfExpiringStore,
    "stream_logs_to_alerts": LogAlerts,
    "stream_dedup_bucket_counts": DistinctBucketCounts,
    "resume_alerts_from_state": StoredAlerts,
    "speed_state_upsert": StoredCounts,
    "land_stream_to_raw": RawLanding,
    "stream_running_view": RunningView,
    "stream_attack_sessions": AttackSessions,
    "stream_lag_monitor": LagMonitor,
}


class FileStreamFeed:
    """File-based streaming source for tests, where each delivered file is one micro-batch."""

    def __init__(self, spark, folder, table="stream_batches"):
        self.spark = spark
        self.folder = folder / "feed"
        self.table = table
        self.files = 0
        self.folder.mkdir()

    def deliver(self, *rows):
        return self._write(arrow_table(rows, TABLE_SCHEMAS[self.table]))

    def deliver_shuffled(self, data_dir, files):
        source_table = pq.read_table(table_path(data_dir, self.table))
        indices = random.Random(11).sample(range(len(source_table)), len(source_table))
        return [
            self._write(source_table.take(indices[part::files]))
            for part in range(files)
        ][-1]

    def _write(self, rows):
        self.files += 1
        staging_path = self.folder / "_incoming"
        pq.write_table(rows, staging_path)
        os.utime(staging_path, (EPOCH + self.files, EPOCH + self.files))
        staging_path.rename(self.folder / f"{self.files}.parquet")
        return stream_table(
            self.spark, str(self.folder), self.table, files_per_trigger=1
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "consumer")


def inject_crash_after_write(consumer):
    """Patch `consumer` to raise immediately after any write to one of its tables."""
    open_table = consumer.table

    def write_and_fail(table, *args):
        type(table)._write(table, *args)
        raise RuntimeError("planned crash")

    def open_failing_table(name, layout):
        table = open_table(name, layout)
        table._write = partial(write_and_fail, table)
        return table

    consumer.table = open_failing_table
    return consumer


def drain_with_restarts(make_consumer, stream):
    for restarts in range(40):
        try:
            consumer = inject_crash_after_write(make_consumer()).drain(stream)
        except StreamingQueryException as error:
            assert "planned crash" in str(error)
        else:
            assert restarts >= 3
            return consumer
    raise AssertionError("the consumer makes no progress")


@pytest.fixture(scope="module")
def survivors(spark, odd_dir, tmp_path_factory):
    """Run each consumer on out-of-order data, with compaction and a crash after every write."""
    view_path = str(tmp_path_factory.mktemp("view"))
    store_view(load(spark, odd_dir, "auth_events"), view_path)

    def make_consumer(kind, folder):
        consumer = (
            kind(spark, folder, view_path)
            if kind is LivePriority
            else kind(spark, folder)
        )
        if issubclass(kind, StoredCounts):
            consumer.inherit(load(spark, odd_dir, "speed_state"))
        return consumer

    def run(kind, folder):
        feed = FileStreamFeed(
            spark, folder, "sshd_lines" if kind is LogAlerts else "stream_batches"
        )
        stream = feed.deliver_shuffled(odd_dir, files=3)
        return drain_with_restarts(
            partial(make_consumer, kind, str(folder / "consumer")), stream
        )

    kinds = [SummarizedAlerts, *CONSUMERS.values(), EarlyAlerts]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(increments, "ROLL_UP_STEPS", 3)
        return {
            kind: pool.submit(run, kind, tmp_path_factory.mktemp("stream"))
            for kind in kinds
        }


@pytest.mark.parametrize("name", CONSUMERS)
def test_result_is_unaffected_by_batching_ordering_and_crashes(
    survivors, odd_dir, name
):
    expected = expected_table(name, odd_dir)
    consumer = survivors[CONSUMERS[name]].result()
    assert_same_table(
        consumer.result().select(*expected.column_names).toArrow(), expected
    )


def test_early_alerts_match_final_alert_keys_with_partial_counts(survivors, odd_dir):
    final_counts = {
        (alert["source_ip"], alert["window_start"]): alert["window_count"]
        for alert in expected_table("speed_layer_alerts", odd_dir).to_pylist()
    }
    early_alerts = rows_of(survivors[EarlyAlerts].result().result())
    assert [alert[:2] for alert in early_alerts] == sorted(final_counts)
    assert all(50 <= alert[2] <= final_counts[alert[:2]] for alert in early_alerts)


def test_summaries_are_logged_exactly_once_across_crashes(survivors, odd_dir):
    consumer = survivors[SummarizedAlerts].result()
    report_df = load_tests.aggregate_latency_by_minute(consumer.log())
    assert_same_table(
        report_df.toArrow(), expected_table("stream_latency_log_report", odd_dir)
    )
    assert_same_table(
        consumer.result().toArrow(), expected_table("speed_layer_alerts", odd_dir)
    )


def test_streaming_matches_batch_with_custom_rule(spark, odd_dir, feed, folder):
    rule = AlertRule(threshold=70, bucket_seconds=700, window_buckets=6)
    consumer = SpeedLayer(spark, folder, rule).drain(
        feed.deliver_shuffled(odd_dir, files=4)
    )
    failures_df = deliveries.extract_stream_failures(
        load(spark, odd_dir, "stream_batches")
    )
    expected = rows_of(
        alerts.build_threshold_alerts(
            alerts.count_failures_by_window(failures_df, rule), rule
        )
    )
    assert expected and rows_of(consumer.result()) == expected


@pytest.mark.parametrize("kind", [LogAlerts, EarlyAlerts, StoredAlerts])
def test_out_of_order_failures_update_all_overlapping_windows(spark, folder, kind):
    rule = AlertRule(threshold=4, bucket_seconds=170, window_buckets=4)
    base_bucket = EPOCH // 170 * 170
    buckets = [base_bucket + 170 * offset for offset in range(-4, 4)]
    consumer = kind(spark, folder, rule)
    for step, bucket in enumerate(random.Random(15).sample(buckets, len(buckets)), 1):
        consumer.absorb(
            frame(spark, [("a", bucket * 1000)], "source_ip string, ms bigint"), step
        )
    expected = [(start, 4) for start in buckets[:-3]]
    assert rows_of(consumer.result(), "window_start", "window_count") == expected


@pytest.mark.parametrize(("kind", "final_count"), [(EarlyAlerts, 50), (SpeedLayer, 57)])
def test_late_failure_from_previous_day_triggers_alert(
    spark, feed, folder, kind, final_count
):
    def ingest_and_get_alerts(*records):
        consumer = kind(spark, folder).drain(
            feed.deliver(batch(feed.files, 9000, *records))
        )
        return rows_of(consumer.result(), "window_start", "window_count")

    assert ingest_and_get_alerts(*[record(240)] * 49) == []
    assert ingest_and_get_alerts(record(-30)) == [(EPOCH - 30, 50)]
    assert ingest_and_get_alerts(*[record(250)] * 7) == [(EPOCH - 30, final_count)]


def test_redelivery_inflates_the_count_but_raises_one_alert(spark, feed, folder):
    speed = SpeedLayer(spark, folder)
    distinct = DistinctBucketCounts(spark, folder + "-distinct")
    for _ in range(3):
        stream = feed.deliver(batch(1, 5, *[record(0)] * 100))
    drain_concurrently(stream, speed, distinct)
    assert rows_of(speed.result()) == [
        ("192.0.2.1", EPOCH - 270, 300, stamp(0), EPOCH + 3330)
    ]
    assert rows_of(speed.counts()) == [("192.0.2.1", EPOCH, 300, EPOCH + 360)]
    assert rows_of(distinct.result()) == [("192.0.2.1", EPOCH, 100)]
    assert [speed.purge(EPOCH + offset) for offset in (359, 360, 3329, 3330)] == [
        2,
        1,
        1,
        0,
    ]
    assert [distinct.purge(EPOCH + offset) for offset in (359, 360)] == [101, 0]


def test_malformed_records_are_quarantined_and_logged(spark, feed, folder, caplog):
    caplog.set_level(logging.INFO, "knockwatch.streaming")
    stream = feed.deliver(
        batch(1, 5, record(0), record(0, status="other"), "made-up junk")
    )
    consumer = SpeedLayer(spark, folder).drain(stream)
    assert rows_of(consumer.unreadable(), "record_no", "outcome") == [(3, "bad_json")]
    summary = json.loads(caplog.messages[-1])
    assert [
        summary[name] for name in ("processed", "unreadable", "counted_failed")
    ] == [3, 1, 1]


def test_load_report_reads_lag_percentiles_from_consumer_log(
    spark, feed, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "knockwatch.streaming")
    stream = feed.deliver(batch(1, 100, *map(record, range(100))))
    SpeedLayer(spark, str(tmp_path / "speed")).drain(stream)
    logs_df = read_consumer_log(
        spark, write_lines(tmp_path / "log", ["starting", caplog.text]), 7
    )
    tiers_df = frame(
        spark,
        [(1, 7, 100, 60, timestamp_at(-EPOCH), timestamp_at(EPOCH))],
        TABLE_SCHEMAS["load_tiers"],
    )
    metrics_df = frame(spark, [], TABLE_SCHEMAS["metric_points"])
    report_df = load_tests.build_tier_report(
        tiers_df, metrics_df, load_tests.batch_lags(logs_df)
    )
    assert rows_of(report_df, *load_tests.TIER_LAG_PERCENTILES) == [
        (51_000, 96_000, 100_000)
    ]


def test_every_batch_is_summarized_in_load_report_input_format(spark, feed, folder):
    stream = feed.deliver(batch(1, 100, *map(record, range(100))), batch(2, 130))
    SummarizedAlerts(spark, folder).drain(stream)
    logs_df = read_consumer_log(spark, folder, 7)
    _, (empty_batch_summary,) = rows_of(logs_df, "message")
    assert json.loads(empty_batch_summary) == {
        "batch_id": 2,
        "processed": 0,
        "counted_failed": 0,
    }
    assert rows_of(load_tests.batch_lags(logs_df).drop("logged_at")) == [
        (7, 51_000, 96_000, 100_000)
    ]
    assert rows_of(load_tests.aggregate_latency_by_minute(logs_df)) == [
        (EPOCH + 60, 1, 100, 100, 51_000, 96_000, 100_000),
        (EPOCH + 120, 1, 0, 0, None, None, None),
    ]


def test_self_expiring_store_raises_unexpired_alerts_and_deletes_expired_rows(
    spark, feed, folder
):
    def ingest_and_get_state(handled_at, *records):
        consumer.drain(feed.deliver(batch(feed.files, handled_at, *records)))
        rows = rows_of(consumer.result(), "kind", "start_second", "failures")
        files = Path(folder).rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == len(rows)
        return [(kind, start - EPOCH, failures) for kind, start, failures in rows]

    consumer = SelfExpiringStore(spark, folder, AlertRule(threshold=3))
    assert ingest_and_get_state(280, record(270), record(271)) == [("count", 270, 2)]
    assert ingest_and_get_state(3599.9, record(0)) == [
        ("alert", 0, 3),
        ("count", 0, 1),
        ("count", 270, 2),
    ]
    assert ingest_and_get_state(3600) == [("count", 270, 2)]
    assert ingest_and_get_state(300, record(1), *[record(30)] * 3) == [
        ("count", 30, 3),
        ("count", 270, 2),
    ]
    assert ingest_and_get_state(3870) == []


def test_self_expiring_store_stays_bounded_during_compaction(
    spark, feed, folder, monkeypatch
):
    monkeypatch.setattr(increments, "ROLL_UP_STEPS", 2)
    for second in range(0, 10_800, 1200):
        stream = feed.deliver(
            batch(feed.files, second, record(second), record(second - 1200))
        )
    consumer = SelfExpiringStore(spark, folder).drain(stream)
    expected = [(EPOCH + 7200, 2), (EPOCH + 8400, 2), (EPOCH + 9600, 1)]
    assert rows_of(consumer.result(), "start_second", "failures") == expected
    assert (
        sum(pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet"))
        <= 5
    )


def test_self_expiring_store_recovers_from_crash_during_eviction(spark, feed, folder):
    for second in (0, 1800, 3700):
        stream = feed.deliver(
            batch(feed.files, second, *[record(second), record(1000)] * 50)
        )
    consumer = drain_with_restarts(partial(SelfExpiringStore, spark, folder), stream)
    counts = [
        ("count", EPOCH + start, n) for start, n in ((990, 150), (1800, 50), (3690, 50))
    ]
    expected = [("alert", start - 270, n) for _, start, n in counts] + counts
    assert rows_of(consumer.result(), "kind", "start_second", "failures") == expected


def test_micro_batches_write_incrementally_and_expired_state_is_evicted(
    spark, feed, folder, monkeypatch
):
    monkeypatch.setattr(increments, "ROLL_UP_STEPS", 2)
    original_write = increments.IncrementalTable._write
    write_sizes = []

    def write_and_record_size(table, df, target, metrics):
        result = original_write(table, df, target, metrics)
        if threading.current_thread().name != "knockwatch-upkeep":
            files = Path(table.path, target.name).rglob("*.parquet")
            write_sizes.append(sum(file.stat().st_size for file in files))
            consumer.await_upkeep()
        return result

    monkeypatch.setattr(increments.IncrementalTable, "_write", write_and_record_size)
    for batch_id in range(1, 19):
        stream = feed.deliver(batch(batch_id, 600 * batch_id, record(600 * batch_id)))
    consumer = BucketCounts(spark, folder).expiring(
        3000, lambda: EPOCH + 600 * len(write_sizes)
    )
    retained_buckets = rows_of(consumer.drain(stream).result(), "bucket")
    assert len(write_sizes) == 18 and max(write_sizes) < 1.05 * min(write_sizes)
    assert retained_buckets == [(EPOCH + 600 * batch_id,) for batch_id in range(12, 19)]
    assert len(list(Path(folder).rglob("*.parquet"))) <= 6


@pytest.mark.parametrize("kind", [BucketCounts, ExpiringCounts, AttackSessions])
def test_any_consumer_with_expiring_state_can_be_purged(spark, feed, folder, kind):
    kind(spark, folder).drain(feed.deliver(batch(1, 5, record(0))))
    assert [
        open_consumer(spark, folder).purge(EPOCH + offset) for offset in (0, 3600)
    ] == [1, 0]


def test_view_is_indexed_once_per_version(spark, feed, folder):
    def ingest_and_get_category_and_files(second):
        consumer.drain(feed.deliver(batch(feed.files, second, *[record(second)] * 50)))
        return consumer.result().first().category, consumer._history.rows.inputFiles()

    store_view(
        frame(spark, [event(0)] * 49, TABLE_SCHEMAS["auth_events"]), folder + "-view"
    )
    consumer = LivePriority(spark, folder, folder + "-view")
    first_result = ingest_and_get_category_and_files(0)
    assert (
        first_result[0] == "SPIKING NEW"
        and ingest_and_get_category_and_files(30) == first_result
    )
    store_view(
        frame(spark, [event(0)] * 50, TABLE_SCHEMAS["auth_events"]), folder + "-view"
    )
    assert ingest_and_get_category_and_files(60)[0] == "PRIORITY"


def test_raw_landing_preserves_payloads_and_ensures_trailing_newline(
    spark, feed, tmp_path
):
    contents = [b"with\n", b"without", b"\xff\x00\n\n"]
    batch_id, shard, handled_at, _ = batch(1, 3600)
    records = [(1, None, None, payload(content)) for content in contents] + [
        (2, None, None, "%")
    ]
    RawLanding(spark, str(tmp_path)).drain(
        feed.deliver((batch_id, shard, handled_at, records))
    )
    (landed_file,) = tmp_path.glob("raw/2026/01/05/01/part-*")
    assert landed_file.read_bytes() == b"with\nwithout\n\xff\x00\n\n"
    assert '"payload":"%"' in next(tmp_path.glob("errors/part-*")).read_text()


def test_store_preserves_initial_state_and_adds_new_alerts_and_counts(
    spark, feed, folder
):
    source_ip, start = "192.0.2.1", EPOCH - 270
    initial_count = (source_ip, EPOCH - 30, 49, None, None, None, None, 7)
    initial_alert = (
        source_ip,
        ALERT_KEY_OFFSET + start,
        None,
        "alert",
        start,
        5,
        None,
        8,
    )
    state_df = frame(
        spark, [initial_count, initial_alert], TABLE_SCHEMAS["speed_state"]
    )
    stream = feed.deliver(batch(1, 40, record(0), record(30)))
    for _ in range(2):
        consumer = StoredAlerts(spark, folder).inherit(state_df).drain(stream)
    next_start = start + 30
    assert rows_of(consumer.rows()) == [
        initial_count,
        (source_ip, EPOCH, 1, None, None, None, None, EPOCH + 360),
        (source_ip, EPOCH + 30, 1, None, None, None, None, EPOCH + 390),
        initial_alert,
        (
            source_ip,
            ALERT_KEY_OFFSET + next_start,
            None,
            "alert",
            next_start,
            51,
            stamp(30),
            next_start + 3600,
        ),
    ]


def test_expired_buckets_are_evicted_from_state_but_remain_in_output(
    spark, feed, folder
):
    consumer = ExpiringCounts(spark, folder).drain(
        feed.deliver(batch(1, 359.999, record(0)))
    )
    assert rows_of(consumer.live_state(), "bucket") == [(EPOCH,)]
    consumer.drain(feed.deliver(batch(2, 360, record(29), record(30))))
    assert rows_of(consumer.live_state(), "bucket") == [(EPOCH + 30,)]
    assert rows_of(consumer.result().drop("source_ip")) == [
        (EPOCH, 1, 1),
        (EPOCH + 30, 1, 0),
    ]
    assert rows_of(consumer.late_records(), "batch_id", "record_no") == [(2, 1)]


def test_state_expiry_clock_is_monotonic(spark, feed, folder):
    def ingest_and_get_live_buckets(handled_at, *records):
        stream = feed.deliver(batch(feed.files, handled_at, *records))
        return rows_of(
            ExpiringCounts(spark, folder).drain(stream).live_state(), "bucket"
        )

    assert ingest_and_get_live_buckets(5, record(0)) == [(EPOCH,)]
    assert ingest_and_get_live_buckets(5000) == []
    assert ingest_and_get_live_buckets(6, record(1)) == []


def test_late_failure_merges_two_sessions(spark, feed, folder):
    consumer = AttackSessions(spark, folder)
    consumer.drain(feed.deliver(batch(1, 600, *[record(0), record(500)] * 25)))
    assert rows_of(consumer.result()) == []
    consumer.drain(feed.deliver(batch(2, 9000, record(250))))
    assert rows_of(consumer.result()) == [("192.0.2.1", stamp(0), stamp(500), 51)]


def test_watermark_closes_windows_and_excludes_late_and_future_records(
    spark, feed, folder
):
    def ingest_and_get_alerts(handled_at, *records):
        consumer.drain(feed.deliver(batch(feed.files, handled_at, *records)))
        return rows_of(consumer.result(), "window_count", "closed")

    consumer = ClosedWindowAlerts(spark, folder, clock_skew_seconds=10)
    assert ingest_and_get_alerts(5, *[record(15)] * 50, record(15.001)) == [(50, False)]
    assert ingest_and_get_alerts(400, record(1), record(390, "192.0.2.2")) == [
        (51, True)
    ]
    assert ingest_and_get_alerts(900, record(2), record(900, "192.0.2.2")) == [
        (51, True)
    ]
    reasons = rows_of(consumer.excluded(), "batch_id", "reason")
    assert reasons == [(0, "ahead_of_clock"), (2, "behind_watermark")]


def test_counted_and_excluded_failures_reconcile_with_unordered_input(
    spark, odd_dir, feed, folder
):
    consumer = ClosedWindowAlerts(spark, folder).drain(
        feed.deliver_shuffled(odd_dir, files=4)
    )
    counted_failures = sum(count for count, in rows_of(consumer.counts(), "fail_count"))
    total_failures = deliveries.extract_stream_failures(
        load(spark, odd_dir, "stream_batches")
    ).count()
    assert (
        0
        < counted_failures
        < total_failures
        == counted_failures + consumer.excluded().count()
    )


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [(ClosedWindowAlerts, "window_count", 61), (ClosedBucketCounts, "fail_count", 31)],
)
def test_watermarked_state_survives_crashes(
    spark, feed, folder, kind, column, expected
):
    redelivered = batch(1, 5, *[record(0)] * 30)
    feed.deliver(redelivered)
    stream = feed.deliver(
        redelivered, batch(2, 400, record(1), record(390, "192.0.2.2"))
    )
    consumer = drain_with_restarts(partial(kind, spark, folder), stream)
    assert rows_of(consumer.result().filter("closed"), column) == [(expected,)]


def test_consumer_failure_does_not_block_other_consumer(spark, feed, folder):
    stream = feed.deliver(batch(1, 5, record(0), record(30)))
    landing = JsonLinesLanding(spark, f"{folder}/landing")
    with pytest.raises(StreamingQueryException, match="planned crash"):
        drain_concurrently(
            stream,
            inject_crash_after_write(BucketCounts(spark, f"{folder}/speed")),
            landing,
        )
    assert rows_of(landing.result(), "records") == [(2,)]
    result = run_dual_consumers(feed.deliver(batch(2, 9, record(1))), folder)
    assert result.passed and rows_of(result.table) == [("192.0.2.1", 3, 3, 2)]


def test_log_files_are_ingested_regardless_of_modification_time(
    spark, tmp_path, folder
):
    consumer = LogAlerts(spark, folder)
    for name, mtime in (("auth.log", EPOCH), ("auth.log.9.gz", EPOCH - 60 * 86400)):
        os.utime(
            write_lines(tmp_path / "logs" / name, [failed_line()] * 25), (mtime, mtime)
        )
        consumer.drain(
            stream_log_lines(spark, str(tmp_path / "logs"), clock="log", year=2025)
        )
    assert rows_of(consumer.result(), "window_count") == [(50,)]


def test_results_are_readable_while_streaming_query_is_active(spark, feed, folder):
    consumer = RunningView(spark, folder)
    query = consumer.start(feed.deliver(batch(1, 5, record(0))), every_seconds=0)
    try:
        for total in (1, 2):
            query.processAllAvailable()
            assert rows_of(RunningView(spark, folder).result(), "total") == [(total,)]
            feed.deliver(batch(2, 9, record(1)))
    finally:
        query.stop()
