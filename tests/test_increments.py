"""Tests for incremental tables, which append one directory per step."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from knockwatch.sources import increments
from knockwatch.sources.increments import (
    IncrementalTable,
    TableLayout,
    newest,
    get_slots_within_margin,
)
from tests.builders import fingerprint, frame, rows_of

LAYOUT = TableLayout(
    "at bigint, amount bigint, note string",
    keys=("at",),
    combine={"amount": F.sum, "note": newest},
    time="at",
)


@pytest.fixture
def table(spark, tmp_path):
    return IncrementalTable(spark, str(tmp_path), LAYOUT)


def change(table, *rows):
    return frame(table.spark, rows, LAYOUT.schema).coalesce(1)


def test_add_upserts_rows(table):
    assert table.is_new() and rows_of(table.read()) == []
    table.add(change(table, (0, 1, "old"), (1, None, "kept"), (2, None, None)), 0)
    table.add(change(table, (0, 2, "new"), (1, 5, None), (-1, 7, None)), 1)
    assert rows_of(table.read()) == [
        (-1, 7, None),
        (0, 3, "new"),
        (1, 5, "kept"),
        (2, None, None),
    ]


def test_replayed_step_returns_original_metrics_without_rewriting(table):
    first = table.add(change(table, (3600, 4, None)), 5, amount=F.sum("amount"))
    replayed = table.add(change(table, (0, 99, None)), 5, amount=F.sum("amount"))
    for increment in (first, replayed):
        assert (increment.size, increment.slots, increment.figures) == (
            1,
            [12],
            {"amount": 4},
        )
    assert rows_of(table.read()) == [(3600, 4, None)]


def test_add_rejects_out_of_order_step(table):
    table.add(change(table), 0)
    table.add(change(table), 1)
    with pytest.raises(ValueError, match="is at step 1"):
        table.add(change(table, (0, 1, None)), 0)


def test_uncommitted_step_is_invisible_and_can_be_retried(table, tmp_path):
    table.add(change(table, (0, 1, None)), 0)
    with pytest.raises(PySparkException):
        table.add(change(table, (0, 1, None)).filter("assert_true(at > 0) IS NULL"), 1)
    assert rows_of(table.read()) == [(0, 1, None)]
    table.add(change(table, (86400, 10, None)), 1)
    next(tmp_path.glob("steps-1-*/_SUCCESS")).unlink()
    reopened_table = IncrementalTable(table.spark, table.path, LAYOUT)
    assert rows_of(reopened_table.read()) == [(0, 1, None)]
    reopened_table.add(change(table, (0, 100, None)), 1)
    assert rows_of(reopened_table.read()) == [(0, 101, None)]


def test_read_by_slots_prunes_day_partitions(table):
    table.add(
        change(table, (-1, 1, None), (0, 1, None), (3600, 1, None), (86400, 1, None)), 0
    )
    assert rows_of(table.read([-1, 12]), "at") == [(-1,), (3600,)]
    assert len(table.read([-1, 12]).inputFiles()) == 2
    assert rows_of(table.read([])) == rows_of(table.read([500])) == []


def test_add_absent_inserts_only_new_keys(table):
    table.add_absent(change(table, (0, 1, None)), 0, [0])
    assert table.add_absent(change(table, (0, 5, None), (1, 5, None)), 1, [0]).size == 1
    assert rows_of(table.read(), "amount") == [(1,), (5,)]


def test_replayed_step_does_not_restore_deleted_rows(table):
    changes_df = change(table, (0, 1, None), (1, 2, None), (2, 3, None))
    table.add(changes_df, 0)
    assert [table.retain(F.col("amount") > threshold) for threshold in (1, 1, 2)] == [
        2,
        2,
        1,
    ]
    table.add(changes_df, 0)
    table.add(change(table, (0, 9, None)), 1)
    assert rows_of(table.read()) == [(0, 9, None), (2, 3, None)]


def test_compaction_preserves_rows_and_bounds_directory_count(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "ROLL_UP_STEPS", 3)
    rng = random.Random(10)
    amounts = Counter()
    notes = {}
    for step in range(1, 29):
        ts = rng.choice([0, 1, 7200])
        for _ in range(rng.choice([1, 2])):
            table.add(change(table, (ts, step, str(step))), step)
            table.roll_up(step)
        amounts[ts] += step
        notes[ts] = str(step)
        assert rows_of(table.read()) == [
            (ts, amounts[ts], notes[ts]) for ts in sorted(amounts)
        ]
    step_dirs = {file.split("/")[-3] for file in table.read().inputFiles()}
    ranges = [
        "1-to-8-rev-1",
        "9-to-17-rev-1",
        "18-to-26-rev-1",
        "27-to-27-rev-0",
        "28-to-28-rev-0",
    ]
    assert step_dirs == {f"steps-{step_range}" for step_range in ranges}
    assert len(list(tmp_path.iterdir())) < 12


def test_retain_reclaims_storage_and_is_idempotent(table):
    table.add(change(table, *[(ts, ts, str(ts)) for ts in range(5000)]), 0)
    before = fingerprint(table.path)
    assert table.retain(F.col("at") >= 4900) == 100
    after = fingerprint(table.path)
    assert sum(map(len, after.values())) < sum(map(len, before.values())) / 10
    assert table.retain(F.col("at") >= 4900) == 100 and fingerprint(table.path) == after


def test_expire_drops_whole_directories_without_rewriting_retained_rows(
    table, tmp_path
):
    for step, timestamps in enumerate([[1], [2], [10**9], [3], [4, 50], [5]]):
        table.add(change(table, *[(ts, 1, None) for ts in timestamps]), step)
    before = set(tmp_path.rglob("*.parquet"))
    table.expire(F.col("at"), now=9, before_step=5)
    assert rows_of(table.read(), "at") == [(4,), (5,), (50,), (10**9,)]
    table.roll_up(5)
    after = set(tmp_path.rglob("*.parquet"))
    assert after < before and len(after) == 3 and table.next_step() == 6


def test_large_backlog_is_filtered_by_slot_ranges(table):
    table.add(change(table, (0, 1, None), (600, 1, None), (10**7, 1, None)), 0)
    backlog_df = table.read(set(range(105_000)) - {2})
    assert rows_of(backlog_df, "at") == [(0,), (10**7,)]
    assert len(backlog_df._jdf.queryExecution().analyzed().toJSON()) < 20_000


def test_replace_preserves_directories_from_previous_run(spark, table, tmp_path):
    table.replace(change(table, (0, 1, None)), 0)
    previous_dirs = set(tmp_path.iterdir())
    reopened_table = IncrementalTable(spark, table.path, LAYOUT)
    for step in range(1, 5):
        reopened_table.replace(change(table, (0, step, None)), step)
    assert rows_of(table.read()) == [(0, 4, None)]
    assert previous_dirs < set(tmp_path.iterdir()) and len(set(tmp_path.iterdir())) == 3


@pytest.mark.parametrize("margin", [0, 70, 600, 3600])
@pytest.mark.parametrize("offset", [0, 10**10])
def test_get_slots_within_margin(margin, offset):
    seconds = range(600 - margin + offset, 900 + margin + offset)
    assert get_slots_within_margin([2], margin, offset) == {
        second // 300 for second in seconds
    }
