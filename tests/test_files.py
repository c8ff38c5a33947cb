"""Tests for file readers and writers. All test data, valid or malformed, is synthetic."""

import json
import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from knockwatch.operators import deliveries
from knockwatch.sources import landing, messages, scratch
from knockwatch.sources.filesystem import FileSystem
from knockwatch.sources.outputs import publish, require_disjoint_paths
from knockwatch.sources.text_files import read_lines, read_log_lines
from tests.builders import (
    EPOCH,
    failed_line,
    fingerprint,
    frame,
    timestamp_at,
    payload,
    record,
    rows_of,
    write_lines,
    read_output_lines,
)


def test_read_lines_recurses_and_skips_hidden_and_marker_files(spark, tmp_path):
    write_lines(tmp_path / "a b+c%/auth.log", ["plain"], "\r\n")
    write_lines(tmp_path / "deep/er/auth.log.1.gz", ["packed"])
    (tmp_path / "broken.log").write_bytes(b"caf\xff")
    for ignored_name in (".hidden", "_upload", "deep_$folder$"):
        write_lines(tmp_path / ignored_name, ["no data"])
    lines_df = read_lines(spark, str(tmp_path))
    assert rows_of(lines_df, "line", "file") == [
        ("caf\ufffd", f"file:{tmp_path}/broken.log"),
        ("packed", f"file:{tmp_path}/deep/er/auth.log.1.gz"),
        ("plain", f"file:{tmp_path}/a b+c%/auth.log"),
    ]


def test_log_clock_sets_read_at_from_line_timestamp(spark, tmp_path):
    log_path = write_lines(
        tmp_path / "auth.log", [failed_line(clock="Jan  5 00:00:07")]
    )
    lines_df = read_log_lines(spark, log_path, clock="log", year=2026)
    assert rows_of(lines_df, F.unix_seconds("read_at")) == [(EPOCH + 7,)]


def test_year_is_inferred_from_file_mtime_across_year_boundary(spark, tmp_path):
    timestamps = ("Dec 31 23:59:59", "Jan  1 00:00:00", "Jan  5 09:00:00")
    path = write_lines(
        tmp_path / "auth.log", [failed_line(clock=ts) for ts in timestamps]
    )
    os.utime(path, (EPOCH, EPOCH))
    seconds = rows_of(
        read_log_lines(spark, path, clock="log"), F.unix_seconds("read_at") - EPOCH
    )
    assert seconds == [(-4 * 86400 - 1,), (-4 * 86400,), (9 * 3600,)]


def test_read_landing_prunes_to_requested_day(spark, tmp_path):
    keys = ["raw/2026/01/03/23/a", "raw/2026/01/04/00/a"]
    for key in [*keys, "errors/a"]:
        write_lines(tmp_path / key, [record(0)])
    assert rows_of(landing.read_landing(spark, str(tmp_path)), "object_key") == list(
        zip(keys)
    )
    for input_path in (tmp_path, tmp_path / "raw", tmp_path / "raw/2026/01/04/00"):
        lines_df = landing.read_landing(spark, str(input_path), date(2026, 1, 4))
        assert rows_of(lines_df, "object_key") == [(keys[1],)]
        assert len(lines_df.inputFiles()) == 1
    assert landing.read_landing(spark, str(tmp_path), date(2026, 1, 9)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landing.read_landing(spark, str(tmp_path / "misspelled"))


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    for name, size in {"long": 900, "packed.gz": 300, "short": 8, "tiny": 7}.items():
        write_lines(
            tmp_path / name,
            [str(line_no) * (line_no % 3) for line_no in range(1, size)],
        )
    df = landing.read_landing(session, str(tmp_path))
    assert df.select("split").distinct().count() > 5
    numbered = rows_of(
        landing.select_with_line_numbers(df, F.col("line").endswith("5"), "line")
    )
    assert len(numbered) == 60 + 20 + 1 + 1
    assert all(line == str(line_no) * (line_no % 3) for _, line_no, line in numbered)


def test_land_lines_is_idempotent_after_interrupted_move(spark, tmp_path, monkeypatch):
    def run_load(name):
        rows = [(f"raw/2026/01/04/0{hour}", f"{name} {hour}") for hour in range(3)]
        landing.land_lines(
            frame(spark, rows, "folder string, line string"), str(tmp_path), name
        )

    def failing_move(fs, source, target, original_move=FileSystem.move):
        if "/04/01" in target:
            raise OSError("stopped")
        original_move(fs, source, target)

    run_load("first")
    before = fingerprint(tmp_path / "raw")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "move", failing_move)
        run_load("_second/try")
    for name in ("_second/try", "_second/try", "first"):
        run_load(name)
    expected = [
        f"{name} {hour}" for name in ("_second/try", "first") for hour in range(3)
    ]
    assert sorted(read_output_lines(tmp_path / "raw")) == expected
    assert before.items() <= fingerprint(tmp_path / "raw").items()


def test_publish_overwrites_only_previous_output(spark, tmp_path):
    for row_count in (5, 2):
        publish(spark.range(row_count), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    write_lines(tmp_path / "notes.txt", ["mine"])
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish(spark.range(1), str(tmp_path))


def test_rejects_overlapping_input_and_output_paths(spark):
    require_disjoint_paths(spark, "/data/raw", "/data/raw-view", None)
    for output_path in ("/data", "file:/data/raw/", "/data/other/../raw/view"):
        with pytest.raises(ValueError, match="must lie outside"):
            require_disjoint_paths(spark, "/data/raw", "/data/raw-view", output_path)


def test_discard_preserves_preexisting_directory(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.discard(fs.claim(str(tmp_path)))
    assert tmp_path.exists()


def test_staging_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file
        for file in scratch.stage(spark.range(3), "test").inputFiles()
    )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_all_stream_formats_yield_same_failures(spark, tmp_path):
    lines = [record(1), record(2, status="other"), "junk", record(3, user="ä" * 99)]
    envelope = {"Records": [{"kinesis": {"data": payload(line)}} for line in lines]}
    kafka_df = frame(
        spark,
        [
            (b"k", line.encode(), "logins", 0, offset, timestamp_at(5))
            for offset, line in enumerate(lines)
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    records_df = read_lines(spark, write_lines(tmp_path / "records", lines))
    envelopes_df = read_lines(
        spark, write_lines(tmp_path / "events", [json.dumps(envelope)])
    )
    for batches_df in (
        messages.batches_from_messages(kafka_df),
        messages.batches_from_records(records_df),
        messages.batches_from_envelopes(envelopes_df),
    ):
        flagged_df = deliveries.flag_failures(batches_df)
        expected = [("bad_json", None), ("ok", None), ("ok", 1000), ("ok", 3000)]
        assert rows_of(flagged_df, "outcome", flagged_df.ms - EPOCH * 1000) == expected
