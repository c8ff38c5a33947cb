"""End-to-end CLI tests in which each job reads the previous job's output.

The log lines are synthetic.
"""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from knockwatch import cli
from knockwatch.operators.scaling import ELAPSED_PATTERN, RECORD_COUNT_PATTERN
from tests.builders import EPOCH, failed_line, record, write_lines, read_output_lines


@pytest.fixture
def run(spark, tmp_path, odd_dir, capsys):
    """Return a CLI runner that expands `~` to `tmp_path` and `@name` to an input table path."""

    def run_command(line, expected_exit_code=0):
        line = re.sub(
            r"@(\w+)", rf"{odd_dir}/\1.parquet", line.replace("~", str(tmp_path))
        )
        assert cli.main(line.split()) == expected_exit_code
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def logs(tmp_path):
    lines = [failed_line("192.0.2.1", "Jan  5 00:00:01")] * 60
    lines += [failed_line("192.0.2.2", "Jan  1 10:00:00")] * 70
    write_lines(tmp_path / "logs/gate/auth.log", [*lines, "junk"])


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.name, "--help"])
    assert command.job.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_from_log_files_to_dashboard(run, logs, tmp_path):
    assert "records sent: 130" in run(
        "ingest-logs ~/logs ~/records --clock log --year 2026"
    )
    run("stream landing ~/records ~/zone --format records")
    run("stream alerts ~/records ~/speed --format records")
    assert "records: 130" in run("smoke-check ~/zone")

    report = run("batch-view ~/zone ~/view --validate-to ~/problems")
    assert re.search(RECORD_COUNT_PATTERN, report)[1] == "130" and re.search(
        ELAPSED_PATTERN, report
    )
    for input_args in ("~/logs", "~/zone --format json"):
        run(f"count-sources {input_args} ~/truth")
        assert "views agree: True" in run("compare ~/view ~/truth")

    now_option = f"--now {EPOCH + 30}"
    serve_output = run(f"serve ~/view ~/speed {now_option} --output ~/list")
    assert re.findall("category='(.*?)'", serve_output) == ["PRIORITY", "HISTORIC"]
    assert "window_count=60" in run(f"lookup ~/speed 192.0.2.1 {now_option}")
    run(f"dashboard ~/view ~/speed ~/panels {now_option}")
    assert (
        '"priority_offenders":1'
        in read_output_lines(*tmp_path.glob("panels/*/headline"))[0]
    )
    purge_output = run(f"purge ~/speed {now_option}")
    assert (
        "rows remaining: 2" in purge_output
        and "counts/steps-1-to-1-rev-0" in purge_output
    )


def test_run_all_builds_every_layer_for_downstream_commands(run, logs):
    assert "offenders: 2" in run(f"run-all ~/logs ~/all --year 2026 --now {EPOCH + 30}")
    run("compact ~/all/landing ~/compacted")
    assert "alerts added: 0" in run("backfill ~/compacted ~/all/alerts")
    for day in ("2026-01-01", "2026-01-05"):
        assert "sources merged: 1" in run(f"merge-day ~/compacted ~/growing {day}")
    assert "merged rows: 2\nspiking now: 1" in run(
        f"serve ~/growing ~/all/alerts --now {EPOCH}"
    )
    assert "failed=70" in run("offenders ~/all/view --database from_cli --limit 1")
    assert "records: 120" in run(
        "replicate ~/all/landing ~/copies 2026-01-05 --copies 2"
    )


def test_failed_checks_exit_with_code_1_and_publish_nothing(run, tmp_path):
    write_lines(tmp_path / "zone/raw/2026/01/05/00/a", [record(0), "\x1b[2Jjunk"])
    assert "offending lines: 1" in run(
        "batch-view ~/zone ~/view --validate-to ~/problems", 1
    )
    assert "a:2: bad_json: '\\x1b[2Jjunk'" in run(
        "batch-view ~/zone ~/view --on-fault fail", 1
    )
    assert not (tmp_path / "view").exists()
    assert "views agree: False" in run("reconcile ~/zone ~/both", 1)
    assert "result: FAILED" in run("validate ~/zone ~/problems", 1)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("batch-view ~/misspelled ~/view", "does not exist"),
        ("batch-view ~/logs ~/logs/view", "must lie outside"),
        ("batch-view @landing_lines ~/logs", "no earlier output"),
        ("lookup ~/logs", "neither a store nor alerts"),
        ("ingest-logs ~/logs", "give an output folder"),
        ("stream priority @stream_batches ~/out", "--view"),
    ],
)
def test_invalid_arguments_exit_with_code_2_and_error_message(
    run, logs, capsys, line, complaint
):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert complaint in capsys.readouterr().err


def test_dry_run_writes_nothing(run, logs, tmp_path):
    output = run("ingest-logs ~/logs ~/records --dry-run --top 2")
    assert "records parsed: 130" in output and output.count("status='failed'") == 2
    assert not (tmp_path / "records").exists()


def test_dashboard_refresh_cleans_up_checkpoints(spark, run, monkeypatch):
    run("batch-view @landing_lines ~/view")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    monkeypatch.setattr(
        cli.live, "time", Mock(sleep=Mock(side_effect=[None, InterruptedError]))
    )
    with pytest.raises(InterruptedError):
        run(f"dashboard ~/view @speed_state ~/panels --now {EPOCH} --every 5")
    assert set(checkpoint_dir.glob("*")) == paths_before


def test_scaling_runs_are_recovered_and_then_summarized(run):
    usable_match = re.search(
        r"usable: (\d+)", run("recover-runs @cluster_steps @cluster_nodes ~/runs 7")
    )
    assert f"runs: {usable_match[1]}\n" in run("summarize-runs ~/runs ~/summary")


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "study-threshold @sshd_lines --window 60 --top 2",
            "highest peaks:\n  rank_no=1",
        ),
        ("export-counts @landing_lines ~/out", "skipped_bad_json: "),
        ("start-view @auth_events ~/out", "sources stored: "),
        (
            "stream stored-alerts @stream_batches ~/s --inherit @speed_state --output ~/o",
            "folder",
        ),
        ("load-report @load_tiers @metric_points @handler_logs ~/out", "tiers: 26"),
        (
            f"score-sources @auth_events @source_verdicts ~/out {EPOCH + 500_000}",
            "area_under_roc",
        ),
        ("group-sources @auth_events ~/out --groups 6", "group_no=5"),
        ("score-rates @auth_events ~/out", "windows: "),
        ("sketch-days @auth_events ~/out --top 1", "period='all'"),
    ],
)
def test_standalone_commands(run, line, expected):
    assert expected in run(line)


def test_named_query_prints_rows_in_rank_order(run, odd_dir):
    output = run(f"query top_failed_sources {odd_dir} --output ~/out --top 3")
    assert re.findall(r"rank_no=(\d+)", output) == ["1", "2", "3"]
