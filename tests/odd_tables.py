"""A complete set of edge-case input tables: boundary values, ties, nulls and duplicates.

All data is synthetic, and the malformed JSON and base64 values are intentional.
"""

import json
import random

import pyarrow.parquet as pq

from knockwatch.schemas import TABLE_SCHEMAS
from knockwatch.settings import ALERT_KEY_OFFSET
from tests.builders import (
    EPOCH,
    arrow_table,
    event,
    failed_line,
    log_line,
    timestamp_at,
    payload,
    record,
    stamp,
)

INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2026-02-30T08:00:00.000Z",
    "2026-01-04T24:00:00.000Z",
    "2026-01-04T23:59:60.000Z",
    "2026-01-04T09:30:00Z",
    "2026-01-04T09:30:00.123Z\n",
    "2026-01-04 09:30:00.123Z",
    "2026-01-04T09:30:00.123+00:00",
]
EDGE_CASE_USERNAMES = [
    "root",
    "Root",
    "",
    None,
    "null",
    'a"b\\c',
    "ädmin",
    "ädmin",
    "🔑",
    " x\ny ",
    "n" * 3000,
]
EDGE_CASE_JSON = [
    "",
    " \t",
    "null",
    "{}",
    "[]",
    "sent 12 records",
    record(1)[:60],
    record(1) + record(2),
    record(1) + " junk",
    f"[{record(1)}]",
    f"  {record(1)} ",
    record(1, ""),
    record(1, None),
    record(1, 17),
    record(1, "192.0.2.8", None),
    record(1, "192.0.2.9", "FAILED"),
    record(1, status=""),
    record(1, port="22"),
    record(1, port=22.5),
    record(1, port=2**63),
    record(1, port=-1),
    record(1, user=None, port=None),
    record(1, user="null"),
    record(1, user='ä"\\'),
    record(1, user=True, agent={"tags": [1]}, extra=[]),
    json.dumps({"status": "failed", "source_ip": "192.0.2.10"}),
    *[record(1, producer_ts=timestamp) for timestamp in INVALID_TIMESTAMPS],
]


def write_tables(output_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_tables():
    generators = (
        auth_events,
        sshd_lines,
        landing_lines,
        stream_batches,
        speed_state,
        source_verdicts,
        cluster_steps,
        cluster_nodes,
        load_tiers,
        metric_points,
        handler_logs,
    )
    return {
        generator.__name__: list(generator(random.Random(7)))
        for generator in generators
    }


def maybe_null(rng, value, non_null_weight):
    return rng.choice([value] * non_null_weight + [None])


def bursts(rng, base_second):
    """Return (second, source) failures covering the alert rule's boundaries near `base_second`."""
    patterns = [
        [0] * 50,
        [0] * 49,
        [-270] * 25 + [29.999] * 25,
        [-270.001] * 25 + [0] * 25,
        [-300] * 25 + [0] * 25,
        [0] * 60 + [300] * 60 + [630] * 60,
        [-1] * 49 + [0, 0, 1, 30, 250, 269.999, 270],
        [0] * 30 + [299.999] + [599.998] * 30,
        [step * 45 for step in range(-40, 40)],
        [round(rng.uniform(-900, 900), 3) for _ in range(330)],
        [rng.randrange(-600, 600, 10) for _ in range(230)],
    ]
    return [
        (base_second + offset, f"192.0.2.{octet}")
        for octet, offsets in enumerate(patterns, 1)
        for offset in offsets
    ]


def auth_events(rng):
    for base_second in (-2 * 86400, -86400, -3600):
        for second, source in bursts(rng, base_second):
            username = rng.choice(
                [*EDGE_CASE_USERNAMES, *[f"guess{i}" for i in range(14)]]
            )
            yield event(
                second, source, user=username, host=rng.choice(["gate", "Gate"])
            )
    for second in (-3600, -3599.999, 0, 0, 0.001):
        yield from (
            event(second, status="accepted", user=username)
            for username in ("root", None)
        )
    for timestamp in INVALID_TIMESTAMPS:
        yield timestamp, "192.0.2.2", "failed", None, None, "gate"
    for source in ("", "2001:db8::5", "999.0.2.1", "192.0.2.1\n", "1.2.3"):
        yield from (event(-5000, source, user=None) for _ in range(55))
    for status in ("", "FAILED", "failed ", "other", "invalid_user"):
        yield event(-90000, f"198.51.100.{len(status)}", status)
    chain_octets = rng.sample(range(100, 160), 60)
    for edge_id, edge in enumerate(zip(chain_octets, chain_octets[1:])):
        yield from (
            event(-7000, f"203.0.113.{octet}", user=f"link{edge_id}") for octet in edge
        )
    for num_sources in (5, 6, 9, 10):
        sources = [f"198.18.{num_sources}.{octet}" for octet in range(num_sources)]
        yield from (
            event(-7300, source, user=f"shared{num_sources}") for source in sources * 2
        )


def sshd_lines(rng):
    burst_lines = [
        (
            second,
            failed_line(source, f"{timestamp_at(second):%b %e %H:%M:%S}")
            + rng.choice(["", "\r"]),
        )
        for base_second in (-3600, -3330)
        for second, source in bursts(rng, base_second)
    ]
    messages = [
        "",
        "Accepted password for invalid user ann from 10.0.0.1 port 99999999999999999999",
        "Invalid user  bob from 10.0.0.2 port 5",
        "Failed password for invalid user  from 10.0.0.3 port 22",
        "Failed password for x from 10.0.0.4 port 1 from 10.0.0.5 port 2",
        "Failed password for y\tfrom\t10.0.0.6  port 7",
        "Failed password for z from 2001:db8::5 port 7",
        "Connection closed by 1234.5.6.7",
        "message repeated 0 times: [ Failed password for root from 10.0.0.7 port 22]",
        "message repeated 999999999 times: [ Failed password for root from 192.0.2.1 port 22]",
        "message repeated 1234567890 times: [ Failed password for root from 10.0.0.8 port 22]",
        "message repeated 2 times:authentication failure Failed password for a from 1.1.1.1 port 2",
        "so message repeated 2 times: [ Failed password for root from 10.0.0.9 port 22]",
    ]
    timestamps = [
        "Feb 29 04:05:06",
        "Dez 27 04:05:06",
        "Jan  2 24:61",
        "Jan 0 01:02:03",
        "Mar 1 1:2:3",
    ]
    edge_cases = [
        "",
        "\r",
        failed_line().replace("sshd", "cron"),
        *map(log_line, messages),
    ]
    edge_cases += [failed_line("10.0.1.1", timestamp) for timestamp in timestamps]
    for i, (second, line) in enumerate(
        burst_lines + [(-0.0005, line) for line in edge_cases * 3]
    ):
        yield i, f"gate/auth.log.{i % 2}", timestamp_at(second), line


def landing_lines(rng):
    object_keys = [
        "raw/2026/01/04/00/a",
        "raw/2026/01/04/00/b.gz",
        "raw/2026/01/04/00/.a.tmp",
        "raw/2026/01/04/01/_only",
        "raw/2026/01/04_$folder$",
        "raw/2026/01/03/23/a",
        "raw/_odd/a",
        "loose",
    ]
    for key in object_keys:
        valid_lines = [
            record(second, f"192.0.2.{second % 4}", "other") for second in range(9)
        ]
        lines = (
            EDGE_CASE_JSON + valid_lines
            if key.endswith("/a")
            else rng.sample(EDGE_CASE_JSON + valid_lines, 9)
        )
        yield from ((key, line_no, line) for line_no, line in enumerate(lines, 1))
    yield "raw/2026/01/02/00/blank", 1, " "


def stream_batches(rng):
    failures = bursts(rng, 0) + bursts(rng, 3600)
    delays = [1] * 8 + [200, 700]
    arrivals = [
        (second + rng.choice(delays), record(second, source) + "\n")
        for second, source in failures
    ]
    multiline_json = json.dumps(json.loads(record(5, "192.0.2.77")), indent=1)
    invalid_utf8 = record(1).encode().replace(b"root", b"\xff")
    edge_cases = [
        *EDGE_CASE_JSON,
        multiline_json,
        f"{record(1)}\n{record(2)}",
        invalid_utf8,
    ]
    payloads = [
        (second, payload(text))
        for second, text in arrivals + [(5, text) for text in edge_cases]
    ]
    payloads += [
        (6, text) for text in (None, "%%%", "QQ", "QQ  ", "QQ==\n", "Q===", "QQ==QQ==")
    ]
    payloads.sort(key=lambda item: item[0])

    stream_records = [
        (
            maybe_null(rng, sequence_no, 9),
            rng.choice(["a", "b", None]),
            maybe_null(rng, timestamp_at(second), 1),
            text,
        )
        for sequence_no, (second, text) in enumerate(payloads)
    ]
    batch_ids = iter(rng.sample(range(10_000), 10_000))
    start = 0
    while start < len(stream_records):
        end = min(start + rng.randrange(40), len(stream_records))
        handled_at = timestamp_at(
            payloads[max(end - 1, 0)][0] // 20 * 20 + rng.choice([20, 20.0005])
        )
        batch_records = stream_records[start:end] + [None] * (end % 7 == 0)
        for _ in range(rng.choice([1] * 9 + [2])):
            yield next(batch_ids), f"shard-{end % 2}", handled_at, batch_records
        start = end
    yield next(batch_ids), "idle", timestamp_at(9), []


def speed_state(rng):
    for octet in range(1, 30):
        source = f"192.0.2.{octet}"
        for bucket in (EPOCH - 330, EPOCH - 300, EPOCH - 45, EPOCH - 30, EPOCH):
            count = rng.choice([None, 1, 25])
            yield source, bucket, count, None, None, None, None, bucket + rng.choice(
                [30, 360]
            )
        for start in rng.sample(
            [EPOCH - 3600, EPOCH - 3570, EPOCH - 270, EPOCH - 240], 2
        ):
            row_type = rng.choice(["alert"] * 5 + [None, "Alert"])
            window_start = maybe_null(rng, start, 5)
            count = rng.choice([None, 0, 50, 50, 70])
            first_ts = rng.choice([None, stamp(-1)])
            yield source, ALERT_KEY_OFFSET + start, None, row_type, window_start, count, first_ts, start + 3600


def source_verdicts(rng):
    for octet in range(2, 250):
        verdict = rng.choice(["attacker", "benign", "benign", "benign", None, "Benign"])
        yield f"192.0.2.{octet}", verdict, timestamp_at(rng.randrange(10) * 86400)


def cluster_steps(rng):
    for step_id in range(600):
        name = rng.choice(
            ["exp1-n{}-run{}"] * 8 + ["exp1-n0{}-run0{}-again", "x exp1-n{}-run{}"]
        )
        start = rng.randrange(0, 14400, 600)
        timestamps = [
            maybe_null(rng, timestamp_at(start + offset), 12)
            for offset in (0, rng.choice([0, 600, -600]))
        ]
        output = (
            f"records aggregated  : {rng.choice([48250000, 7, 10**20, ''])}\n"
            f"ELAPSED_SECONDS: {rng.choice([0, 12, 12.5, 'n/a', rng.randrange(999) / 8])}\n"
        )
        stdout = rng.choice([output] * 8 + [None, output + "ELAPSED_SECONDS: 1"])
        name = name.format(rng.randrange(4), rng.randrange(3))
        yield step_id, step_id % 4, name, "DONE", *timestamps, stdout


def cluster_nodes(rng):
    for node_id in range(45):
        timestamps = [
            rng.choice([timestamp_at(rng.randrange(0, 14400, 1800))] * 3 + [None])
            for _ in range(3)
        ]
        yield node_id, node_id % 3, rng.choice(
            ["CORE", "CORE", "TASK", "core"]
        ), *timestamps


def load_tiers(rng):
    for tier_id in range(24):
        start = rng.randrange(0, 1200, 10)
        end = start + rng.choice([0, 180, 180, 100_000, -100, -500])
        rate = rng.choice([1, 100])
        hold_seconds = rng.choice([0, 120, 180])
        yield tier_id, tier_id % 4, rate, hold_seconds, timestamp_at(
            start
        ), timestamp_at(end)
    yield from (
        (tier_id, 1, 100, tier_id, timestamp_at(300), timestamp_at(480))
        for tier_id in (24, 25)
    )


def metric_points(rng):
    iterator_age_metric = "GetRecords.IteratorAgeMilliseconds"
    metric_names = [
        "IncomingRecords",
        "Duration",
        iterator_age_metric,
        "Errors",
        "duration",
    ]
    for _ in range(900):
        deployment = rng.randrange(3)
        value = rng.choice(
            [None, float("nan"), float("-inf"), 0.0, -2.5, rng.randrange(400) / 4]
        )
        timestamp = timestamp_at(rng.randrange(-100, 1500, 10))
        yield deployment, rng.choice(
            metric_names
        ), timestamp, value and value * deployment


def handler_logs(rng):
    fields = [
        "processed",
        "counted_failed",
        "ddb_calls",
        "ddb_calls_before_optimisation",
    ]
    fields += ["lag_ms_p50", "lag_ms_p95", "lag_ms_max"]
    for _ in range(500):
        values = [rng.randrange(-5, 300)] * 8 + [
            0,
            rng.randrange(99) + 0.5,
            "7",
            None,
            True,
        ]
        summary = json.dumps(
            {name: rng.choice(values) for name in fields if rng.random() < 0.95}
        )
        message = rng.choice(
            [summary] * 6 + [summary[:-1], summary + summary, "REPORT", ""]
        )
        yield rng.randrange(3), timestamp_at(rng.randrange(-100, 1500, 10)), message
    yield 9, timestamp_at(0), "REPORT"
