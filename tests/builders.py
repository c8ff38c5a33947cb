"""Test data builders. All addresses, names and log lines are synthetic."""

import base64
import gzip
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2026, 1, 5, tzinfo=UTC)
EPOCH = int(START.timestamp())


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def stamp(seconds):
    """Return a valid `producer_ts` for the given number of seconds after START."""
    return (
        timestamp_at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def event(seconds, source="192.0.2.1", status="failed", user="root", host="gate"):
    return stamp(seconds), source, status, user, 22, host


def record(seconds, source="192.0.2.1", status="failed", **changes):
    fields = {"producer_ts": stamp(seconds), "source_ip": source, "status": status}
    return json.dumps({**fields, "user": "root", "port": 22, "host": "gate", **changes})


def payload(content):
    return base64.b64encode(
        content if isinstance(content, bytes) else content.encode()
    ).decode()


def batch(batch_id, handled_seconds, *texts, shard="shard-0"):
    """Build a stream_batches row with one record per text, arriving a second before processing."""
    records = [
        (
            batch_id * 1000 + index,
            "key",
            timestamp_at(handled_seconds - 1),
            payload(text + "\n"),
        )
        for index, text in enumerate(texts)
    ]
    return batch_id, shard, timestamp_at(handled_seconds), records


def log_line(message, clock="Dec 10 06:55:46"):
    return f"{clock} gate sshd[24200]: {message}"


def failed_line(source="192.0.2.1", clock="Dec 10 06:55:46"):
    return log_line(f"Failed password for root from {source} port 22 ssh2", clock)


def arrow_table(rows, schema):
    fields = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        [pa.array(values, field.type) for values, field in zip(columns, fields)], fields
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def rows_of(df, *columns):
    """Collect a DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_lines(path, lines, line_ending="\n"):
    """Write a text file, gzipped if its suffix is `.gz`, and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_ending for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def read_output_lines(folder):
    """Read the lines of all Spark part files under `folder`, in path order."""
    files = sorted(Path(folder).rglob("part-*"))
    return [line for file in files for line in file.read_text().split("\n")[:-1]]


def fingerprint(folder):
    """Map the path of every file under `folder` to its contents."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def mutate_text(rng, text, snippets):
    """Apply up to three random edits to `text`, deleting characters or splicing in `snippets`."""
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *snippets])
            + text[index + rng.choice([0, 1, 1, 9]) :]
        )
    return text
