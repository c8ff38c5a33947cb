"""Default query parameters describing the snapshot in a data directory."""

from datetime import UTC, date, datetime

# Cutoff between historical and streaming data.
NOW = int(datetime(2026, 1, 5, tzinfo=UTC).timestamp())
LAST_BATCH_RUN = NOW - 3600
LAST_DAY = date(2026, 1, 4)

# Train/test split for the reputation model: verdicts from this time on are held out for testing.
HELD_OUT_FROM = datetime(2026, 1, 12, tzinfo=UTC)

# Expected input record count for every scaling test run.
BENCHMARK_RECORDS = 48_250_000
