"""Persistent tracking of a consumer's stream time."""

from pyspark.sql import SparkSession

from knockwatch.sources.filesystem import FileSystem, join


class MonotonicClock:
    """Tracks the maximum timestamp reported up to each step in marker files at `path`.

    The value never decreases, and a step replayed after a restart sees the same timestamps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = FileSystem(spark, path)

    def before(self, step: int) -> int | None:
        """Return the maximum timestamp reported before `step`, or None if there is none."""
        prior_steps = [saved_step for saved_step in self._steps() if saved_step < step]
        return (
            int(self._files.read_marker(join(self._path, str(prior_steps[-1]))))
            if prior_steps
            else None
        )

    def advance(self, step: int, timestamp: int | None) -> int | None:
        """Record a step's latest `timestamp`, if any, and return the resulting clock value."""
        current = self.before(step + 1)
        if (
            timestamp is None
            or current is not None
            and current >= timestamp
            or step in self._steps()
        ):
            return current
        self._files.claim(join(self._path, str(step)))
        self._files.write_marker(self._path, str(step), str(timestamp))
        for saved_step in self._steps()[:-2]:
            self._files.discard(join(self._path, str(saved_step)))
        return timestamp

    def _steps(self) -> list[int]:
        return sorted(map(int, self._files.names(self._path)))
