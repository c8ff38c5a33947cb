"""Versioned outputs that can be replaced without affecting concurrent readers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from knockwatch.sources.filesystem import FileSystem, join

_VERSION_PREFIX = "version-"
_COMPLETE = "_COMPLETE"


class VersionedOutput:
    """An output at `path` that stores each version in a separate folder.

    A version is committed by its completion marker and is immutable afterwards, so readers always
    see a consistent snapshot. An instance deletes the versions it wrote once two newer ones are
    committed; versions from earlier runs are retained and listed by `outdated`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystem(spark, path)

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        return next(self._complete(), None)

    def outdated(self) -> list[str]:
        """List all but the latest two committed versions; the previous one may still be in use."""
        return list(self._complete())[2:]

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a folder to write to, and commit it as the current version on success."""
        for name in self._files.names(self.path):
            if not name.startswith((_VERSION_PREFIX, "part-")):
                raise FileExistsError(
                    f"{self.path} holds {name}, which is no earlier output"
                )
        versions = (
            int(name.removeprefix(_VERSION_PREFIX).partition("_")[0])
            for name in self._names()
        )
        folder = self._files.claim_unique(
            self.path, f"{_VERSION_PREFIX}{max(versions, default=0) + 1:010}"
        )
        yield folder
        self._files.write_marker(folder, _COMPLETE, "")
        for outdated_folder in self.outdated():
            self._files.discard(outdated_folder)

    def _names(self) -> list[str]:
        return self._files.names(self.path, f"{_VERSION_PREFIX}*")

    def _complete(self) -> Iterator[str]:
        newest_first = (join(self.path, name) for name in reversed(self._names()))
        return (
            folder
            for folder in newest_first
            if self._files.exists(join(folder, _COMPLETE))
        )
