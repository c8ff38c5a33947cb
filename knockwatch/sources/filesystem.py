"""File metadata operations for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_GLOB_SYNTAX = re.compile(r"[*?\[\]{}\\]")
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*")


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return _GLOB_SYNTAX.sub(r"\\\g<0>", path)


class FileSystem:
    """Hadoop file system wrapper for `location`. Handles paths and small markers, never rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def first_bytes(self, path: str, count: int) -> bytes:
        """Read the first `count` bytes of `path`, or of a non-hidden, non-empty file under it."""
        if self.is_file(path):
            with closing(self._fs.open(self._path(path))) as stream:
                return bytes(stream.readNBytes(count))
        entries = self.exists(path) and self._fs.listStatusIterator(self._path(path))
        while entries and entries.hasNext():
            name = entries.next().getPath().getName()
            if not _HIDDEN_NAME_PATTERN.fullmatch(name) and (
                header := self.first_bytes(join(path, name), count)
            ):
                return header
        return b""

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the sorted names in `folder` matching glob `pattern`, except those Spark ignores."""
        entries = (
            self._fs.globStatus(self._path(join(escape_glob(folder), pattern))) or []
        )
        entry_names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in entry_names if not _HIDDEN_NAME_PATTERN.fullmatch(name)
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fail if `target` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_marker(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_marker(self, folder: str, name: str, text: str) -> None:
        """Atomically create a small marker file; fail if it already exists."""
        temp_path = join(folder, f"_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, join(folder, name))

    def claim(self, folder: str) -> str:
        """Register an output `folder` as owned by this instance if it does not exist yet."""
        if not self.exists(folder):
            self._made.add(folder)
        return folder

    def claim_unique(self, parent: str, prefix: str) -> str:
        """Generate a unique path under `parent` and `claim` it."""
        return self.claim(join(parent, f"{prefix}_{uuid.uuid4().hex}"))

    def discard(self, folder: str) -> None:
        """Delete `folder` if this instance claimed it; otherwise do nothing."""
        if folder in self._made:
            self._made.remove(folder)
            self._fs.cancelDeleteOnExit(self._path(folder))
            self._fs.delete(self._path(folder), True)

    def discard_at_exit(self, folder: str) -> None:
        """Like `discard`, but defer deletion until the Spark application exits."""
        if folder in self._made:
            self._fs.deleteOnExit(self._path(folder))
