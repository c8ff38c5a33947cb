"""Incremental Parquet tables that store each increment in a separate folder (merge-on-read).

Plain Parquet has no MERGE, so increments are stored as partial aggregates and merged at read time.
Write cost therefore scales with the increment rather than the table. A folder is committed once
Spark writes its `_SUCCESS` marker: readers never see a partial increment, and retrying a step is
idempotent. A table supports one writer at a time and any number of readers.
Compaction and expiry only touch completed steps, so the writer may run them in another thread.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knockwatch.functions.columns import alias_columns
from knockwatch.functions.times import DAY, floor_div
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.outputs import rebalance_for_write, observe_metrics

# Time slot length. Timestamped rows store their slot number so reads can skip files and pages.
SLOT_SECONDS = 300

# Compaction fan-in: this many steps merge into one folder, and this many of those into a final one.
ROLL_UP_STEPS = 16

# Override cluster defaults: always overwrite an incomplete attempt and write a success marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def newest(column: str) -> Column:
    """Merge rule that selects the latest non-null value by step."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_step")))


def get_slots_within_margin(
    slots: Collection[int], margin: int, offset: int = 0
) -> set[int]:
    """Return the slots within `margin` seconds of `slots` shifted by `offset` seconds."""
    shifts = range(
        (offset - margin) // SLOT_SECONDS, (offset + margin - 1) // SLOT_SECONDS + 2
    )
    return {slot + shift for slot in slots for shift in shifts}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key columns, and the aggregate used to merge each non-key column.

    Without `combine` rules the table is append-only. `time` names an epoch-seconds column that is
    determined by the keys; if set, files are partitioned by its day and sorted by its time slot.
    """

    schema: str
    keys: tuple[str, ...] = ()
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    time: str | None = None

    def combined(self, changes: DataFrame) -> DataFrame:
        """Aggregate `changes` to one row per key."""
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.combine.items()
        ]
        return changes.groupBy(*self.keys).agg(*agg_exprs)


@dataclass(frozen=True)
class Increment:
    """The rows written by one step, with their count, time slots and requested metrics."""

    rows: DataFrame
    size: int
    slots: list[int]
    figures: dict[str, Any]


class _Folder(NamedTuple):
    """A folder containing steps `first` through `last`. Folders sort in write order."""

    last: int
    revision: int
    first: int

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        _, first, _, last, _, revision = name.split("-")
        return cls(int(last), int(revision), int(first))

    @classmethod
    def covering(cls, folders: "list[_Folder]") -> "_Folder":
        return cls(folders[-1].last, folders[-1].revision + 1, folders[0].first)

    @property
    def name(self) -> str:
        return f"steps-{self.first}-to-{self.last}-rev-{self.revision}"


class IncrementalTable:
    """A merge-on-read table at `path`, empty until its first step. Steps increase from 0."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self._files = FileSystem(spark, path)
        self._marked: set[str] = set()
        # Committed folders are immutable, so their metadata is safe to cache.
        self._days: dict[_Folder, set[str]] = {}
        self._deadlines: dict[_Folder, int | None] = {}
        self._earliest: dict[_Folder, int | None] = {}

    def read(self, slots: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, one per key, optionally filtered to the given time `slots`."""
        return self._rows(self._current(), slots)

    def is_new(self) -> bool:
        """Return True if no step has been committed yet."""
        return not self._complete()

    def next_step(self) -> int:
        """Return the step number after the last committed one."""
        return max((folder.last + 1 for folder in self._complete()), default=0)

    def rows_of(self, step: int) -> DataFrame:
        """Return the rows added by `step`, which must be the latest step."""
        return self._rows([_Folder(step, 0, step)])

    def has_before(self, step: int) -> bool:
        """Return whether any step before `step` has been committed."""
        return any(folder.first < step for folder in self._complete())

    def slots_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct time slots of `rows`, based on this table's time column."""
        return rows.agg(self._distinct_slots()).first()[0]

    def add(self, rows: DataFrame, step: int, **figures: Column) -> Increment:
        """Upsert `rows`, which must have unique keys, unless `step` is already committed."""
        return self._write_once(rows, _Folder(step, 0, step), figures)

    def add_absent(
        self, rows: DataFrame, step: int, slots: Collection[int]
    ) -> Increment:
        """Insert the rows whose key does not exist yet. All `rows` must fall within `slots`."""
        if self.has_before(step):
            existing_df = self.read(slots)
            join_condition = [
                rows[key].eqNullSafe(existing_df[key]) for key in self.layout.keys
            ]
            rows = rows.join(existing_df, join_condition, "left_anti")
        return self.add(rows, step)

    def replace(self, rows: DataFrame, step: int) -> Increment:
        """Overwrite the table with `rows`, unless `step` is already committed."""
        self._discard_superseded()
        return self._write_once(rows, _Folder(step, 0, 0), {})

    def retain(self, condition: Column) -> int:
        """Delete any rows that do not match `condition` and return the remaining row count."""
        folders = self._current()
        total, remaining = (
            self._rows(folders).agg(F.count("*"), F.count_if(condition)).first()
        )
        if remaining < total:
            self._rewrite(folders, condition)
            self._discard_superseded()
        return remaining

    def expire(self, deadline: Column, now: int, before_step: int) -> None:
        """Expire earlier folders whose rows are all past `deadline`, without rewriting data."""

        def is_expired(folder: _Folder) -> bool:
            if folder not in self._deadlines:
                self._deadlines[folder] = (
                    self._rows([folder]).agg(F.max(deadline)).first()[0]
                )
            return (self._deadlines[folder] or 0) <= now

        earlier = [folder for folder in self._current() if folder.last < before_step]
        for expired, folders in [
            (key, list(group)) for key, group in groupby(earlier, is_expired)
        ]:
            if expired and any(
                self._deadlines[folder] is not None for folder in folders
            ):
                tombstone = _Folder.covering(folders)
                self._deadlines[tombstone] = None
                self._files.write_marker(
                    self._files.claim(self._path_of(tombstone)), "_SUCCESS", ""
                )

    def trim(self, cutoff: int, before_step: int) -> None:
        """Delete rows older than `cutoff` from earlier steps and reclaim their storage.

        Folders after the last one containing such a row are not rewritten.
        """

        def has_stale_rows(folder: _Folder) -> bool:
            if folder not in self._earliest:
                (self._earliest[folder],) = (
                    self._rows([folder]).agg(F.min(time_col)).first()
                )
            return (
                self._earliest[folder] is not None and self._earliest[folder] < cutoff
            )

        time_col = F.col(self.layout.time)
        earlier = [folder for folder in self._current() if folder.last < before_step]
        while earlier and not has_stale_rows(earlier[-1]):
            earlier.pop()
        if earlier:
            self._rewrite(earlier, time_col >= cutoff)
        self._discard_superseded()

    def roll_up(self, before_step: int) -> None:
        """Compact the folders of each completed step range. A row is rewritten at most twice."""
        self._discard_superseded()
        for span in (ROLL_UP_STEPS**2, ROLL_UP_STEPS):
            groups = groupby(
                self._current(), lambda item: (item.first // span, item.last // span)
            )
            for (_, span_index), folders in [
                (key, list(group)) for key, group in groups
            ]:
                if len(folders) > 1 and (span_index + 1) * span <= before_step:
                    self._rewrite(folders, F.lit(True))

    def superseded(self) -> list[str]:
        """Return the paths of folders that are superseded by a later one and no longer read."""
        committed = self._complete()
        current = set(_drop_superseded_folders(committed))
        return [self._path_of(folder) for folder in committed if folder not in current]

    def _path_of(self, folder: _Folder) -> str:
        return join(self.path, folder.name)

    def _complete(self) -> list[_Folder]:
        """List the committed folders. Success markers are cached once found."""
        committed_names = self._marked = {
            name
            for name in self._files.names(self.path, "steps-*")
            if name in self._marked
            or self._files.exists(join(self.path, name, "_SUCCESS"))
        }
        return sorted(map(_Folder.parse, committed_names))

    def _current(self) -> list[_Folder]:
        return _drop_superseded_folders(self._complete())

    def _days_in(self, folder: _Folder) -> set[str]:
        if (days := self._days.get(folder)) is None:
            days = self._days[folder] = set(self._files.names(self._path_of(folder)))
        return days

    def _rows(
        self, folders: list[_Folder], slots: Collection[int] | None = None
    ) -> DataFrame:
        paths = list(map(self._path_of, folders))
        if slots is not None:
            days = {f"_day={slot * SLOT_SECONDS // DAY}" for slot in slots}
            matches = (
                (path, days & self._days_in(folder))
                for path, folder in zip(paths, folders)
            )
            paths = [
                join(path, day)
                for path, matched_days in matches
                for day in matched_days
            ]
        reader = self.spark.read.schema(
            f"{self.layout.schema}, _step bigint, _slot bigint"
        )
        rows = reader.parquet(*paths, recursiveFileLookup=True)
        if slots:
            rows = rows.filter(_build_slot_range_filter(slots))
        if len(folders) > 1 and self.layout.combine:
            rows = self.layout.combined(rows)
        return rows.select(*self._schema.names)

    def _write_once(
        self, rows: DataFrame, folder: _Folder, figures: Mapping[str, Column]
    ) -> Increment:
        committed = self._complete()
        if committed and folder.last < committed[-1].last:
            raise ValueError(
                f"{self.path} is at step {committed[-1].last}, past {folder.last}"
            )
        figures = {**figures, "_size": F.count("*"), "_slots": self._distinct_slots()}
        if folder in committed:
            metrics = (
                self._rows([folder]).agg(*alias_columns(**figures)).first().asDict()
            )
        else:
            metrics = self._write(rows, folder, figures)
        return Increment(
            self._rows([folder]), metrics.pop("_size"), metrics.pop("_slots"), metrics
        )

    def _write(
        self, rows: DataFrame, folder: _Folder, figures: Mapping[str, Column]
    ) -> dict[str, Any]:
        rows = rows.to(self._schema).withColumn(
            "_step", F.lit(folder.last).cast("bigint")
        )
        if self.layout.time:
            periods = {"_day": self._period(DAY), "_slot": self._period(SLOT_SECONDS)}
            rows = rows.withColumns(periods).sortWithinPartitions(*periods)
        observed_df, get_metrics = observe_metrics(rows, figures)
        path = self._files.claim(self._path_of(folder))
        writer = observed_df.write.options(**_WRITE_OPTIONS).mode("overwrite")
        writer.parquet(path, partitionBy="_day" if self.layout.time else None)
        return dict(get_metrics())

    def _period(self, seconds: int) -> Column:
        return (
            floor_div(F.col(self.layout.time), seconds)
            if self.layout.time
            else F.lit(0)
        )

    def _distinct_slots(self) -> Column:
        """Collect the distinct time slots: at most 288 per day, regardless of row count."""
        return F.collect_set(self._period(SLOT_SECONDS))

    def _rewrite(self, folders: list[_Folder], condition: Column) -> None:
        rows = (
            self._rows(folders).filter(condition).withColumn("_day", self._period(DAY))
        )
        rebalanced_df = (
            rebalance_for_write(rows, "_day")
            if self.layout.time
            else rebalance_for_write(rows)
        )
        self._write(rebalanced_df, _Folder.covering(folders), {})

    def _discard_superseded(self) -> None:
        """Evict all superseded folders from the caches and delete those written by this run."""
        for path in self.superseded():
            self._files.discard(path)
            for cache in (self._days, self._deadlines, self._earliest):
                cache.pop(_Folder.parse(path.rpartition("/")[2]), None)


def _drop_superseded_folders(folders: list[_Folder]) -> list[_Folder]:
    """Return the folders not superseded by a later one. `folders` must be sorted."""
    current: list[_Folder] = []
    for folder in folders:
        while current and current[-1].last >= folder.first:
            current.pop()
        current.append(folder)
    return current


def _build_slot_range_filter(slots: Collection[int]) -> str:
    """Build a SQL predicate with one range condition per group of consecutive `slots`."""
    groups = groupby(enumerate(sorted(slots)), lambda pair: pair[1] - pair[0])
    ranges = ([slot for _, slot in group] for _, group in groups)
    return " OR ".join(
        f"_slot >= {group[0]} AND _slot <= {group[-1]}" for group in ranges
    )
