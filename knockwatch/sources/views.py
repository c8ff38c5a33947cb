"""The materialized per-source view, either fully rebuilt or incrementally updated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.schemas import BATCH_VIEW_SCHEMA, COUNT_COLUMNS
from knockwatch.sources.filesystem import FileSystem
from knockwatch.sources.increments import IncrementalTable, TableLayout
from knockwatch.sources.scratch import RotatingScratchTables
from knockwatch.sources.versions import VersionedOutput

VIEW = TableLayout(
    BATCH_VIEW_SCHEMA,
    keys=("source_ip",),
    combine={
        **dict.fromkeys(COUNT_COLUMNS, F.sum),
        "first_seen": F.min,
        "last_seen": F.max,
    },
)

# The index is sorted by hash bucket, so a lookup reads only the Parquet pages of matching buckets.
_NUM_HASH_BUCKETS = 4096


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the view at `path`, one row per source, unaffected by later rebuilds."""
    incremental_table = IncrementalTable(spark, path, VIEW)
    if not incremental_table.is_new():
        return incremental_table.read()
    return spark.read.schema(BATCH_VIEW_SCHEMA).parquet(
        resolve_view_folder(spark, path)
    )


def resolve_view_folder(spark: SparkSession, path: str) -> str:
    """Return the data folder of a fully rebuilt view: its current version, or `path` itself."""
    folder = VersionedOutput(spark, path).current() or path
    if not FileSystem(spark, folder).names(folder, "*.parquet"):
        raise FileNotFoundError(f"{path} holds no complete view")
    return folder


class SourceIndex:
    """An index of `select_subset(view)`, bucketed by source and built once per view version."""

    def __init__(
        self, spark: SparkSession, select_subset: Callable[[DataFrame], DataFrame]
    ):
        self._wanted = select_subset
        self._copies = RotatingScratchTables(spark, "index")
        self._files: set[str] | None = None

    def follow(self, view: DataFrame) -> bool:
        """Rebuild `rows` if `view` is a new version, and return whether it was rebuilt."""
        input_files = set(view.inputFiles())
        if input_files and input_files == self._files:
            return False
        bucketed_df = (
            self._wanted(view)
            .withColumn("shelf", _source_hash_bucket())
            .orderBy("shelf")
        )
        self.rows, self._files = self._copies.stage(bucketed_df), input_files
        return True

    def rows_of(self, sources: DataFrame) -> DataFrame:
        """Look up the indexed rows for the `source_ip` values in `sources`."""
        buckets = sources.agg(F.collect_set(_source_hash_bucket())).first()[0]
        candidates_df = self.rows.filter(
            f"shelf IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        return candidates_df.join(sources, "source_ip", "left_semi").drop("shelf")

    def close(self) -> None:
        """Delete the index's scratch table."""
        self._files = None
        self._copies.close()


def _source_hash_bucket() -> Column:
    return F.pmod(F.hash("source_ip"), F.lit(_NUM_HASH_BUCKETS))
