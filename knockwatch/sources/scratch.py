"""Intermediate results materialized to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.outputs import observe_metrics


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    parent = get_shared_folder(spark)
    fs = FileSystem(spark, parent)
    folder = fs.claim_unique(parent, f"knockwatch_{label}")
    fs.make_folder(folder)
    fs.discard_at_exit(folder)
    return folder


def stage_with_metrics(
    rows: DataFrame, label: str, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return the metrics in `figures`, collected during the write."""
    path = join(create_scratch_folder(rows.sparkSession, label), "rows")
    observed_df, get_metrics = observe_metrics(rows, figures)
    observed_df.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), get_metrics()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back, truncating the lineage."""
    return stage_with_metrics(rows, label)[0]


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `stage`, but delete the scratch table when the block exits. Use for repeated work."""
    parent = get_shared_folder(rows.sparkSession)
    fs = FileSystem(rows.sparkSession, parent)
    path = fs.claim_unique(parent, f"knockwatch_{label}")
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        fs.discard(path)


class RotatingScratchTables:
    """Scratch tables for iterative work: each is deleted as soon as the next one is written."""

    def __init__(self, spark: SparkSession, label: str):
        self._parent = get_shared_folder(spark)
        self._label = f"knockwatch_{label}"
        self._files = FileSystem(spark, self._parent)
        self._latest = ""

    def stage(self, rows: DataFrame) -> DataFrame:
        """Like the module-level `stage`; `rows` may be derived from the previous table."""
        path = self._files.claim_unique(self._parent, self._label)
        rows.write.parquet(path)
        self._files.discard_at_exit(path)
        self.close()
        self._latest = path
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        """Delete the latest table now instead of at application exit."""
        self._files.discard(self._latest)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for multiple actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
