"""Helpers for running Arrow UDFs over text while limiting Python worker memory.

Workers are reused across tasks and allocators retain freed memory, so an executor would otherwise
hold on to the peak allocation of each operator. These wrappers release unused memory at the end of
every task.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

Batches = Iterator[pa.RecordBatch]

# A task holds several copies of a batch, so override Spark's default unless the session sets a size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_column_batches(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    column: Column,
) -> Column:
    """Return a column expression for `df` that applies `func` to each Arrow batch of `column`."""

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        _release_memory()

    _limit_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(wrapper, return_type).asNondeterministic()(column)


def with_mapped_columns(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], schema_ddl: str, column: Column
) -> DataFrame:
    """Apply `func` to `column` and expand the resulting structs into the columns in `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    struct_col_name = schema.names[0]
    fields = {name: F.col(struct_col_name)[name] for name in schema.names}
    return df.withColumn(
        struct_col_name, map_column_batches(df, func, schema, column)
    ).withColumns(fields)


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
