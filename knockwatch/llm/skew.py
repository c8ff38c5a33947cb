"""Salted joins and row numbering for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.operators.windows import with_running_sum


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Return a hash of `columns` modulo the session's number of shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions))


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *salt_cols: str
) -> DataFrame:
    """Left-join `lookup_df`, which must have one row per `join_key`, using a salted join.

    Rows are salted by `salt_cols` to spread hot keys across tasks. Each lookup row is replicated
    only for the salt values that occur with its key.
    """
    salted_df = df.withColumn("salt", salt(df, *salt_cols))
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def with_position(
    df: DataFrame, partition_key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, a consecutive zero-based row number within each `partition_key`.

    The order is pseudorandom, based on a hash of `id_cols`, and is reproducible for a given number
    of shuffle partitions. Ties on `id_cols` are broken arbitrarily.
    """
    salt_col = salt(df, *id_cols)
    prepared_df = df.withColumns(
        {"one": F.lit(1), "tie": F.monotonically_increasing_id()}
    )
    numbered_df = with_running_sum(
        prepared_df, [partition_key], [*id_cols, "tie"], salt_col, "one"
    )
    return numbered_df.select(*df.columns, (F.col("running") - 1).alias("position"))
