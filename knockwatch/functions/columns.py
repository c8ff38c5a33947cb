"""General-purpose helpers for building column lists and aggregates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so they are evaluated once per row.

    Spark pushes a filter below a projection by inlining the projected expression, so a parse
    referenced by three filters runs four times. Filters on a generator's output cannot be pushed
    down, so the columns are passed through a single-row generator.
    """
    return rows.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def top_label_by_count(count_col: str, label_col: str) -> Column:
    """Return the non-null label with the highest count, breaking ties by smallest label."""
    sort_key = F.struct((-F.col(count_col)).alias("deficit"), label_col)
    return F.min(F.when(F.col(label_col).isNotNull(), sort_key))[label_col]


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")
