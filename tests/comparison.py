"""Helpers for comparing DataFrame results with DuckDB reference queries on the same tables."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from knockwatch.queries.catalog import discover_queries
from knockwatch.schemas import TABLE_SCHEMAS


def get_reference_sql(name):
    """Return the DuckDB reference SQL for the named query, or None if it has none."""
    sql_module = importlib.import_module(f"{discover_queries()[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def expected_table(name, data_dir):
    return connect_duckdb(data_dir).sql(get_reference_sql(name)).to_arrow_table()


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_same_value, got, wanted)
        ), f"{got} is not {wanted}"


def _columns(table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    sort_indices = [
        i for i, dtype in enumerate(table.schema.types) if dtype != pa.float64()
    ]
    return sorted(zip(*columns), key=lambda row: repr([row[i] for i in sort_indices]))


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
