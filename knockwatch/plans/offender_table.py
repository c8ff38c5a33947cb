"""Expose the batch view to SQL users as an external table in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from knockwatch.operators import ranking, reputation
from knockwatch.schemas import BATCH_VIEW_SCHEMA
from knockwatch.settings import MIN_FAILED
from knockwatch.sources.filesystem import FileSystem
from knockwatch.sources.views import resolve_view_folder

DATABASE, TABLE = "knockwatch", "batch_view"


def register_view(
    spark: SparkSession,
    location: str,
    database: str = DATABASE,
    table: str = TABLE,
    database_location: str | None = None,
) -> str:
    """Register an external table over a fully written view and return its qualified name.

    An existing table must point to the view at `location`, and is updated to its current version.
    A new database is created at `database_location`, which defaults to the warehouse directory.
    """
    fs = FileSystem(spark, location)
    version_uri = fs.uri(resolve_view_folder(spark, location))
    name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
    location_clause = (
        f"LOCATION {_quote_literal(database_location)}" if database_location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, version_uri, "parquet", StructType.fromDDL(BATCH_VIEW_SCHEMA)
        )
        return name
    location_row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
    )
    table_uri = fs.uri(location_row.data_type) if location_row else ""
    if fs.uri(location) not in (table_uri, table_uri.rpartition("/")[0]):
        raise ValueError(f"{name} already exists and does not lie at {location}")
    if table_uri != version_uri:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(version_uri)}")
    spark.catalog.refreshTable(name)
    return name


def get_top_offenders(
    spark: SparkSession, table: str, min_failed: int = MIN_FAILED, limit: int = 1000
) -> DataFrame:
    """Return the top `limit` offenders from a registered view, ranked."""
    offenders = reputation.offenders(spark.table(table), min_failed)
    return ranking.top(offenders, reputation.offender_sort_order(), limit)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
