"""Batch and streaming readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from knockwatch.schemas import ALERTS_SCHEMA, TABLE_SCHEMAS
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.versions import VersionedOutput

_PARQUET_MAGIC = b"PAR1"
_MAX_TRIGGER_BYTES_PER_CORE = 512 << 20

# By default a stream ignores a file that is a week older than the newest, such as a rotated log.
_UNLIMITED_FILE_AGE = "36500d"


class FormatError(ValueError):
    """Raised when an input does not have the format or schema that a job expects."""


def table_path(data_dir: str, table: str) -> str:
    return join(data_dir, f"{table}.parquet")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet by its magic bytes, falling back to the extension if `path` has no files."""
    header = FileSystem(spark, path).first_bytes(path, len(_PARQUET_MAGIC))
    return header == _PARQUET_MAGIC if header else path.rstrip("/").endswith(".parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder as `table`, raising `FormatError` if columns are missing."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    if FileSystem(spark, path).first_bytes(path, 1):
        actual_columns = spark.read.parquet(path).columns
        if missing := [name for name in df.columns if name not in actual_columns]:
            raise FormatError(
                f"{path} is no table of {table}: it lacks {', '.join(missing)}"
            )
    return df


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table of backfilled alerts."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(
        VersionedOutput(spark, path).current() or path
    )


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet file or a growing folder using the schema of `table`."""
    reader = rate_limited_reader(spark, files_per_trigger).schema(TABLE_SCHEMAS[table])
    return reader.parquet(as_stream_path(spark, path))


def rate_limited_reader(
    spark: SparkSession, files_per_trigger: int | None
) -> DataStreamReader:
    """Build a reader that caps each trigger by file count, or by bytes (a few waves of tasks)."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _MAX_TRIGGER_BYTES_PER_CORE)


def as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept folders and globs."""
    fs = FileSystem(spark, path)
    if not fs.is_file(path):
        return path
    folder, _, name = fs.uri(path).rpartition("/")
    return f"{folder}/{{{name}}}"
