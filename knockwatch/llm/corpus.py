"""Corpus table schemas and column expressions shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named corpus table from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> list[Column]:
    """Return the non-null key (`id`, `text_hash`), which disambiguates a null or reused `doc_id`."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty(), F.isnull("doc_id")).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. Spark's casts to and from string are lossless."""
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")
