"""Exact deduplication of a growing folder of documents using stateful streaming.

Texts are duplicates if they match after removing ASCII whitespace. For every digest seen, the
stream stores the id and location (file and row) of its first document in RocksDB, with no TTL. The
state holds no text: when a digest recurs, both documents are fetched by location and compared in
full, so even a hash collision cannot drop a document.
"""

from collections.abc import Callable
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch.llm.corpus import text_or_empty
from knockwatch.llm.skew import lookup, salt
from knockwatch.session import overridden
from knockwatch.sources.filesystem import FileSystem, join, escape_glob
from knockwatch.sources.scratch import create_scratch_folder, staged
from knockwatch.sources.tables import as_stream_path

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_SCHEMA = "struct<file: string, row: bigint>"
_ARRIVAL_SCHEMA = (
    f"doc_id bigint, n_chars int, digest binary, locator {_LOCATOR_SCHEMA}, "
    f"origin_id bigint, origin {_LOCATOR_SCHEMA}, variant string"
)

# Store state on disk without preallocation, with a fixed-size cache per executor.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query that processes all input in one micro-batch does not need to keep its state stores open.
_UNLOAD_ON_COMMIT_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def normalised_text() -> Column:
    """Return `text` with all ASCII whitespace removed, or an empty string if it is null."""
    return F.regexp_replace(text_or_empty(), r"\s+", "")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator:
    """Deduplicates a stream of Parquet documents, storing its state and results under `folder`.

    A new instance on the same folder resumes from the checkpoint without losing or double-counting
    documents. Input files must not be moved or deleted, because the state references their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest_func: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._folder = folder
        self._digest = digest_func
        self._files = FileSystem(spark, folder)
        self._log = join(folder, "arrivals")
        self._files.make_folder(self._log)

    def start(
        self,
        path: str,
        every_seconds: int | None = None,
        files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Stream from `path` at the given trigger interval, or with `availableNow` if it is unset.

        Each micro-batch rereads the files its digest matches reference, so large ones are cheapest.
        """
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        docs = reader.parquet(as_stream_path(self._spark, path))
        new_docs = docs.select(
            "doc_id",
            F.length(text_or_empty()).alias("n_chars"),
            self._digest(normalised_text()).alias("digest"),
            _row_locator(docs),
        )
        # This is the micro-batch timestamp, so later batches never replace the first-seen document.
        timestamped = new_docs.withColumn("seen", F.current_timestamp())
        first_seen = F.min(F.struct("seen", "doc_id", "locator"))
        state_rows = timestamped.groupBy("digest").agg(first_seen.alias("first"))

        docs_and_state = new_docs.unionByName(state_rows, allowMissingColumns=True)
        writer = docs_and_state.writeStream.outputMode("update").foreachBatch(
            self._absorb
        )
        writer = writer.option("checkpointLocation", join(self._folder, "_checkpoint"))
        is_single_batch = every_seconds is None and not files_per_trigger
        with overridden(
            self._spark,
            _STATE_STORE_CONF | (_UNLOAD_ON_COMMIT_CONF if is_single_batch else {}),
        ):
            if every_seconds is None:
                return writer.trigger(availableNow=True).start()
            return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def drain(self, path: str, files_per_trigger: int | None = None) -> Self:
        """Process all files currently in `path` and block until the query finishes."""
        self.start(path, files_per_trigger=files_per_trigger).awaitTermination()
        return self

    def arrivals(self) -> DataFrame:
        """Return one row per document ingested so far.

        `origin` and `origin_id` identify the first document with the same digest. `variant` is null
        if the two texts match, and holds this document's normalised text on a hash collision.
        """
        return self._spark.read.schema(_ARRIVAL_SCHEMA).parquet(self._log).drop("batch")

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` per document.

        Exactly one row is kept per duplicate group: the one with the most code points, with ties
        broken by lowest id (nulls last), then by first location.
        """
        docs = self.arrivals().withColumn("group", F.struct("origin", "variant"))
        sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "locator")
        groups = docs.groupBy("group").agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        return lookup(docs, groups, "group", "locator").select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keeper.locator") == F.col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch, given the union of its new documents and their digests' state rows."""
        output_path = join(self._log, f"batch={batch_id}")
        # Spark only commits state as it computes the rows, so materialize replayed batches too.
        with staged(batch_df, "arrivals") as staged_batch:
            if self._files.exists(output_path):
                return
            origins = staged_batch.filter("first IS NOT NULL").selectExpr(
                "digest", "first.doc_id AS origin_id", "first.locator AS origin"
            )
            new_docs = staged_batch.filter("first IS NULL").drop("first")
            with staged(
                lookup(new_docs, origins, "digest", "locator"), "matched"
            ) as matched:
                collisions = self._collisions(matched.filter("locator <> origin"))
                temp_path = self._files.claim_unique(self._folder, "_draft")
                matched.join(collisions, "locator", "left").write.parquet(temp_path)
        self._files.move(temp_path, output_path)

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return `locator` and `variant` of digest matches whose text differs from their origin."""
        locators = F.explode(F.array("locator", "origin")).alias("locator")
        rows_to_fetch = matches.select(
            "origin", salt(matches, "locator").alias("salt"), locators
        ).distinct()
        files = rows_to_fetch.select("locator.file").distinct().collect()
        if not files:
            return self._spark.createDataFrame(
                [], f"locator {_LOCATOR_SCHEMA}, variant string"
            )
        paths = [escape_glob(unquote(row.file)) for row in files]
        docs = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
        fetched = rows_to_fetch.join(docs.select(_row_locator(docs), "text"), "locator")

        origin_first_window = Window.partitionBy("origin", "salt").orderBy(
            F.expr("locator <> origin")
        )
        origin_text = F.first("variant").over(
            origin_first_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        text_pairs = fetched.withColumn("variant", normalised_text()).withColumn(
            "original", origin_text
        )
        return text_pairs.filter("variant <> original").select("locator", "variant")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run `ExactDeduplicator` on a Parquet copy of `docs` and return the kept rows unchanged."""
    spark = docs.sparkSession
    folder = create_scratch_folder(spark, "exact_dedup")
    input_path = join(folder, "inbox")
    docs.write.parquet(input_path, compression="zstd")
    kept_locators = (
        ExactDeduplicator(spark, folder)
        .drain(input_path)
        .verdicts()
        .filter("kept")
        .select("locator")
    )
    staged_docs = spark.read.schema(docs.schema).parquet(input_path)
    return staged_docs.join(
        kept_locators,
        _row_locator(staged_docs) == kept_locators["locator"],
        "left_semi",
    )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    file_path = metadata["file_path"].alias("file")
    row_index = metadata["row_index"].alias("row")
    return F.struct(file_path, row_index).alias("locator")
