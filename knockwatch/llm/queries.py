"""Predefined reports that each apply one operator to the full corpus in a data directory.

When an operator returns text or token ids, the report contains their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.llm import (
    bpe,
    chat,
    language,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from knockwatch.llm.corpus import concat_bytes, load, text_bytes
from knockwatch.llm.exact_dedup import ExactDeduplicator
from knockwatch.llm.tokens import tokenizer_file
from knockwatch.sources.scratch import create_scratch_folder, stage
from knockwatch.sources.tables import table_path

NUM_SHARDS = 16
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every repeated 200-byte substring."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_spans = repeats.with_repeated_spans(docs, min_bytes=200).withColumns(
        {
            "n_bytes": F.length(text_bytes()).cast("bigint"),
            "kept": concat_bytes(repeats.non_repeated_pieces()),
        }
    )
    return docs_with_spans.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.encode(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base quality metrics and whether it passes the quality filter."""
    docs = load(spark, data_dir, "documents")
    metrics_df = stage(
        quality.with_quality_metrics(docs).select("doc_id", *quality.QUALITY_METRICS),
        "measures",
    )
    return quality.with_quality_prediction(
        metrics_df, quality.fit_label_model(metrics_df)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_quality",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte, token and row count."""
    passthrough_columns = ["doc_id", F.crc32(text_bytes()).alias("text_crc32")]
    return sharding.assign_shards(
        load(spark, data_dir, "documents"), NUM_SHARDS, carry=passthrough_columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    deduplicator = ExactDeduplicator(spark, create_scratch_folder(spark, "exact_dedup"))
    dedup_results = deduplicator.drain(table_path(data_dir, "documents")).verdicts()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out split's labels."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.train(
        docs, load(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored = toxicity.with_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or its pieces, in 2,048-token training sequences."""
    return packing_layout(load(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 3.
    """
    return simhash.cluster_near_duplicates(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained without the held-out split."""
    docs = load(spark, data_dir, "documents")
    predictions = language.with_language(
        docs, language.train(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return each piece with its position and a checksum of its token ids."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Hashing needs the whole conversation in one partition, so turns are repartitioned by `conv_id`
    before formatting.
    """

    def concat_parts(column: str) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", column))
        )
        return F.array_join(sorted_parts[column], "").alias(column)

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parts = chat.format_conversations(turns.repartition("conv_id"))
    parsed_parts = parts.withColumn("turns", chat.parse(F.col("text"))).withColumns(
        {
            "listing": F.array_join(F.transform("turns", serialize_turn), ""),
            "masked": chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.max("escape_level").alias("escape_level"),
        concat_parts("listing"),
        concat_parts("masked"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("listing", 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        "escape_level",
    )


def _is_held_out() -> Column:
    """Flag a deterministic third of the document ids as held out. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
