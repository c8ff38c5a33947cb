"""Pack documents into training sequences, splitting only oversized ones (Ding et al., 2024).

Spark tokenizes the documents and counts the pieces of each length. Bin packing (`bin_plan`) runs on
that histogram, which has at most one row per length. Each piece is then joined to the plan by its
position among pieces of the same length. The result matches packing all pieces in a single process.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import iter_slices
from knockwatch.llm.bin_plan import Placement, plan_bins
from knockwatch.llm.corpus import concat_bytes, valid_utf8_text, row_struct
from knockwatch.llm.skew import with_position
from knockwatch.llm.tokens import BatchTokenizer
from knockwatch.llm.workers import Batches, map_batches
from knockwatch.sources.scratch import stage

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_TYPE = np.dtype("<u4")
_TOKENIZE_BATCH_BYTES = 1 << 21


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece`, `start` (the token offset in the document), `length`, and `ids` as
    little-endian uint32 values. Every piece after a document's first has exactly `capacity` tokens.
    A null or empty text produces only `end_id`.
    """
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(batches: Batches) -> Batches:
        # Each task has one core, so tokenizer threads would only cause CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(broadcast_config.value)
            for row_slice in iter_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
                token_ids, offsets = tokenizer.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
                    _ID_TYPE, copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return map_batches(texts, tokenize, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. All input columns are
    staged and shuffled, so drop `ids` first if only the layout is needed.
    """
    staged_pieces = stage(
        pieces.select("doc_id", "piece", "length", row_struct()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(staged_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    placements = np.array(plan_bins(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )
    assigned_pieces = (
        with_position(staged_pieces, "length", ["doc_id", "piece"])
        .join(F.broadcast(plan), "length")
        .filter("position >= first_item AND position < end_item")
    )
    sequence_id = F.expr("first_bin + (position - first_item) div per_bin")
    offset = F.expr("first_offset + (position - first_item) % per_bin * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_pieces.select(row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per sequence, with piece `doc_ids` and `offsets` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concat_bytes(F.col("pieces.ids")).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document in the flattened `token_ids` into pieces of at most `capacity` tokens."""
    piece_counts = (doc_lengths - 1) // capacity + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    piece_lengths = np.minimum(ends, capacity)
    byte_offsets = np.append(0, np.cumsum(piece_lengths)) * _ID_TYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - piece_lengths,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
