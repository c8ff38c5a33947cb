"""Exact substring deduplication (Lee et al., 2022) with sharded suffix arrays.

The job finds the unique windows of `min_bytes` bytes and treats all others as repeated. A unique
window has one location, so results never need joining back to the many copies of a common passage.

1. Split texts into segments, giving identical windows the same anchor (`anchors`). Shuffle only
   hashes to find the anchors that occur once; their segments need no further comparison.
2. Load the remaining segments, deduplicate them while keeping an occurrence count, and partition
   them into shards by anchor.
3. Build a suffix array and longest common prefix (LCP) array per shard (`suffix_array`), in which
   identical windows are adjacent.

A skewed anchor with too many distinct segments for one shard, such as a line of boilerplate, is
reprocessed with longer anchors, up to the full window length.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import evaluate_once, with_columns_no_pushdown
from knockwatch.llm.anchors import split_into_segments
from knockwatch.llm.arrays import (
    flatten_bytes,
    find_text_indices,
    run_start_mask,
    iter_slices,
)
from knockwatch.llm.corpus import document_key, text_bytes, row_struct
from knockwatch.llm.suffix_array import permuted_lcp_array, suffix_array
from knockwatch.llm.workers import Batches, map_column_batches, map_batches
from knockwatch.session import overridden
from knockwatch.sources.scratch import stage, stage_with_metrics, staged

# Long texts are split into passages of at most this many windows.
_PASSAGE_WINDOWS = 1 << 18
# Target input size per suffix array. An anchor's segments are never split across shards.
_SHARD_BYTES = 1 << 20

_DOCUMENT = ["id", "text_hash"]
_PASSAGE = [*_DOCUMENT, "base"]
# Schema for a run of `windows` consecutive window starts, from byte offset `first` in a document.
_RUN = "id bigint, text_hash bigint, first int, windows int"

# Each step materializes its output, after which its shuffle files can be cleaned up.
_FRUGAL_STEPS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, anchor_segments: int = 1024
) -> DataFrame:
    """Add `repeated_spans`, the sorted maximal byte ranges (`start`, `end`) of repeated text.

    A byte is repeated if it is in a substring of `min_bytes` bytes that also occurs elsewhere, in
    the same row or another. This includes first occurrences and duplicate rows. Substrings never
    cross document boundaries. Texts that are null, empty or shorter than `min_bytes` have no spans.
    Anchors with more than `anchor_segments` distinct segments are reprocessed with longer anchors,
    which changes the execution plan but never the result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    with overridden(docs.sparkSession, _FRUGAL_STEPS):
        runs = _find_unique_runs(
            _split_into_passages(docs, min_bytes), min_bytes, anchor_segments
        )
        runs_by_doc = stage(_collect_runs(runs, _DOCUMENT), "unique")
    docs_with_runs = docs.select(*document_key(), row_struct()).join(
        runs_by_doc, _DOCUMENT, "left"
    )
    num_windows = F.coalesce(F.octet_length("row.text"), F.lit(0)) - min_bytes + 1
    spans = evaluate_once(
        _find_gaps(F.lit(0), num_windows),
        lambda gaps: _covered_byte_ranges(gaps, min_bytes),
    )
    return docs_with_runs.select(
        F.col("row").withField("repeated_spans", spans).alias("row")
    ).select("row.*")


def non_repeated_pieces() -> Column:
    """Return the binary pieces of `text` before, between and after its `repeated_spans`."""
    starts = F.array_prepend("repeated_spans.end", 0)
    ends = F.array_append("repeated_spans.start", F.length(text_bytes()))
    return evaluate_once(
        text_bytes(),
        lambda text: F.zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        ),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return `docs` with repeated spans removed from `text`.

    A multi-byte character that partly overlaps a span is removed entirely. Rows whose text is fully
    removed are dropped. Rows without repeats, including those with null or empty text, are unchanged.
    """

    def decode_pieces(texts: pa.Array) -> pa.Array:
        decoded = (
            (piece.decode(errors="ignore") for piece in text.as_py() or [])
            for text in texts
        )
        return pa.array(map("".join, decoded), pa.string())

    docs_with_spans = with_repeated_spans(
        docs.select("doc_id", "text", _row_without_text()), min_bytes
    )
    has_repeats = F.size("repeated_spans") > 0
    docs_with_pieces = with_columns_no_pushdown(
        docs_with_spans, pieces=F.when(has_repeats, non_repeated_pieces())
    )
    remaining_text = map_column_batches(
        docs_with_pieces, decode_pieces, "string", F.col("pieces")
    )
    deduplicated = docs_with_pieces.withColumn("rest", remaining_text)
    row = F.col("row").withField(
        "text", F.when(has_repeats, F.col("rest")).otherwise(F.col("text"))
    )
    return (
        deduplicated.filter(~has_repeats | (F.col("rest") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def _row_without_text() -> Column:
    return row_struct().withField("text", F.lit("")).alias("row")


def _split_into_passages(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split documents into overlapping passages (`bytes`), each starting at byte offset `base`.

    Every window is contained in exactly one passage.
    """
    last_start = F.length("text") - min_bytes
    base_offsets = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_PASSAGE_WINDOWS))
    )
    passage = F.col("text").substr(
        F.col("base") + 1, F.lit(_PASSAGE_WINDOWS + min_bytes - 1)
    )
    return (
        docs.select(*document_key(), text_bytes().alias("text"))
        .withColumn("base", F.explode(base_offsets))
        .select(
            *_PASSAGE, F.lit(1).cast("bigint").alias("copies"), passage.alias("bytes")
        )
    )


def _find_unique_runs(
    passages: DataFrame, min_bytes: int, anchor_segments: int
) -> DataFrame:
    """Return the runs of windows that occur exactly once in the corpus."""
    run_dfs = []
    for slack in (3 * min_bytes // 4, min_bytes // 8, 0):
        sizes = (min_bytes, min_bytes - slack)
        unique_anchor_runs = stage(
            _find_unique_anchor_runs(
                _segment_passages(passages, *sizes, with_bytes=False)
            ),
            "lone",
        )
        run_dfs.append(unique_anchor_runs.select(*_DOCUMENT, F.inline("runs")))

        candidates = _segment_passages(
            _exclude_runs(passages, unique_anchor_runs, min_bytes),
            *sizes,
            with_bytes=True,
        )
        with staged(_deduplicate_segments(candidates), "segments") as segments:
            oversized_anchors = (
                segments.groupBy("anchor")
                .count()
                .filter(F.col("count") > anchor_segments)
            )
            refinable_anchors = oversized_anchors.filter(F.lit(slack > 0)).select(
                "anchor"
            )
            skewed_anchors, metrics = stage_with_metrics(
                refinable_anchors, "crowded", count=F.count("*")
            )
            segments_to_index = segments.join(skewed_anchors, "anchor", "left_anti")
            run_dfs.append(
                stage(
                    _find_unique_runs_by_anchor(segments_to_index, min_bytes), "indexed"
                )
            )
            if not metrics["count"]:
                break
            passages = stage(
                segments.join(skewed_anchors, "anchor", "left_semi"), "passages"
            )
    return reduce(DataFrame.unionByName, run_dfs)


def _segment_passages(
    passages: DataFrame, min_bytes: int, anchor_bytes: int, with_bytes: bool
) -> DataFrame:
    """Return one run per segment, with its `anchor`, `uses`, and passage `base` and `copies`."""

    def segment_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["bytes"])
        segments = split_into_segments(data, offsets, min_bytes, anchor_bytes)
        passage = batch.select([*_PASSAGE, "copies"]).take(segments.owner)
        columns = {
            **{name: passage[name] for name in _DOCUMENT},
            "first": pc.add(passage["base"], segments.first.astype(np.int32)),
            "windows": segments.windows.astype(np.int32),
            **{name: passage[name] for name in ("base", "copies")},
            "anchor": segments.anchor,
            "uses": segments.uses,
        }
        if with_bytes:
            starts = offsets[segments.owner] + segments.first
            text = data.tobytes()
            ends = starts + segments.windows + min_bytes - 1
            columns["bytes"] = [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
        return pa.record_batch(columns)

    def segment_partition(batches: Batches) -> Batches:
        return (
            segment_batch(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["bytes"])
        )

    schema = f"{_RUN}, base int, copies bigint, anchor bigint, uses bigint"
    return map_batches(
        passages, segment_partition, f"{schema}, bytes binary" if with_bytes else schema
    )


def _find_unique_anchor_runs(segments: DataFrame) -> DataFrame:
    """For each passage, collect the `runs` of segments whose anchor occurs once in the corpus."""
    location_columns = (
        F.first(name).alias(name) for name in (*_PASSAGE, "first", "windows")
    )
    anchors = segments.groupBy("anchor").agg(
        F.expr("sum(uses * copies) AS uses"), *location_columns
    )
    return _collect_runs(anchors.filter("uses = 1"), _PASSAGE)


def _collect_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Collect `runs` into a sorted array per key.

    Each task sees few runs per key, so repartition first to skip map-side aggregation.
    """
    sorted_runs = F.sort_array(F.collect_list(F.struct("first", "windows")))
    return runs.repartition(*keys).groupBy(*keys).agg(sorted_runs.alias("runs"))


def _find_gaps(start: Column, end: Column) -> Column:
    """Return the ranges (`start`, `end`) of window starts not covered by the `runs` column."""
    runs = F.coalesce("runs", F.array())
    starts = F.array_prepend(
        F.transform(runs, lambda run: run["first"] + run["windows"]), start
    )
    ends = F.array_append(runs["first"], end)
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _covered_byte_ranges(gaps: Column, min_bytes: int) -> Column:
    """Merge the windows in `gaps` into maximal byte ranges."""
    tail_bytes = min_bytes - 1
    first_gaps = F.filter(
        gaps, lambda gap, i: (i == 0) | (gaps[i - 1]["end"] + tail_bytes < gap["start"])
    )
    last_gaps = F.filter(
        gaps,
        lambda gap, i: (i + 1 == F.size(gaps))
        | (gap["end"] + tail_bytes < gaps[i + 1]["start"]),
    )
    return F.zip_with(
        first_gaps,
        last_gaps,
        lambda first, last: F.struct(
            first["start"].alias("start"), (last["end"] + tail_bytes).alias("end")
        ),
    )


def _exclude_runs(
    passages: DataFrame, unique_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Split passages into sub-passages that contain only the windows outside `unique_runs`."""
    gaps = _find_gaps(F.col("base"), F.col("base") + F.length("bytes") - min_bytes + 1)
    gap_bytes = F.expr(
        f"substring(bytes, start - base + 1, end - start + {min_bytes - 1})"
    )
    return (
        passages.join(unique_runs, _PASSAGE, "left")
        .select("*", F.inline_outer(gaps))
        .filter("start IS NOT NULL")
        .select(
            *_DOCUMENT, F.col("start").alias("base"), "copies", gap_bytes.alias("bytes")
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one passage per distinct segment, summing `copies`.

    Keeping an arbitrary location is safe because it only matters for segments with no duplicates.
    """
    return segments.groupBy("anchor", "bytes").agg(
        *(F.first(name).alias(name) for name in _DOCUMENT),
        F.first("first").alias("base"),
        F.sum("copies").alias("copies"),
    )


def _find_unique_runs_by_anchor(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows that are unique among segments with the same anchor."""

    def find_runs_in_partition(batches: Batches) -> Batches:
        return (
            _find_unique_runs_in_shard(shard, min_bytes)
            for shard in _split_into_shards(batches)
        )

    return map_batches(
        segments.repartition("anchor").sortWithinPartitions("anchor"),
        find_runs_in_partition,
        _RUN,
    )


def _split_into_shards(batches: Batches) -> Batches:
    """Split segments already sorted by anchor into shards, keeping each anchor in one shard."""
    remainder = []
    for batch in batches:
        pending = pa.concat_batches([*remainder, batch])
        anchor_starts = np.flatnonzero(run_start_mask(pending["anchor"].to_numpy()))
        _, offsets = flatten_bytes(pending["bytes"])
        boundaries = anchor_starts[
            run_start_mask(offsets[anchor_starts] // _SHARD_BYTES)
        ].tolist()
        yield from (pending[start:stop] for start, stop in pairwise(boundaries))
        remainder = [pending[boundaries[-1] :]]
    yield from remainder


def _find_unique_runs_in_shard(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(shard["bytes"])
    lengths = np.diff(offsets)
    # Weight each suffix by its segment's occurrence count, or 0 if its window overruns the segment.
    in_bounds = np.repeat(offsets[1:] - min_bytes, lengths) >= np.arange(len(data))
    weights = np.repeat(shard["copies"].to_numpy(), lengths) * in_bounds

    suffix_order = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp_array(data, suffix_order) < min_bytes)[suffix_order]
    )
    occurrences = np.add.reduceat(weights[suffix_order], group_starts)
    is_unique = np.empty(len(data), bool)
    is_unique[suffix_order] = np.repeat(
        occurrences == 1, np.diff(group_starts, append=len(data))
    )
    is_unique &= in_bounds

    is_run_start = run_start_mask(is_unique)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(data))[is_unique[run_starts]]
    run_starts = run_starts[is_unique[run_starts]]
    segment_indices = find_text_indices(run_starts, offsets)
    doc_offsets = (
        shard["base"].to_numpy()[segment_indices]
        + run_starts
        - offsets[segment_indices]
    )
    return pa.record_batch(
        {
            **{name: shard[name].take(segment_indices) for name in _DOCUMENT},
            "first": doc_offsets.astype(np.int32),
            "windows": run_lengths.astype(np.int32),
        }
    )
