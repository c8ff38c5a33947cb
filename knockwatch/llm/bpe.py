"""Byte-level byte-pair encoding (BPE) and decoding using built-in Spark functions.

Each word is split into bytes, then a fold merges the lowest-ranked adjacent pair until no merges
remain. The most frequent words in the corpus are encoded once into a bounded dictionary available
to every task; all other words are encoded inline. Document text is never shuffled.
"""

import base64
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import inf
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.llm.corpus import concat_bytes, text_or_empty
from knockwatch.sources.scratch import stage

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Together with the word count limit, this bounds the size of the dictionary.
_MAX_DICTIONARY_WORD_LENGTH = 32

# A fold cannot exit early, so steps run in skippable batches that double from this size.
_INITIAL_MERGE_STEPS = 16

# Up to this many bytes, batching steps and finding same-rank merges costs more than it saves.
_SHORT_WORD_LENGTH = 32

# Subtracted from merge ranks so pending merges are negative and can share an array with token ids.
_PENDING = 1 << 30

# Most merges involve low ids; multiplying the left id by this spreads them across all buckets.
_STRIDE = 251

# Maps a left and a right token id to their pending merge, or null if there is none.
_MergeLookup = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes in rank order, as produced by BPE training, and the pre-tokenization pattern.

    The pattern runs in Java, whose Unicode version determines what counts as a letter or a digit.
    """

    tokens: Sequence[bytes]
    pattern: str = PRETOKENIZE_PATTERN

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = PRETOKENIZE_PATTERN
    ) -> Self:
        """Load a file with one base64 token and its rank per line. Missing ranks stay unused."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dictionary_words: int = 320_000
) -> DataFrame:
    """Tokenize `text` into `ids`, without special tokens. Null or empty text gives an empty array.

    The dictionary size affects performance only, never the result.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(f"(?U){vocabulary.pattern}"), 0)
    merges = _build_merge_table(docs.sparkSession, vocabulary)
    num_buckets = dictionary_words // 3 + 1
    frequent_words = _find_frequent_words(
        docs.select(F.explode(words).alias("word")), dictionary_words
    )

    # Subqueries cannot be written inside a lambda, but Spark inlines one referenced via a column.
    word_ids = _bind(
        F.col("ids"), lambda merges: _encode_word(F.col("word"), merges, vocabulary)
    )
    encoded_words = frequent_words.withColumn("ids", merges).withColumn("ids", word_ids)
    tables = F.struct(
        _build_word_lookup(encoded_words, num_buckets).alias("known"),
        merges.alias("merges"),
    )

    def encode_text(tables: Column) -> Column:
        def lookup_or_encode(word: Column) -> Column:
            cached_ids = tables["known"][_word_bucket(word, num_buckets)][word]
            return F.coalesce(
                cached_ids, _encode_word(word, tables["merges"], vocabulary)
            )

        return F.flatten(F.transform(words, lookup_or_encode))

    return docs.withColumn("ids", tables).withColumn(
        "ids", _bind(F.col("ids"), encode_text)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes."""
    base64_tokens = [base64.b64encode(token).decode() for token in vocabulary.tokens]
    tokens = F.from_json(F.lit(json.dumps(base64_tokens)), "array<binary>").cast(
        "array<string>"
    )
    return concat_bytes(F.transform(ids, lambda rank: tokens[rank]))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func` as the finish function of an empty `aggregate`.

    Unlike `evaluate_once`, this does not copy the result, which matters for arrays built per step.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, func)


def _encode_word(word: Column, merges: Column, vocabulary: Vocabulary) -> Column:
    """Encode one word as token ids.

    The state is a single array of token ids, with the pending merge (or null) on either side of
    each id. Its minimum is therefore the next merge, whose rank becomes the new token id.
    """

    def merge_of(left: Column, right: Column) -> Column:
        return merges[(left * _STRIDE + right) % len(vocabulary.tokens)][left]

    def run_steps(
        state: Column, num_steps: Column, merge_func: Callable[..., Column]
    ) -> Column:
        def step(state: Column, _: Column) -> Column:
            def merge_at(place: Column) -> Column:
                is_pending = F.element_at(state, place) < 0
                return F.when(is_pending, merge_func(state, place, merge_of)).otherwise(
                    state
                )

            return _bind(
                F.array_position(state, F.array_min(state)).cast("int"), merge_at
            )

        return F.aggregate(F.array_repeat(F.lit(0), num_steps), state, step)

    def run_batch(state: Column, batch_index: Column) -> Column:
        num_steps = F.least(
            F.size(state) / 2, F.pow(2, batch_index) * _INITIAL_MERGE_STEPS
        ).cast("int")
        return F.when(
            F.array_min(state) < 0, run_steps(state, num_steps, _apply_rank_merges)
        ).otherwise(state)

    length = F.octet_length(word)
    initial_state = _init_merge_state(_byte_ids(word, vocabulary), merge_of)
    batches = F.sequence(
        F.lit(0), F.log2(1 + length / _INITIAL_MERGE_STEPS).cast("int")
    )
    short_word_state = F.when(
        length <= _SHORT_WORD_LENGTH, run_steps(initial_state, length - 1, _apply_merge)
    )
    return F.filter(
        short_word_state.otherwise(F.aggregate(batches, initial_state, run_batch)),
        lambda x: x >= 0,
    )


def _byte_ids(word: Column, vocabulary: Vocabulary) -> Column:
    """Return the token id of each byte in a word, using Latin-1 to get one character per byte."""
    ranks = {
        token[0]: rank
        for rank, token in enumerate(vocabulary.tokens)
        if len(token) == 1
    }
    ids = F.from_json(
        F.lit(json.dumps([ranks[byte] for byte in range(256)])), "array<int>"
    )
    characters = F.array_remove(
        F.split(F.decode(word.cast("binary"), "ISO-8859-1"), ""), ""
    )
    return F.transform(characters, lambda character: ids[F.ascii(character)])


def _init_merge_state(ids: Column, merge_of: _MergeLookup) -> Column:
    """Build the merge state by interleaving token `ids` with their pending merges."""

    def pair_with_merges(ids: Column) -> Column:
        left_ids = F.array_insert(ids, 1, F.lit(None).cast("int"))
        return F.zip_with(
            left_ids, ids, lambda left, right: F.array(merge_of(left, right), right)
        )

    return F.flatten(_bind(ids, pair_with_merges))


def _apply_merge(state: Column, place: Column, merge_of: _MergeLookup) -> Column:
    """Apply the merge at 1-based index `place`, recomputing only the two adjacent merges."""
    merged_id = F.element_at(state, place) + _PENDING
    left = F.get(state, place - 4)
    right = F.get(state, place + 2)
    replacement = F.array(
        merge_of(left, merged_id), merged_id, merge_of(merged_id, right)
    )
    prefix = F.slice(state, 1, place - 3)
    suffix = F.slice(state, place + 3, F.size(state))
    return F.flatten(F.array(prefix, replacement, suffix))


def _apply_rank_merges(state: Column, place: Column, merge_of: _MergeLookup) -> Column:
    """Like `_apply_merge`, but apply all merges of the same rank at once.

    A long word therefore needs at most one step per distinct merge.
    """
    merge = F.element_at(state, place)
    token_indices = F.sequence(F.lit(1), F.size(state) - 3, F.lit(2))
    right_indices = F.filter(token_indices, lambda i: state[i - 1] == merge)
    remaining_indices = F.array_except(
        token_indices,
        _bind(
            right_indices, lambda indices: _drop_overlapping_merges(indices, F.lit(4))
        ),
    )
    ids = F.transform(
        remaining_indices,
        lambda i: F.when(state[i + 1] == merge, merge + _PENDING).otherwise(state[i]),
    )
    is_single_merge = F.size(F.array_remove(state, merge)) + 1 == F.size(state)
    return F.when(is_single_merge, _apply_merge(state, place, merge_of)).otherwise(
        _init_merge_state(ids, merge_of)
    )


def _drop_overlapping_merges(positions: Column, length: Column) -> Column:
    """Select, left to right, the `positions` whose merges of the given `length` do not overlap."""
    run_starts = F.filter(
        positions, lambda pos, i: (i == 0) | (pos - positions[i - 1] >= length)
    )
    run_ends = F.filter(
        positions,
        lambda pos, i: (i + 1 == F.size(positions))
        | (positions[i + 1] - pos >= length),
    )
    return F.flatten(
        F.zip_with(
            run_starts, run_ends, lambda start, end: F.sequence(start, end, length)
        )
    )


def _build_merge_table(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a scalar subquery that maps each mergeable pair of token ids to its pending merge.

    Spark map lookups are linear scans, so the table is bucketed into an array of small maps. Each
    is keyed by the left id, which together with the bucket determines the right id.
    """
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    buckets: list[list[tuple[int, int]]] = [[] for _ in vocabulary.tokens]
    for token, rank in ranks.items():
        if len(parts := _split_before_last_merge(token, ranks)) == 2:
            left, right = (ranks[part] for part in parts)
            buckets[(left * _STRIDE + right) % len(buckets)].append(
                (left, rank - _PENDING)
            )
    nullable_buckets = [bucket or None for bucket in buckets]
    merges = pa.array([nullable_buckets], pa.list_(pa.map_(pa.int32(), pa.int32())))
    return spark.createDataFrame(pa.table({"merges": merges})).scalar()


def _split_before_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return a token's parts before its last merge, or more than two if it is unreachable.

    Merges within a token apply in the same order in every word, so no other pair can produce it.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [ranks.get(left + right, inf) for left, right in pairwise(parts)]
        if (min_rank := min(pair_ranks)) == inf:
            break
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _find_frequent_words(words: DataFrame, max_words: int) -> DataFrame:
    """Return words and their `uses` above a frequency cutoff that admits at most `max_words`."""
    short_words = words.filter(F.octet_length("word") <= _MAX_DICTIONARY_WORD_LENGTH)
    word_counts = stage(
        short_words.groupBy("word").agg(F.count("*").alias("uses")), "words"
    )
    histogram = (
        word_counts.groupBy("uses").count().orderBy(F.desc("uses")).take(max_words + 1)
    )
    running_totals = accumulate(row["count"] for row in histogram)
    cutoff = next(
        (
            row["uses"]
            for row, total in zip(histogram, running_totals)
            if total > max_words
        ),
        0,
    )
    frequent_words = word_counts.filter(F.col("uses") > cutoff)
    return frequent_words.repartition(
        words.sparkSession.sparkContext.defaultParallelism, "word"
    )


def _word_bucket(word: Column, num_buckets: int) -> Column:
    return F.crc32(word.cast("binary")) % num_buckets


def _build_word_lookup(entries: DataFrame, num_buckets: int) -> Column:
    """Build a scalar subquery that maps each `word` to its `ids`, with one small map per bucket.

    Each map is sorted by `uses` descending, so most lookups match on the first key.
    """
    bucket = _word_bucket(F.col("word"), num_buckets).alias("id")
    entry = F.struct("uses", F.struct("word", "ids").alias("pair"))
    bucketed = entries.select(bucket, entry.alias("entry"))
    all_buckets = bucketed.unionByName(
        entries.sparkSession.range(num_buckets), allowMissingColumns=True
    )
    pairs_by_frequency = F.sort_array(F.collect_list("entry"), asc=False)["pair"]
    grouped = all_buckets.groupBy("id").agg(pairs_by_frequency.alias("entries"))
    sorted_buckets = F.sort_array(F.collect_list(F.struct("id", "entries")))["entries"]
    return grouped.select(
        F.transform(sorted_buckets, lambda pairs: F.map_from_entries(pairs))
    ).scalar()
