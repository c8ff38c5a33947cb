"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced, with
one bit per language in each cell, so the bitwise AND of an n-gram's cells tests membership in all
languages in one lookup. A text's hits are counted per language and corrected for each filter's
false positive rate, and the language with the highest corrected hit rate is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    apply_in_slices,
    flatten_letters,
    iter_slices,
)
from knockwatch.llm.corpus import valid_utf8_text
from knockwatch.llm.workers import Batches, map_batches, with_mapped_columns
from knockwatch.sources.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_BYTES = (3, 5)
_NUM_HASHES = 2
_CELLS_PER_NGRAM = 8
_COUNT_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters; `masks[b, c]` packs cell `c` of `languages[8 * b : 8 * b + 8]`."""

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        totals = np.zeros(len(texts))
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(float)
        for ngrams, counts in _extract_ngrams(texts):
            cell_indices = _hash_to_cells(ngrams, self.masks.shape[1])
            row_offsets = np.repeat(256 * np.arange(len(texts)), counts)
            for i, masks in enumerate(self.masks):
                matches = reduce(np.bitwise_and, map(masks.take, cell_indices))
                pattern_counts = np.bincount(
                    row_offsets + matches, minlength=256 * len(texts)
                )
                hits[:, 8 * i : 8 * i + 8] += (
                    pattern_counts.reshape(-1, 256) @ byte_to_bits
                )
            totals += counts
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def train(
    docs: DataFrame, min_rate: float = 4e-6, min_relative_rate: float = 0.25
) -> LanguageFilters:
    """Train language filters on rows with a non-null `lang` and at least one letter in the text.

    An n-gram is added to a language's filter if it accounts for at least `min_rate` of that
    language's n-grams and is at least `min_relative_rate` times as frequent as in any other
    language. The second condition stops quotations and mislabelled rows from leaking n-grams across
    languages. A filter holds at most 1 / `min_rate` n-grams, regardless of corpus size.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", valid_utf8_text().alias("text")
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    with staged(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")), "grams"
    ) as ngram_counts:
        lang_stats = ngram_counts.groupBy("lang").agg(
            F.sum("uses").alias("total"), F.count("*").alias("kinds")
        )
        lang_stats = (
            lang_stats.orderBy(F.desc("total"), "lang")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        max_ngrams = min(pc.max(lang_stats["kinds"]).as_py() or 1, int(1 / min_rate))
        num_cells = 1 << (_CELLS_PER_NGRAM * max_ngrams - 1).bit_length()

        rates = ngram_counts.join(
            F.broadcast(docs.sparkSession.createDataFrame(lang_stats)), "lang"
        )
        rates = rates.withColumn("rate", F.expr("uses / total")).filter(
            F.col("rate") >= min_rate
        )
        rates = rates.withColumn(
            "highest", F.max("rate").over(Window.partitionBy("gram"))
        )
        filters = _build_filters(
            rates.filter(F.col("rate") >= min_relative_rate * F.col("highest")),
            num_cells,
        )
    return _combine_filters(filters, lang_stats["lang"].to_pylist(), num_cells)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as `lang_pred` and its corrected n-gram hit rate as `score`.

    Ties go to the language with more training text. The prediction is `UNDETERMINED` with score 0
    if the text is null or has no letters, or if `filters` contains no languages.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))
    labels = np.array([UNDETERMINED, *filters.languages], object)

    def predict(texts: pa.Array) -> pa.Array:
        hit_rates = LanguageFilters(**broadcast_filters.value).shares(texts).clip(0, 1)
        hit_rates[~_has_letter(texts)] = -1
        hit_rates = np.column_stack([np.full(len(texts), -1.0), hit_rates])
        predictions = pa.array(labels[hit_rates.argmax(axis=1)], pa.string())
        scores = hit_rates.max(axis=1).clip(0)
        return pa.record_batch(
            {"lang_pred": predictions, "score": scores}
        ).to_struct_array()

    return with_mapped_columns(
        docs,
        apply_in_slices(predict),
        "lang_pred string, score double",
        valid_utf8_text(),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL"))


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the integer-encoded n-grams in order and the count per text."""
    data, offsets = flatten_letters(texts)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    for length in _NGRAM_BYTES:
        in_bounds = np.ones(len(data), bool)
        in_bounds[np.maximum(offsets[1:, None] - np.arange(1, length), 0)] = False
        ngrams = byte_windows & np.uint64((1 << 8 * length) - 1)
        yield ngrams[in_bounds], np.maximum(np.diff(offsets) - length + 1, 0)


def _hash_to_cells(ngrams: np.ndarray, num_cells: int) -> list[np.ndarray]:
    """Map n-grams to cell indices by multiply-shift hashing. `num_cells` must be a power of two."""
    multipliers = (
        np.uint64(pow(GOLDEN_RATIO_64, i + 1, 1 << 64)) for i in range(_NUM_HASHES)
    )
    shift = np.uint64(65 - num_cells.bit_length())
    return [(ngrams * multiplier >> shift).view(np.int64) for multiplier in multipliers]


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            texts = texts.filter(_has_letter(texts))
            for row_slice in iter_slices(texts, _COUNT_BATCH_BYTES):
                for ngrams, _ in _extract_ngrams(texts[row_slice]):
                    distinct_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(distinct_ngrams)),
                            "gram": distinct_ngrams,
                            "uses": counts,
                        }
                    )


def _build_filters(selected_ngrams: DataFrame, num_cells: int) -> dict[str, bytes]:
    """Build a bit-packed Bloom filter for each language."""

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(num_cells, bool)
        bits[
            np.concatenate(
                _hash_to_cells(ngrams["gram"].to_numpy().view(np.uint64), num_cells)
            )
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    by_language = selected_ngrams.select("lang", "gram").groupBy("lang")
    return dict(
        by_language.applyInArrow(build_filter, "lang string, bits binary").collect()
    )


def _combine_filters(
    filters: dict[str, bytes], languages: list[str], num_cells: int
) -> LanguageFilters:
    masks = np.zeros(((len(languages) + 7) // 8, num_cells), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        bits = np.unpackbits(
            np.frombuffer(filters.get(lang, bytes(num_cells // 8)), np.uint8)
        )
        masks[i // 8] |= bits << (7 - i % 8)
        fill_ratios[i] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios**_NUM_HASHES)
