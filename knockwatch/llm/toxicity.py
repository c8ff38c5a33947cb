"""Toxicity scoring with a factorization machine over hashed terms.

In addition to a weight per term, the model has a low-rank interaction weight for every pair of
terms. This lets it learn that a word is an insult alongside one group's name but harmless in
another context, which a linear model cannot express. Terms are lowercase words and their prefixes,
so the model can generalise to unseen word forms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import (
    SPACE,
    SpanHashes,
    apply_in_slices,
    flatten_letters,
    run_start_mask,
)
from knockwatch.llm.corpus import valid_utf8_text
from knockwatch.llm.factorization import FactorizationMachine, fit
from knockwatch.llm.workers import map_column_batches, with_mapped_columns
from knockwatch.sources.scratch import staged

_STEM_BYTES = (4, 5, 6, 7)
_SCORING_BATCH_SIZE = 512

# Critical value of the likelihood-ratio test (G-test) at a significance level of about 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and a factorization machine over their binary presence features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming equal class priors."""
        term_hashes = _hash_terms(texts)
        batches = (
            term_hashes.slice(start, _SCORING_BATCH_SIZE)
            for start in range(0, len(texts), _SCORING_BATCH_SIZE)
        )
        feature_batches = (
            _term_presence_matrix(batch, self.terms).astype(np.float64)
            for batch in batches
        )
        return np.concatenate(
            [self.machine.probability(features) for features in feature_batches]
        )


def train(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 1 << 15,
    max_significant_terms: int = 2048,
    max_frequent_terms: int = 256,
    rank: int = 8,
) -> ToxicityModel:
    """Train on the full text of at most `max_examples` documents, sampled by a hash of the id.

    `labels_df` has `doc_id` and `toxic` (0 or 1); null ids and labels are ignored. Identical texts
    are deduplicated and treated as toxic if any of their labels is. The features are the most
    significant individual terms plus the most frequent ones, which may matter only in interactions.
    If either class is missing, the model always predicts the smoothed fraction of toxic examples,
    which is 0.5 for an empty training set.
    """
    term_hashes = map_column_batches(
        docs, apply_in_slices(_hash_terms), "array<int>", valid_utf8_text()
    )
    examples_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(_sample_labels(labels_df, max_examples)), "doc_id")
        .select(F.array_distinct(term_hashes).alias("terms"), "toxic")
        .groupBy("terms")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    with staged(examples_df, "examples") as examples_df:
        num_examples, num_toxic = examples_df.select(
            F.count("*"), F.count_if("toxic")
        ).first()
        if num_toxic in (0, num_examples):
            bias = float(np.log((num_toxic + 1) / (num_examples - num_toxic + 1)))
            constant_model = FactorizationMachine(
                bias, np.zeros(0), np.zeros((0, rank))
            )
            return ToxicityModel(np.zeros(0, np.int32), constant_model)
        terms = _select_terms(
            examples_df,
            num_examples,
            num_toxic,
            max_significant_terms,
            max_frequent_terms,
        )
        packed_features, is_toxic = _collect_packed_features(
            examples_df, terms, max_examples
        )
    return ToxicityModel(terms, fit(packed_features, len(terms), is_toxic, rank))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Null text is treated as empty.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.record_batch({"score": model.score(texts)}).to_struct_array()

    scored_df = with_mapped_columns(
        docs, apply_in_slices(score_batch), "score double", valid_utf8_text()
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_labels(labels_df: DataFrame, sample_size: int) -> DataFrame:
    """Return one label for each of the `sample_size` ids with the smallest hashes."""
    valid_df = labels_df.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    # Filter out ids far above the hash cutoff to bound the input of the task that applies the limit.
    fraction = (
        4
        * sample_size
        / max(valid_df.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    candidates_df = valid_df.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    deduplicated_df = candidates_df.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic") != 0).alias("toxic")
    )
    return deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return the 32-bit hashes of the words and word prefixes in each text."""
    data, offsets = flatten_letters(texts)
    boundaries = np.flatnonzero(run_start_mask(data == SPACE))
    starts = boundaries[1::2]
    ends = boundaries[2::2]
    span_hashes = SpanHashes(data)
    # Include the trailing space to distinguish a whole word from the prefix of a longer word.
    term_ends = [
        ends + 1,
        *(np.minimum(starts + prefix_len, ends + 1) for prefix_len in _STEM_BYTES),
    ]
    hashes = np.column_stack(
        [span_hashes.between(starts, stops) >> 32 for stops in term_ends]
    )
    list_offsets = starts.searchsorted(offsets) * len(term_ends)
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), hashes.astype(np.int32).ravel()
    )


def _term_presence_matrix(term_hashes: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Return a boolean document-term matrix with one column for each of the `terms`."""
    column_indices = pc.index_in(term_hashes.flatten(), pa.array(terms))
    matrix = np.zeros((len(term_hashes), len(terms)), bool)
    matrix[
        term_hashes.value_parent_indices().filter(column_indices.is_valid()),
        column_indices.drop_null(),
    ] = True
    return matrix


def _select_terms(
    examples_df: DataFrame,
    num_examples: int,
    num_toxic: int,
    max_significant_terms: int,
    max_frequent_terms: int,
) -> np.ndarray:
    def log_likelihood(positives: Column, total: Column) -> Column:
        """Return the log-likelihood of `positives` toxic examples in `total` at the observed rate."""
        summands = (
            F.when(count > 0, count * F.log(count / total))
            for count in (positives, total - positives)
        )
        return sum(F.coalesce(summand, F.lit(0.0)) for summand in summands)

    toxic_freq = F.col("hits")
    doc_freq = F.col("uses")
    split_loglik = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_examples - doc_freq
    )
    term_stats_df = (
        examples_df.select(F.explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(F.count("*").alias("uses"), F.count_if("toxic").alias("hits"))
        .withColumn(
            "evidence",
            2 * (split_loglik - log_likelihood(F.lit(num_toxic), F.lit(num_examples))),
        )
    )
    with staged(term_stats_df, "terms") as term_stats_df:
        significant_df = term_stats_df.filter(
            F.col("evidence") >= _SIGNIFICANCE_THRESHOLD
        )
        selected_df = significant_df.orderBy(F.desc("evidence"), "term").limit(
            max_significant_terms
        )
        selected_df = selected_df.union(
            term_stats_df.orderBy(F.desc("uses"), "term").limit(max_frequent_terms)
        )
        return np.unique(selected_df.select("term").toArrow()["term"].to_numpy())


def _collect_packed_features(
    examples_df: DataFrame, terms: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the packed features (one bit per example and term) and labels to the driver.

    `limit` only takes effect if the documents contain duplicate ids.
    """

    def pack_features(term_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(_term_presence_matrix(term_hashes, terms), axis=1)),
            pa.binary(),
        )

    packed_df = examples_df.withColumn(
        "bits", map_column_batches(examples_df, pack_features, "binary", F.col("terms"))
    )
    rows = (
        packed_df.drop("terms")
        .orderBy(F.xxhash64("bits"), "toxic")
        .limit(limit)
        .collect()
    )
    bits = np.array([np.frombuffer(row.bits, np.uint8) for row in rows])
    return bits, np.array([row.toxic for row in rows])
