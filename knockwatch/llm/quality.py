"""Quality filtering by weak supervision.

Each rule is a labelling function that votes for or against a document, or abstains.
Expectation-maximisation estimates rule accuracies from their agreement alone (Ratner et al., "Data
Programming", 2016). Documents are filtered on their posterior probability of being good, so a
single negative vote does not necessarily reject one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import apply_in_slices
from knockwatch.llm.corpus import valid_utf8_text, row_struct
from knockwatch.llm.workers import with_mapped_columns

QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_distinct_words": "different words",
    "n_lettered_words": "words with a letter",
    "n_plain_words": "words of letters, with at most ordinary punctuation",
    "n_upper_words": "words in capitals",
}

# Documents that are too short or mostly repetition are rejected regardless of rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The model is fitted on one row per vote pattern, of which there are at most 3 ** len(rules).
MAX_RULES = 12

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PLAIN_WORD_PATTERN = (
    r"""^[(\["'¿¡\p{Pi}„]*([\pL\pM]+[-.,;:!?…。、，)\]"'\p{Pf}“]*)+$"""
)
_TERMINAL_PUNCTUATION_PATTERN = r"""[.!?…。"'\p{Pf}]\s*$"""

# The prior on each rule's accuracy is equivalent to seven correct votes out of ten.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
# Clip accuracies so that no rule is worse than chance or strong enough to override all the others.
_ACCURACY_RANGE = (0.5, 0.99)
_GOOD_SHARE_RANGE = (0.05, 0.95)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL predicates `bad` and `good` over the quality metrics."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 if `bad` matches, otherwise 1 if `good` matches, otherwise 0 (abstain)."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule(
        "symbols",
        bad="n_symbols > 0.1 * n_words",
        good="n_symbols < 0.02 * n_words AND n_lettered_words > 0.8 * n_words",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.8 * n_words",
    ),
    Rule("sentences", bad="n_closed_lines < 0.12 * n_lines"),
    Rule("letters", bad="n_lettered_words < 0.8 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("capitals", bad="n_upper_words > 0.5 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    Rule(
        "vocabulary", bad="n_distinct_words < least(0.5 * n_words, 3 * sqrt(n_words))"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Estimated rule accuracies, excluding abstentions, and the class prior for good documents."""

    rules: Sequence[Rule]
    accuracies: Sequence[float]
    good_share: float

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its quality metrics."""
        weights = _log_odds(np.array(self.accuracies)).tolist()
        weighted_votes = (
            rule.vote() * weight for rule, weight in zip(self.rules, weights)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_log_odds(self.good_share)))))
        )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Fit a label model on all of `docs` and return the rows that pass, unchanged."""
    metrics_df = with_quality_metrics(docs.select("text", row_struct()))
    return (
        with_quality_prediction(metrics_df, fit_label_model(metrics_df, rules))
        .filter("kept")
        .select("row.*")
    )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns. All metrics are 0 for a null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    return with_mapped_columns(
        docs, apply_in_slices(_compute_metrics, 1 << 20), schema, valid_utf8_text()
    )


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the votes on all documents. Empty input returns the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    patterns = (
        metrics_df.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, len(rules))
    doc_counts = np.array([count for _, count in patterns])

    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    good_share = 0.5
    total_votes = doc_counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        expected_good = doc_counts / (
            1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
        )
        expected_correct = expected_good @ (votes > 0) + (
            doc_counts - expected_good
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = np.clip(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes,
            *_ACCURACY_RANGE,
        )
        good_share = np.clip(
            (expected_good.sum() + 1) / (doc_counts.sum() + 2), *_GOOD_SHARE_RANGE
        )
        if np.allclose(accuracies, prev_accuracies, rtol=0, atol=1e-9):
            break
    return LabelModel(tuple(rules), tuple(accuracies.tolist()), float(good_share))


def with_quality_prediction(
    metrics_df: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add `base_failed`, `p_quality` and `kept` (not `base_failed` and `p_quality >= threshold`)."""
    prediction_columns = {
        "base_failed": F.expr(BASE_FAILURE_CONDITION),
        "p_quality": model.probability(),
    }
    passes_filter = ~F.col("base_failed") & (F.col("p_quality") >= threshold)
    return metrics_df.withColumns(prediction_columns).withColumn("kept", passes_filter)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words, word_text_indices = _non_blank_parts(pc.ascii_split_whitespace(texts))
    lines, line_text_indices = _non_blank_parts(pc.split_pattern(texts, "\n"))
    word_codes = _factorize_pairs(word_text_indices, words.indices.to_numpy())
    line_codes = _factorize_pairs(line_text_indices, lines.indices.to_numpy())

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def sum_over_words(values: pa.Array) -> np.ndarray:
        return count_per_text(word_text_indices, np.asarray(values)[words.indices])

    ends_sentence = np.asarray(
        pc.match_substring_regex(lines.dictionary, _TERMINAL_PUNCTUATION_PATTERN)
    )
    metrics = {
        "n_words": count_per_text(word_text_indices),
        "word_chars": sum_over_words(pc.utf8_length(words.dictionary)),
        "n_symbols": sum_over_words(
            pc.count_substring_regex(words.dictionary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": count_per_text(
            line_text_indices, ~_is_first_occurrence(line_codes)
        ),
        "n_repeat_words": count_per_text(
            word_text_indices, _in_repeated_window(word_codes)
        ),
        "n_lines": count_per_text(line_text_indices),
        "n_closed_lines": count_per_text(
            line_text_indices, ends_sentence[lines.indices]
        ),
        "n_distinct_words": count_per_text(
            word_text_indices, _is_first_occurrence(word_codes)
        ),
        "n_lettered_words": sum_over_words(
            pc.match_substring_regex(words.dictionary, r"\pL")
        ),
        "n_plain_words": sum_over_words(
            pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        ),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.dictionary)),
    }
    return pa.record_batch(metrics).to_struct_array()


def _non_blank_parts(parts: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded non-blank parts and the index of each part's source text."""
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(parts.flatten()), "")
    text_indices = parts.value_parent_indices().filter(is_non_blank).to_numpy()
    return parts.flatten().filter(is_non_blank).dictionary_encode(), text_indices


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of 32-bit values as integer codes, assigned in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Word codes are never shared between texts, so a trigram that spans a text boundary cannot repeat.
    """
    trigram_codes = _factorize_pairs(
        _factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return is_repeated
