"""Tests for quality metrics, the label model and quality filtering. The texts are synthetic."""

import numpy as np
import pytest

from knockwatch.llm import quality, queries, queries_sql
from knockwatch.llm.corpus import load
from tests.builders import frame, rows_of
from tests.comparison import assert_same_table
from tests.llm.builders import (
    run_reference_sql,
    make_docs_df,
    generate_text,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)


def test_base_metrics_match_reference_sql(spark, data_dir):
    expected = run_reference_sql(queries_sql.BASE_QUALITY_MEASURES, data_dir)
    actual = queries.quality_verdicts(spark, data_dir)
    assert_same_table(actual.select(*expected.column_names).toArrow(), expected)
    assert actual.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_label_model_estimates_rule_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((30_000, 1)) < 0.75, 1, -1)
    votes = true_labels * np.where(rng.random((30_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    rules = [
        quality.Rule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in "abcd"
    ]
    model = quality.fit_label_model(
        frame(spark, votes, "a int, b int, c int, d int"), rules
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)

    conflicting_votes = frame(
        spark, [(1, 0, -1, -1), (-1, 0, 1, 1)], "a int, b int, c int, d int"
    )
    assert rows_of(conflicting_votes, "a", model.probability() > 0.5) == [
        (-1, False),
        (1, True),
    ]


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    good_texts = [generate_text(seed, 120) for seed in range(40)]
    good_texts += [
        generate_text(40, 120) + "\nRead more." * 5,
        generate_text(41, 120).replace(".", ""),
    ]
    bad_texts = [
        generate_text(50, 120).replace(" ", " | "),
        generate_text(51, 120).replace(" ", "### "),
    ]
    bad_texts += [
        " ".join(map(str, range(1000, 1200))),
        generate_text(52, 49),
        generate_text(53, 20) * 9,
        None,
    ]
    docs = add_colliding_columns(
        make_docs_df(spark, list(enumerate(good_texts + bad_texts))), "kept", "n_words"
    )
    actual = check_and_drop_colliding_columns(
        quality.drop_low_quality(docs), "kept", "n_words"
    )
    assert actual == list(enumerate(good_texts))


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_docs_df(
        spark, [(seed, generate_text(seed, 50 + seed * 20)) for seed in range(60)]
    )
    assert quality.drop_low_quality(docs).count() == 60


def test_predictions_match_unseen_labels(spark, sample_dir):
    predictions = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled = predictions.join(load(spark, sample_dir, "labels"), "doc_id")
    assert labelled.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99
