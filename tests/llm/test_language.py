"""Tests for language identification. The languages and their texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from knockwatch.llm import language, queries
from knockwatch.llm.corpus import load
from tests.builders import frame, rows_of
from tests.llm.builders import (
    DOCS_SCHEMA,
    make_docs_df,
    generate_text,
    add_colliding_columns,
)

# Use more than eight languages so that each filter cell's bitmask spans multiple bytes.
ALPHABETS = {
    **{
        f"l{seed}": random.Random(seed).sample("abcdefghijklmnopqrst", 6)
        for seed in range(9)
    },
    "greek": "αβγδε",
    "han": "山水火木金",
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (0, generate_text(1, 3000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (0, generate_text(2, 100, ALPHABETS["greek"]), "l0"),
        (0, None, "void"),
        (0, "lost", None),
    ]
    return language.train(frame(spark, rows, f"{DOCS_SCHEMA}, lang string"))


def test_every_row_gets_a_prediction(spark, data_dir, documents):
    predictions = queries.language_predictions(spark, data_dir).collect()
    assert len(predictions) == len(documents)
    assert all(row.lang_pred and 0 <= row.score <= 1 for row in predictions)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out = queries.language_predictions(spark, sample_dir).filter("held_out")
    labelled = held_out.join(load(spark, sample_dir, "documents"), "doc_id")
    assert labelled.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_classifies_unseen_texts_despite_label_noise(spark, filters):
    texts = [generate_text(3, 30, alphabet).upper() for alphabet in ALPHABETS.values()]
    docs = add_colliding_columns(
        make_docs_df(spark, list(enumerate(texts))), "score", "lang"
    )
    actual = rows_of(language.with_language(docs, filters), "doc_id", "lang_pred")
    assert actual == list(enumerate(ALPHABETS)) and sorted(filters.languages) == sorted(
        ALPHABETS
    )


def test_scores_use_full_text_and_are_independent_of_batch(filters):
    text = generate_text(4, 200, ALPHABETS["l1"]) + generate_text(
        4, 900, ALPHABETS["l2"]
    )
    single = filters.shares(pa.array([text]))
    batched = filters.shares(pa.array(["αβ", "", text, "a"]))
    assert (
        filters.languages[single.argmax()] == "l2" and (single[0] == batched[2]).all()
    )


def test_scores_are_corrected_for_false_positives():
    random_bits = np.random.default_rng(12).integers(0, 256, (1, 1 << 16), np.uint8)
    random_filters = language.LanguageFilters(
        list("abcdefgh"), random_bits, np.full(8, 0.25)
    )
    scores = random_filters.shares(
        pa.array([generate_text(5, 20_000, "abcdefghijklmnopqrstuvwxyz")])
    )
    assert scores == pytest.approx(0, abs=0.03)


def test_texts_without_letters_are_undetermined(spark, filters):
    docs = make_docs_df(spark, list(enumerate([None, "", "12 + ½ 🙂 …", "́"])))
    assert (
        rows_of(language.with_language(docs, filters), "lang_pred", "score")
        == [("und", 0)] * 4
    )
