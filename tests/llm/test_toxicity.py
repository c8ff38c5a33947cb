"""Tests for the toxicity model. The texts, insults and target groups are synthetic."""

import random

import pytest

from knockwatch.llm import queries, toxicity
from knockwatch.llm.corpus import load
from tests.builders import frame, rows_of
from tests.llm.builders import (
    DOCS_SCHEMA,
    make_docs_df,
    generate_text,
    add_colliding_columns,
)


def test_every_row_gets_a_score(spark, data_dir, documents):
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scores) == len(documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled = held_out.join(load(spark, data_dir, "labels"), "doc_id").toPandas()
    assert labelled[labelled.predicted == 1].toxic.mean() > 0.95
    assert labelled[labelled.toxic == 1].predicted.mean() > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels = load(spark, small_dir, "labels").selectExpr("doc_id", flipped_label_expr)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    scores = [
        rows_of(queries.toxicity_scores(spark, str(path)))
        for path in (small_dir, tmp_path)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(("rank", "learns_pairs"), [(8, True), (0, False)])
def test_learns_word_group_interactions_only_with_nonzero_rank(
    spark, rank, learns_pairs
):
    rng, rows = random.Random(8), []
    for doc_id in range(2400):
        word, group = rng.randrange(2), rng.randrange(2)
        text = f"{('mossy', 'rusty')[word]} {generate_text(doc_id, 20)} {('gnomes', 'robots')[group]}"
        rows.append((doc_id, text, int(word == group)))
    docs = frame(spark, rows, f"{DOCS_SCHEMA}, toxic int")
    model = toxicity.train(
        docs, docs.where("doc_id < 2000"), max_examples=1500, rank=rank
    )
    scored = toxicity.with_toxicity(docs.where("doc_id >= 2000"), model)
    accuracy = scored.selectExpr("avg(int(predicted = toxic))").first()[0]
    assert accuracy > 0.97 if learns_pairs else accuracy < 0.65


def test_single_class_training_gives_constant_scores(spark):
    docs = add_colliding_columns(
        make_docs_df(spark, [(1, "a"), (2, "b"), (3, None)]), "score"
    )
    model = toxicity.train(
        docs, frame(spark, [(1, 0), (2, 0)], "doc_id bigint, toxic int")
    )
    scored = toxicity.with_toxicity(docs, model)
    assert (
        rows_of(scored, "score", "predicted", "row")
        == [(pytest.approx(0.25), 0, "row")] * 3
    )
