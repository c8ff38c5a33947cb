"""Per-stage and end-to-end tests for the corpus pipeline. The texts are synthetic."""

import corpus_pipeline
from knockwatch.llm.corpus import TABLE_SCHEMAS
from tests.builders import frame, rows_of
from tests.llm.builders import generate_text


def test_each_stage_removes_expected_content(spark, tokenizer_dir, tmp_path):
    long_text = generate_text(1, 5000)
    passage = generate_text(2, 60)
    texts = {
        1: generate_text(3, 80),
        2: generate_text(4, 80).replace(" ", " | "),
        3: long_text,
        4: long_text.replace("\n", "\n\n"),
        5: long_text.lower(),
        6: f"{generate_text(5, 70)} {passage}",
        7: f"{passage}\n{generate_text(6, 70)}",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    results = [frame(spark, rows, TABLE_SCHEMAS["documents"])]
    for name, apply_stage in corpus_pipeline.STAGES:
        apply_stage(spark, results[-1], str(tmp_path)).write.parquet(
            str(tmp_path / name)
        )
        results.append(spark.read.parquet(str(tmp_path / name)))

    ids_by_stage = [
        sorted({row.doc_id for row in result.collect()}) for result in results[1:]
    ]
    assert ids_by_stage == [[1, 3, 4, 5, 6, 7], [1, 4, 5, 6, 7], *[[1, 4, 6, 7]] * 3]
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    expected_texts = [
        texts[1],
        texts[4],
        f"{generate_text(5, 70)} ",
        f"\n{generate_text(6, 70)}",
    ]
    assert rows_of(results[-2]) == [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in zip(ids_by_stage[-1], expected_texts)
    ]


def test_pipeline_runs_end_to_end(spark, tokenizer_dir, data_dir, documents):
    pieces = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    assert bool(pieces) == bool(documents)
    assert {piece.doc_id for piece in pieces} <= {doc_id for doc_id, _ in documents}
    assert all(piece.offset + piece.length <= 2048 for piece in pieces)
