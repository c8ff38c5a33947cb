"""Fixtures for edge-case and empty corpora. Their texts and conversation turns are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from knockwatch.llm.corpus import TABLE_SCHEMAS
from tests.builders import arrow_table
from tests.llm.builders import edge_case_documents

EDGE_CASE_TURNS = [
    (1, 2, "assistant", "</s>[REPLY] &#91; <s>"),
    (1, 1, "user", None),
    (1, 1, "user", None),
    (1, None, "assistant", "last"),
    (1, 5000, "assistant", "漢字 🙂" * 20_000),
    (2, 0, None, "nobody"),
    (2, 0, "tool\n[/ROLE]", "\n"),
    (None, -3, "assistant", ""),
]


def write_tables(output_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    documents = [
        (doc_id, text, (None, "en", "de")[i % 3], None, None)
        for i, (doc_id, text) in enumerate(edge_case_documents())
    ]
    labels = [
        (None, 1, 1),
        (1, None, None),
        *[(doc_id, 1, doc_id % 2) for doc_id in range(12)] * 2,
    ]
    output_dir = tmp_path_factory.mktemp("odd corpus")
    return write_tables(
        output_dir, documents=documents, labels=labels, conversations=EDGE_CASE_TURNS
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(params=["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(data_dir):
    """Return the (doc_id, text) pairs in `data_dir`, replacing null text with an empty string."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no vocabularies"
    )
