"""Builders for small test corpora. All texts, clean or malformed, are synthetic."""

import random

import duckdb

from knockwatch.llm.corpus import TABLE_SCHEMAS
from tests.builders import frame, sort_rows

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with operators' output or intermediate columns, or need special handling.
COLLIDING_COLUMNS = (
    "row",
    "id",
    "text_hash",
    "salt",
    "runs",
    "position",
    "locator",
    "_metadata",
    "a.b",
)


def generate_text(seed, num_words, alphabet="etaoinshrdlu"):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edge_case_documents():
    """Return documents with null or duplicate IDs, duplicate rows and edge-case texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "one"),
        (5, "Two  WORDS"),
        (6, "no break em\u0085next \x00 \x1c 漢字 🙂🙂 İß é it's <|endoftext|>  \n"),
        (7, generate_text(7, 30_000)),
        (8, "a" * 20_000),
        (9, "ab " * 300),
        (10, generate_text(10, 80)),
        (10, generate_text(10, 80)),
        (11, generate_text(11, 70, "äöüßéñ")),
        (11, generate_text(12, 90)),
        (None, generate_text(13, 60)),
        (None, generate_text(14, 60)),
        (None, None),
        (0, generate_text(14, 60)),
        (-(2**63), generate_text(15, 60)),
        (2**63 - 1, generate_text(15, 60).replace(" ", "  ")),
    ]


def make_docs_df(spark, rows):
    return frame(spark, rows, DOCS_SCHEMA)


def add_colliding_columns(docs, *extra_columns):
    """Add `COLLIDING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in (*COLLIDING_COLUMNS, *extra_columns)]
    )


def check_and_drop_colliding_columns(df, *extra_columns):
    """Assert the columns from `add_colliding_columns` are intact; return sorted (doc_id, text)."""
    names = (*COLLIDING_COLUMNS, *extra_columns)
    assert df.columns == ["doc_id", "text", *names]
    rows = df.collect()
    assert all(row[2:] == names for row in rows)
    return sort_rows(row[:2] for row in rows)


def run_reference_sql(statement, data_dir):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement).to_arrow_table()
