"""Tests for byte-pair encoding: tiktoken parity and round trips. The texts are synthetic."""

import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from knockwatch.llm import bpe, queries
from knockwatch.llm.tokens import tokenizer_file
from tests.builders import sort_rows, rows_of
from tests.llm.builders import make_docs_df, add_colliding_columns

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def load(tokenizer_dir, name):
    vocabulary = bpe.Vocabulary.from_rank_file(
        tokenizer_file(f"{name}.tiktoken", tokenizer_dir)
    )
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return vocabulary, encoding.encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(
    spark, tokenizer_dir, data_dir, documents
):
    _, encode = load(tokenizer_dir, "byte_bpe_50k")
    expected = []
    for doc_id, text in documents:
        ids = encode(text)
        digests = (
            sha256(item.encode()).hexdigest()
            for item in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.bpe_round_trip(spark, data_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("name", "words"), [("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 40)]
)
def test_out_of_dictionary_words_match_tiktoken(spark, tokenizer_dir, name, words):
    vocabulary, encode = load(tokenizer_dir, name)
    rng = random.Random(4)
    fragments = [
        *"aaeo0-.= \n\t\r\v\x1c\x85\xa0 é漢🙂²Ⅷ",
        "'s",
        "'S",
        "'ll",
        "the",
        "ab",
    ]
    texts = [
        "".join(rng.choice(fragments) * rng.randint(1, 9) for _ in range(20))
        for _ in range(300)
    ]
    texts += [
        b"".join(rng.choices(vocabulary.tokens, k=30)).decode(errors="ignore")
        for _ in texts
    ]
    texts += ["=" * 100_001, "".join(rng.choices("etaoin", k=3000))]

    docs = add_colliding_columns(make_docs_df(spark, list(enumerate(texts))), "ids")
    encoded = bpe.encode(docs, vocabulary, words)
    actual = rows_of(encoded, "doc_id", "ids", bpe.decode(F.col("ids"), vocabulary))
    assert actual == [
        (doc_id, encode(text), text.encode()) for doc_id, text in enumerate(texts)
    ]


def test_plan_has_no_dictionary_column_or_text_shuffle(
    spark, tokenizer_dir, odd_corpus_dir
):
    plan = (
        queries.bpe_round_trip(spark, odd_corpus_dir)._jdf.queryExecution().sparkPlan()
    )
    while plan.nodeName() == "Project":
        assert "map<" not in plan.schema().simpleString()
        plan = plan.child()
    assert plan.nodeName().startswith("Scan parquet")


def test_plan_does_not_hash_text_per_merge_or_inline_vocabulary(spark):
    pairs = [bytes([left, right]) for left in range(128) for right in range(128)]
    encoded = bpe.encode(
        make_docs_df(spark, [(1, "abc")]), bpe.Vocabulary([*BYTE_TOKENS, *pairs]), 0
    )
    projection = encoded._jdf.queryExecution().optimizedPlan().projectList().mkString()
    assert projection.count("crc32(") == 1
    assert len(projection) < 50_000


def test_short_and_long_words_merge_by_rank_then_left_to_right(spark):
    # "abc" can be formed by two different merges, "ccc" is unreachable, and one rank is unused.
    tokens = [
        *BYTE_TOKENS[::-1],
        b"bc",
        b"ab",
        b"aa",
        b"",
        b"abc",
        b"aaa",
        b"abab",
        b"aaaa",
        b"ccc",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    encoding = tiktoken.Encoding(
        "abc", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(5)
    texts = [
        (unit * 70)[:length]
        for unit in ("a", "ab", "abc", "\0é")
        for length in range(70)
    ]
    texts += ["".join(rng.choices("aabc", k=length)) for length in range(4, 200)]

    encoded = bpe.encode(
        make_docs_df(spark, list(enumerate(texts))), bpe.Vocabulary(tokens, r"\S*"), 0
    )
    assert rows_of(encoded, "doc_id", "ids") == list(
        enumerate(map(encoding.encode, texts))
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary([b"a", b"b", b"ab"])
