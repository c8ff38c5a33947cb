"""Tests for suffix arrays and substring deduplication against brute force on synthetic texts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from knockwatch.llm import anchors, queries, repeats, suffix_array
from tests.builders import sort_rows, rows_of
from tests.llm.builders import (
    make_docs_df,
    generate_text,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)


def removal_masks(texts, window_size):
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = True
        yield mask


def spans_of(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def generate_edge_case_bytes(rng):
    text = bytes(rng.choices(b"\0\1\xff\7"[: rng.randint(1, 4)], k=rng.randrange(70)))
    return text[:7] * 9 + text if rng.random() < 0.3 else text


@pytest.mark.parametrize("vectorised_from", [0, 1000])
def test_suffix_and_lcp_arrays_match_brute_force(monkeypatch, vectorised_from):
    monkeypatch.setattr(suffix_array, "_VECTORISED_FROM", vectorised_from)
    rng = random.Random(1)
    for text in [
        generate_text(1, 900).encode() * 2,
        *(generate_edge_case_bytes(rng) for _ in range(400)),
    ]:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array.suffix_array(data)
        suffixes = [text[start:] for start in order]
        assert suffixes == sorted(text[start:] for start in range(len(text)))
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert (
            suffix_array.permuted_lcp_array(data, order)[order].tolist() == expected_lcp
        )


@pytest.mark.parametrize("anchor_bytes", [1, 3, 9])
def test_segments_cover_each_window_once_with_consistent_anchors(anchor_bytes):
    rng = random.Random(2)
    texts = [
        text
        for text in (generate_edge_case_bytes(rng) for _ in range(300))
        if len(text) >= 9
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    segments = anchors.split_into_segments(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 9, anchor_bytes
    )
    seen, anchor_by_window = [], {}
    for doc_index, start, num_windows, anchor, _ in zip(*segments):
        for i in range(start, start + num_windows):
            seen.append((doc_index, i))
            assert (
                anchor_by_window.setdefault(texts[doc_index][i : i + 9], anchor)
                == anchor
            )
    assert seen == [
        (doc_index, i)
        for doc_index, text in enumerate(texts)
        for i in range(len(text) - 8)
    ]


def test_repeated_text_removal_matches_brute_force(spark, data_dir, documents):
    texts = [text.encode() for _, text in documents]
    expected = []
    for (doc_id, _), text, mask in zip(documents, texts, removal_masks(texts, 200)):
        retained_digest = sha256(np.frombuffer(text, np.uint8)[~mask]).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                mask.sum(),
                sum(key for key, _ in groupby(mask)),
                retained_digest,
            )
        )
    assert rows_of(queries.repeated_text_removal(spark, data_dir)) == sort_rows(
        expected
    )


def test_spans_are_correct_with_skewed_anchors_short_passages_and_small_shards(
    scattered, monkeypatch
):
    monkeypatch.setattr(repeats, "_PASSAGE_WINDOWS", 50)
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 2000)
    rng = random.Random(3)
    shared_text = generate_text(0, 12)
    texts = [
        generate_text(seed, rng.randint(1, 9))
        + shared_text[rng.randrange(9) : rng.randrange(60)]
        + str(seed)
        for seed in range(1, 300)
    ]
    texts += ["x" * 24, "y" * 25, "z" * 23, "ab" * 70, *[generate_text(500, 30)] * 40]
    docs = make_docs_df(scattered, list(enumerate(texts)))
    actual = repeats.with_repeated_spans(docs, min_bytes=24, anchor_segments=3)
    masks = removal_masks([text.encode() for text in texts], 24)
    assert rows_of(actual, "doc_id", "repeated_spans") == list(
        enumerate(map(spans_of, masks))
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    # The two accented letters on each side share a UTF-8 byte, so the repeated span includes it.
    texts = [f"aé{passage}éb", f"cĩ{passage}èd", passage, unique_text, None, ""]
    docs = add_colliding_columns(
        make_docs_df(spark, list(enumerate(texts))), "repeated_spans", "rest"
    )
    expected = [(0, "ab"), (1, "cd"), (3, unique_text), (4, None), (5, "")]
    assert (
        check_and_drop_colliding_columns(
            repeats.remove_repeats(docs), "repeated_spans", "rest"
        )
        == expected
    )
