"""Tests for tokenization, chunking and sequence packing. The texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from knockwatch.llm import packing, queries
from knockwatch.llm.bin_plan import plan_bins
from knockwatch.llm.tokens import BatchTokenizer, tokenizer_file
from tests.builders import frame, sort_rows, rows_of
from tests.llm.builders import make_docs_df, generate_text, add_colliding_columns


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def get_bin_loads(placements, capacity):
    """Check (bin, offset, length) placements for gaps and overflow; return the sorted bin loads."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    assert sorted(bins) == list(range(len(bins)))
    assert all(sum(lengths) <= capacity for lengths in bins.values())
    return sorted(map(sum, bins.values()))


def pack_sequentially(lengths, capacity):
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        bins.append(large_items.pop())
        if candidates := [
            length for length in large_items if bins[-1] + length <= capacity
        ]:
            large_items.remove(candidates[-1])
            bins[-1] += candidates[-1]
    for length in sorted(
        (item for item in lengths if 3 * item <= capacity), reverse=True
    ):
        if feasible_loads := [load for load in bins if load + length <= capacity]:
            bins[bins.index(max(feasible_loads))] += length
        else:
            bins.append(length)
    return sorted(bins)


def test_bin_plan_matches_sequential_packing():
    rng = random.Random(9)
    for _ in range(400):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=8), k=rng.randrange(150)
        )
        assigned_counts, placements = Counter(), []
        for length, start, end, per_bin, first_bin, offset in plan_bins(
            Counter(lengths), capacity
        ):
            assert start == assigned_counts[length]
            assigned_counts[length] = end
            slots = (divmod(item, per_bin) for item in range(end - start))
            placements += [
                (first_bin + bin_delta, offset + n * length, length)
                for bin_delta, n in slots
            ]
        assert assigned_counts == Counter(lengths)
        assert get_bin_loads(placements, capacity) == pack_sequentially(
            lengths, capacity
        )


def test_bin_plan_stays_small_for_billions_of_items():
    counts = {length: 10**9 // length for length in range(1, 2049)}
    assert len(plan_bins(counts, 2048)) < 20_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(tokenizer_dir, name):
    path = tokenizer_file(name, tokenizer_dir)
    rng = random.Random(10)
    tokenizer = BatchTokenizer(path.read_text("utf-8"))
    encode = load_reference_encoder(path)
    fragments = [*"    \n\n\ta1.é漢\x85\xa0　\x1f", "'s", "the", "<|endoftext|>"]
    for size in (1, 1, 2, 1500, 1500):
        texts = [
            "".join(rng.choices(fragments, k=k))
            for k in rng.choices(range(12)[:size], k=size)
        ]
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
            map(encode, texts)
        )


def test_packs_every_token_exactly_once(spark, tokenizer_dir, data_dir, documents):
    encode = load_reference_encoder(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    expected = []
    for doc_id, text in documents:
        ids = np.array([*encode(text), 0], "<u4")
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -2048)[::-1]])
        ):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    layout = rows_of(queries.packed_documents(spark, data_dir))
    assert [row[:5] for row in layout] == sort_rows(expected)
    placements = [
        (sequence, offset, length) for *_, length, _, sequence, offset in layout
    ]
    assert get_bin_loads(placements, 2048) == pack_sequentially(
        [row[3] for row in expected], 2048
    )


def test_packed_sequences_preserve_document_tokens_and_boundaries(spark, tokenizer_dir):
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    texts = [generate_text(seed, 1 + seed) for seed in range(15)]
    encode = load_reference_encoder(path)
    pieces = packing.tokenize_into_pieces(
        make_docs_df(spark, list(enumerate(texts))), path, 100, end_id=50256
    )
    seen_doc_ids = []
    for row in packing.build_sequences(
        packing.pack_pieces(add_colliding_columns(pieces, "offset"), 100)
    ).collect():
        doc_tokens = [[*encode(texts[doc_id]), 50256] for doc_id in row.doc_ids]
        assert np.frombuffer(row.ids, "<u4").tolist() == sum(doc_tokens, [])
        assert row.offsets == list(accumulate(map(len, doc_tokens[:-1]), initial=0))
        seen_doc_ids += row.doc_ids
    assert sorted(seen_doc_ids) == list(range(15))


def test_rejects_oversized_or_null_length_pieces(spark):
    pieces = frame(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces, 10)
