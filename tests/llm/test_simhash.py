"""Tests for SimHash near-duplicate detection against brute force. The texts are synthetic."""

import random

import pytest
import xxhash

from knockwatch.llm import queries, simhash
from tests.builders import frame, sort_rows, rows_of
from tests.llm.builders import (
    make_docs_df,
    generate_text,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pairs_within_hamming_radius(nodes, radius):
    return [
        (a, b) for a in nodes for b in nodes if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_connected_components_match_brute_force(spark, data_dir, documents):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    nodes = {fp for _, fp in fingerprints}
    clusters = components(nodes, pairs_within_hamming_radius(nodes, 3))
    expected = []
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in clusters[fp] and other_id is not None
        ]
        expected.append((doc_id, f"{fp:016x}", min(ids, default=None)))
    assert rows_of(queries.simhash_components(spark, data_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("planned_for", "radius", "tile_size"),
    [(1, 3, 16), (10**4, 5, 4), (10**11, 3, 1024), (9, 0, 9)],
)
def test_tile_pruning_preserves_components_at_any_corpus_size(
    scattered, planned_for, radius, tile_size
):
    rng = random.Random(11)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = {fp - 2**64 if fp >= 2**63 else fp for fp in fingerprints}
    fingerprints_df = frame(
        scattered, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = rows_of(
        simhash.find_near_duplicate_edges(
            fingerprints_df, planned_for, radius, tile_size
        )
    )
    assert components(nodes, edges) == components(
        nodes, pairs_within_hamming_radius(nodes, radius)
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = generate_text(1, 6000)
    other_text = generate_text(2, 100)
    rows = [
        (4, long_text + " More."),
        (3, long_text.upper()),
        (None, long_text),
        *[(7, other_text)] * 3,
        (7, None),
    ]
    assert reference_simhash(long_text) != reference_simhash(
        f"Now {long_text} and more."
    )
    docs = add_colliding_columns(
        make_docs_df(spark, [*rows, (9, f"Now {long_text} and more.")]), "fingerprint"
    )
    actual = check_and_drop_colliding_columns(
        simhash.drop_near_duplicates(docs), "fingerprint"
    )
    assert actual == [(3, long_text.upper()), (7, None), (7, other_text)]
