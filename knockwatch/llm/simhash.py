"""Near-duplicate detection using SimHash (Charikar, 2002) and exact, tiled Hamming comparison.

Distinct fingerprints are grouped into tiles by population count (popcount), and pairs of tiles are
compared exhaustively with XOR and a bit count. Flipping a bit changes a popcount by one, so tile
pairs whose popcounts differ by more than the radius cannot match and are pruned. Popcounts are
computed over several fields of the 64 bits, and their absolute differences are summed. Larger
corpora use more fields, so the comparisons per tile do not grow linearly with corpus size.
"""

from itertools import batched, islice, pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.corpus import document_key, text_bytes, row_struct
from knockwatch.llm.skew import lookup, with_position
from knockwatch.llm.workers import Batches, map_column_batches, map_batches
from knockwatch.operators.components import to_star_edges, connected_components
from knockwatch.sources.scratch import stage, stage_with_metrics

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15

# Stop adding fields once a tile would have to look up more popcount combinations than this.
_MAX_NEIGHBOURS = 4096
_MAX_FIELDS = 16


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, the SimHash of the text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return docs.withColumn(
        "fingerprint",
        map_column_batches(docs, compute_fingerprints, "bigint", text_bytes()),
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return each row's `doc_id`, `document_key`, `fingerprint`, `component_id` and `is_first`.

    Clusters are the connected components of fingerprints within Hamming distance `radius`.
    `component_id` is the smallest `doc_id` in the cluster, and is null only if all its ids are null.
    `is_first` marks the representative document that the id comes from.
    """
    hashed_df = with_fingerprint(docs, shingle_words)
    row_no = F.monotonically_increasing_id().alias("row_no")
    fingerprints_df = stage(
        hashed_df.select("doc_id", *document_key(), "fingerprint", row_no),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_nameless"), "doc_id", "text_hash")
    nodes_df, metrics = stage_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "nodes",
        count=F.count("*"),
    )
    edges_df = find_near_duplicate_edges(
        nodes_df.select("fingerprint"), metrics["count"], radius, tile_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    connected_df = stage(nodes_df.join(roots_df, "fingerprint"), "linked")
    representatives_df = connected_df.groupBy("root").agg(F.min("first").alias("first"))
    labelled_df = lookup(
        connected_df.drop("first"), representatives_df, "root", "fingerprint"
    ).drop("root")
    clusters_df = (
        nodes_df.unionByName(labelled_df)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return lookup(fingerprints_df, clusters_df, "fingerprint", "row_no").select(
        *fingerprints_df.drop("row_no").columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `cluster_near_duplicates` cluster."""
    key_cols = ["id", "text_hash"]
    clusters_df = cluster_near_duplicates(docs, shingle_words, radius)
    representatives_df = stage(
        clusters_df.filter("is_first").select(key_cols).distinct(), "firsts"
    )
    matched_df = docs.select(*document_key(), row_struct()).join(
        representatives_df, key_cols, "left_semi"
    )
    return matched_df.dropDuplicates(key_cols).select("row.*")


def find_near_duplicate_edges(
    nodes_df: DataFrame, num_nodes: int, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect fingerprints within `radius`, directly or transitively.

    `nodes_df` holds `num_nodes` distinct fingerprints. The edges form the same connected components
    as the full set of matching pairs.
    """
    fields = _fields(num_nodes, radius, tile_size)
    # A cell is a combination of popcounts, encoded as an integer with one digit per field.
    base = max(map(len, fields)) + radius + 1
    cell = sum(_bit_count(field) * base**digit for digit, field in enumerate(fields))
    cell_offsets = {
        sum(delta * base**digit for digit, delta in enumerate(deltas))
        for deltas in _enumerate_count_deltas(len(fields), radius)
    }

    numbered_df = with_position(
        nodes_df.withColumn("cell", cell), "cell", ["fingerprint"]
    )
    tiles = numbered_df.groupBy("cell", F.expr(f"position div {tile_size} AS tile"))
    tiles = stage(tiles.agg(F.collect_list("fingerprint").alias("members")), "tiles")
    forward_offset = F.explode(
        F.lit(np.array(sorted(offset for offset in cell_offsets if offset >= 0)))
    )
    probes_df = tiles.withColumn("step", forward_offset).selectExpr(
        "cell + step AS cell", "step", "tile AS home_tile", "members AS visitors"
    )
    tile_pairs_df = probes_df.join(tiles, "cell").filter(
        "step > 0 OR home_tile <= tile"
    )

    def compare_tile_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(batch["visitors"], batch["members"]):
                yield from _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    return map_batches(
        tile_pairs_df.select("visitors", "members"),
        compare_tile_pairs,
        "a bigint, b bigint",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, np.uint64).view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> list[pa.RecordBatch]:
    """Find pairs within `radius` and reduce them to star edges, leaving fewer edges than nodes."""
    # View as unsigned, since NumPy counts the bits of a signed integer's absolute value.
    matches = np.flatnonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
    )
    if not len(matches):
        return []
    left_indices, right_indices = np.divmod(matches, len(right))
    return to_star_edges(
        pa.table({"a": left[left_indices], "b": right[right_indices]})
    ).to_batches()


def _fields(num_fingerprints: int, radius: int, tile_size: int) -> list[range]:
    """Return the fewest bit ranges for which a typical cell fits in one tile.

    The number of ranges is limited by `_MAX_FIELDS` and `_MAX_NEIGHBOURS`.
    """
    for num_fields in range(1, _MAX_FIELDS + 1):
        boundaries = (FINGERPRINT_BITS * i // num_fields for i in range(num_fields + 1))
        fields = [range(low, high) for low, high in pairwise(boundaries)]
        collision_prob = prod(
            comb(2 * len(field), len(field)) / 4 ** len(field) for field in fields
        )
        fits_in_tile = num_fingerprints * collision_prob <= tile_size
        if (
            fits_in_tile
            or len(_enumerate_count_deltas(num_fields + 1, radius)) > _MAX_NEIGHBOURS
        ):
            break
    return fields


def _enumerate_count_deltas(num_fields: int, max_flips: int) -> list[tuple[int, ...]]:
    """Return all per-field popcount deltas reachable with at most `max_flips` bit flips."""
    if not num_fields:
        return [()]
    return [
        (delta, *rest)
        for delta in range(-max_flips, max_flips + 1)
        for rest in _enumerate_count_deltas(num_fields - 1, max_flips - abs(delta))
    ]


def _bit_count(field: range) -> Column:
    left_aligned = F.shiftleft("fingerprint", FINGERPRINT_BITS - field.stop)
    return F.bit_count(
        F.shiftrightunsigned(left_aligned, FINGERPRINT_BITS - len(field))
    ).cast("bigint")
