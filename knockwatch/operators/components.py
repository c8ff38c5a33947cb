"""Connected components by alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, path lengths halve with every iteration, and a high-degree node's neighbours are only ever
aggregated and joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.sources.scratch import RotatingScratchTables

# A task holds about this many edges in memory at a time.
_EDGES_PER_CHUNK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its `root`, the smallest node in its component."""
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    scratch_tables = RotatingScratchTables(input_edges.sparkSession, "components")
    edges = scratch_tables.stage(_contracted_locally(edges))
    while not _is_star_forest(edges):
        edges = scratch_tables.stage(
            _contracted_locally(_small_star(_large_star(edges)))
        )
    return edges.unionByName(edges.selectExpr("root AS node", "root").distinct())


def to_star_edges(edges: pa.Table) -> pa.Table:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes = pc.unique(pa.chunked_array(edges[0].chunks + edges[1].chunks)).sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    parent, roots = np.arange(len(nodes)), endpoints
    while (roots[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots = parent[endpoints]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(leaves), nodes.take(parent[leaves])], edges.column_names
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    edges_with_min = edges.join(min_neighbours, "node")
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _contracted_locally(edges: DataFrame) -> DataFrame:
    """Contract edges into stars within each partition, an optional step that saves iterations."""
    return edges.mapInArrow(_contract_partition, edges.schema.toNullable())


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield from to_star_edges(pa.Table.from_batches(chunk)).to_batches()
            chunk = []
    if chunk:
        yield from to_star_edges(pa.Table.from_batches(chunk)).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, is_leaf)")
    nodes = endpoints.groupBy("name").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()
