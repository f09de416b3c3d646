"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.operators.joins import HotKeys
from seedline.session import scratch_table

# Number of Arrow batches a task contracts at a time: a million edges at the default batch size.
_BATCHES_AT_ONCE = 100


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that have the same connectivity."""
    for batch_group in batched(batches, _BATCHES_AT_ONCE):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_child = root != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_child], nodes[root[is_child]]], ["node", "root"]
        )


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = hot_keys.lookup(
        edges_df, _min_neighbors(edges_df), {"node": "node"}, "inner"
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _large_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbors to the smallest of the node and its neighbors."""
    joined_df = hot_keys.lookup(edges_df, _min_neighbors(edges_df), {"root": "node"})
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node AS end, true AS hangs), struct(root AS end, false AS hangs)))"
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("bool_or(hangs) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with 64-bit node ids ``a`` and ``b``.

    Returns ``node`` and ``root`` for every non-root node, where ``root`` is the smallest id in its component.
    No step increases the edge count or collects a node's neighbors, and the number of iterations is
    logarithmic in component size. Each iteration is materialized, so losing an executor recomputes at most one.
    """
    edges_df = pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges_df = scratch_table(
            edges_df.distinct().mapInArrow(
                _contract_local_edges, "node bigint, root bigint"
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        hot_keys = HotKeys(
            edges_df.selectExpr("explode(array(node, root)) AS node"), ["node"]
        )
        edges_df = _large_star(_small_star(edges_df, hot_keys), hot_keys)
