"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Each task first contracts its local edges into stars. A near-duplicate cluster has far more edges
than nodes, so this greatly reduces the shuffle, and most small clusters need no further iteration.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.llm.frames import Batches, map_slices
from flaresight.operators.joins import salted_join
from flaresight.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, component bigint"


def _rebatch(batches: Batches, size: int) -> Batches:
    """Regroup rows into batches of ``size``, followed by a final batch with the remainder."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None:
        yield buffer


def _to_star_edges(links: pa.RecordBatch) -> list:
    """Map each non-root node to the minimum node of its component within this batch of edges."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (cross_edges := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, cross_edges.max(axis=0), cross_edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[cross_edges]
    is_leaf = nodes != nodes[roots]
    return [nodes[is_leaf], nodes[roots[is_leaf]]]


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("component").alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _find_min_neighbours(edges, "node"), ["node"])
    node_expr = "if(component = lowest, node, component) AS node"
    return joined.selectExpr(node_expr, "lowest AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "component"), ["component"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "component").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("component", "node")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return not degrees.filter("hangs = 1 AND degree > 1").count()


def connected_components(links: DataFrame, batch_size: int = 500_000) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Each step is materialized, and joins are salted to
    handle skew from high-degree nodes. ``batch_size`` bounds task memory and does not affect the
    result.
    """

    def contract_locally(edges: DataFrame) -> DataFrame:
        return map_slices(
            edges, _to_star_edges, EDGE_SCHEMA, partial(_rebatch, size=batch_size)
        )

    edges = materialize(
        contract_locally(contract_locally(links.dropna()).hint("rebalance", "node"))
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges
