"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skymart.llm.batches import Columns, map_batches
from skymart.operators.relational import (
    estimate_input_bytes,
    broadcast_or_salted_join,
    summarise,
)
from skymart.sources.scratch import spill

# Approximate on-disk size of the edges that one task contracts at a time.
CONTRACTION_BYTES = 16 << 20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable through the edges (``left``, ``right``).

    The result is materialized and omits each component's smallest node. In each iteration, every task first contracts
    its partition of the edges into stars. Each node then takes its smallest neighbour as its parent, shortcuts to its
    grandparent and moves its other edges to the parents (Liu and Tarjan, 2019). Long chains shrink by at least half per
    iteration, and high-degree nodes only go through aggregations and lookups.
    """
    edges = input_edges.selectExpr("left AS node", "right AS component")
    while True:
        materialized = spill(edges)
        coalesced = materialized.coalesce(
            estimate_input_bytes(materialized) // CONTRACTION_BYTES + 1
        )
        edges = spill(
            map_batches(coalesced, _contract_edges, "node bigint, component bigint")
        )
        if _is_star_forest(edges):
            return edges
        parents = spill(summarise(edges, ["node"], "min(component) AS parent"))
        joined = broadcast_or_salted_join(edges, parents, ["node"])
        joined = broadcast_or_salted_join(
            joined, parents.toDF("component", "grandparent"), ["component"], "left"
        )
        edges = joined.selectExpr(
            "if(component = parent, node, parent) AS node",
            "coalesce(grandparent, component) AS component",
        ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
