"""Connected components of a graph with long node ids.

Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star
centered on its minimum node. After each iteration, tasks also contract their local edges, which
preserves the components and eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.frames import prepare_workers, settle

EDGE_SCHEMA = "node long, parent long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root."""
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        yield build_star_edges(nodes, roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its component's root (the minimum node) as `parent`.

    Every input edge must point from a `node` to a smaller `parent`. Each step is materialized
    before it is joined, which truncates lineage and lets Spark split the skewed partitions of
    high-degree nodes.
    """
    prepare_workers(edges.sparkSession)
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    while True:
        edges = settle(edges.distinct().mapInArrow(_contract, EDGE_SCHEMA), "links")
        endpoints = edges.union(edges.select(parent, F.lit(None)))
        nodes = endpoints.groupBy(node).agg(
            F.min(parent).alias("least"),
            ((F.min(parent) < F.max(parent)) | F.bool_or(parent.isNull())).alias(
                "unsettled"
            ),
        )
        nodes = settle(nodes.filter(min_parent.isNotNull()), "nodes")
        if nodes.filter("unsettled").isEmpty():
            return nodes.select(node, min_parent.alias("parent"))

        joined = edges.join(
            nodes.select(node.alias("parent"), min_parent), "parent", "left"
        )
        large_star = settle(
            joined.select(node, F.coalesce(min_parent, parent).alias("parent")),
            "lifted",
        )
        min_parents = settle(
            large_star.groupBy(node).agg(F.min(parent).alias("least")), "lowest"
        )
        edges = large_star.join(min_parents, "node").select(
            F.when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
