"""Distributed connected components.

Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a
logarithmic number of iterations in practice. Between iterations, each task contracts its local edges.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from newsdesk.llm.shuffles import Store, join_skewed

EDGE_SCHEMA = "node long, root long"
LINKS_PER_CONTRACTION = 500_000


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``root``.

    ``edges`` has the same two columns and is undirected. Roots have no row of their own in the output.
    """
    while True:
        edges = store(
            edges.hint("rebalance", "root").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(store(_large_star(edges, store)), store)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps each index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from every non-root node to the root of its set."""
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield build_star_edges(nodes, roots)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_CONTRACTION:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    return (
        _smallest_neighbours(_symmetrize_edges(edges))
        .filter("smallest < node AND n_rows > 1")
        .isEmpty()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("smallest"), count("*").alias("n_rows")
    )


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges)
    larger_neighbours = join_skewed(
        adjacency.filter("root > node"), store(_smallest_neighbours(adjacency)), "node"
    )
    return larger_neighbours.select(
        col("root").alias("node"), least("node", "smallest").alias("root")
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = store(_smallest_neighbours(edges))
    rewired_edges = join_skewed(edges, min_neighbours, "node").filter(
        "root != smallest"
    )
    star_edges = rewired_edges.select("root", "smallest").union(
        min_neighbours.select("node", "smallest")
    )
    return star_edges.toDF("node", "root").distinct()
