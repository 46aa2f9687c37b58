"""Connected components for graphs whose edges do not fit on one machine.

Each task contracts its local edges into stars. Large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) then merge stars across tasks, in a number of
iterations that is polylogarithmic in the node count. Each step is an aggregation and a salted
join, so the centre of a very large star does not become a hot key.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from tallyhouse.cluster import materialize
from tallyhouse.operators.skew import salted_join

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the smallest node in its component.

    The smallest node itself has no output row. Edges are undirected and may contain duplicates.
    """
    while True:
        links = materialize(links, "links")
        num_tasks = max(1, math.ceil(links.count() / links_per_task))
        contracted = links.coalesce(num_tasks).mapInArrow(
            partial(_contract_partition, links_per_task), EDGE_SCHEMA
        )
        stars = materialize(contracted, "stars")
        if _are_disjoint_stars(stars):
            return stars
        links = _small_star(materialize(_large_star(stars), "large-star"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on index pairs. ``roots`` maps each index to the smallest one in its set."""
    while True:
        is_disjoint = roots[left] != roots[right]
        if not is_disjoint.any():
            return roots
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = nodes[union_sets(np.arange(len(nodes)), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_bridge = (F.min("neighbour") < col("centre")) & (count("*") > 1)
    nodes = _symmetrize_edges(stars).groupBy("centre").agg(is_bridge.alias("is_bridge"))
    return nodes.where("is_bridge").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    min_nodes = adjacency.groupBy("centre").agg(
        least("centre", F.min("neighbour")).alias("root")
    )
    larger_neighbours = salted_join(
        adjacency.where("neighbour > centre"), min_nodes, ["centre"], "inner"
    )
    return larger_neighbours.select(col("neighbour").alias("node"), "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = salted_join(edges, min_nodes, ["node"], "inner")
    new_edges = joined.selectExpr(
        "explode(array(node, root)) AS node", "smallest AS root"
    )
    return new_edges.where("node != root").distinct()
