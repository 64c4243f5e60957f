"""Distributed connected components over an edge table of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, pmod

from visitodds.llm.execution import Batches, checkpoint, map_batches
from visitodds.operators.skew import skew_join

LINKS_PER_TASK = 250_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked ``node`` and its ``component_id``, the smallest reachable id. Component roots are omitted.

    ``links`` has two integer id columns in either order; duplicates, self-loops and nulls are ignored. Each iteration
    hash-partitions the edges into tasks of bounded size and contracts them locally, then hooks every node to its
    smallest neighbour and applies path halving. The edge table never grows and is checkpointed after every iteration.
    No step collects a node's adjacency list.
    """
    edges = checkpoint(_orient_edges(links), "links")
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        partitioned = edges.distinct().repartitionById(
            num_partitions, pmod(F.hash("node", "parent"), num_partitions)
        )
        edges = checkpoint(
            map_batches(partitioned, _contract_partition, "node long, parent long"),
            "links",
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component_id")
        edges = _orient_edges(_hook_and_shortcut(edges))


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find roots (smallest reachable indices) after adding edges between ``src`` and ``dst``."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _orient_edges(links: DataFrame) -> DataFrame:
    return links.select(
        greatest(*links).alias("node"), least(*links).alias("parent")
    ).filter("node != parent")


def _contract_partition(batches: Batches) -> Batches:
    if buffered := list(batches):
        ids, inverse = np.unique(
            np.concatenate(pa.concat_batches(buffered).columns, dtype=np.int64),
            return_inverse=True,
        )
        root_ids = ids[merge_roots(np.arange(len(ids)), *np.split(inverse, 2))]
        non_root = ids != root_ids
        yield pa.record_batch({"node": ids[non_root], "parent": root_ids[non_root]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every id is either only a parent or a child with a single edge."""
    by_id = edges.selectExpr(
        "posexplode(array(node, parent)) AS (is_parent, id)"
    ).groupBy("id")
    return (
        by_id.agg(expr("count_if(is_parent = 0) + max(is_parent) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Point each node's minimum edge at its grandparent, and move its other edges to their endpoints' parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent"))
    joined = skew_join(edges, min_parents.toDF("node", "above_node"), "node", "inner")
    joined = skew_join(
        joined,
        min_parents.toDF("parent", "above_parent"),
        "parent",
        "left",
        sample=edges,
    )
    return joined.selectExpr(
        "if(parent = above_node, node, above_node) AS one",
        "nvl(above_parent, parent) AS other",
    )
