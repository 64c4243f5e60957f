"""Vectorized traversal of fitted trees, operating directly on scaled numeric values and one-hot slots."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy
import pyarrow
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from visitodds.sources.shipping import distribute_package


@dataclass(frozen=True)
class Node:
    """A tree node with its training row count and the log-odds it would contribute as a leaf.

    An internal node routes a row to its left child if the vector's value at ``slot`` is at most ``threshold``.
    """

    log_odds: float
    training_rows: int
    slot: int | None = None
    threshold: float | None = None


class _FlatTree(NamedTuple):
    """A tree stored as per-node arrays. ``children`` holds (right, left) index pairs; a leaf points to itself."""

    depth: int
    columns: numpy.ndarray
    slots: numpy.ndarray
    thresholds: numpy.ndarray
    children: numpy.ndarray
    log_odds: numpy.ndarray


def summed_log_odds(
    trees: Sequence[Mapping[int, Node]],
    tree_counts: Sequence[int],
    numeric_cols: Mapping[str, Column],
    slot_cols: Mapping[str, Column],
    slot_to_feature: Callable[[int], str],
) -> Column:
    """Return an array column of leaf log-odds summed over the first n trees, for each n in ``tree_counts``.

    Node 1 is a tree's root, and the children of node k are 2k and 2k + 1. ``numeric_cols`` holds scaled numeric
    values, ``slot_cols`` holds categorical features' slots, and ``slot_to_feature`` maps a slot to its feature name.
    """
    distribute_package(SparkSession.active())
    features = [*numeric_cols, *slot_cols]
    num_numeric = len(numeric_cols)
    flat_trees = [
        _flatten(nodes, lambda slot: features.index(slot_to_feature(slot)))
        for nodes in trees
    ]
    score_udf = arrow_udf(
        lambda *cols: _sum_leaves(flat_trees, tree_counts, num_numeric, cols),
        "array<double>",
    )
    return score_udf(*numeric_cols.values(), *slot_cols.values())


def _flatten(
    nodes: Mapping[int, Node], slot_to_col_index: Callable[[int], int]
) -> _FlatTree:
    index_by_id = {node_id: index for index, node_id in enumerate(sorted(nodes))}

    def flatten_node(node_id: int) -> tuple:
        node = nodes[node_id]
        if node.slot is None:
            return (
                0,
                0,
                0.0,
                (index_by_id[node_id], index_by_id[node_id]),
                node.log_odds,
            )
        children = index_by_id[2 * node_id + 1], index_by_id[2 * node_id]
        return (
            slot_to_col_index(node.slot),
            node.slot,
            node.threshold,
            children,
            node.log_odds,
        )

    return _FlatTree(
        max(nodes).bit_length() - 1,
        *map(numpy.array, zip(*map(flatten_node, index_by_id), strict=True)),
    )


def _sum_leaves(
    trees: Sequence[_FlatTree],
    tree_counts: Sequence[int],
    num_numeric: int,
    columns: Sequence[pyarrow.Array],
) -> pyarrow.Array:
    # An unseen category has a null slot, which converts to NaN and never matches a split's slot.
    values = numpy.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    row_offsets = numpy.arange(len(values)) * len(columns)
    totals = numpy.zeros((len(tree_counts), len(values)))
    for tree_index, tree in enumerate(trees):
        node_indices = numpy.zeros(len(values), numpy.intp)
        for _ in range(tree.depth):
            feature_values = values.take(row_offsets + tree.columns.take(node_indices))
            slots = tree.slots.take(node_indices)
            goes_left = numpy.where(
                slots < num_numeric, feature_values, feature_values == slots
            ) <= tree.thresholds.take(node_indices)
            node_indices = tree.children.take(2 * node_indices + goes_left)
        totals[numpy.greater(tree_counts, tree_index)] += tree.log_odds.take(
            node_indices
        )
    return pyarrow.ListArray.from_arrays(
        numpy.arange(len(values) + 1) * len(tree_counts), totals.T.ravel()
    )
