"""Cover tree over a bounded number of unit vectors, with dual-tree traversal for similarity search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from visitodds.llm.arrays import lengths_to_offsets, chunk_by_size, concat_ranges, runs
from visitodds.llm.components import merge_roots

UNIT_SPHERE_DIAMETER = 2.0

# Distances derived from cosines are only accurate to about 1e-8, so bounds within this tolerance are inconclusive.
DISTANCE_TOLERANCE = 1e-6

_MIN_SCALE = 2.0**-20
_MATMUL_PAIR_THRESHOLD = 1024
_ELEMENTS_PER_CHUNK = 1 << 19


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to Euclidean distance between unit vectors, which obeys the triangle inequality."""
    return math.sqrt(2 - 2 * cosine)


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree over weighted unit vectors.

    Node ``n`` covers ``points[start[n]:stop[n]]``, all within ``radius[n]`` of the first point, which is its centre.
    Node 0 is the root, with scale 2. A node's children cover it at half its scale and are separated by more than that
    distance, and the first child shares its centre. Levels where a node would be its own only child are skipped, but a
    leaf (a single point) is stored as its own child. ``weights`` counts the identical vectors each point represents.
    """

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, points: np.ndarray
    ) -> CoverTree:
        """Build the tree breadth-first. Requires at least one point."""
        order = np.argsort(ids, kind="stable")
        queue = [(0, len(order), UNIT_SPHERE_DIAMETER)]
        nodes = []
        for node, (start, stop, scale) in enumerate(queue):
            if stop - start == 1:
                nodes.append((start, stop, 0.0, node, 1))
                continue
            covered = points[order[start:stop]]
            radius = np.linalg.norm(covered - covered[0], axis=1).max()
            while scale / 2 >= max(radius, _MIN_SCALE):
                scale /= 2
            centres = (
                _build_greedy_net(covered, scale / 2)
                if scale > _MIN_SCALE
                else np.arange(len(covered))
            )
            sort_idx = np.argsort(centres, kind="stable")
            order[start:stop] = order[start:stop][sort_idx]
            children = [
                (start + child.start, start + child.stop, scale / 2)
                for child in runs(centres[sort_idx])
            ]
            nodes.append((start, stop, radius, len(queue), len(children)))
            queue.extend(children)
        return cls(
            ids[order],
            weights[order],
            points[order],
            *map(np.array, zip(*nodes, strict=True)),
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes] == nodes

    def children(self, node: int) -> np.ndarray:
        return self.first_child[node] + np.arange(self.child_count[node])

    def covered_weight(self, nodes: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(self.weights)
        return prefix_sums[self.stop[nodes]] - prefix_sums[self.start[nodes]]

    def handed_down(self, node_values: np.ndarray, skip: int = 0) -> np.ndarray:
        """Sum the values of the nodes covering each point, excluding each node's first ``skip`` points."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.start + skip, node_values)
        np.subtract.at(deltas, self.stop, node_values)
        return np.cumsum(deltas[:-1])


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover exactly the point pairs with similarity of at least ``min_cosine``, once each.

    Uses dual-tree traversal. A node pair is pruned if the distance between its centres exceeds the threshold plus both
    covering radii, and accepted without descending if that distance is below the threshold minus both radii.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        for left_nodes, right_nodes, cosines in _child_pairs(left, right, *stack.pop()):
            excess_distance = np.sqrt(np.maximum(2 - 2 * cosines, 0)) - max_distance
            margin = (left.radius[left_nodes] + DISTANCE_TOLERANCE) + right.radius[
                right_nodes
            ]
            both_leaves = left.is_leaf(left_nodes) & right.is_leaf(right_nodes)
            linked = np.where(
                both_leaves, cosines >= min_cosine, excess_distance < -margin
            )
            descend = ~both_leaves & ~linked & (excess_distance <= margin)
            left_nodes, right_nodes = np.broadcast_arrays(left_nodes, right_nodes)
            if linked.any():
                yield left_nodes[linked], right_nodes[linked]
            if descend.any():
                stack.append((left_nodes[descend], right_nodes[descend]))


def summarise_links(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, total linked weight and component representative id for each point in both trees.

    Pass the same tree twice for a self-join; each point's linked weight then includes its own weight.
    """
    offset = 0 if left is right else len(left.ids)
    ids = np.concatenate([left.ids[:offset], right.ids])
    roots = np.arange(len(ids))
    left_totals = np.zeros(len(left.start), np.int64)
    right_totals = np.zeros(len(right.start), np.int64)
    for left_nodes, right_nodes in find_linked_nodes(left, right, min_cosine):
        np.add.at(left_totals, left_nodes, right.covered_weight(right_nodes))
        np.add.at(right_totals, right_nodes, left.covered_weight(left_nodes))
        roots = merge_roots(
            roots, left.start[left_nodes], offset + right.start[right_nodes]
        )

    def sum_per_point(skip: int) -> np.ndarray:
        return np.concatenate(
            [
                left.handed_down(left_totals, skip)[:offset],
                right.handed_down(right_totals, skip),
            ]
        )

    # All points in an accepted node are connected through the matching node, so union each with its predecessor.
    chained = np.flatnonzero(sum_per_point(skip=1))
    return ids, sum_per_point(skip=0), ids[merge_roots(roots, chained, chained - 1)]


def summarise_pairs(
    pairs: Iterable[tuple[CoverTree, CoverTree]], min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate ``summarise_links`` over one or more tree pairs, returning one entry per id with at least one link."""
    summaries = (
        np.stack(summarise_links(left, right, min_cosine)) for left, right in pairs
    )
    point_ids, link_weights, root_ids = np.concatenate(
        [summary[:, summary[1] > 0] for summary in summaries], axis=1
    )
    ids, inverse = np.unique(point_ids, return_inverse=True)
    totals = np.zeros(len(ids), np.int64)
    np.add.at(totals, inverse, link_weights)
    return (
        ids,
        totals,
        ids[merge_roots(np.arange(len(ids)), inverse, np.searchsorted(ids, root_ids))],
    )


def _build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. An uncovered point becomes a new centre."""
    centres = np.full(len(points), -1)
    for index, point in enumerate(points):
        if centres[index] < 0:
            remaining = centres[index:]
            remaining[
                (remaining < 0) & (points[index:] @ point >= 1 - radius**2 / 2)
            ] = index
            centres[index] = index
    return centres


def _child_pairs(
    left: CoverTree, right: CoverTree, one: np.ndarray, other: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs of each node pair and their centres' cosine similarities, in chunks of bounded size."""
    counts = left.child_count[one] * right.child_count[other]
    is_large = counts >= _MATMUL_PAIR_THRESHOLD
    for rows, columns in zip(
        map(left.children, one[is_large]),
        map(right.children, other[is_large]),
        strict=True,
    ):
        right_centres_t = right.centres(columns).T
        for chunk in chunk_by_size(
            np.full(len(rows), len(columns)), _ELEMENTS_PER_CHUNK
        ):
            yield rows[chunk, None], columns, left.centres(
                rows[chunk]
            ) @ right_centres_t

    one = one[~is_large]
    other = other[~is_large]
    counts = counts[~is_large]
    for chunk in chunk_by_size(counts * left.points.shape[1], _ELEMENTS_PER_CHUNK):
        left_parents = np.repeat(one[chunk], counts[chunk])
        right_parents = np.repeat(other[chunk], counts[chunk])
        row, column = np.divmod(
            concat_ranges(0, counts[chunk]), right.child_count[right_parents]
        )
        rows = left.first_child[left_parents] + row
        columns = right.first_child[right_parents] + column
        yield rows, columns, np.einsum(
            "ij,ij->i", left.centres(rows), right.centres(columns)
        )
