"""Test cover trees and embedding deduplication against brute-force pairwise comparison."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import brute_force_components, with_conflicting_columns
from visitodds.llm import cover_tree, embedding_duplicates
from visitodds.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_linked_nodes,
    summarise_links,
    summarise_pairs,
)
from visitodds.llm.definitions import NEAR_DUPLICATE_EMBEDDINGS_SQL
from visitodds.llm.embedding_duplicates import find_duplicate_embeddings
from visitodds.llm.queries import near_duplicate_embeddings

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate unit vectors around twelve fixed centres, ranging from exact duplicates to outliers."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dimensions))
    noise_scale = rng.choice([0, 1e-9, 0.02, 0.25, 0.3, 3], size=(count, 1))
    points = centres[rng.integers(12, size=count)] + noise_scale * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_tree(points: np.ndarray, first_id: int = 0) -> CoverTree:
    return CoverTree.build(
        first_id + np.arange(len(points)), np.ones(len(points), np.int64), points
    )


def test_sample_embeddings_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_embeddings(spark, medium_dir),
        NEAR_DUPLICATE_EMBEDDINGS_SQL,
        medium_dir,
    )


def test_tree_levels_are_nested_with_halving_radii():
    tree = build_tree(make_clustered_vectors(1, 500, 3))
    level, scale = [0], 2.0
    while level:
        for node in level:
            covered = tree.points[tree.start[node] : tree.stop[node]]
            children = tree.children(node)
            assert (
                np.linalg.norm(covered - covered[0], axis=1).max()
                <= tree.radius[node]
                <= scale + 1e-7
            )
            assert [*tree.start[children], tree.stop[node]] == [
                tree.start[node],
                *tree.stop[children],
            ]
        level = [
            child for node in level for child in tree.children(node) if child != node
        ]
        scale /= 2


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"),
    [(2, 0.93), (3, 0.999), (64, 0.93), (64, 0.1), (5, -0.5)],
)
def test_traversal_covers_each_linked_pair_once(dimensions, min_cosine):
    left = build_tree(make_clustered_vectors(1, 400, dimensions))
    right = build_tree(make_clustered_vectors(2, 300, dimensions), 400)
    expected = left.points @ right.points.T >= min_cosine
    actual = np.zeros(expected.shape, int)
    for left_nodes, right_nodes in find_linked_nodes(left, right, min_cosine):
        for left_node, right_node in zip(left_nodes, right_nodes, strict=True):
            actual[
                left.start[left_node] : left.stop[left_node],
                right.start[right_node] : right.stop[right_node],
            ] += 1
    assert (actual == expected).all()

    ids, counts, component_ids = summarise_links(left, right, min_cosine)
    assert counts.tolist() == [*expected.sum(axis=1), *expected.sum(axis=0)]
    edges = ((left.ids[i], right.ids[j]) for i, j in np.argwhere(expected))
    assert brute_force_components(
        ids, zip(ids, component_ids, strict=True)
    ) == brute_force_components(ids, edges)


def test_tree_pairs_aggregate_to_one_entry_per_point():
    points = make_clustered_vectors(4, 600, 8)
    trees = [
        build_tree(points[start : start + 200], start) for start in range(0, 600, 200)
    ]
    expected = points @ points.T >= 0.93
    ids, counts, component_ids = summarise_pairs(
        combinations_with_replacement(trees, 2), 0.93
    )
    assert counts.tolist() == expected.sum(axis=1).tolist()
    assert dict(zip(ids, component_ids, strict=True)) == brute_force_components(
        range(600), np.argwhere(expected)
    )

    opposite_pair = build_tree(points[:1]), build_tree(-points[:1], 1)
    assert [len(array) for array in summarise_pairs([opposite_pair], 0.93)] == [0, 0, 0]


def test_distance_bounds_prune_most_comparisons(monkeypatch):
    tree = build_tree(make_clustered_vectors(1, 3000, 3))
    comparison_counts = []
    original_child_pairs = cover_tree._child_pairs

    def child_pairs_spy(*args):
        for batch in original_child_pairs(*args):
            comparison_counts.append(batch[2].size)
            yield batch

    monkeypatch.setattr(cover_tree, "_child_pairs", child_pairs_spy)
    summarise_links(tree, tree, 0.93)
    assert sum(comparison_counts) < 0.05 * 3000**2


def test_splitting_skewed_labels_preserves_all_links(spark, as_if_large):
    points = make_clustered_vectors(3, 900, 16)
    labels = np.minimum(np.arange(900) % 5, 1)
    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    roots = brute_force_components(range(900), np.argwhere(adjacency))
    rows = [
        (vec_id, (points[vec_id] * 2 ** (vec_id % 7)).tolist(), int(labels[vec_id]))
        for vec_id in range(900)
    ]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA),
        "key",
        "cell",
        "vector",
        "n_links",
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert_same_rows(
        find_duplicate_embeddings(embeddings, cell_vectors=60).collect(), expected
    )


def test_distant_cell_pairs_are_pruned(spark):
    circle = spark.range(2000).selectExpr(
        "string(id) key",
        "'all' cell",
        "array(cos(id), sin(id)) vector",
        "id node",
        "1L weight",
    )
    points, pairs = embedding_duplicates._partition_into_cells(
        circle, cosine_to_distance(0.999), cell_vectors=100
    )
    sizes = [row["count"] for row in points.groupBy("cell").count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == 2000
    assert pairs.count() < 5 * len(sizes) < len(sizes) ** 2 / 4


def test_tiling_covers_all_cell_pairs_with_limited_replication(spark):
    pairs = list(combinations_with_replacement([f"all/{i}" for i in range(100)], 2))
    points = spark.range(5000).selectExpr("'all' cell", "array(1d, 0d) vector")
    tiles = embedding_duplicates._tiles(
        points, spark.createDataFrame(pairs, "one string, other string"), 100
    ).collect()
    assert sorted(
        (row.cell, paired_cell) for row in tiles for paired_cell in row.partners
    ) == sorted(pairs)
    assert len(tiles) <= 10 * 100 and len({row.tile for row in tiles}) > 50


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
    ]
    expected += [
        (None, 0, None, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    assert_same_rows(find_duplicate_embeddings(embeddings).collect(), expected)
    assert find_duplicate_embeddings(embeddings.limit(0)).collect() == []
