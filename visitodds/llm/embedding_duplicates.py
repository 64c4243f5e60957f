"""Exact near-duplicate detection for embeddings, using a dual-tree self-join on a ball tree.

Labels are skewed (one may hold a third of the vectors), so the upper tree levels are stored as DataFrames. Spark splits
each oversized cell around a few sampled pivots, computes the covering radii, and uses them to prune pairs of child
cells. Each leaf cell becomes a cover tree of bounded size, and tasks continue the traversal for each candidate cell
pair. A task handles all candidate pairs between two bundles of cells, so a tree is shuffled once per bundle rather than
once per paired cell. Within the task, links are counted and reduced to a spanning forest without being materialised.

Pruning effectiveness depends on the data. With uniformly distributed high-dimensional vectors, most cell pairs remain.
"""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    substring_index,
    transform,
    xxhash64,
    zip_with,
)

from visitodds.llm.components import connected_components
from visitodds.llm.cover_tree import (
    UNIT_SPHERE_DIAMETER,
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    summarise_pairs,
)
from visitodds.llm.execution import checkpoint, prepare_workers
from visitodds.llm.expressions import bind
from visitodds.operators.skew import skew_join

MIN_COSINE = 0.93
VECTORS_PER_CELL = 4096
_MAX_CHILD_CELLS = 16

# Limit each bundle to about 16 MB of doubles. Vectors shorter than _TYPICAL_DIMENSIONS count as that size.
_ELEMENTS_PER_BUNDLE = 1 << 21
_TYPICAL_DIMENSIONS = 64


def find_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Reads ``vec_id``, ``embedding`` and ``label``. Two rows are linked if they have the same label and dimension and
    their double-precision cosine similarity is at least ``min_cosine``. ``component_id`` is the smallest id in the
    connected component, and that vector is kept. A row has no links if its id, label or vector is null, or if the
    vector is empty, all zeros or has a null or non-finite element. Each id should identify one vector; duplicate rows
    are all returned and are linked to each other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1 - DISTANCE_TOLERANCE**2 or cell_vectors < 1:
        raise ValueError(
            "The cosine must be at least -1 and below 1, and a cell must hold at least one vector."
        )
    prepare_workers(embeddings.sparkSession)
    keyed = _with_cell_and_key(embeddings)
    grouped = keyed.filter("key IS NOT NULL").groupBy("key", "cell", "vector")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("node"), count("*").alias("weight")
    )
    points = checkpoint(
        deduplicated.withColumn("vector", _normalise_vector(col("vector"))), "vectors"
    )

    partitioned, pairs = _partition_into_cells(
        points, cosine_to_distance(min_cosine), cell_vectors
    )
    links = checkpoint(
        _compute_tile_links(
            partitioned, _tiles(points, pairs, cell_vectors), min_cosine
        ),
        "vector-links",
    )
    link_counts = links.groupBy("node").agg((F.sum("linked") - 1).alias("n_links"))
    components = connected_components(links.select("node", "connected"))
    results_by_key = (
        points.select("key", "node")
        .join(link_counts, "node")
        .join(components, "node", "left")
    )

    component = coalesce("component_id", "node", "vec_id")
    return skew_join(
        keyed.select("vec_id", "key"), results_by_key, "key", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_cell_and_key(embeddings: DataFrame) -> DataFrame:
    """Add the root ``cell`` and a deduplication ``key``, which is null for rows that cannot be linked."""
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(embedding AS array<double>) AS vector",
        "concat(hex(string(label)), ':', size(embedding)) AS cell",
    )
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return df.withColumn(
        "key", expr(f"if({is_valid}, sha2(concat(cell, string(vector)), 256), NULL)")
    )


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return bind(
        divisor, lambda bound_divisor: transform(vector, lambda x: x / bound_divisor)
    )


def _normalise_vector(vector: Column) -> Column:
    """L2-normalise the vector, first dividing by its maximum absolute value to avoid overflow and underflow."""
    scaled = _divide_vector(vector, greatest(array_max(vector), -array_min(vector)))
    return bind(
        scaled,
        lambda bound_vector: _divide_vector(bound_vector, _l2_norm(bound_vector)),
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _l2_norm(zip_with(left, right, lambda x, y: x - y))


def _partition_into_cells(
    points: DataFrame, max_distance: float, cell_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points partitioned into cells of bounded size, and the candidate cell pairs (``one`` <= ``other``)."""
    points = points.withColumn("distance", lit(UNIT_SPHERE_DIAMETER))
    cells = points.groupBy("cell").agg(count("*").alias("size"))
    pairs = cells.selectExpr("cell AS one", "cell AS other")
    while not cells.filter(col("size") > cell_vectors).isEmpty():
        points = checkpoint(_split_oversized_cells(points, cell_vectors), "vectors")
        cell_stats = points.groupBy("parent", "cell").agg(
            count("*").alias("size"),
            min_by("vector", "distance").alias("centre"),
            (F.min("distance") + F.max("distance")).alias("radius"),
        )
        cells = checkpoint(cell_stats, "cells")
        pairs = checkpoint(
            _find_candidate_child_pairs(pairs, cells, max_distance), "cell-pairs"
        )
    return points, pairs


def _split_oversized_cells(points: DataFrame, cell_vectors: int) -> DataFrame:
    """Assign points in oversized cells to the nearest sampled pivot. Any other cell becomes its own only child."""
    point_hash = xxhash64("cell", "key")
    buckets = points.groupBy(
        "cell", pmod(point_hash, _MAX_CHILD_CELLS).alias("lane")
    ).agg(count("*").alias("size"), min_by("vector", point_hash).alias("pivot"))
    sampled = buckets.groupBy("cell").agg(
        F.sum("size").alias("size"),
        expr("sort_array(collect_list(struct(lane, pivot))).pivot AS pivots"),
    )
    fanout = least(ceil(2 * col("size") / cell_vectors), lit(_MAX_CHILD_CELLS)).cast(
        "int"
    )
    oversized = sampled.filter(col("size") > cell_vectors).select(
        "cell", F.slice("pivots", 1, fanout).alias("pivots")
    )

    def score(pivot: Column, index: Column) -> Column:
        tie_break = xxhash64(point_hash, index).alias("tie_break")
        return struct(
            _euclidean_distance(col("vector"), pivot).alias("distance"),
            tie_break,
            index.alias("index"),
        )

    assigned = skew_join(points, oversized, "cell", "left").withColumn(
        "to", array_min(transform("pivots", score))
    )
    return assigned.selectExpr(
        "key",
        "node",
        "weight",
        "vector",
        "cell AS parent",
        "concat_ws('/', cell, to.index) AS cell",
        "coalesce(to.distance, distance) AS distance",
    )


def _find_candidate_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Descend one tree level, returning the child pairs whose bounding balls are within ``max_distance``."""
    for side in ("one", "other"):
        pairs = pairs.join(
            cells.selectExpr(
                f"parent AS {side}", f"struct(cell, centre, radius) AS {side}_ball"
            ),
            side,
        )
    left = col("one_ball")
    right = col("other_ball")
    gap = (
        _euclidean_distance(left["centre"], right["centre"])
        - left["radius"]
        - right["radius"]
    )
    candidates = pairs.filter(
        "one != other OR one_ball.cell <= other_ball.cell"
    ).filter(gap <= max_distance + DISTANCE_TOLERANCE)
    return candidates.select(left["cell"].alias("one"), right["cell"].alias("other"))


def _tiles(points: DataFrame, pairs: DataFrame, cell_vectors: int) -> DataFrame:
    """Assign each cell pair to one tile, returning the ``partners`` to compare per ``tile`` and required ``cell``.

    The cells under each root cell are hashed into bundles, and a tile holds the pairs between two bundles. The bundle
    count roughly equals the cells per bundle, giving one tile per one or two cells, or more at the bundle size limit.
    """
    num_elements = F.sum(greatest(size("vector"), lit(_TYPICAL_DIMENSIONS)))
    num_bundles = ceil(
        greatest(
            sqrt(2 * count("*") / cell_vectors), num_elements / _ELEMENTS_PER_BUNDLE
        )
    )
    bundle_counts = points.groupBy(col("cell").alias("root")).agg(
        num_bundles.alias("bundles")
    )
    joined = skew_join(
        pairs.withColumn("root", substring_index("one", "/", 1)),
        bundle_counts,
        "root",
        "inner",
    )
    bundle_ids = [pmod(xxhash64(side), col("bundles")) for side in ("one", "other")]
    tile_cells = joined.select(
        xxhash64("root", least(*bundle_ids), greatest(*bundle_ids)).alias("tile"),
        expr("stack(2, one, other, other, NULL) AS (cell, partner)"),
    )
    return tile_cells.groupBy("tile", "cell").agg(
        collect_list("partner").alias("partners")
    )


def _compute_tile_links(
    points: DataFrame, tiles: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each linked ``node`` per tile, with its matching row count (``linked``) and local root (``connected``)."""

    def build_tree(cell: pa.Table) -> pa.Table:
        vectors = (
            cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        )
        tree = CoverTree.build(
            cell["node"].to_numpy(), cell["weight"].to_numpy(), vectors
        )
        return pa.table({"cell": cell["cell"][:1], "tree": [pickle.dumps(tree)]})

    def compare(tile: pa.Table) -> pa.Table:
        names = tile["cell"].to_pylist()
        partners = tile["partners"].to_pylist()
        trees = {
            name: pickle.loads(tree.as_buffer())
            for name, tree in zip(names, tile["tree"], strict=True)
        }
        pairs = (
            (trees[name], trees[other])
            for name, others in zip(names, partners, strict=True)
            for other in others
        )
        return pa.table(
            list(summarise_pairs(pairs, min_cosine)), ["node", "linked", "connected"]
        )

    cells = points.select("cell", "node", "weight", "vector").groupBy("cell")
    trees = cells.applyInArrow(build_tree, "cell string, tree binary")
    return (
        tiles.join(trees, "cell")
        .groupBy("tile")
        .applyInArrow(compare, "node long, linked long, connected long")
    )
