"""Histogram-based gradient boosting that scales with rows times features, regardless of one-hot dimensionality.

MLlib's estimator stores and scans every slot of every row, and category cardinality grows with the row count. A row
has only one value per feature, so this implementation stores one compact bin index per feature instead. One Spark job
per tree level aggregates each candidate split's right-child statistics over all rows; only those reach the driver.

Thresholds, loss, gain and leaf values match ``GBTClassifier``, and the result is a ``GBTClassificationModel``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from visitodds.models.binning import BinnedBlock, Split, build_binned_blocks, find_cuts
from visitodds.models.encoding import DesignEncoderModel
from visitodds.models.grown_trees import GrownNode, Tree, as_mllib_model
from visitodds.session import in_parallel
from visitodds.sources.shipping import distribute_package

# Below this row count, dispatching a task to a Python worker takes longer than the aggregation itself.
_MIN_ROWS_PER_TASK = 200_000
_MAX_ROWS_PER_TASK = 4_000_000
_SUMS_PER_REDUCER = 64

# Re-evaluating a few trees is cheaper than persisting the margins after every round.
_ROUNDS_PER_PERSIST = 4
_ROUNDS_PER_CHECKPOINT = 16 * _ROUNDS_PER_PERSIST

# A joint histogram of several features is faster as long as it fits in CPU cache and has far fewer cells than rows.
_MAX_JOINT_CELLS = 1 << 15
_ROWS_PER_JOINT_CELL = 4

# Gains below this are floating-point noise.
_MIN_GAIN = 1e-20

# Sums are indexed by statistic (row count or residual sum), then by class, then by split.
_ROWS, _RESIDUAL = 0, 1


class _HistogramRequest(NamedTuple):
    """The ``nodes`` to aggregate in one model's current ``tree``, and the trees not yet in its cached margins."""

    fit: int
    tree: Tree
    nodes: list[int]
    unstored: list[Tree]
    is_first: bool

    @property
    def counts_rows(self) -> bool:
        """Whether row counts are needed. Every root contains all rows, so the first tree's root counts are reused."""
        return self.is_first or bool(self.tree.nodes)


@dataclass
class _TreeBuilder:
    """Builds one tree level by level.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent's sums.
    """

    tree: Tree
    levels_left: int
    min_leaf_rows: int
    splits: Sequence[Split]
    class_weights: Sequence[float]
    wanted: list[int] = field(default_factory=lambda: [0])
    siblings: dict[int, tuple[int, numpy.ndarray]] = field(default_factory=dict)

    def advance(self, node_sums: numpy.ndarray) -> None:
        """Split the nodes at the deepest level, given the sums for the nodes in ``wanted``."""
        level_sums = dict(zip(self.wanted, node_sums, strict=True))
        level_sums |= {
            sibling: parent_sums - level_sums[node]
            for node, (sibling, parent_sums) in self.siblings.items()
        }
        if not self.tree.nodes:
            self.tree.nodes.append(self._leaf(level_sums[0][..., -1]))
        self.wanted, self.siblings = [], {}
        if self.levels_left:
            self.levels_left -= 1
            for node in sorted(level_sums):
                self._split(node, level_sums[node])

    def _weigh(self, sums: numpy.ndarray) -> numpy.ndarray:
        return sums[:, 0] * self.class_weights[0] + sums[:, 1] * self.class_weights[1]

    def _leaf(self, sums: numpy.ndarray) -> GrownNode:
        weight, residual = self._weigh(sums).tolist()
        return GrownNode(residual / weight, weight, int(sums[_ROWS].sum()))

    def _split(self, node: int, right: numpy.ndarray) -> None:
        """Apply the split with the largest weighted variance reduction, breaking ties by lowest slot and threshold."""
        left, nodes = right[..., -1:] - right, self.tree.nodes
        smaller_child_rows = numpy.minimum(
            left[_ROWS].sum(axis=0), right[_ROWS].sum(axis=0)
        )
        valid_splits = numpy.flatnonzero(smaller_child_rows >= self.min_leaf_rows)
        (left_weight, left_sum), (right_weight, right_sum) = (
            self._weigh(side[..., valid_splits]) for side in (left, right)
        )
        mean_diff = left_sum / left_weight - right_sum / right_weight
        gains = left_weight * right_weight * (mean_diff / nodes[node].weight) ** 2
        gain = float(gains.max(initial=0))
        if gain < _MIN_GAIN:
            return
        best_split = valid_splits[gains.argmax()]
        first_child = len(nodes)
        nodes[node] = nodes[node]._replace(
            split=self.splits[best_split], gain=gain, first_child=first_child
        )
        nodes += [self._leaf(left[..., best_split]), self._leaf(right[..., best_split])]
        smaller, larger = sorted(
            (first_child, first_child + 1), key=lambda child: nodes[child].rows
        )
        if self.levels_left and nodes[larger].rows >= 2 * self.min_leaf_rows:
            self.wanted.append(smaller)
            self.siblings[smaller] = larger, right


def boost(
    rows: DataFrame,
    total: int,
    encoder: DesignEncoderModel,
    learners: Sequence[GBTClassifier],
) -> list[GBTClassificationModel]:
    """Fit each learner on all ``total`` rows, which must contain features, a ``target`` and a class ``weight``.

    The learners share each pass over the data and may differ in iteration count, depth, step size and minimum leaf size.
    """
    spark = rows.sparkSession
    distribute_package(spark)
    max_bins = max(learner.getMaxBins() for learner in learners)
    min_leaf_rows = min(learner.getMinInstancesPerNode() for learner in learners)
    features_df, cuts, class_weights = in_parallel(
        spark,
        # Categories with fewer rows than the minimum leaf size cannot be separated by any split.
        lambda: encoder.narrowed(col("n") >= min_leaf_rows).describe(rows, ["target"]),
        lambda: find_cuts(
            encoder.scale(rows, ["weight"]), encoder, max_bins, min_leaf_rows
        ),
        lambda: [
            weight
            for _, weight in sorted(
                rows.select("target", "weight").distinct().collect()
            )
        ],
    )
    splits = [
        split for index, feature in enumerate(cuts) for split in feature.splits(index)
    ]
    shapes = [(feature.is_numeric, len(feature.values)) for feature in cuts]
    # Residuals are at most 4 in magnitude. Quantizing them to this unit makes their sums exact and order-independent.
    aggregate_partition = partial(
        _partition_sums, shapes, 2.0 ** (total.bit_length() - 51)
    )

    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total / _MIN_ROWS_PER_TASK)
    )
    blocks = build_binned_blocks(
        features_df, cuts, max(parallelism, math.ceil(total / _MAX_ROWS_PER_TASK))
    )
    cached_rdds = [_persist_blocks(blocks.map(partial(_init_margins, len(learners))))]
    ensembles: list[list[Tree]] = [[] for _ in learners]
    cached_rounds, root_counts = 0, None
    try:
        for round_index in range(max(learner.getMaxIter() for learner in learners)):
            if round_index == cached_rounds + _ROUNDS_PER_PERSIST:
                cached_rdds.append(
                    _persist_blocks(
                        cached_rdds[-1].map(
                            partial(
                                _update_margins,
                                [trees[cached_rounds:] for trees in ensembles],
                            )
                        )
                    )
                )
                cached_rounds = round_index
                if round_index % _ROUNDS_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            builders = {}
            for model_index, learner in enumerate(learners):
                if round_index < learner.getMaxIter():
                    ensembles[model_index].append(
                        Tree(learner.getStepSize() if round_index else 1.0, [])
                    )
                    limits = learner.getMaxDepth(), learner.getMinInstancesPerNode()
                    builders[model_index] = _TreeBuilder(
                        ensembles[model_index][-1], *limits, splits, class_weights
                    )
            while requests := [
                _HistogramRequest(
                    model_index,
                    builder.tree,
                    builder.wanted,
                    ensembles[model_index][cached_rounds:round_index],
                    round_index == 0,
                )
                for model_index, builder in builders.items()
                if builder.wanted
            ]:
                request_sums = _total(
                    cached_rdds[-1].mapPartitions(
                        partial(aggregate_partition, requests)
                    )
                )
                for request, sums in zip(requests, request_sums, strict=True):
                    if root_counts is None:
                        root_counts = sums[0, _ROWS]
                    if not request.counts_rows:
                        sums[0, _ROWS] = root_counts
                    builders[request.fit].advance(sums)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return in_parallel(
        spark,
        *(
            partial(as_mllib_model, spark, *learner_and_trees, encoder.width)
            for learner_and_trees in zip(learners, ensembles, strict=True)
        ),
    )


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _total(sums: RDD) -> list[numpy.ndarray]:
    depth = max(1, math.ceil(math.log(sums.getNumPartitions(), _SUMS_PER_REDUCER)))
    return sums.treeReduce(lambda left, right: list(map(numpy.add, left, right)), depth)


def _init_margins(
    fits: int, block: BinnedBlock
) -> tuple[BinnedBlock, list[numpy.ndarray]]:
    return block, [numpy.zeros(block.rows)] * fits


def _update_margins(
    unstored: Sequence[Sequence[Tree]], held: tuple[BinnedBlock, list[numpy.ndarray]]
) -> tuple[BinnedBlock, list[numpy.ndarray]]:
    block, margins = held
    return block, [
        _add_tree_predictions(block, *margins_and_trees)
        for margins_and_trees in zip(margins, unstored, strict=True)
    ]


def _add_tree_predictions(
    block: BinnedBlock, margins: numpy.ndarray, trees: Sequence[Tree]
) -> numpy.ndarray:
    for tree in trees:
        margins = margins + numpy.take(
            [node.value * tree.weight for node in tree.nodes],
            _get_leaf_indices(block, tree),
        )
    return margins


def _get_leaf_indices(block: BinnedBlock, tree: Tree) -> numpy.ndarray:
    """Return each row's leaf as an index into ``tree.nodes``."""
    node_indices = numpy.zeros(block.rows, numpy.min_scalar_type(len(tree.nodes)))
    for index, node in enumerate(tree.nodes):
        if node.split:
            child_offsets = node.split.goes_right(block).view(
                numpy.uint8
            ) + node_indices.dtype.type(node.first_child - index)
            child_offsets *= (node_indices == index).view(numpy.uint8)
            node_indices += child_offsets
    return node_indices


def _partition_sums(
    shapes: Sequence[tuple[bool, int]],
    unit: float,
    requests: Sequence[_HistogramRequest],
    held: Iterable[tuple[BinnedBlock, list[numpy.ndarray]]],
) -> Iterator[list[numpy.ndarray]]:
    """Aggregate one partition per request and node: each split's right-child sums, followed by the node totals."""
    histograms = [
        [
            numpy.zeros((2, 2, num_splits + 1, len(request.nodes)))
            for _, num_splits in shapes
        ]
        for request in requests
    ]
    for block, margins in held:
        for request, feature_histograms in zip(requests, histograms, strict=True):
            _update_histograms(
                feature_histograms, block, margins[request.fit], request, unit
            )

    def compute_split_sums(feature_histograms: list[numpy.ndarray]) -> numpy.ndarray:
        right_sums = [
            (
                histogram[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
                if is_numeric
                else histogram[:, :, 1:]
            )
            for (is_numeric, _), histogram in zip(
                shapes, feature_histograms, strict=True
            )
        ]
        return numpy.moveaxis(
            numpy.concatenate(
                [*right_sums, feature_histograms[0].sum(axis=2, keepdims=True)], axis=2
            ),
            3,
            0,
        )

    yield list(map(compute_split_sums, histograms))


def _update_histograms(
    feature_histograms: Sequence[numpy.ndarray],
    block: BinnedBlock,
    margins: numpy.ndarray,
    request: _HistogramRequest,
    unit: float,
) -> None:
    """Add the block's row counts and residuals to each feature's histogram, indexed by (statistic, class, bin, node)."""
    num_nodes = len(request.nodes)
    if request.tree.nodes:
        node_positions = numpy.full(
            len(request.tree.nodes), num_nodes, numpy.min_scalar_type(num_nodes)
        )
        node_positions[request.nodes] = range(num_nodes)
        node_positions = node_positions.take(_get_leaf_indices(block, request.tree))
        row_indices = numpy.flatnonzero(node_positions < num_nodes)
        block = block.take(row_indices)
        margins = margins.take(row_indices)
        node_positions = node_positions.take(row_indices)
    else:
        node_positions = numpy.zeros(block.rows, numpy.uint8)

    # The first tree fits the labels directly; later trees fit the negative gradient of the log loss.
    signed_label = 2.0 * block.target - 1
    if request.is_first:
        residuals = numpy.full(block.rows, signed_label)
    else:
        negative_gradients = (
            4
            * signed_label
            / (
                1
                + numpy.exp(
                    2
                    * signed_label
                    * _add_tree_predictions(block, margins, request.unstored)
                )
            )
        )
        residuals = numpy.rint(negative_gradients / unit) * unit

    stat_weights = (
        {_RESIDUAL: residuals, _ROWS: None}
        if request.counts_rows
        else {_RESIDUAL: residuals}
    )
    bins_per_feature = [histogram.shape[2] for histogram in feature_histograms]
    for bundle in _bundle_features(
        bins_per_feature,
        min(_MAX_JOINT_CELLS, block.rows // _ROWS_PER_JOINT_CELL) // num_nodes,
    ):
        num_cells = num_nodes * math.prod(bundle.values())
        cell_indices = node_positions.astype(numpy.min_scalar_type(num_cells))
        for feature, num_bins in bundle.items():
            cell_indices *= num_bins
            cell_indices += block.codes[feature]
        cell_indices = cell_indices.astype(numpy.intp)
        for stat, weights in stat_weights.items():
            joint_histogram = numpy.bincount(cell_indices, weights, num_cells)
            for feature, num_bins in bundle.items():
                joint_histogram = joint_histogram.reshape(num_nodes, num_bins, -1)
                feature_histograms[feature][stat, block.target] += joint_histogram.sum(
                    axis=2
                ).T
                joint_histogram = joint_histogram.sum(axis=1)


def _bundle_features(
    bins_per_feature: Sequence[int], max_cells: int
) -> list[dict[int, int]]:
    """Group features into ``{feature index: number of bins}`` bundles, each aggregated in one pass over the rows."""
    bundles: list[dict[int, int]] = []
    for feature, num_bins in sorted(
        enumerate(bins_per_feature), key=lambda item: -item[1]
    ):
        for bundle in bundles:
            if num_bins * math.prod(bundle.values()) <= max_cells:
                bundle[feature] = num_bins
                break
        else:
            bundles.append({feature: num_bins})
    # NumPy sums fastest when the longest axis comes last.
    return [dict(reversed(bundle.items())) for bundle in bundles]
