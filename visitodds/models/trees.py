"""Feature attribution and staged predictions for fitted gradient-boosted trees.

Both are derived from the leaf that a row reaches in each tree. Per-leaf values are precomputed from the model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline,
    isnan,
    lit,
    posexplode,
    raise_error,
    when,
)

from visitodds.functions.literals import array_sql, map_to_number
from visitodds.models.encoding import NAN_MESSAGE
from visitodds.models.tree_walk import Node, summed_log_odds
from visitodds.schema import FEATURES
from visitodds.sources.workspace import materialize, make_scratch_path

# MLlib's margin (the weighted sum of tree outputs) is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0


@dataclass(frozen=True)
class _TreeAttribution:
    """A tree's mean output and the feature contributions along the decision path to each leaf, in log-odds."""

    base: float
    leaves: list[Counter]


def tree_nodes(model: PipelineModel) -> list[dict[int, Node]]:
    """Return each tree's nodes keyed by ID: 1 is the root, and the children of node k are 2k and 2k + 1.

    Nodes are read from the saved MLlib model, which is much faster than making JVM calls for each node.
    """
    classifier = model.stages[1]
    spark = SparkSession.active()
    path = make_scratch_path(spark, "trees")
    classifier.save(path)
    saved_nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }

    def traverse(
        tree_id: int, scale: float, saved_id: int, node_id: int
    ) -> Iterator[tuple[int, Node]]:
        node = saved_nodes[tree_id, saved_id]
        if node.leftChild < 0:
            yield node_id, Node(node.prediction * scale, node.rawCount)
            return
        [threshold] = node.split.leftCategoriesOrThreshold
        yield node_id, Node(
            node.prediction * scale, node.rawCount, node.split.featureIndex, threshold
        )
        yield from traverse(tree_id, scale, node.leftChild, 2 * node_id)
        yield from traverse(tree_id, scale, node.rightChild, 2 * node_id + 1)

    scales = [weight * _LOG_ODDS_PER_MARGIN for weight in classifier.treeWeights]
    return [
        dict(traverse(tree_id, scale, 0, 1)) for tree_id, scale in enumerate(scales)
    ]


def _read_trees(model: PipelineModel) -> list[_TreeAttribution]:
    def traverse(
        nodes: dict[int, Node], node_id: int, contributions: Counter
    ) -> Iterator[Counter]:
        node = nodes[node_id]
        if node.slot is None:
            yield contributions
            return
        for child_id in (2 * node_id, 2 * node_id + 1):
            child_contributions = contributions.copy()
            child_contributions[model.stages[0].feature_at(node.slot)] += (
                nodes[child_id].log_odds - node.log_odds
            )
            yield from traverse(nodes, child_id, child_contributions)

    return [
        _TreeAttribution(nodes[1].log_odds, list(traverse(nodes, 1, Counter())))
        for nodes in tree_nodes(model)
    ]


def _with_leaves(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability_of_1`` and ``leaves``, the row's leaf index in each tree, numbered from left to right."""
    encoder, classifier = model.stages
    transformed_df = classifier.transform(
        encoder.transform(df), {classifier.leafCol: "leaves"}
    )
    return transformed_df.withColumns(
        {
            "leaves": vector_to_array("leaves").cast("array<int>"),
            "probability_of_1": vector_to_array("probability")[1],
        }
    )


def staged_log_odds(
    model: PipelineModel, df: DataFrame, tree_counts: Sequence[int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and tree count, with the ``log_odds`` from the model's first ``trees`` trees.

    Boosting is additive, so a single fit also gives the predictions of every smaller ensemble.
    """
    return staged_log_odds_of_each([model], df, tree_counts, keep).drop("candidate")


def staged_log_odds_of_each(
    models: Sequence[PipelineModel],
    df: DataFrame,
    tree_counts: Sequence[int],
    keep: Sequence[str],
) -> DataFrame:
    """Compute ``staged_log_odds`` in one pass for models from one ``fit_models`` call, indexed by ``candidate``."""
    encoder = models[0].stages[0]
    numeric_cols = {
        feature: when(isnan(f"{feature}_scaled"), raise_error(NAN_MESSAGE)).otherwise(
            col(f"{feature}_scaled")
        )
        for feature in encoder.scaling
    }
    slot_cols = {feature: col(f"{feature}_slot") for feature in encoder.slots}
    log_odds_cols = [
        summed_log_odds(
            tree_nodes(model), tree_counts, numeric_cols, slot_cols, encoder.feature_at
        )
        for model in models
    ]
    return (
        encoder.describe(df, keep)
        .select(*keep, array(*log_odds_cols).alias("by_model"))
        .select(*keep, posexplode("by_model").alias("candidate", "by_size"))
        .select(
            *keep,
            "candidate",
            inline(arrays_zip(lit(list(tree_counts)), "by_size")).alias(
                "trees", "log_odds"
            ),
        )
    )


def attribute_predictions(
    model: PipelineModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with the feature's ``contribution`` to the row's log-odds.

    At each split on a row's decision path, the change in the tree's expected output is attributed to the split
    feature. ``base_log_odds`` plus a row's contributions therefore equals the log-odds of its
    ``probability_of_1``. ``influence`` is a feature's mean absolute contribution over all rows, and
    ``influence_rank`` ranks features by descending influence, starting at 1.
    """
    trees = _read_trees(model)

    def build_contribution_sql(feature: str) -> str:
        per_tree_sql = ", ".join(
            f"{array_sql(contributions[feature] for contributions in tree.leaves)}[leaves[{index}]]"
            for index, tree in enumerate(trees)
            if any(feature in contributions for contributions in tree.leaves)
        )
        total_sql = (
            f"aggregate(array({per_tree_sql}), 0D, (total, move) -> total + move)"
            if per_tree_sql
            else "0D"
        )
        return f"struct({feature!r} AS feature, {total_sql} AS contribution)"

    leaves_df = materialize(
        _with_leaves(model, df).select(*keep, "probability_of_1", "leaves"), "leaves"
    )
    contributions_df = leaves_df.select(
        *keep,
        "probability_of_1",
        lit(sum(tree.base for tree in trees)).alias("base_log_odds"),
        expr(f"inline(array({', '.join(map(build_contribution_sql, FEATURES))}))"),
    )
    influence = dict(
        contributions_df.groupBy("feature")
        .agg(expr("avg(abs(contribution))"))
        .collect()
    )
    ranked_features = sorted(
        influence, key=lambda feature: (-influence[feature], feature)
    )
    ranks = {feature: rank for rank, feature in enumerate(ranked_features, start=1)}
    return contributions_df.withColumns(
        {
            "influence": map_to_number("feature", influence, "double"),
            "influence_rank": map_to_number("feature", ranks, "int"),
        }
    )
