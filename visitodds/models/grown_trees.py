"""Tree structures produced by boosting, and their conversion to an MLlib model for scoring and persistence."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from visitodds.models.binning import Split
from visitodds.operators.reshape import constant_table
from visitodds.sources import files
from visitodds.sources.workspace import make_scratch_path

_MODEL_CLASS = "org.apache.spark.ml.classification.GBTClassificationModel"
_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class GrownNode(NamedTuple):
    """A node's mean residual, total weight and row count. An internal node's children have consecutive indices."""

    value: float
    weight: float
    rows: int
    split: Split | None = None
    gain: float = -1.0
    first_child: int = -1


class Tree(NamedTuple):
    """A tree's weight in the ensemble and its nodes, with parents ordered before their children."""

    weight: float
    nodes: list[GrownNode]


def as_mllib_model(
    spark: SparkSession, learner: GBTClassifier, trees: Sequence[Tree], width: int
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model with the learner's params.

    MLlib only accepts prebuilt trees from a saved model directory, so they are written out and loaded back.
    Node impurity (variance) is stored as NaN because neither scores nor feature importances depend on it.
    """

    def build_metadata(
        class_name: str, params: dict[str, Any], **extra_fields: int
    ) -> str:
        common_fields = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": learner.uid,
        }
        return json.dumps(
            {
                "class": class_name,
                **common_fields,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    path = make_scratch_path(spark, "trees")
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    model_metadata = build_metadata(
        _MODEL_CLASS, params, numFeatures=width, numTrees=len(trees)
    )
    files.write_bytes(spark, f"{path}/metadata/part-00000", model_metadata.encode())
    tree_rows = [
        (tree_id, build_metadata(_TREE_CLASS, {}), tree.weight)
        for tree_id, tree in enumerate(trees)
    ]
    constant_table(spark, tree_rows, _TREES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    node_rows = [
        (tree_id, _serialize_node(*node))
        for tree_id, tree in enumerate(trees)
        for node in enumerate(tree.nodes)
    ]
    constant_table(spark, node_rows, _NODES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    return GBTClassificationModel.load(path)


def _serialize_node(node_id: int, node: GrownNode) -> tuple:
    common_fields = (
        node_id,
        node.value,
        math.nan,
        [node.weight, node.weight * node.value, math.nan],
        node.rows,
        node.gain,
    )
    if node.split is None:
        return *common_fields, -1, -1, (-1, [], -1)
    return (
        *common_fields,
        node.first_child,
        node.first_child + 1,
        (node.split.slot, [node.split.threshold], -1),
    )
