"""Export boosted trees as plain tables, for scoring where MLlib isn't available.

An export is a directory with the Parquet tables ``nodes``, ``scaling`` and ``categories``, and ``feature_state.json``.
The latest commit record points to the active export.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from visitodds.errors import MissingModelError, StoredTableError
from visitodds.models.classifiers import predict
from visitodds.models.encoding import Scaling
from visitodds.models.tree_walk import Node, summed_log_odds
from visitodds.models.trees import tree_nodes
from visitodds.operators.feature_tables import FeatureState, TrainingTable
from visitodds.operators.lookup import CategoryLookup
from visitodds.operators.reshape import constant_table
from visitodds.schema import CATEGORICAL_FEATURES
from visitodds.sources.commits import (
    unique_version_folder,
    latest_commit,
    publish_commit,
)
from visitodds.sources.state_file import STATE_FILE, load_state, save_state

_NODE_COLUMNS = (
    "tree",
    "node",
    "slot",
    "feature",
    "category",
    "threshold",
    "leaf_value",
    "training_rows",
)
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TreeExport:
    """Reader and scorer for an exported tree model."""

    spark: SparkSession
    folder: str

    def nodes(self) -> DataFrame:
        """Read the node table. Node k branches to 2k if the feature at ``slot`` is <= ``threshold``, else to 2k + 1.

        The root is node 1. A row's log-odds is the sum of the ``leaf_value`` it reaches in each tree.
        """
        return self._table("nodes")

    def state(self) -> FeatureState:
        """Load the value lists and thresholds used to derive features from raw sessions."""
        return load_state(self.spark, f"{self.folder}/{STATE_FILE}")

    def score(self, features: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score ``features`` using only the exported tables, returning the ``keep`` columns and ``probability_of_1``."""
        scaling_rows = sorted(
            self._table("scaling").select("slot", "feature", *Scaling._fields).collect()
        )
        scaled_features = {
            feature: expr(Scaling(*stats).scaled_sql(feature))
            for _, feature, *stats in scaling_rows
        }
        one_hot_slots = {
            feature: col(f"{feature}_slot") for feature in CATEGORICAL_FEATURES
        }
        trees: dict[int, dict[int, Node]] = defaultdict(dict)
        feature_by_slot = {}
        for row in sorted(self.nodes().collect()):
            trees[row.tree][row.node] = Node(
                row.leaf_value or 0.0, row.training_rows, row.slot, row.threshold
            )
            feature_by_slot[row.slot] = row.feature
        log_odds = summed_log_odds(
            list(trees.values()),
            [len(trees)],
            scaled_features,
            one_hot_slots,
            feature_by_slot.get,
        )[0]
        encoded_df = CategoryLookup(self._table("categories")).attach(
            features, CATEGORICAL_FEATURES, "slot"
        )
        scored_df = encoded_df.withColumn("_log_odds", log_odds)
        return scored_df.selectExpr(
            *keep, "1 / (1 + exp(-_log_odds)) AS probability_of_1"
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def publish_export(
    model: PipelineModel, training_table: TrainingTable, root: str
) -> None:
    """Export the model to a new directory, and commit it only if its scores match the model's on all training rows."""
    spark = training_table.rows.sparkSession
    encoder = model.stages[0]
    version = (latest_commit(spark, root) or {"version": 0})["version"] + 1
    version_dir = unique_version_folder("exports", version)
    export = TreeExport(spark, f"{root}/{version_dir}")

    _build_node_table(spark, model).write.parquet(f"{export.folder}/nodes")
    scaling_rows = [
        (slot, name, *stats, stats.scale)
        for slot, (name, stats) in enumerate(encoder.scaling.items())
    ]
    schema = "slot int, feature string, n bigint, fill_value double, q1 double, median double, q3 double, scale double"
    constant_table(spark, scaling_rows, schema).write.parquet(
        f"{export.folder}/scaling"
    )
    encoder.category_slots().write.parquet(f"{export.folder}/categories")
    save_state(spark, training_table.state, f"{export.folder}/{STATE_FILE}")

    expected_df = predict(model, training_table.rows).withColumnRenamed(
        "probability_of_1", "fitted"
    )
    [max_error] = (
        export.score(expected_df, ["fitted"])
        .select(expr("max(nvl(abs(probability_of_1 - fitted), 1))"))
        .first()
    )
    if not max_error <= _TOLERANCE:
        raise StoredTableError(
            f"The export in {export.folder} is off by up to {max_error}, and was not published."
        )
    publish_commit(spark, root, {"version": version, "folder": version_dir})


def load_latest_export(spark: SparkSession, root: str) -> TreeExport:
    """Load the latest committed export."""
    record = latest_commit(spark, root)
    if record is None:
        raise MissingModelError(f"There is no exported model under {root}.")
    return TreeExport(spark, f"{root}/{record['folder']}")


def _build_node_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    rows = [
        (
            tree_id,
            node_id,
            node.slot,
            node.threshold,
            node.log_odds if node.slot is None else None,
            node.training_rows,
        )
        for tree_id, nodes in enumerate(tree_nodes(model))
        for node_id, node in nodes.items()
    ]
    schema = "tree int, node int, slot int, threshold double, leaf_value double, training_rows bigint"
    return (
        constant_table(spark, rows, schema)
        .join(model.stages[0].all_slots(), "slot", "left")
        .select(*_NODE_COLUMNS)
    )
