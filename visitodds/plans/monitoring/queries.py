"""Data quality and drift checks for validating daily scores and deciding whether to retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.operators.reshape import union_all
from visitodds.plans.folder import DataFolder
from visitodds.reports.data_quality import profile_columns, reconcile_sessions_and_hits
from visitodds.reports.drift import (
    diff_value_lists,
    population_stability,
    find_unseen_values,
)


def session_hit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the session and hit rows matched, dropped or duplicated by the join, and the largest sessions."""
    data = DataFolder(spark, data_dir)
    return union_all(
        reconcile_sessions_and_hits(
            data.sessions(period), data.hits(period)
        ).selectExpr(f"'{period}' AS dataset", "*")
        for period in ("train", "new")
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, placeholders and cardinality for every raw column, including unused ones."""
    data = DataFolder(spark, data_dir)
    return union_all(
        profile_columns(data.table(name)).selectExpr(f"'{name}' AS table_name", "*")
        for name in ("train_sessions", "train_hits")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training table and new sessions."""
    data = DataFolder(spark, data_dir)
    training = data.training_table()
    return population_stability(training.rows, data.new_features(training.state))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories in new sessions that are absent from the training data, with their session counts."""
    data = DataFolder(spark, data_dir)
    training = data.training_table()
    return find_unseen_values(training.rows, data.new_features(training.state))


def feature_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that refitting on new sessions would add to or remove from the saved value lists."""
    data = DataFolder(spark, data_dir)
    return diff_value_lists(data.saved_state().lists, data.sessions("new"))
