"""Scaling, one-hot encoding, design matrices, class weights and folds for the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from visitodds.models.encoding import DesignEncoder, fit_scaling
from visitodds.operators.reshape import constant_table
from visitodds.operators.splits import assign_folds, count_classes, with_class_weights
from visitodds.plans.folder import DataFolder
from visitodds.schema import NUMERIC_FEATURES


def robust_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, scale and null imputation value for each numeric feature."""
    stats = fit_scaling(
        DataFolder(spark, data_dir).training_table(NUMERIC_FEATURES).rows,
        NUMERIC_FEATURES,
    )
    return constant_table(
        spark,
        [(feature, *scaling, scaling.scale) for feature, scaling in stats.items()],
        "feature string, n bigint, fill_value double, q1 double, median double, q3 double, scale double",
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector index of every category in the training data."""
    return (
        DesignEncoder()
        .fit(DataFolder(spark, data_dir).training_table().rows)
        .category_slots()
    )


def training_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's feature vector as scaled numeric values and category indices."""
    train_df = DataFolder(spark, data_dir).training_table().rows
    return (
        DesignEncoder().fit(train_df).describe(train_df, keep=["session_id", "target"])
    )


def scoring_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new sessions using the training feature layout. Unseen categories have no index."""
    data = DataFolder(spark, data_dir)
    training = data.training_table()
    return (
        DesignEncoder()
        .fit(training.rows)
        .describe(data.new_features(training.state), keep=["session_id"])
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights inversely proportional to class frequency in the training data."""
    labels_df = DataFolder(spark, data_dir).training_labels()
    weighted_df = with_class_weights(labels_df, count_classes(labels_df))
    return (
        weighted_df.groupBy("target", "weight")
        .agg(count("*").alias("n"))
        .select("target", "n", "weight")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to four deterministic, stratified folds."""
    return assign_folds(DataFolder(spark, data_dir).training_labels()).select(
        "session_id", "target", "fold"
    )
