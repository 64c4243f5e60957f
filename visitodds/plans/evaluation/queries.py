"""Model evaluation on new sessions, version comparisons and single-feature performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.operators.metrics import (
    calibration_bins,
    confusion_by_cutoff,
    gains_by_decile,
)
from visitodds.plans.folder import DataFolder
from visitodds.reports.model_quality import (
    auc_by_day,
    auc_by_numeric_feature,
    auc_by_segment,
    auc_by_version,
    auc_without_each_feature,
    prediction_changes_by_version,
)
from visitodds.schema import NUMERIC_FEATURES


def saved_model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved version's exact ROC AUC with its model card value and flag the best version."""
    data = DataFolder(spark, data_dir)
    return auc_by_version(
        data.sessions("new"),
        data.hits("new"),
        data.saved_versions(),
        data.table("saved_weights"),
    )


def version_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prediction changes and score differences that switching to each saved version would cause."""
    data = DataFolder(spark, data_dir)
    model_tables = data.saved_versions(), data.table("saved_weights")
    return prediction_changes_by_version(
        data.sessions("new"), data.hits("new"), *model_tables
    )


def daily_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily ROC AUC and its standard error, flagging days significantly below the model card value."""
    data = DataFolder(spark, data_dir)
    model = data.saved_model()
    return auc_by_day(data.scored_outcomes("new", model), model.version.card_roc_auc)


def threshold_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall at 1% threshold steps along the ROC curve."""
    return confusion_by_cutoff(DataFolder(spark, data_dir).scored_outcomes("new"))


def score_gains_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all conversions captured by each score decile, highest scores first."""
    return gains_by_decile(DataFolder(spark, data_dir).scored_outcomes("new"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class-balanced probabilities with observed conversion rates."""
    return calibration_bins(DataFolder(spark, data_dir).scored_outcomes("new"))


def segment_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC by channel, device, location and car to find segments where the model underperforms."""
    return auc_by_segment(DataFolder(spark, data_dir).scored_outcomes("new"))


def feature_ablation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by comparing the saved model's ROC AUC with and without each feature."""
    data = DataFolder(spark, data_dir)
    model = data.saved_model()
    return auc_without_each_feature(data.scored_outcomes("new", model), model.weights)


def numeric_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature on the training data."""
    return auc_by_numeric_feature(
        DataFolder(spark, data_dir).training_table(NUMERIC_FEATURES).rows
    )
