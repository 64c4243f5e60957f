"""Predictions, explanations, lead rankings and calibrated probabilities for new sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.jobs.scoring import score_with_trained_model, score_with_weights
from visitodds.jobs.training import train_model
from visitodds.models.calibration import fit_calibration
from visitodds.models.classifiers import BoostedTrees
from visitodds.models.linear import with_top_contributors
from visitodds.plans.folder import DataFolder
from visitodds.reports.conversion import top_leads
from visitodds.schema import ID_COLUMNS
from visitodds.sources.workspace import make_scratch_path


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all new sessions with the active model version, write the predictions and read them back."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "scoring")
    return score_with_weights(
        spark, *data.log_paths("new"), data.saved_model(), output_path
    )


def score_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on historical data, save and reload the model, and score all new sessions."""
    data = DataFolder(spark, data_dir)
    model_path = make_scratch_path(spark, "model")
    output_path = make_scratch_path(spark, "scoring")
    train_model(
        spark,
        *data.log_paths("train"),
        model_path,
        candidates=[BoostedTrees()],
        folds=0,
    )
    return score_with_trained_model(
        spark, *data.log_paths("new"), model_path, output_path
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each of the saved model's predictions with its highest- and lowest-contributing features."""
    return with_top_contributors(DataFolder(spark, data_dir).new_scores()).select(
        "session_id",
        "probability_of_1",
        "top_feature",
        "top_contribution",
        "bottom_feature",
        "bottom_contribution",
    )


def daily_top_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten highest-scoring visitors who have not converted, for retargeting."""
    return top_leads(
        DataFolder(spark, data_dir).new_scores(keep=["visit_date", "target"])
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the saved model on historical data and return raw and calibrated probabilities for new sessions."""
    data = DataFolder(spark, data_dir)
    model = data.saved_model()
    calibration = fit_calibration(data.scored_outcomes("train", model))
    calibrated_df = calibration.apply(data.new_scores(model))
    return calibrated_df.select(
        *ID_COLUMNS, "probability_of_1", "calibrated_probability"
    )
