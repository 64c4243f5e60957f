"""Queries that train, validate, tune and explain classifiers on historical data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from visitodds.jobs.training import (
    export_trees,
    register_model,
    train_model,
    tune_trees,
)
from visitodds.models.classifiers import (
    DEFAULT_CANDIDATES,
    BoostedTrees,
    Logistic,
    coefficients,
    fit_model,
    predict,
)
from visitodds.models.trees import attribute_predictions
from visitodds.models.validation import (
    backtest_by_month,
    select_best_result,
    cross_validate,
    score_holdout,
    score_out_of_fold,
)
from visitodds.operators.behaviour import roll_up_hits_before_goal
from visitodds.operators.feature_tables import (
    FeatureState,
    apply_state,
    inner_join_behaviour,
    training_table,
)
from visitodds.operators.metrics import roc_auc
from visitodds.operators.reshape import constant_table
from visitodds.operators.skew import materialize_if_needed
from visitodds.plans.folder import DataFolder
from visitodds.schema import FEATURES, ID_COLUMNS
from visitodds.session import in_parallel
from visitodds.sources.workspace import make_scratch_path

log = logging.getLogger(__name__)


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return one coefficient per feature vector element."""
    return coefficients(
        fit_model(DataFolder(spark, data_dir).training_table().rows, Logistic())
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced boosted trees and return their predictions on the training set."""
    training_df = DataFolder(spark, data_dir).training_table().rows
    scored_df = predict(fit_model(training_df, BoostedTrees()), training_df)
    return scored_df.select("session_id", "target", "prediction", "probability_of_1")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and boosted trees by 4-fold ROC AUC (per fold, mean and std), flagging the best."""
    cv_results = cross_validate(
        DataFolder(spark, data_dir).training_table().rows, DEFAULT_CANDIDATES
    )
    best_result = select_best_result(cv_results)
    return constant_table(
        spark,
        [
            (result.candidate.name, fold.fold, fold.n, fold.positives, fold.roc_auc)
            + (result.mean_auc, result.std_auc, result is best_result)
            for result in cv_results
            for fold in result.folds
        ],
        "type string, fold int, test_rows bigint, test_positives bigint, roc_auc double, "
        "mean_auc double, std_auc double, is_best boolean",
    )


def train_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, cross-validate, refit and save the best model, then return its model card."""
    data = DataFolder(spark, data_dir)
    model_card = train_model(
        spark, *data.log_paths("train"), make_scratch_path(spark, "model")
    )
    return constant_table(
        spark,
        [
            [
                model_card[field]
                for field in (
                    "version",
                    "type",
                    "roc_auc",
                    "training_rows",
                    "positive_rows",
                )
            ]
        ],
        "version int, type string, roc_auc double, training_rows bigint, positive_rows bigint",
    )


def register_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a logistic model, then read its weights back from the registry.

    The version is added to a scratch copy of the two registry tables, so the data folder is not modified.
    """
    data = DataFolder(spark, data_dir)
    registry = DataFolder(spark, make_scratch_path(spark, "registry"))
    data.saved_versions().write.parquet(registry.path("saved_state"))
    data.table("saved_weights").write.parquet(registry.path("saved_weights"))
    model_dir = make_scratch_path(spark, "model")
    train_model(spark, *data.log_paths("train"), model_dir, candidates=[Logistic()])
    version = register_model(spark, model_dir, registry.root)
    return registry.table("saved_weights").filter(f"version = {version}")


def export_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 60 boosted trees of depth 6 for scoring in any SQL engine, and read their nodes back."""
    return export_trees(
        spark,
        *DataFolder(spark, data_dir).log_paths("train"),
        make_scratch_path(spark, "export"),
    ).nodes()


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold logistic regression probability for every training row."""
    return score_out_of_fold(
        DataFolder(spark, data_dir).training_table().rows, Logistic()
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate boosted trees on a stratified 70/30 split and log the holdout ROC AUC."""
    scored_df = score_holdout(
        DataFolder(spark, data_dir).training_table().rows, BoostedTrees()
    )
    log.info("Held-out ROC AUC: %s", roc_auc(scored_df).first().roc_auc)
    return scored_df


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's sessions with a logistic model trained on earlier months, and log monthly ROC AUC."""
    training_df = (
        DataFolder(spark, data_dir).training_table([*FEATURES, "visit_date"]).rows
    )
    scored_df = backtest_by_month(training_df, Logistic())
    for row in sorted(roc_auc(scored_df, groups=["visit_month"]).collect()):
        log.info(
            "ROC AUC in the month of %s: %s over %d sessions",
            row.visit_month,
            row.roc_auc,
            row.n,
        )
    return scored_df


def pre_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new sessions with boosted trees, using only activity before the first goal hit.

    The standard features cover the whole session, including post-conversion activity. This model measures
    predictive power without that target leakage.
    """
    data = DataFolder(spark, data_dir)

    def build_pre_goal_behaviour(period: str) -> DataFrame:
        # A null hit_range would leak the target by revealing that the first hit was the goal.
        return roll_up_hits_before_goal(data.hits(period)).fillna({"hit_range": 0})

    def build_test_features(state: FeatureState) -> DataFrame:
        joined_df = inner_join_behaviour(
            data.sessions("new"), build_pre_goal_behaviour("new")
        )
        return materialize_if_needed(
            apply_state(joined_df, state, keep=["target"]), "tested"
        )

    training = training_table(data.sessions("train"), build_pre_goal_behaviour("train"))
    # Test features need only the feature state, so build them while the many short training jobs leave cores idle.
    model, test_df = in_parallel(
        spark,
        lambda: fit_model(training.rows, BoostedTrees()),
        lambda: build_test_features(training.state),
    )
    return predict(model, test_df).select(*ID_COLUMNS, "target", "probability_of_1")


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search tree depth, tree count and learning rate by cross-validated ROC AUC, flagging the best result."""
    data = DataFolder(spark, data_dir)
    cv_results = tune_trees(
        spark, *data.log_paths("train"), make_scratch_path(spark, "tuning")
    )
    best_result = select_best_result(cv_results)
    return constant_table(
        spark,
        [
            (
                result.candidate.depth,
                result.candidate.trees,
                result.candidate.learning_rate,
            )
            + (result.mean_auc, result.std_auc, result is best_result)
            for result in cv_results
        ],
        "depth int, trees int, learning_rate double, mean_auc double, std_auc double, is_best boolean",
    )


def explain_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the boosted trees' log-odds per new session, with its overall rank."""
    data = DataFolder(spark, data_dir)
    training = data.training_table()
    model = fit_model(training.rows, BoostedTrees())
    return attribute_predictions(model, data.new_features(training.state), ID_COLUMNS)
