"""From raw history to a training table, a feature state or a saved model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import MissingModelError
from visitodds.models.classifiers import (
    DEFAULT_CANDIDATES,
    BoostedTrees,
    Candidate,
    Logistic,
    fit_model,
    extract_linear_terms,
)
from visitodds.models.validation import (
    CrossValidationResult,
    TreeGrid,
    select_best_result,
    cross_validate,
    search_trees,
)
from visitodds.operators.behaviour import roll_up_hits_basic, roll_up_hits
from visitodds.operators.feature_tables import (
    FeatureState,
    TrainingTable,
    fit_state,
    training_table,
)
from visitodds.operators.splits import DEFAULT_FOLDS, count_classes
from visitodds.schema import SESSION_COLUMNS, TRAINING_HIT_COLUMNS
from visitodds.sources import files
from visitodds.sources.inputs import Source, read_log
from visitodds.sources.model_store import (
    TrainedModel,
    load_model_card,
    load_model,
    save_model,
)
from visitodds.sources.registry import append_version
from visitodds.sources.state_file import STATE_FILE, load_state, save_state
from visitodds.sources.tree_export import TreeExport, load_latest_export, publish_export
from visitodds.sources.workspace import write_table

log = logging.getLogger(__name__)

TREE_SETTINGS_FILE = "tree_settings.json"
FULL_DEPTH_TREES = BoostedTrees(trees=60, depth=6, learning_rate=0.1)


def _read_training_logs(
    spark: SparkSession, sessions: Source, hits: Source, output: str
) -> tuple[DataFrame, DataFrame]:
    sessions_df = read_log(spark, sessions, SESSION_COLUMNS, "sessions", output)
    return sessions_df, read_log(spark, hits, TRAINING_HIT_COLUMNS, "hits", output)


def _build_training_table(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules,
) -> TrainingTable:
    sessions_df, hits_df = _read_training_logs(spark, sessions, hits, output)
    return training_table(sessions_df, roll_up_hits(hits_df, rules), rules)


def write_feature_state(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> FeatureState:
    """Learn the value lists and outlier limits into ``<output>/feature_state.json``; return them as read back."""
    path = f"{output}/{STATE_FILE}"
    sessions_df, hits_df = _read_training_logs(spark, sessions, hits, output)
    save_state(
        spark, fit_state(sessions_df, roll_up_hits_basic(hits_df, rules), rules), path
    )
    return load_state(spark, path)


def write_training_table(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``<output>/training_table`` and ``<output>/feature_state.json``; a rerun replaces both."""
    table = _build_training_table(spark, sessions, hits, output, rules)
    training_df = write_table(table.rows, f"{output}/training_table", "overwrite")
    save_state(spark, table.state, f"{output}/{STATE_FILE}")
    return training_df


def train_model(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
    folds: int = DEFAULT_FOLDS,
    name: str = "Session conversion model",
    author: str | None = None,
) -> dict[str, Any]:
    """Cross-validate the candidates, refit the best on all rows and save it as the next version in ``output``.

    Returns the saved model card. Its ``roc_auc`` is the best candidate's cross-validation mean, never a
    training score. With ``folds=0``, the first candidate is fitted without validation and ``roc_auc`` is ``None``.
    """
    table = _build_training_table(spark, sessions, hits, output, rules)
    cv_results = cross_validate(table.rows, candidates, folds) if folds else []
    for result in cv_results:
        log.info(
            "%s: ROC AUC mean %.4f, standard deviation %.4f",
            result.candidate,
            result.mean_auc,
            result.std_auc,
        )
    best_candidate = (
        select_best_result(cv_results).candidate if cv_results else candidates[0]
    )

    class_counts = count_classes(table.rows)
    model_card = {
        "name": name,
        "author": author,
        "type": best_candidate.name,
        "settings": asdict(best_candidate),
        "roc_auc": select_best_result(cv_results).mean_auc if cv_results else None,
        "training_rows": class_counts[0] + class_counts[1],
        "positive_rows": class_counts[1],
        "candidates": [
            {
                "type": result.candidate.name,
                "mean_auc": result.mean_auc,
                "std_auc": result.std_auc,
            }
            for result in cv_results
        ],
    }
    save_model(
        spark,
        TrainedModel(
            fit_model(table.rows, best_candidate, class_counts), table.state, model_card
        ),
        output,
    )
    return load_model_card(spark, output)


def register_model(spark: SparkSession, model_dir: str, output: str) -> int:
    """Register the latest model in ``model_dir``, which must be a cross-validated logistic model.

    The registry tables, ``<output>/saved_state.parquet`` and ``<output>/saved_weights.parquet``, are used for
    scoring by the incremental, streaming and monitoring jobs. Feature rules are stored with the model.
    Returns the new version number.
    """
    model = load_model(spark, model_dir)
    if model.card["type"] != Logistic.name:
        raise MissingModelError(
            f"The newest model under {model_dir} is of type {model.card['type']}, not logistic."
        )
    if model.card["roc_auc"] is None:
        raise MissingModelError(
            f"The newest model under {model_dir} was not validated. Train it with at least 2 folds."
        )
    registry_paths = f"{output}/saved_state.parquet", f"{output}/saved_weights.parquet"
    version = append_version(
        model.state,
        extract_linear_terms(model.pipeline),
        model.card["roc_auc"],
        *registry_paths,
    )
    log.info("Stored as version %d in %s", version, output)
    return version


def export_trees(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    settings: BoostedTrees = FULL_DEPTH_TREES,
) -> TreeExport:
    """Fit boosted trees on historical data, publish a new export in ``output`` and return the reloaded export."""
    table = _build_training_table(spark, sessions, hits, output, rules)
    publish_export(fit_model(table.rows, settings), table, output)
    return load_latest_export(spark, output)


def tune_trees(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    grid: TreeGrid = TreeGrid(),
    folds: int = DEFAULT_FOLDS,
) -> list[CrossValidationResult]:
    """Rate a grid of tree settings and keep the best in ``<output>/tree_settings.json`` for later training."""
    table = _build_training_table(spark, sessions, hits, output, rules)
    cv_results = search_trees(table.rows, grid, folds)
    best_result = select_best_result(cv_results)
    log.info(
        "Best of %d settings: %s, ROC AUC %.4f",
        len(cv_results),
        best_result.candidate,
        best_result.mean_auc,
    )
    files.write_json(
        spark, f"{output}/{TREE_SETTINGS_FILE}", asdict(best_result.candidate)
    )
    return cv_results
