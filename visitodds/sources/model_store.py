"""Trained models on shared storage: encoders, classifier, feature state and card, saved as one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from visitodds.config import FeatureRules
from visitodds.errors import MissingModelError
from visitodds.operators.feature_tables import FeatureState
from visitodds.sources.commits import (
    unique_version_folder,
    latest_commit,
    publish_commit,
)
from visitodds.sources.state_file import STATE_FILE, load_state, save_state


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline with its training feature state and model card."""

    pipeline: PipelineModel
    state: FeatureState
    card: Mapping[str, Any]


def save_model(spark: SparkSession, model: TrainedModel, root: str) -> None:
    """Save the model as the next version under ``root``.

    The model card is committed last. Until then readers see the complete previous version, so an
    interrupted run never pairs new value lists with an old classifier.
    """
    previous_commit = latest_commit(spark, root)
    version = previous_commit["version"] + 1 if previous_commit else 1
    version_dir = unique_version_folder("models", version)
    model.pipeline.save(f"{root}/{version_dir}/pipeline")
    save_state(spark, model.state, f"{root}/{version_dir}/{STATE_FILE}")
    card = {
        **model.card,
        "version": version,
        "folder": version_dir,
        "rules": asdict(model.state.rules),
    }
    publish_commit(spark, root, card)


def load_model_card(spark: SparkSession, root: str) -> dict[str, Any]:
    """Load the model card of the latest version."""
    card = latest_commit(spark, root)
    if card is None:
        raise MissingModelError(f"There is no trained model under {root}.")
    return card


def load_model(spark: SparkSession, root: str) -> TrainedModel:
    """Load the latest model version."""
    card = load_model_card(spark, root)
    model_dir = f"{root}/{card['folder']}"
    state = load_state(spark, f"{model_dir}/{STATE_FILE}").under(
        FeatureRules.from_json(card["rules"])
    )
    return TrainedModel(PipelineModel.load(f"{model_dir}/pipeline"), state, card)
