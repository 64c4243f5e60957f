"""Access to the folder of Parquet tables used by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.jobs.scoring import (
    load_model_version,
    load_feature_state,
    read_model_versions,
)
from visitodds.operators.behaviour import roll_up_hits_basic, roll_up_hits
from visitodds.operators.feature_tables import (
    FeatureState,
    TrainingTable,
    apply_state,
    scoring_table,
    inner_join_behaviour,
    training_table,
)
from visitodds.schema import FEATURES, HIT_COLUMNS, SESSION_COLUMNS
from visitodds.session import prepare_session
from visitodds.sources.inputs import read_raw_lines, select_columns
from visitodds.sources.registry import SavedModel


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``<name>.parquet`` per table.

    - ``train_sessions`` and ``train_hits``: historical training data (period ``train``).
    - ``new_sessions`` and ``new_hits``: visits to score (period ``new``).
    - ``session_csv_lines`` and ``hit_csv_lines``: delivered CSV files, one row per line.
    - ``session_feed`` and ``hit_feed``: raw records received by the live collector.
    - ``saved_state`` and ``saved_weights``: saved versions of the logistic regression model.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        prepare_session(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def log_paths(self, period: str) -> tuple[str, str]:
        """Return the paths of the session and hit tables for a period."""
        return self.path(f"{period}_sessions"), self.path(f"{period}_hits")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sessions(self, period: str) -> DataFrame:
        return select_columns(
            self.table(f"{period}_sessions"), SESSION_COLUMNS, "sessions"
        )

    def hits(self, period: str) -> DataFrame:
        return select_columns(self.table(f"{period}_hits"), HIT_COLUMNS, "hits")

    def lines(self, name: str) -> DataFrame:
        return read_raw_lines(self.spark, self.table(name))

    def behaviour(self, period: str, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
        """Aggregate a period's hits into a label and behaviour features per session."""
        return roll_up_hits(self.hits(period), rules)

    def labelled(self, period: str, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
        """Join a period's raw sessions to their labels and behaviour features, dropping sessions without hits."""
        return inner_join_behaviour(
            self.sessions(period), self.behaviour(period, rules)
        )

    def training_table(self, columns: Sequence[str] = FEATURES) -> TrainingTable:
        """Build the training table with the given columns, along with its fitted feature state."""
        return training_table(
            self.sessions("train"), self.behaviour("train"), columns=columns
        )

    def training_labels(self) -> DataFrame:
        """Return only the ID columns and ``target`` of the training rows."""
        return training_table(
            self.sessions("train"), roll_up_hits_basic(self.hits("train")), columns=()
        ).rows

    def new_features(self, state: FeatureState) -> DataFrame:
        """Compute features for all new sessions using the given feature state."""
        return scoring_table(
            self.sessions("new"), self.behaviour("new", state.rules), state
        )

    def saved_versions(self) -> DataFrame:
        """The feature state of every stored version."""
        return read_model_versions(self.spark, self.path("saved_state"))

    def saved_state(self) -> FeatureState:
        """The feature state of the stored version in use."""
        return load_feature_state(self.spark, self.path("saved_state"))

    def saved_model(self) -> SavedModel:
        """Load the active model version."""
        return load_model_version(
            self.spark, self.path("saved_state"), self.path("saved_weights")
        )

    def new_scores(
        self, model: SavedModel | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score all new sessions with the saved model."""
        model = model or self.saved_model()
        return model.score(
            self.sessions("new"), self.behaviour("new", model.rules), keep
        )

    def scored_outcomes(
        self, period: str, model: SavedModel | None = None
    ) -> DataFrame:
        """Return the saved model's scores and the observed labels for a period's session rows that have hits."""
        model = model or self.saved_model()
        features = apply_state(
            self.labelled(period, model.rules),
            model.version.state,
            keep=["target", "visit_date"],
        )
        return model.weights.score(features)
