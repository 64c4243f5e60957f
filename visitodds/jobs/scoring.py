"""Generate features or predictions for new sessions and their hits. These jobs do no fitting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from visitodds.config import FeatureRules
from visitodds.models.classifiers import predict
from visitodds.operators.behaviour import roll_up_hits
from visitodds.operators.feature_tables import FeatureState, scoring_table
from visitodds.operators.feeds import latest_sessions
from visitodds.operators.skew import materialize_if_needed
from visitodds.schema import (
    ARRIVAL_COLUMNS,
    HIT_COLUMNS,
    PREDICTION_COLUMNS,
    SCORING_HIT_COLUMNS,
    SESSION_COLUMNS,
)
from visitodds.session import in_parallel
from visitodds.sources.deliveries import validate_delivery
from visitodds.sources.inputs import (
    Source,
    read_raw_lines,
    read_log,
    read_table,
    select_columns,
)
from visitodds.sources.model_store import load_model
from visitodds.sources.predictions import read_predictions, write_predictions
from visitodds.sources.registry import SavedModel, load_saved_model, load_version
from visitodds.sources.state_file import load_state
from visitodds.sources.workspace import materialize, write_table

log = logging.getLogger(__name__)


def read_model_versions(spark: SparkSession, saved_state: Source) -> DataFrame:
    """Read the model versions table, merging schemas because older files may lack the rules column."""
    return read_table(spark, saved_state, mergeSchema=True)


def load_feature_state(
    spark: SparkSession, source: Source, rules: FeatureRules | None = None
) -> FeatureState:
    """Load the feature state from a ``.json`` file or from the active version in a model versions table."""
    if isinstance(source, str) and source.endswith(".json"):
        return load_state(spark, source).under(rules)
    return load_version(read_model_versions(spark, source)).state.under(rules)


def load_model_version(
    spark: SparkSession,
    saved_state: Source,
    saved_weights: Source,
    version: int | None = None,
    rules: FeatureRules | None = None,
) -> SavedModel:
    """Load a registered model version (the active one by default) and log the ROC AUC from its model card."""
    model = load_saved_model(
        read_model_versions(spark, saved_state),
        read_table(spark, saved_weights),
        version,
        rules,
    )
    log.info(
        "Scoring with saved version %d, ROC AUC on its card %s",
        model.version.number,
        model.version.card_roc_auc,
    )
    return model


def _read_scoring_inputs(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    output: str,
    rules: FeatureRules,
) -> tuple[DataFrame, DataFrame]:
    sessions_df = read_log(spark, sessions, SESSION_COLUMNS, "sessions", output)
    return sessions_df, roll_up_hits(
        read_log(spark, hits, SCORING_HIT_COLUMNS, "hits", output), rules
    )


def _publish_predictions(predictions: DataFrame, output: str) -> DataFrame:
    path = f"{output}/predictions"
    write_predictions(predictions, path)
    return read_predictions(predictions.sparkSession, path)


def write_scoring_table(
    spark: SparkSession,
    sessions: Source,
    hits: Source,
    state: Source,
    output: str,
    rules: FeatureRules | None = None,
) -> DataFrame:
    """Write the features of every session, under frozen lists and limits, to ``<output>/scoring_table``."""
    feature_state = load_feature_state(spark, state, rules)
    features = scoring_table(
        *_read_scoring_inputs(spark, sessions, hits, output, feature_state.rules),
        feature_state,
    )
    return write_table(features, f"{output}/scoring_table", "overwrite")


def score_with_trained_model(
    spark: SparkSession, sessions: Source, hits: Source, model_dir: str, output: str
) -> DataFrame:
    """Score with the newest model that ``train_model`` saved in ``models``, into ``<output>/predictions``."""
    model = load_model(spark, model_dir)
    log.info(
        "Scoring with model version %d, ROC AUC on its card %s",
        model.card["version"],
        model.card["roc_auc"],
    )
    features = scoring_table(
        *_read_scoring_inputs(spark, sessions, hits, output, model.state.rules),
        model.state,
    )
    return _publish_predictions(predict(model.pipeline, features), output)


def score_with_weights(
    spark: SparkSession, sessions: Source, hits: Source, model: SavedModel, output: str
) -> DataFrame:
    """Score with a stored logistic model, into ``<output>/predictions``."""
    return _publish_predictions(
        model.score(*_read_scoring_inputs(spark, sessions, hits, output, model.rules)),
        output,
    )


def score_feeds(
    spark: SparkSession, sessions: Source, hits: Source, model: SavedModel, output: str
) -> DataFrame:
    """Score the tables of a live collector into ``<output>/predictions``, each session once by its latest row.

    Resent hits need no removing, because no behaviour feature changes when a hit is repeated.
    """
    feed_df = select_columns(
        read_table(spark, sessions),
        {**ARRIVAL_COLUMNS, **SESSION_COLUMNS},
        "session feed",
    )
    latest_df = materialize_if_needed(latest_sessions(feed_df), "latest-sessions")
    return score_with_weights(spark, latest_df, hits, model, output)


def score_deliveries(
    spark: SparkSession, sessions: Source, hits: Source, model: SavedModel, output: str
) -> DataFrame:
    """Score folders of delivered CSV files into ``<output>/predictions``, whatever state they are in.

    Unlike the other jobs, this one doesn't stop for a file with an unusable header. Such files go to
    ``<output>/quarantine`` with the damaged lines. Returns each prediction with the file and line it is for.
    """
    session_delivery, hit_delivery = in_parallel(
        spark,
        lambda: validate_delivery(
            read_raw_lines(spark, sessions), SESSION_COLUMNS
        ).stored(),
        lambda: validate_delivery(read_raw_lines(spark, hits), HIT_COLUMNS).stored(),
    )
    lineage_cols = ["file_name", "line_no"]

    def score_and_publish() -> DataFrame:
        scored = model.score(
            session_delivery.rows(),
            roll_up_hits(hit_delivery.rows(), model.rules),
            keep=lineage_cols,
        )
        scored = materialize(
            scored.select(*lineage_cols, *PREDICTION_COLUMNS), "predictions"
        )
        _publish_predictions(scored, output)
        return scored

    return in_parallel(
        spark,
        score_and_publish,
        lambda: write_table(
            session_delivery.quarantine(), f"{output}/quarantine/sessions", "overwrite"
        ),
        lambda: write_table(
            hit_delivery.quarantine(), f"{output}/quarantine/hits", "overwrite"
        ),
    )[0]
