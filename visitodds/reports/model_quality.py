"""Model quality reports: ROC AUC by segment and day, feature importance and comparisons of saved versions."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.models.linear import LinearModel
from visitodds.operators.behaviour import roll_up_hits
from visitodds.operators.feature_tables import (
    left_join_behaviour,
    apply_state,
    inner_join_behaviour,
)
from visitodds.operators.metrics import roc_auc, roc_auc_with_error
from visitodds.operators.reshape import constant_table, unpivot_features, union_all
from visitodds.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from visitodds.sources.registry import (
    SavedVersion,
    load_saved_model,
    load_weights,
    iter_version_batches,
)
from visitodds.sources.workspace import materialize

_ALL_FEATURES = "all"
_ERRORS_FOR_95_PERCENT = 1.96
_VERSIONS_AT_ONCE = 4


def _summarise_every_version(
    join_fn: Callable[[FeatureRules], DataFrame],
    saved_state: DataFrame,
    saved_weights: DataFrame,
    keep: str,
    summarise_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score with each version's own feature state and weights, and aggregate to one row per version.

    Versions with identical rules share one join with the hits. Versions are scored in small batches to keep the
    query plan size bounded.
    """
    get_joined = functools.cache(lambda rules: materialize(join_fn(rules), "joined"))

    def score_version(version: SavedVersion) -> DataFrame:
        features = apply_state(get_joined(version.state.rules), version.state, [keep])
        scored_df = load_weights(saved_weights, version.number).score(features)
        return scored_df.selectExpr(
            f"{version.number}L AS version", "prediction", "probability_of_1", keep
        )

    summaries: list[DataFrame] = []
    for batch in iter_version_batches(saved_state, _VERSIONS_AT_ONCE):
        if summaries:
            summaries = [materialize(union_all(summaries), "versions")]
        summaries.append(summarise_fn(union_all(map(score_version, batch))))
    if summaries:
        return union_all(summaries)
    empty_df = join_fn(DEFAULT_RULES).limit(0)
    return summarise_fn(
        empty_df.selectExpr(
            "0L AS version", "0 AS prediction", "0D AS probability_of_1", keep
        )
    )


def auc_by_version(
    sessions: DataFrame,
    hits: DataFrame,
    saved_state: DataFrame,
    saved_weights: DataFrame,
) -> DataFrame:
    """Return each saved version's ROC AUC on sessions with hits, alongside the AUC from its model card."""

    def label_sessions(rules: FeatureRules) -> DataFrame:
        return inner_join_behaviour(sessions, roll_up_hits(hits, rules))

    compute_auc = functools.partial(roc_auc, groups=["version"])
    auc_df = _summarise_every_version(
        label_sessions, saved_state, saved_weights, "target", compute_auc
    )
    version_metrics = saved_state.select("version", "card_roc_auc").join(
        auc_df, "version", "left"
    )
    is_top_ranked = (
        row_number().over(Window.orderBy(desc_nulls_last("roc_auc"), "version")) == 1
    )
    return version_metrics.withColumn(
        "is_best", is_top_ranked & col("roc_auc").isNotNull()
    ).selectExpr(
        "version",
        "coalesce(n, 0) AS n",
        "coalesce(positives, 0) AS positives",
        "roc_auc",
        "card_roc_auc",
        "is_best",
    )


def prediction_changes_by_version(
    sessions: DataFrame,
    hits: DataFrame,
    saved_state: DataFrame,
    saved_weights: DataFrame,
) -> DataFrame:
    """Compare each saved version's predictions with the active model's across all sessions.

    The current score is stored on each row, so no join key is needed and duplicate or null IDs are safe.
    """
    active_model = load_saved_model(saved_state, saved_weights)
    get_behaviour = functools.cache(
        lambda rules: materialize(roll_up_hits(hits, rules), "behaviour")
    )
    scored_df = active_model.score(
        sessions.withColumn("raw", struct("*")),
        get_behaviour(active_model.rules),
        keep=["raw"],
    )
    baseline_df = materialize(
        scored_df.selectExpr("raw.*", "struct(prediction, probability_of_1) AS in_use"),
        "current",
    )

    def join_behaviour(rules: FeatureRules) -> DataFrame:
        return left_join_behaviour(baseline_df, get_behaviour(rules))

    return _summarise_every_version(
        join_behaviour, saved_state, saved_weights, "in_use", _count_changes
    )


def _count_changes(scores: DataFrame) -> DataFrame:
    return scores.groupBy("version").agg(
        expr("count(*) AS sessions"),
        expr("count_if(prediction = 1) AS flagged"),
        expr("count_if(prediction > in_use.prediction) AS newly_flagged"),
        expr("count_if(prediction < in_use.prediction) AS no_longer_flagged"),
        expr("avg(abs(probability_of_1 - in_use.probability_of_1)) AS mean_change"),
        expr("max(abs(probability_of_1 - in_use.probability_of_1)) AS max_change"),
    )


def auc_by_day(scored_df: DataFrame, card_roc_auc: float | None) -> DataFrame:
    """Compute ROC AUC per ``visit_date``, flagging days whose 95% confidence interval lies below ``card_roc_auc``."""
    upper_bound = col("roc_auc") + _ERRORS_FOR_95_PERCENT * col("standard_error")
    below_card = coalesce(upper_bound < lit(card_roc_auc), lit(False))
    return roc_auc_with_error(scored_df, ["visit_date"]).withColumn(
        "below_card", below_card
    )


def auc_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean probability for each value of each categorical feature."""
    segments = unpivot_features(
        scored_df, CATEGORICAL_FEATURES, "string", keep=["target", "probability_of_1"]
    )
    return roc_auc(segments, groups=["feature", "value"]).selectExpr(
        "feature",
        "value",
        "n",
        "positives",
        "mean_score AS mean_probability",
        "roc_auc",
    )


def auc_by_numeric_feature(training_rows: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature, using its value as the score."""
    values = unpivot_features(
        training_rows, NUMERIC_FEATURES, "bigint", keep=["target"]
    )
    all_features = constant_table(
        values.sparkSession, [(name,) for name in NUMERIC_FEATURES], "feature string"
    )
    return all_features.join(
        roc_auc(values, "value", ["feature"]), "feature", "left"
    ).selectExpr(
        "feature",
        "coalesce(positives, 0) AS positives",
        "coalesce(negatives, 0) AS negatives",
        "roc_auc",
    )


def auc_without_each_feature(scored_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ROC AUC for the full model and with each feature ablated in turn, without refitting.

    Each ablated score is summed from scratch. Subtracting a contribution from the full score would introduce
    floating-point error that breaks ties between rows differing only in that feature.
    """
    variants = scored_df.withColumn("feature", explode(lit([_ALL_FEATURES, *FEATURES])))
    ablated = {
        f"{name}_contribution": expr(f"if(feature = '{name}', 0D, {name}_contribution)")
        for name in FEATURES
    }
    auc_df = roc_auc(model.add_up(variants.withColumns(ablated)), groups=["feature"])
    auc_by_feature = dict(auc_df.select("feature", "roc_auc").collect())
    return constant_table(
        scored_df.sparkSession,
        [
            (name, auc_by_feature.get(_ALL_FEATURES), auc_by_feature.get(name))
            for name in FEATURES
        ],
        "feature string, full_auc double, ablated_auc double",
    )
