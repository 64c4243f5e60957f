"""Build the 21-feature tables for training and scoring.

Both use the same transformations. They differ only in that training fits the feature state, requires hits
and drops outliers, while scoring applies a fitted state, keeps every session and caps outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import StoredTableError
from visitodds.functions.dates import parse_date, parse_hour
from visitodds.functions.devices import (
    infer_operating_system,
    classify_screen_size,
    parse_screen_pixels,
)
from visitodds.operators.outliers import Limits, cap_outliers, drop_outliers, fit_limits
from visitodds.operators.skew import skew_join
from visitodds.operators.value_lists import (
    ValueLists,
    bucket_values,
    fit_value_lists,
    listed_columns,
)
from visitodds.schema import FEATURES, ID_COLUMNS, NOT_SET, OUTLIER_FEATURES
from visitodds.session import in_parallel
from visitodds.sources.workspace import materialize


@dataclass(frozen=True)
class FeatureState:
    """Value lists and outlier limits fitted in training, and the rules used. Scoring must reuse them unchanged."""

    lists: ValueLists
    limits: Limits
    rules: FeatureRules = DEFAULT_RULES

    def under(self, rules: FeatureRules | None) -> FeatureState:
        """Return a copy with the user-supplied rules, if any. Intended for a state stored without its own rules."""
        if rules and self.rules not in (rules, DEFAULT_RULES):
            raise StoredTableError(
                "The feature state was learned under other rules. Leave the rules out to use those."
            )
        return replace(self, rules=rules or self.rules)


@dataclass(frozen=True)
class TrainingTable:
    """Training rows (ids, features and ``target``) and the feature state used to build them."""

    rows: DataFrame
    state: FeatureState


def with_device_features(
    sessions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``device_os_new``, the screen's ``pixels`` and its ``resolution_class``."""
    enriched = sessions.withColumns(
        {
            "device_os_new": infer_operating_system(rules),
            "pixels": parse_screen_pixels("device_screen_resolution"),
        }
    )
    return enriched.withColumn(
        "resolution_class", classify_screen_size("pixels", rules)
    )


def with_calendar_features(sessions: DataFrame) -> DataFrame:
    """Parse ``visit_date`` and add hour, month, weekday (Monday is 0) and day. Unparseable values become null."""
    parsed = sessions.withColumns(
        {"visit_date": parse_date("visit_date"), "visit_hour": parse_hour("visit_time")}
    )
    return parsed.selectExpr(
        "*",
        "month(visit_date) AS visit_date_month",
        "weekday(visit_date) AS visit_date_dayofweek",
        "day(visit_date) AS visit_date_day",
    )


def inner_join_behaviour(sessions: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Join the label and behaviour features to the sessions that have hits. Duplicate session rows are kept."""
    return skew_join(
        sessions.filter("session_id IS NOT NULL"), behaviour, "session_id", "inner"
    )


def left_join_behaviour(sessions: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Join behaviour features to all sessions. Those without hits get default car features and a null depth."""
    joined = skew_join(sessions, behaviour, "session_id", "left")
    return joined.fillna({"brand": NOT_SET, "model": NOT_SET, "n_unique_cars": 0})


def fit_state(
    sessions: DataFrame, behaviour: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> FeatureState:
    """Fit the value lists on all sessions, and the outlier limits on those with hits."""
    value_lists, limits = in_parallel(
        sessions.sparkSession,
        lambda: fit_value_lists(sessions, rules),
        lambda: fit_limits(inner_join_behaviour(sessions, behaviour), rules),
    )
    return FeatureState(value_lists, limits, rules)


def training_table(
    sessions: DataFrame,
    behaviour: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    columns: Sequence[str] = FEATURES,
) -> TrainingTable:
    """Learn the feature state as ``learn_state`` does, and build the labelled rows without outliers.

    The joined rows are written down once, so the hit log is read a single time however many passes the
    limits, encoders and classifiers make. ``columns`` names what to carry beside ids and label. With fewer
    than all features, only what those need is read, and only their value lists are learned.
    """
    output_cols = [*ID_COLUMNS, *columns, "target"]
    value_list_cols = listed_columns(columns)

    def join_and_fit_limits() -> tuple[DataFrame, Limits]:
        joined = inner_join_behaviour(
            with_calendar_features(with_device_features(sessions, rules)), behaviour
        )
        required_cols = [
            name
            for name in joined.columns
            if name in (*output_cols, *value_list_cols, *OUTLIER_FEATURES)
        ]
        materialized = materialize(joined.selectExpr(*required_cols), "labelled")
        return materialized, fit_limits(materialized, rules)

    (labelled, limits), value_lists = in_parallel(
        sessions.sparkSession,
        join_and_fit_limits,
        lambda: fit_value_lists(sessions, rules, value_list_cols),
    )
    training_df = bucket_values(
        drop_outliers(labelled, limits), value_lists
    ).selectExpr(*output_cols)
    return TrainingTable(training_df, FeatureState(value_lists, limits, rules))


def apply_state(
    joined: DataFrame, state: FeatureState, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply a fitted state to sessions already joined with behaviour, returning ids, features and ``keep`` columns."""
    enriched = with_calendar_features(with_device_features(joined, state.rules))
    return cap_outliers(bucket_values(enriched, state.lists), state.limits).selectExpr(
        *ID_COLUMNS, *FEATURES, *keep
    )


def scoring_table(
    sessions: DataFrame,
    behaviour: DataFrame,
    state: FeatureState,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one feature row per session row. Nothing is fitted, so no row depends on other sessions."""
    return apply_state(left_join_behaviour(sessions, behaviour), state, keep)
