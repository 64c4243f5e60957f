"""Logistic models stored as two tables: one row of feature state per version, and one row per weight."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from visitodds.config import FeatureRules
from visitodds.errors import MissingModelError
from visitodds.models.linear import TERM_COLUMNS, LinearModel
from visitodds.operators.feature_tables import FeatureState, scoring_table
from visitodds.operators.reshape import constant_table
from visitodds.schema import Columns, ddl
from visitodds.sources import files
from visitodds.sources.inputs import require_columns
from visitodds.sources.state_file import (
    RULES_FIELD,
    STATE_FIELDS,
    state_from_record,
    state_to_record,
)

_STATE_COLUMNS: Columns = {
    "version": "bigint",
    **STATE_FIELDS,
    "card_roc_auc": "double",
}


@dataclass(frozen=True)
class SavedVersion:
    """One row of the state table."""

    number: int
    state: FeatureState
    card_roc_auc: float | None


@dataclass(frozen=True)
class SavedModel:
    """The feature state and weights needed to score with a model version."""

    version: SavedVersion
    weights: LinearModel

    @property
    def rules(self) -> FeatureRules:
        """The feature rules this version was trained with. Use them when aggregating hits for scoring."""
        return self.version.state.rules

    def score(
        self, sessions_df: DataFrame, behaviour_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return every session row with its features, their contributions, ``probability_of_1`` and ``prediction``."""
        return self.weights.score(
            scoring_table(sessions_df, behaviour_df, self.version.state, keep)
        )


def _validate_state_table(state_df: DataFrame) -> DataFrame:
    require_columns(state_df, _STATE_COLUMNS, "saved state")
    return state_df


def _row_to_version(row: Row) -> SavedVersion:
    return SavedVersion(
        row.version, state_from_record(row.asDict(recursive=True)), row.card_roc_auc
    )


def iter_version_batches(
    state_df: DataFrame, batch_size: int
) -> Iterator[list[SavedVersion]]:
    """Yield all versions in ascending order, loading the value lists of only ``batch_size`` versions at a time."""
    remaining_df = _validate_state_table(state_df)
    while rows := remaining_df.orderBy("version").take(batch_size):
        yield list(map(_row_to_version, rows))
        remaining_df = state_df.filter(col("version") > rows[-1].version)


def load_version(
    state_df: DataFrame, version_number: int | None = None
) -> SavedVersion:
    """Load the given version, defaulting to the latest (active) one."""
    candidates_df = _validate_state_table(state_df)
    if version_number is not None:
        candidates_df = candidates_df.filter(col("version") == version_number)
    row = candidates_df.orderBy(desc("version")).first()
    if row is None:
        version_suffix = (
            "" if version_number is None else f" of version {version_number}"
        )
        raise MissingModelError(f"There is no saved feature state{version_suffix}.")
    return _row_to_version(row)


def _terms(weights_df: DataFrame, version_number: int) -> DataFrame:
    require_columns(weights_df, ("version", *TERM_COLUMNS), "saved weights")
    return weights_df.filter(col("version") == version_number)


def load_weights(weights_df: DataFrame, version_number: int) -> LinearModel:
    """Load the weights of one version. If there are none, every session scores 0.5."""
    return LinearModel(_terms(weights_df, version_number))


def load_saved_model(
    state_df: DataFrame,
    weights_df: DataFrame,
    version_number: int | None = None,
    rules: FeatureRules | None = None,
) -> SavedModel:
    """Load the state and weights of a single version, defaulting to the active one. Both must exist.

    Stored rules take precedence; ``rules`` is a fallback for versions that another program saved without any.
    """
    version = load_version(state_df, version_number)
    weights = load_weights(weights_df, version.number)
    if weights.is_empty and _terms(weights_df, version.number).isEmpty():
        raise MissingModelError(
            f"There are no saved weights of version {version.number}."
        )
    return SavedModel(replace(version, state=version.state.under(rules)), weights)


def append_version(
    state: FeatureState,
    terms_df: DataFrame,
    card_roc_auc: float,
    state_dir: str,
    weights_dir: str,
) -> int:
    """Append a model to the state and weights Parquet tables as the active version, and return its version number.

    The state row is written last because it acts as the commit marker. Weights orphaned by an interrupted run
    are never used, and their version number is not reused. Concurrent writers are not supported.
    """
    spark = terms_df.sparkSession
    existing_dirs = [
        path for path in (state_dir, weights_dir) if files.exists(spark, path)
    ]
    versions_df = spark.read.schema("version bigint").parquet(*existing_dirs)
    next_version = versions_df.selectExpr("coalesce(max(version), 0) + 1").first()[0]

    terms_df.selectExpr(f"{next_version}L AS version", *TERM_COLUMNS).write.parquet(
        weights_dir, mode="append"
    )
    record = {
        "version": next_version,
        **state_to_record(state),
        "card_roc_auc": card_roc_auc,
    }
    columns = {**_STATE_COLUMNS, RULES_FIELD: "string"}
    constant_table(spark, [list(map(record.get, columns))], ddl(columns)).write.parquet(
        state_dir, mode="append"
    )
    return next_version
