"""Probability calibration for class-balanced scores, which overestimate the conversion probability."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from visitodds.functions.literals import sql_literal
from visitodds.operators.metrics import class_counts_by
from visitodds.sources.workspace import materialize

# Clamp scores this far from 0 and 1 so that their log-odds stay within roughly [-28, 28].
_EPSILON = 1e-12
_CLAMPED = f"least(greatest(probability_of_1, {_EPSILON}), 1 - {_EPSILON})"
_LOG_ODDS = f"ln({_CLAMPED} / (1 - {_CLAMPED}))"
_LEVELS_PER_UNIT = 100


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a linear transform of the log-odds. The slope is non-negative, so the ranking is preserved."""

    slope: float = 1.0
    intercept: float = 0.0

    def apply(self, predictions: DataFrame) -> DataFrame:
        """Add a ``calibrated_probability`` column computed from ``probability_of_1``."""
        logit_sql = (
            f"{sql_literal(self.intercept)} + {sql_literal(self.slope)} * {_LOG_ODDS}"
        )
        return predictions.withColumn(
            "calibrated_probability", expr(f"1 / (1 + exp(-({logit_sql})))")
        )


def fit_calibration(predictions: DataFrame) -> Calibration:
    """Fit a mapping from ``probability_of_1`` to the unweighted probability that ``target`` is 1.

    A single pass aggregates the predictions into class counts for a few thousand score bins, and the solver
    iterates over those. If the fitted slope is not positive or a class is missing, every score maps to the
    smoothed base rate. Empty input returns the identity calibration.
    """
    score_bin = expr(f"rint({_LOG_ODDS} * {_LEVELS_PER_UNIT}) / {_LEVELS_PER_UNIT}")
    bin_counts = materialize(
        class_counts_by(predictions.withColumn("level", score_bin), "level"), "levels"
    )
    positives, negatives = bin_counts.selectExpr(
        "coalesce(sum(positives), 0)", "coalesce(sum(negatives), 0)"
    ).first()
    if positives + negatives == 0:
        return Calibration()
    if positives and negatives:
        train_df = bin_counts.select(
            array_to_vector(array("level")).alias("features"),
            expr("stack(2, 1, positives, 0, negatives) AS (label, n)"),
        )
        model = LogisticRegression(weightCol="n", family="binomial").fit(
            train_df.filter("n > 0")
        )
        if model.coefficients[0] > 0:
            return Calibration(float(model.coefficients[0]), model.intercept)
    return Calibration(0.0, math.log((positives + 0.5) / (negatives + 0.5)))
