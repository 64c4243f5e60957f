"""Feature drift between the training data and new traffic, used to decide when to retrain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.operators.reshape import constant_table, unpivot_features, union_all
from visitodds.operators.value_lists import ValueLists, mark_kept_values, rank_values
from visitodds.schema import CATEGORICAL_FEATURES, FEATURES
from visitodds.sources.workspace import materialize

# Added to every bin count in both datasets, so PSI stays finite when a value appears in only one.
_SMOOTHING = 0.5


def _count_training_and_new_values(
    training_rows: DataFrame, new_rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    combined_df = union_all(
        [
            training_rows.selectExpr(*features, "false AS is_new"),
            new_rows.selectExpr(*features, "true AS is_new"),
        ]
    )
    return (
        unpivot_features(combined_df, features, "string", keep=["is_new"])
        .groupBy("feature", "value")
        .agg(
            expr("count_if(NOT is_new) AS training_n"),
            expr("count_if(is_new) AS new_n"),
        )
    )


def population_stability(training_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI), with one bin per distinct value.

    Each dataset's proportions sum to one, so the totals cancel out of the logarithm. PSI then reduces to the
    difference of two weighted means, which avoids a separate pass to compute the totals.
    """
    bins = _count_training_and_new_values(training_rows, new_rows, FEATURES).selectExpr(
        "*", f"new_n + {_SMOOTHING}D AS new", f"training_n + {_SMOOTHING}D AS old"
    )
    default_rows = constant_table(
        new_rows.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    psi_expr = (
        "sum(new * ln(new / old)) / sum(new) - sum(old * ln(new / old)) / sum(old)"
    )
    return (
        union_all([bins, default_rows])
        .groupBy("feature")
        .agg(
            expr("count(new_n) AS bins"),
            expr(f"greatest({psi_expr}, 0D) AS psi"),
            expr("sum(if(training_n = 0, new_n, 0)) AS unseen_rows"),
        )
    )


def find_unseen_values(training_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return categories in the new data that were unseen in training and are therefore ignored by the encoder."""
    counts = _count_training_and_new_values(
        training_rows, new_rows, CATEGORICAL_FEATURES
    )
    counts = materialize(counts.filter("new_n > 0"), "counts")
    new_row_count = (
        counts.filter(col("feature") == CATEGORICAL_FEATURES[0])
        .select(F.sum("new_n"))
        .scalar()
    )
    return counts.filter("training_n = 0").select(
        "feature",
        expr("value AS category"),
        expr("new_n AS n"),
        (col("new_n") / new_row_count).alias("share"),
    )


def diff_value_lists(
    saved_lists: ValueLists, sessions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Report which values would be kept, added or dropped if the value lists were refitted on these sessions."""
    refitted_values = mark_kept_values(rank_values(sessions), rules).selectExpr(
        "column_name",
        "value",
        "n",
        "if(kept, int(position), NULL) AS fresh_position",
        "false AS is_saved",
    )
    saved_values = saved_lists.entries(sessions.sparkSession).filter(
        "value IS NOT NULL"
    )
    comparison_df = (
        union_all(
            [
                refitted_values,
                saved_values.selectExpr(
                    "column_name", "value", "0L AS n", "true AS is_saved"
                ),
            ]
        )
        .groupBy("column_name", "value")
        .agg(
            expr("sum(n) AS n"),
            expr("max(fresh_position) AS fresh_position"),
            expr("bool_or(is_saved) AS is_saved"),
        )
    )
    status_expr = "CASE WHEN NOT is_saved THEN 'added' WHEN fresh_position IS NULL THEN 'dropped' ELSE 'kept' END"
    return comparison_df.filter("is_saved OR fresh_position IS NOT NULL").selectExpr(
        "column_name", "value", f"{status_expr} AS status", "n", "fresh_position"
    )
