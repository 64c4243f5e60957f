"""Outlier limits for visit number and session depth. Training drops outliers; scoring caps them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.literals import map_to_number, sql_literal
from visitodds.operators.quantiles import exact_quantiles, histogram
from visitodds.operators.reshape import constant_table, union_all
from visitodds.schema import OUTLIER_FEATURES
from visitodds.sources.workspace import materialize

Limits = Mapping[str, float | None]


def fit_limits(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> Limits:
    """Compute the exact outlier quantile of each outlier feature, or ``None`` if it has no non-null values."""
    return _limits_from_counts(histogram(df, OUTLIER_FEATURES, "bigint"), rules)


def _limits_from_counts(counts: DataFrame, rules: FeatureRules) -> Limits:
    quantile_rows = exact_quantiles(
        counts, {"threshold": rules.outlier_quantile}
    ).collect()
    return dict.fromkeys(OUTLIER_FEATURES) | {
        row.feature: row.threshold for row in quantile_rows
    }


def _cap_sql(threshold: str) -> str:
    """Build SQL for the cap: the integer part of the threshold plus one, or null (no cap) on bigint overflow."""
    return f"try_add(try_cast({threshold} AS bigint), 1)"


def drop_outliers(df: DataFrame, limits: Limits) -> DataFrame:
    """Keep the rows that are strictly below every limit. Rows with a null in any of these features are dropped."""
    return df.filter(
        " AND ".join(
            f"{feature} < {sql_literal(limit)}" for feature, limit in limits.items()
        )
    )


def cap_outliers(df: DataFrame, limits: Limits) -> DataFrame:
    """Cap outliers just above their limit. No rows are dropped, and nulls are preserved."""
    caps = {feature: _cap_sql(sql_literal(limit)) for feature, limit in limits.items()}
    return df.withColumns(
        {
            feature: expr(f"if({feature} > {cap}, {cap}, {feature})")
            for feature, cap in caps.items()
        }
    )


def outlier_impact(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Report each feature's limit and cap, and how many rows would be dropped or capped by that feature alone."""
    counts = materialize(histogram(df, OUTLIER_FEATURES, "bigint"), "histogram")
    zero_counts = constant_table(
        df.sparkSession,
        [(name, 0) for name in OUTLIER_FEATURES],
        "feature string, n bigint",
    )
    counts_with_limits = (
        union_all([counts, zero_counts])
        .withColumn(
            "threshold",
            map_to_number("feature", _limits_from_counts(counts, rules), "double"),
        )
        .withColumn("cap", expr(_cap_sql("threshold")))
    )
    impact = counts_with_limits.groupBy("feature", "threshold", "cap").agg(
        expr("sum(if(value IS NULL, 0, n)) AS n"),
        expr("sum(if(value < threshold, 0, n)) AS dropped_rows"),
        expr("sum(if(value > cap, n, 0)) AS capped_rows"),
    )
    return impact.select(
        "feature", "n", "threshold", "dropped_rows", "cap", "capped_rows"
    )
