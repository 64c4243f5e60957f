"""Exact quantiles of many columns in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from visitodds.operators.ranking import with_running_counts
from visitodds.operators.reshape import unpivot_features


def histogram(
    df: DataFrame, features: Sequence[str], value_type: str = "double"
) -> DataFrame:
    """Return value counts, including nulls, as (``feature``, ``value``, ``n``) rows."""
    return (
        unpivot_features(df, features, value_type)
        .groupBy("feature", "value")
        .agg(count("*").alias("n"))
    )


def exact_quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], interpolate: bool = True
) -> DataFrame:
    """Compute each feature's non-null count ``n`` and one named quantile column per probability from a ``histogram``.

    The quantile for p is the value at zero-based position p * (n - 1). Fractional positions are interpolated
    linearly, or take the lower value if ``interpolate`` is false. Positions use integer arithmetic, because a
    rounding error could move a limit across an integer boundary. Unlike with Spark's ``percentile``, no single
    task holds all distinct values. Features with no non-null values are omitted.
    """
    ranked = with_running_counts(
        counts.filter("value IS NOT NULL"), ["feature"], ["value"], ["n"]
    )
    return ranked.groupBy("feature").agg(
        F.sum("n").alias("n"),
        *(
            expr(_quantile_sql(p, interpolate)).alias(name)
            for name, p in probabilities.items()
        ),
    )


def _quantile_sql(probability: float, interpolate: bool) -> str:
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    scaled_rank = f"{numerator} * (total_n - 1)"
    lower = f"min(value) FILTER (WHERE running_n > {scaled_rank} DIV {denominator})"
    if not interpolate:
        return lower
    upper = f"min(value) FILTER (WHERE running_n > ({scaled_rank} + {denominator - 1}) DIV {denominator})"
    return f"double({lower}) + (double({upper}) - double({lower})) * max({scaled_rank} % {denominator}) / {denominator}"
