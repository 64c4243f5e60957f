"""Class counts, class weights and stratified splits of labelled rows."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from visitodds.errors import TooFewExamplesError
from visitodds.operators.ranking import materialize_positions

DEFAULT_FOLDS = 4
DEFAULT_HOLDOUT_SHARE = 0.3

ClassCounts = Mapping[int, int]


def count_classes(df: DataFrame) -> ClassCounts:
    """Count the rows in each ``target`` class (0 and 1)."""
    return dict(
        enumerate(df.selectExpr("count_if(target = 0)", "count_if(target = 1)").first())
    )


def require_both_classes(counts: ClassCounts, min_rows: int, purpose: str) -> None:
    """Raise ``TooFewExamplesError`` if either class has fewer than ``min_rows`` rows."""
    if min(counts[0], counts[1]) < min_rows:
        raise TooFewExamplesError(
            f"{purpose} needs at least {min_rows} row(s) of each class, "
            f"but found {counts[1]} converting and {counts[0]} non-converting."
        )


def with_class_weights(df: DataFrame, counts: ClassCounts) -> DataFrame:
    """Add a ``weight`` column that gives both classes equal total weight and sums to the row count."""
    total = counts[0] + counts[1]
    return df.withColumn(
        "weight",
        expr(f"try_divide({total}L, 2 * if(target = 1, {counts[1]}L, {counts[0]}L))"),
    )


def _shuffle_within_class(df: DataFrame) -> DataFrame:
    """Number the rows of each class in a deterministic pseudorandom order based on content hashes.

    Other columns only break ties within a ``session_id``, so its positions don't depend on which are present.
    The result is materialized so that a split can be read repeatedly.
    """
    hashed_df = df.withColumns(
        {"_draw": xxhash64("session_id"), "_content": expr("xxhash64(*)")}
    )
    return materialize_positions(
        hashed_df, "target", ["_draw", "session_id", "_content"]
    ).drop("_draw", "_content")


def assign_folds(df: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Add a stratified ``fold`` column, independent of input order. Per-class fold sizes differ by at most one."""
    return (
        _shuffle_within_class(df)
        .withColumn("fold", expr(f"int((position - 1) % {folds})"))
        .drop("position")
    )


def assign_holdout(df: DataFrame, fraction: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """Flag ``fraction`` of each class (rounded up) as ``held_out``, independent of input order."""
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    quota = f"(position * {numerator} + {denominator - 1}) DIV {denominator}"
    previous_quota = (
        f"((position - 1) * {numerator} + {denominator - 1}) DIV {denominator}"
    )
    return (
        _shuffle_within_class(df)
        .withColumn("held_out", expr(f"{quota} > {previous_quota}"))
        .drop("position")
    )
