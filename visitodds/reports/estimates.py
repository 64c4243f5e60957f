"""Approximate versions of expensive statistics, each with a documented error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, spark_partition_id

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.dates import format_month, parse_date
from visitodds.functions.literals import is_one_of
from visitodds.operators.behaviour import car_hits
from visitodds.operators.metrics import roc_auc, roc_auc_from_counts
from visitodds.operators.quantiles import exact_quantiles, histogram
from visitodds.operators.reshape import constant_table, unpivot_features
from visitodds.operators.skew import skew_join
from visitodds.sources.workspace import materialize

_OVERALL_PERIOD = "all"
_LARGEST_EXACT_DOUBLE = 2**53

# Per-partition sketches are first merged into this many buckets, so no single task has to merge them all.
_MERGE_BUCKETS = 256

# 2^14 registers give a standard error of about 0.8%.
_HLL_LOG_REGISTERS = 14


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of integer features as observed values with a relative rank error of at most ``rank_error``.

    The sketch uses doubles, so features whose estimates are too large to represent exactly fall back to exact quantiles.
    """
    probabilities = ", ".join(f"{percent / 100}D" for percent in percents)
    accuracy = math.ceil(1 / rank_error)
    approx_stats = df.selectExpr(
        *(
            f"struct(count({name}), percentile_approx({name}, array({probabilities}), {accuracy}))"
            for name in features
        )
    ).first()

    rows = []
    for feature, (n, estimates) in zip(features, approx_stats, strict=True):
        if n and max(map(abs, estimates)) >= _LARGEST_EXACT_DOUBLE:
            quantiles = {f"p{percent}": percent / 100 for percent in percents}
            estimates = exact_quantiles(
                histogram(df, [feature], "bigint"), quantiles, interpolate=False
            ).first()[2:]
        rows += [
            (feature, percent, n, estimates[index] if n else None)
            for index, percent in enumerate(percents)
        ]
    return constant_table(
        df.sparkSession, rows, "feature string, percent int, n bigint, estimate bigint"
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Return non-null values that make up roughly ``min_share`` or more of their column, with estimated counts.

    The count error is below ``min_share / 4`` of the column's ``total``. Only fixed-size sketches are
    shuffled, regardless of cardinality.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        unpivot_features(df, columns, "string", name="column_name")
        .filter("value IS NOT NULL")
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
    )
    top_values = partial_sketches.groupBy("column_name").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS leaders"
        ),
        expr("sum(total) AS total"),
    )
    return top_values.selectExpr(
        "column_name", "inline(leaders) AS (value, estimate)", "total"
    ).filter(f"estimate >= total * {min_share}D")


def estimate_brand_audience(
    sessions: DataFrame, hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the distinct sessions and visitors that viewed each car brand, per hit month and overall.

    Visitors are pre-aggregated into one HLL sketch per session, so a shared session ID causes no join fan-out.
    """
    brand_views = (
        car_hits(hits, rules).groupBy("session_id", "brand", "hit_date").count()
    )
    visitors = sessions.groupBy("session_id").agg(
        hll_sketch_agg("client_id", _HLL_LOG_REGISTERS).alias("clients")
    )
    return (
        skew_join(brand_views, visitors, "session_id", "left", sample=hits)
        .withColumn("month", format_month(parse_date("hit_date")))
        .selectExpr("*", f"explode(array(month, '{_OVERALL_PERIOD}')) AS period")
        .groupBy("brand", "period")
        .agg(
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(session_id, {_HLL_LOG_REGISTERS})) AS sessions"
            ),
            expr("hll_sketch_estimate(hll_union_agg(clients)) AS visitors"),
        )
    )


def estimate_monthly_auc(
    scored_df: DataFrame, tolerance: float = 0.004, num_bins: int = 4096
) -> DataFrame:
    """Estimate ROC AUC per ``month`` and overall to within ``tolerance``, using a histogram of ``probability_of_1``.

    Only pairs in the same bin contribute error, at most 0.5 each, so the histogram also gives an error
    bound. Periods whose bound exceeds the tolerance fall back to exact ROC AUC.
    """
    period_expr = f"explode(array(month, '{_OVERALL_PERIOD}')) AS period"
    bin_counts = (
        scored_df.selectExpr("target", "probability_of_1", period_expr)
        .groupBy("period", expr(f"int(probability_of_1 * {num_bins}) AS bin"))
        .agg(
            expr("count_if(target = 1) AS positives"),
            expr("count_if(target = 0) AS negatives"),
            expr("min(probability_of_1) < max(probability_of_1) AS is_mixed"),
        )
    )
    bin_counts = materialize(bin_counts, "histogram")
    error_expr = "try_divide(sum(if(is_mixed, double(positives) * negatives, 0)), 2D * sum(positives) * sum(negatives))"
    error_bounds = bin_counts.groupBy("period").agg(expr(error_expr).alias("error"))
    fallback_periods = [
        row.period for row in error_bounds.filter(col("error") > tolerance).collect()
    ]

    auc_by_period = roc_auc_from_counts(
        bin_counts.filter(~is_one_of("period", fallback_periods)), "bin", ["period"]
    )
    if fallback_periods:
        fallback_df = scored_df.selectExpr(
            "target", "probability_of_1", period_expr
        ).filter(is_one_of("period", fallback_periods))
        auc_by_period = auc_by_period.unionByName(
            roc_auc(fallback_df, groups=["period"])
        )
    return auc_by_period.select("period", "n", "positives", "roc_auc")
