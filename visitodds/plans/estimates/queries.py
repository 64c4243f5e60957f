"""Sketch-based statistics over all historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.functions.dates import format_month
from visitodds.operators.value_lists import fill_ad_tags
from visitodds.plans.folder import DataFolder
from visitodds.reports.estimates import (
    estimate_brand_audience,
    estimate_frequent_values,
    estimate_monthly_auc,
    estimate_quantiles,
)
from visitodds.schema import LISTED_COLUMNS


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the unbounded numeric features, within 0.1% rank error."""
    labelled_df = DataFolder(spark, data_dir).labelled("train")
    return estimate_quantiles(
        labelled_df,
        ["visit_number", "hit_range", "n_unique_cars"],
        percents=[25, 50, 75, 99],
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in the bucketed columns and page paths.

    Includes every value with a frequency of at least 0.5% and none below 0.3%.
    """
    data = DataFolder(spark, data_dir)
    session_values_df = estimate_frequent_values(
        fill_ad_tags(data.sessions("train")), LISTED_COLUMNS
    )
    return session_values_df.unionByName(
        estimate_frequent_values(data.hits("train"), ["hit_page_path"])
    )


def approx_car_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session and visitor counts for each viewed car brand, per month and overall."""
    data = DataFolder(spark, data_dir)
    return estimate_brand_audience(data.sessions("train"), data.hits("train"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's monthly and overall ROC AUC on historical data, to within 0.005."""
    scored_df = DataFolder(spark, data_dir).scored_outcomes("train")
    return estimate_monthly_auc(
        scored_df.withColumn("month", format_month(scored_df.visit_date))
    )
