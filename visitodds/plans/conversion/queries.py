"""Historical conversion rates by marketing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.operators.behaviour import roll_up_hits_basic
from visitodds.plans.folder import DataFolder
from visitodds.reports.conversion import (
    conversion_by_campaign,
    conversion_by_car,
    conversion_by_goal,
    conversion_by_value,
    summarise_visitor_journeys,
)


def conversion_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and lift for each feature value in the training table."""
    return conversion_by_value(DataFolder(spark, data_dir).training_table().rows)


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly traffic, visitors, car interest and conversions by source, medium and campaign."""
    data = DataFolder(spark, data_dir)
    return conversion_by_campaign(
        data.sessions("train"), roll_up_hits_basic(data.hits("train"))
    )


def car_interest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each car's views, the sessions that viewed it or viewed it last, and their conversions."""
    return conversion_by_car(DataFolder(spark, data_dir).hits("train"))


def goal_action_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each goal action's contribution to the label."""
    return conversion_by_goal(DataFolder(spark, data_dir).hits("train"))


def visitor_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each visitor's visits and days to first conversion, with acquisition and conversion sources."""
    data = DataFolder(spark, data_dir)
    return summarise_visitor_journeys(data.sessions("train"), data.hits("train"))
