"""Direct scoring of collector feeds, and arrival metrics for tuning live scoring timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.jobs.scoring import score_feeds
from visitodds.operators.feeds import split_activity_periods
from visitodds.operators.reshape import union_all
from visitodds.plans.folder import DataFolder
from visitodds.reports.arrivals import (
    hourly_health,
    quiet_period_losses,
    session_row_waits,
)
from visitodds.sources.workspace import make_scratch_path


def score_collector_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session in the feeds once with the saved model, using its latest record and all its hits."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "scoring")
    return score_feeds(
        spark,
        data.path("session_feed"),
        data.path("hit_feed"),
        data.saved_model(),
        output_path,
    )


def feed_activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's hits into activity periods at arrival gaps longer than 30 minutes."""
    return split_activity_periods(DataFolder(spark, data_dir).table("hit_feed"))


def feed_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly metrics for each feed to detect stalls and retries.

    Includes row count, resent row count, peak rows per second and the longest gap between arrivals.
    """
    data = DataFolder(spark, data_dir)
    return union_all(
        hourly_health(data.table(name)).selectExpr(f"'{name}' AS feed", "*")
        for name in ("session_feed", "hit_feed")
    )


def quiet_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hits and conversions a final score would miss at inactivity timeouts from five minutes to a day."""
    return quiet_period_losses(DataFolder(spark, data_dir).table("hit_feed"))


def session_row_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions and conversions with a late-arriving session row, for timeouts from five minutes to a day."""
    data = DataFolder(spark, data_dir)
    return session_row_waits(data.table("session_feed"), data.table("hit_feed"))
