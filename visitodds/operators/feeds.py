"""Operators for raw collector feeds, which contain duplicate, corrected, late and unordered records.

In addition to its log's columns, a feed has a unique ``record_id`` and ``arrived_at`` in epoch seconds, both non-null.
Arrival order is defined only by ``arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, pmod, struct, when

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.hits import is_goal

INACTIVITY_GAP_SECONDS = 1800


def period_start(period_seconds: int) -> Column:
    """Round ``arrived_at`` down to a multiple of ``period_seconds``."""
    if period_seconds < 1:
        raise ValueError("A period must last at least a second.")
    return col("arrived_at") - pmod("arrived_at", lit(period_seconds))


def latest_sessions(feed: DataFrame) -> DataFrame:
    """Deduplicate sessions by latest arrival, so that corrections take precedence and resent rows count once.

    Order within a second is unknown, so ties are broken by the highest ``record_id`` to stay deterministic.
    Rows with a null session id cannot be deduplicated and are all kept.
    """
    order_by = ["arrived_at", "record_id"]
    record = struct(*order_by, *feed.drop(*order_by).columns)
    by_session = feed.groupBy(
        "session_id", when(col("session_id").isNull(), col("record_id"))
    )
    return by_session.agg(F.max(record).alias("latest")).select("latest.*")


def arrival_bursts(
    hits: DataFrame, period_seconds: int, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each session's hits into bursts, one per tumbling window of ``period_seconds``.

    Returns ``first_at``, ``last_at``, ``n_hits``, ``goal_hits`` and ``silence``, the gap since the session's previous
    burst (null for the first). Gaps within a period are shorter than the period, so every longer gap is captured.
    Hits are aggregated map-side before sorting, so even a bot yields only one row per period. Hits with a null
    session id are dropped.
    """
    grouped = hits.filter("session_id IS NOT NULL").groupBy(
        "session_id", period_start(period_seconds).alias("period")
    )
    bursts = grouped.agg(
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
        count("*").alias("n_hits"),
        count_if(is_goal(rules)).alias("goal_hits"),
    )
    return bursts.withColumn(
        "silence", col("first_at") - lag("last_at").over(arrival_order_window())
    ).drop("period")


def arrival_order_window() -> WindowSpec:
    """Return a window over each session's bursts in arrival order."""
    return Window.partitionBy("session_id").orderBy("first_at")


def split_activity_periods(
    hits: DataFrame,
    gap_seconds: int = INACTIVITY_GAP_SECONDS,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Split each session into activity periods (``spell``, numbered from 1) at gaps longer than ``gap_seconds``.

    Resent hits are not deduplicated, because they reset a stream's inactivity timeout just as new hits do.
    """
    period_number = 1 + count_if(col("silence") > gap_seconds).over(
        arrival_order_window()
    )
    grouped = (
        arrival_bursts(hits, gap_seconds, rules)
        .withColumn("spell", period_number)
        .groupBy("session_id", "spell")
    )
    return grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_hits").alias("n_hits"),
        F.sum("goal_hits").alias("goal_hits"),
    )
