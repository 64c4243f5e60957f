"""Collector ingestion reports: stalls, duplicate rows and the impact of late-arriving data on live scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lag,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.hits import is_goal
from visitodds.operators.feeds import arrival_bursts, arrival_order_window, period_start
from visitodds.schema import ARRIVAL_COLUMNS

WAIT_MINUTES = (5, 15, 30, 60, 180, 720, 1440)
_HOUR = 3600


def hourly_health(feed: DataFrame) -> DataFrame:
    """Return row count, duplicate count, peak rows per second and longest gap for each hour with arrivals.

    ``resent_rows`` counts rows that match on every log column, excluding the first arrival. ``longest_silence`` is
    the longest gap between consecutive arrivals that ends in the hour, or null if there is none. A long gap combined
    with a high ``peak_rows`` indicates a stall.
    """
    row_hash = sha2(to_json(struct(*feed.drop(*ARRIVAL_COLUMNS).columns)), 256)
    first_arrivals = feed.groupBy(unhex(row_hash)).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    arrivals = feed.selectExpr("arrived_at", "1 AS n_rows", "1 AS resent_rows")
    arrivals = arrivals.union(first_arrivals.selectExpr("arrived_at", "0", "-1"))
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "resent_rows")]
    per_second = (
        arrivals.groupBy("arrived_at")
        .agg(*sum_exprs)
        .withColumn("hour_start", period_start(_HOUR))
    )

    gap = col("arrived_at") - lag("arrived_at").over(
        Window.partitionBy("hour_start").orderBy("arrived_at")
    )
    by_hour = per_second.withColumn("silence", gap).groupBy("hour_start")
    hourly_stats = by_hour.agg(
        *sum_exprs,
        F.max("n_rows").alias("peak_rows"),
        F.max("silence").alias("silence"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )
    # A single-partition window is safe here: the report has under 9,000 rows per year regardless of traffic.
    cross_hour_gap = col("first_at") - lag("last_at").over(Window.orderBy("hour_start"))
    max_gap = greatest("silence", cross_hour_gap).alias("longest_silence")
    return hourly_stats.select(
        "hour_start", "n_rows", "resent_rows", "peak_rows", max_gap
    )


def quiet_period_losses(
    hits: DataFrame,
    quiet_minutes: Sequence[int] = WAIT_MINUTES,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """For each timeout in ``quiet_minutes``, count the data missed by scoring at the first inactivity gap exceeding it.

    Of the ``n_sessions`` with hits, ``cut_sessions`` continued after the timeout, with ``late_hits`` out of ``n_hits``.
    ``missed_conversions`` counts ``conversions`` whose first goal hit was late. All timeouts share one scan of the hits.
    """
    timeouts = sorted(set(quiet_minutes))
    running_max_gap = coalesce(F.max("silence").over(arrival_order_window()), lit(0))
    bursts = arrival_bursts(hits, 60 * min(timeouts), rules).withColumn(
        "longest", running_max_gap
    )
    session_stats = bursts.groupBy("session_id").agg(
        expr("sum(n_hits) AS n_hits"),
        expr("max(longest) AS before_end"),
        expr("min(longest) FILTER (WHERE goal_hits > 0) AS before_goal"),
        *(
            expr(f"sum(if(longest > {60 * minutes}, n_hits, 0)) AS late_{minutes}")
            for minutes in timeouts
        ),
    )
    agg_template = """{minutes} AS quiet_minutes,
        count(*) AS n_sessions, count_if(before_end > 60 * {minutes}) AS cut_sessions,
        nvl(sum(n_hits), 0) AS n_hits, nvl(sum(late_{minutes}), 0) AS late_hits,
        count(before_goal) AS conversions, count_if(before_goal > 60 * {minutes}) AS missed_conversions"""
    return _aggregate_per_timeout(session_stats, agg_template, timeouts)


def session_row_waits(
    sessions: DataFrame,
    hits: DataFrame,
    wait_minutes: Sequence[int] = WAIT_MINUTES,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Count late and missing session rows for each timeout in ``wait_minutes``, measured from the first hit.

    Of the ``n_sessions`` with hits, ``late_sessions`` got their row after the timeout and ``rowless_sessions`` have
    none. ``lost_conversions`` counts late sessions with a goal hit. The feeds are unioned and aggregated instead of
    joined, so bot sessions cause no skew.
    """
    arrivals = hits.select(
        "session_id", col("arrived_at").alias("hit_at"), is_goal(rules).alias("is_goal")
    )
    arrivals = arrivals.unionByName(
        sessions.selectExpr("session_id", "arrived_at AS row_at"),
        allowMissingColumns=True,
    )
    by_session = arrivals.filter("session_id IS NOT NULL").groupBy("session_id")
    delays = by_session.agg(
        expr("min(row_at) - min(hit_at) AS waited"),
        expr("bool_or(is_goal) AS converted"),
    )
    agg_template = """{minutes} AS wait_minutes, count(*) AS n_sessions,
        count_if(waited > 60 * {minutes}) AS late_sessions, count_if(waited IS NULL) AS rowless_sessions,
        count_if(converted AND waited > 60 * {minutes}) AS lost_conversions"""
    return _aggregate_per_timeout(
        delays.filter("converted IS NOT NULL"), agg_template, sorted(set(wait_minutes))
    )


def _aggregate_per_timeout(
    df: DataFrame, agg_template: str, timeouts: Sequence[int]
) -> DataFrame:
    """Return one row of global aggregates per timeout (``{minutes}`` in the template), without exploding the input."""
    structs = (
        expr(f"struct({agg_template.format(minutes=minutes)})") for minutes in timeouts
    )
    return df.agg(array(*structs).alias("figures")).select(inline("figures"))
