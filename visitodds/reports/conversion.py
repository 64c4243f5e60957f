"""Conversion reports by feature value, campaign, car and goal action, plus visitor journeys and top leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    expr,
    lag,
    lead,
    row_number,
    trunc,
)

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.dates import parse_date
from visitodds.functions.hits import is_goal
from visitodds.functions.literals import sql_literal
from visitodds.operators.behaviour import goal_hits, with_car_columns
from visitodds.operators.feature_tables import inner_join_behaviour
from visitodds.operators.metrics import RANKING_DECIMALS
from visitodds.operators.reshape import constant_table, unpivot_features, union_all
from visitodds.operators.skew import materialize_if_needed, skew_join
from visitodds.operators.value_lists import fill_ad_tags
from visitodds.schema import FEATURES
from visitodds.sources.workspace import materialize


def conversion_by_value(training_rows: DataFrame) -> DataFrame:
    """Return the conversion rate for each feature value and its lift over the overall rate."""
    overall_rate = training_rows.selectExpr("avg(target)").first()[0]
    return (
        unpivot_features(training_rows, FEATURES, "string", keep=["target"])
        .groupBy("feature", "value")
        .agg(expr("count(*) AS sessions"), expr("sum(target) AS conversions"))
        .withColumn("conversion_rate", expr("conversions / sessions"))
        .withColumn(
            "lift", expr(f"try_divide(conversion_rate, {sql_literal(overall_rate)})")
        )
    )


def conversion_by_campaign(sessions: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Count monthly sessions, visitors, car page sessions and conversions per raw source, medium and campaign."""
    utm_columns = ("utm_source", "utm_medium", "utm_campaign")
    month = trunc(parse_date("visit_date"), "month").alias("visit_month")
    tagged_sessions = fill_ad_tags(
        sessions.select("session_id", "client_id", month, *utm_columns)
    )
    return (
        inner_join_behaviour(tagged_sessions, behaviour)
        .groupBy("visit_month", *utm_columns)
        .agg(
            expr("count(*) AS sessions"),
            expr("count(DISTINCT client_id) AS visitors"),
            expr("sum(is_car_page) AS car_sessions"),
            expr("sum(target) AS conversions"),
        )
        .withColumn("conversion_rate", expr("conversions / sessions"))
    )


def conversion_by_car(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count views, sessions and conversions per car brand and model, with any-touch and last-touch attribution."""
    # A session's non-car hits form a null-brand group, so one scan covers both car views and goals.
    session_cars = (
        with_car_columns(hits.filter("session_id IS NOT NULL"), rules)
        .groupBy("session_id", "brand", "model")
        .agg(
            expr("count(*) AS views"),
            expr("bool_or(hit_number IS NULL) AS unnumbered"),
            expr("max(hit_number) AS last_number"),
            bool_or(is_goal(rules)).alias("has_goal"),
        )
    )
    session_cars = materialize_if_needed(
        session_cars.filter("brand IS NOT NULL OR has_goal"), "cars"
    )
    sort_key = "struct(unnumbered, if(unnumbered, 0, last_number), brand, model)"
    session_outcomes = session_cars.groupBy("session_id").agg(
        expr("bool_or(has_goal) AS converted"),
        expr(f"max(if(brand IS NULL, NULL, {sort_key})) AS last_car"),
    )
    return (
        skew_join(
            session_cars.filter("brand IS NOT NULL"),
            session_outcomes,
            "session_id",
            "inner",
        )
        .withColumn(
            "is_last", expr("brand = last_car.brand AND model = last_car.model")
        )
        .groupBy("brand", "model")
        .agg(
            expr("sum(views) AS car_hits"),
            expr("count(*) AS sessions"),
            expr("count_if(converted) AS conversions"),
            expr("count_if(converted) / count(*) AS conversion_rate"),
            expr("count_if(is_last) AS last_sessions"),
            expr("count_if(is_last AND converted) AS last_conversions"),
        )
    )


def conversion_by_goal(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count hits and sessions per goal action, plus the sessions where it was the only or the first goal."""
    session_goals = (
        goal_hits(hits, rules)
        .groupBy("session_id", "event_action")
        .agg(expr("count(*) AS hits"), expr("min(hit_number) AS first_number"))
    )
    # After aggregation, each session has at most one row per goal action.
    goal_window = Window.partitionBy("session_id").orderBy(
        asc_nulls_last("first_number"), "event_action"
    )
    flagged_goals = session_goals.withColumns(
        {
            "is_first": lag("event_action").over(goal_window).isNull(),
            "is_last": lead("event_action").over(goal_window).isNull(),
        }
    )
    default_rows = constant_table(
        hits.sparkSession,
        [(goal, 0) for goal in rules.goal_actions],
        "event_action string, hits bigint",
    )
    return (
        union_all([flagged_goals, default_rows])
        .groupBy("event_action")
        .agg(
            expr("sum(hits) AS hits"),
            expr("count(is_first) AS sessions"),
            expr("count_if(is_first AND is_last) AS sole_sessions"),
            expr("count_if(is_first) AS first_sessions"),
        )
    )


def summarise_visitor_journeys(
    sessions: DataFrame, hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each visitor's visits, conversions, acquisition source and path to first conversion.

    Visits are ordered by date and visit number (nulls last), then session ID; duplicate IDs keep their first row. The
    first visit and conversion use min and the position uses count, so no task collects or sorts all of a visitor's rows.
    """
    valid_df = fill_ad_tags(
        sessions.filter("client_id IS NOT NULL AND session_id IS NOT NULL")
    )
    sort_key = "struct(day IS NULL, day, visit_number IS NULL, visit_number, session_id, utm_source)"
    visits = valid_df.withColumn("day", parse_date("visit_date")).groupBy(
        "client_id", "session_id"
    )
    conversions = (
        goal_hits(hits, rules).selectExpr("session_id", "true AS converted").distinct()
    )
    visits = skew_join(
        visits.agg(expr(f"min({sort_key}) AS place")),
        conversions,
        "session_id",
        "left",
        sample=valid_df,
    )
    visits = materialize(visits.drop("session_id"), "visits")

    first_conversions = (
        visits.filter("converted")
        .groupBy("client_id")
        .agg(F.min("place").alias("goal"))
    )
    visitors = (
        skew_join(visits, first_conversions, "client_id", "left")
        .groupBy("client_id")
        .agg(
            expr("count(*) AS visits"),
            expr("count(converted) AS conversions"),
            expr("min(place) AS first"),
            expr("min(goal) AS goal"),
            expr("nullif(count_if(place <= goal), 0) AS visits_to_convert"),
        )
    )
    return visitors.selectExpr(
        "client_id",
        "visits",
        "conversions",
        "first.day AS first_date",
        "first.utm_source AS first_source",
        "goal.utm_source AS converting_source",
        "visits_to_convert",
        "datediff(goal.day, first.day) AS days_to_convert",
    )


def top_leads(scored_df: DataFrame, leads_per_day: int = 10) -> DataFrame:
    """Return each day's highest-scoring visitors, excluding those who converted on any day.

    ``scored_df`` must contain ``client_id``, a parsed ``visit_date``, ``target`` and ``probability_of_1``.
    """
    visitor_days = (
        scored_df.filter("client_id IS NOT NULL")
        .groupBy("client_id", "visit_date")
        .agg(
            expr("max(probability_of_1) AS probability_of_1"),
            expr("max(coalesce(target, 0)) AS target"),
        )
    )
    # Each visitor has at most one row per day, and Spark applies the daily top-N limit per task before the shuffle.
    open_leads = visitor_days.withColumn(
        "converted", F.max("target").over(Window.partitionBy("client_id"))
    ).filter("converted = 0 AND visit_date IS NOT NULL")
    rank_window = Window.partitionBy("visit_date").orderBy(
        F.round("probability_of_1", RANKING_DECIMALS).desc(), "client_id"
    )
    ranked = open_leads.withColumn("position", row_number().over(rank_window)).filter(
        f"position <= {leads_per_day}"
    )
    return ranked.select("visit_date", "position", "client_id", "probability_of_1")
