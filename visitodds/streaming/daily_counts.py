"""Running daily counts for dashboards. Late rows are always counted under their event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.dates import parse_date
from visitodds.functions.hits import is_car_page, is_goal
from visitodds.jobs.incremental import get_affected_session_ids
from visitodds.operators.reshape import union_all
from visitodds.operators.value_lists import ValueLists, flag_listed_values
from visitodds.schema import LISTED_COLUMNS
from visitodds.sources.table_set import TableSet
from visitodds.sources.workspace import materialize
from visitodds.streaming.runner import start_table_sink

GOAL_COUNTS = "goal_counts"
CONVERSIONS = "conversions"
FALLBACK_RATES = "fallback_rates"


def track_daily_goals(
    hits: DataFrame,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``goal_counts``: hits, car views, goal hits and distinct converting sessions per ``hit_date``.

    The ``conversions`` table stores the (date, session) pairs already counted, to deduplicate them across batches.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        batch_counts = batch.groupBy("hit_date", "session_id").agg(
            expr("count(*) AS hits"),
            expr("count_if(is_car) AS car_hits"),
            expr("count_if(is_goal) AS goal_hits"),
        )
        batch_counts = materialize(batch_counts, "counts")
        new_conversions = batch_counts.filter("session_id IS NOT NULL").select(
            "hit_date", "session_id"
        )
        if CONVERSIONS in tables:
            new_conversions = new_conversions.subtract(
                tables.read(CONVERSIONS, only=get_affected_session_ids(new_conversions))
            )
        conversion_counts = tables.append(CONVERSIONS, new_conversions).selectExpr(
            "hit_date", "1L AS converting_sessions"
        )
        increments = union_all(
            [
                batch_counts.drop("session_id").withColumn(
                    "converting_sessions", lit(0)
                ),
                conversion_counts,
            ]
        )
        tables.replace(
            GOAL_COUNTS, _merge_counts(tables, GOAL_COUNTS, increments, ["hit_date"])
        )

    # Only goal hits keep their session id, so all other hits for a date are combined on the map side.
    flagged_hits = hits.select(
        parse_date("hit_date").alias("hit_date"),
        when(is_goal(rules), col("session_id")).alias("session_id"),
        is_car_page(rules).alias("is_car"),
        is_goal(rules).alias("is_goal"),
    )
    return start_table_sink(flagged_hits, process_batch, output, interval)


def track_fallback_rates(
    sessions: DataFrame,
    value_lists: ValueLists,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``fallback_rates``: sessions with a value outside the frozen list, per ``visit_date`` and listed column.

    A rising rate indicates that the value lists are stale. The counts are additive, so the output table is
    the only state needed: each micro-batch's counts are added to it.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        totals = _merge_counts(
            tables,
            FALLBACK_RATES,
            _count_fallbacks(batch, value_lists),
            ["visit_date", "column_name"],
        )
        tables.replace(
            FALLBACK_RATES,
            totals.withColumn("fallback_share", expr("fallback_rows / sessions")),
        )

    return start_table_sink(
        sessions.select("visit_date", *LISTED_COLUMNS), process_batch, output, interval
    )


def _merge_counts(
    tables: TableSet, table_name: str, counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Union ``counts`` with the stored table, if it exists, and sum the count columns by ``keys``."""
    combined = union_all(
        [counts, *([tables.read(table_name)] if table_name in tables else [])]
    )
    return combined.groupBy(*keys).agg(
        *(
            F.sum(column).alias(column)
            for column in counts.columns
            if column not in keys
        )
    )


def _count_fallbacks(sessions: DataFrame, value_lists: ValueLists) -> DataFrame:
    with_null_flags = sessions.selectExpr(
        "*", *(f"{column} IS NULL AS {column}_null" for column in LISTED_COLUMNS)
    )
    count_structs = ", ".join(
        f"named_struct('column_name', '{column}', 'sessions', count(*), 'null_rows', count_if({column}_null), "
        f"'fallback_rows', count_if(NOT {column}_listed))"
        for column in LISTED_COLUMNS
    )
    return (
        flag_listed_values(with_null_flags, value_lists)
        .groupBy(parse_date("visit_date").alias("visit_date"))
        .agg(expr(f"array({count_structs}) AS counts"))
        .selectExpr("visit_date", "inline(counts)")
    )
