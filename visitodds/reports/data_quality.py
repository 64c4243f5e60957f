"""Data quality checks on the raw logs, before feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, when

from visitodds.functions.literals import is_one_of
from visitodds.operators.reshape import constant_table, unpivot_features, union_all
from visitodds.schema import NONE, NOT_SET

_STATUSES = ("matched", "no_hits", "no_session", "null_id")


def reconcile_sessions_and_hits(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count session and hit rows by whether their session ID is in both tables, in only one, or null.

    The tables are unioned and aggregated rather than joined, so duplicate and skewed keys add no cost.
    """
    session_ids = union_all(
        [
            sessions.selectExpr("session_id", "true AS is_session"),
            hits.selectExpr("session_id", "false AS is_session"),
        ]
    )
    counts_by_id = session_ids.groupBy("session_id").agg(
        expr("count_if(is_session) AS session_rows"),
        expr("count_if(NOT is_session) AS hit_rows"),
    )
    status_expr = """CASE WHEN session_id IS NULL THEN 'null_id'
                     WHEN hit_rows = 0 THEN 'no_hits'
                     WHEN session_rows = 0 THEN 'no_session'
                     ELSE 'matched' END"""
    default_rows = constant_table(
        sessions.sparkSession,
        [(name, 0, 0) for name in _STATUSES],
        "status string, session_rows bigint, hit_rows bigint",
    )
    return (
        union_all([counts_by_id.withColumn("status", expr(status_expr)), default_rows])
        .groupBy("status")
        .agg(
            expr("count(session_id) AS ids"),
            expr(
                "count_if(session_id IS NOT NULL AND session_rows > 1) AS repeated_ids"
            ),
            expr("sum(session_rows) AS session_rows"),
            expr("sum(hit_rows) AS hit_rows"),
            expr("max(if(session_id IS NULL, 0, hit_rows)) AS max_hits"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan: row, null, placeholder and exact distinct counts, and max string length."""
    dtypes = dict(df.dtypes)
    # Adding zero normalises -0.0 to 0.0; otherwise they would be distinct values after the cast to string.
    normalised_df = df.selectExpr(
        *(
            f"`{name}` + 0 AS `{name}`" if dtype in ("float", "double") else f"`{name}`"
            for name, dtype in dtypes.items()
        )
    )
    unpivoted_df = unpivot_features(
        normalised_df, list(dtypes), "string", name="column_name"
    )
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("n")
    )
    default_rows = constant_table(
        df.sparkSession, [(name, 0) for name in dtypes], "column_name string, n bigint"
    )
    is_string = is_one_of(
        "column_name", [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    return (
        union_all([value_counts, default_rows])
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(if(value IS NULL, n, 0)) AS nulls"),
            expr(f"sum(if(value IN ('{NONE}', '{NOT_SET}'), n, 0)) AS placeholders"),
            expr("count(value) AS distinct_values"),
            F.max(when(is_string, length("value"))).alias("max_length"),
        )
    )
