"""Backfill historical scoring features into a Parquet table partitioned by visit date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from visitodds.errors import StoredTableError
from visitodds.functions.dates import parse_date
from visitodds.functions.literals import is_one_of
from visitodds.operators.behaviour import roll_up_hits
from visitodds.operators.feature_tables import FeatureState, scoring_table
from visitodds.sources.commits import latest_commit, publish_commit
from visitodds.sources.state_file import compute_state_fingerprint
from visitodds.sources.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_DAYS_PER_STEP = 92

# Sentinel for rows without a valid date. Sorts after all ISO date strings.
_NULL_DATE_LABEL = "undated"


def backfill_features(
    sessions: DataFrame,
    hits: DataFrame,
    state: FeatureState,
    output: str,
    day_range: tuple[date, date] | None = None,
    replace: bool = False,
    days_per_step: int = DEFAULT_DAYS_PER_STEP,
) -> list[str]:
    """Write the missing daily partitions of ``<output>/features`` and return the days written.

    Days are written in batches. Each batch overwrites only its own partitions and then commits its progress,
    so an interrupted run can resume without duplicating rows. ``day_range`` limits the run to an inclusive
    date range; without it, rows with no valid date are also written. With ``replace``, days in range are
    rewritten even if already completed. A session always uses all of its hits, regardless of their date.
    Feature states are never mixed: a run with a different state is rejected unless it replaces every day.
    """
    spark = sessions.sparkSession
    dated_sessions = sessions.withColumn("day", _format_day(parse_date("visit_date")))
    first, last = (
        (bound.isoformat() for bound in day_range)
        if day_range
        else ("", _NULL_DATE_LABEL)
    )
    source_days = {
        day
        for (day,) in dated_sessions.select("day").distinct().collect()
        if first <= day <= last
    }

    progress = latest_commit(spark, output) or {"version": 0, "days": []}
    completed_days = set(progress["days"])
    completed_in_range = {day for day in completed_days if first <= day <= last}
    retained_days = completed_days - completed_in_range if replace else completed_days
    if retained_days and progress.get("state") != compute_state_fingerprint(state):
        raise StoredTableError(
            f"{output} holds days written under another feature state. Use that state, or replace all days."
        )
    progress["state"] = compute_state_fingerprint(state)
    pending_days = sorted(source_days if replace else source_days - completed_days)
    pending_sessions = dated_sessions.filter(is_one_of("day", pending_days))
    features = scoring_table(
        pending_sessions, roll_up_hits(hits, state.rules), state, keep=["visit_date"]
    )

    def commit_progress(days: set[str]) -> None:
        progress.update(
            version=progress["version"] + 1,
            days=sorted(days),
            schema=features.schema.jsonValue(),
        )
        publish_commit(spark, output, progress)

    completed_days = retained_days
    commit_progress(completed_days)

    # Rebalance to write few files per day while still splitting a skewed day across several tasks.
    rebalanced_df = features.hint("rebalance", "visit_date")
    if len(pending_days) > days_per_step:
        rebalanced_df = materialize(
            rebalanced_df.sortWithinPartitions("visit_date"), "features"
        )
    for start in range(0, len(pending_days), days_per_step):
        batch = pending_days[start : start + days_per_step]
        batch_df = (
            rebalanced_df
            if batch == pending_days
            else rebalanced_df.filter(_in_date_range(batch[0], batch[-1]))
        )
        writer = batch_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "visit_date"
        )
        writer.parquet(f"{output}/features", mode="overwrite")
        completed_days.update(batch)
        commit_progress(completed_days)
        log.info("Wrote features from %s to %s", batch[0], batch[-1])
    return pending_days


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read the days committed by ``backfill_features``. Filters on ``visit_date`` use partition pruning.

    A day is excluded while it is being replaced, and stays excluded if its replacement had no rows.
    """
    progress = latest_commit(spark, output)
    if progress is None:
        raise StoredTableError(f"Nothing has been backfilled into {output}.")
    schema = StructType.fromJson(progress["schema"])
    if not progress["days"]:
        return spark.createDataFrame([], schema)
    df = (
        spark.read.schema(schema)
        .parquet(f"{output}/features")
        .withColumn("day", _format_day(col("visit_date")))
    )
    return df.filter(is_one_of("day", progress["days"])).drop("day")


def _format_day(date_col: Column) -> Column:
    return coalesce(date_col.cast("string"), lit(_NULL_DATE_LABEL))


def _in_date_range(first: str, last: str) -> Column:
    """Build an inclusive range filter on the parsed ``visit_date`` that supports Parquet predicate pushdown."""
    if first == _NULL_DATE_LABEL:
        return expr("visit_date IS NULL")
    if last == _NULL_DATE_LABEL:
        return expr(f"visit_date >= DATE '{first}' OR visit_date IS NULL")
    return expr(f"visit_date BETWEEN DATE '{first}' AND DATE '{last}'")
