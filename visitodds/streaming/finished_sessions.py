"""Score each session once after an inactivity timeout, keeping state only for open sessions.

Timeouts use an event-time *clock* derived from the dates in the data. Future dates are ignored, and the clock only
advances to a day that two consecutive batches have reached, so no single batch can move it. A session's inactivity is
measured from the first clock advance after its latest record arrived. Spark's built-in watermark is unsuitable here:
one future-dated hit would expire every session at once, and late hits would be dropped instead of retained.

Tables under the output directory:

- ``predictions``: one row per scored session row, with ``scored_hits`` and the clock date as ``finished_on``.
- ``set_aside``: hits and session rows that arrived after their session was scored, and hits with a null session id.
- ``unclaimed``: session ids that have hits but no matching session row, with their hit counts.
- ``open_ids``, ``open_sessions`` and ``open_tallies``: state tables, from which finished sessions are evicted.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    current_date,
    expr,
    lit,
    percentile_approx,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitodds.functions.dates import parse_date
from visitodds.functions.literals import sql_literal
from visitodds.jobs.incremental import (
    PREDICTIONS,
    require_same_model_version,
    get_affected_session_ids,
)
from visitodds.operators.behaviour import (
    merge_hit_aggregates,
    to_hit_aggregates,
    summarise_hit_aggregates,
)
from visitodds.operators.reshape import constant_table
from visitodds.operators.skew import materialize_if_needed, skew_join
from visitodds.schema import PREDICTION_COLUMNS, SCORING_HIT_COLUMNS, SESSION_COLUMNS
from visitodds.session import in_parallel
from visitodds.sources.registry import SavedModel
from visitodds.sources.table_set import TableSet
from visitodds.sources.workspace import materialize
from visitodds.streaming.runner import union_sessions_and_hits, start_table_sink

SET_ASIDE, UNCLAIMED = "set_aside", "unclaimed"
OPEN_IDS = "open_ids"
OPEN_SESSIONS = "open_sessions"
OPEN_TALLIES = "open_tallies"

# Quantile used to estimate a batch's event date, so that a few misdated rows cannot shift it.
_CLOCK_QUANTILE = 0.9


def score_finished_sessions(
    sessions: DataFrame,
    hits: DataFrame,
    model: SavedModel,
    output: str,
    interval: str | None = None,
    quiet_days: int = 1,
    wait_days: int = 14,
) -> StreamingQuery:
    """Score sessions after ``quiet_days`` full days of inactivity.

    Hits with no matching session row expire after ``wait_days``.
    """
    require_same_model_version(TableSet(sessions.sparkSession, output), model)

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        flagged_batch = materialize(_with_rejection_reason(tables, batch), "arrivals")
        tables.notes["model_version"] = model.version.number
        clock_advanced = _advance_event_clock(
            tables.notes, _estimate_batch_epoch_day(flagged_batch)
        )
        clock_sql = f"int({sql_literal(tables.notes['clock'])})"

        valid_rows = flagged_batch.filter("reason IS NULL")
        activity = valid_rows.filter("session_id IS NOT NULL").selectExpr(
            "session_id", "int(NULL) AS silent_since", "NOT is_hit AS has_row"
        )
        is_open = expr(
            f"silent_since IS NULL OR {clock_sql} - silent_since < if(has_row, {quiet_days}, {wait_days})"
        )
        any_expired = False
        if OPEN_IDS in tables:
            inactive_since = expr(
                f"coalesce(silent_since, {clock_sql if clock_advanced else 'NULL'})"
            )
            stored_ids = tables.read(OPEN_IDS).withColumn(
                "silent_since", inactive_since
            )
            activity, any_expired = (
                activity.unionByName(stored_ids),
                not stored_ids.filter(~is_open).isEmpty(),
            )
        open_ids = (
            activity.groupBy("session_id")
            .agg(
                expr(
                    "if(bool_or(silent_since IS NULL), NULL, max(silent_since)) AS silent_since"
                ),
                expr("bool_or(has_row) AS has_row"),
            )
            .filter(is_open)
        )
        new_sessions = valid_rows.filter("NOT is_hit").selectExpr(*SESSION_COLUMNS)
        hit_aggs = to_hit_aggregates(valid_rows.filter("is_hit"), model.rules)

        def update_state() -> None:
            if any_expired:
                merged_aggs = materialize_if_needed(
                    merge_hit_aggregates(
                        hit_aggs.unionByName(tables.read(OPEN_TALLIES))
                    ),
                    "tallies",
                )
                _finalize_sessions(
                    tables,
                    model,
                    new_sessions.unionByName(tables.read(OPEN_SESSIONS)),
                    merged_aggs,
                    open_ids,
                )
            else:
                _update_open_sessions(tables, model, new_sessions, hit_aggs, open_ids)

        in_parallel(
            tables.spark,
            update_state,
            lambda: tables.append(
                SET_ASIDE, flagged_batch.filter("reason IS NOT NULL")
            ),
        )

    hit_columns = [
        name
        for name in hits.columns
        if name in (*SCORING_HIT_COLUMNS, "hit_date", "event_action")
    ]
    return start_table_sink(
        union_sessions_and_hits(sessions, hits.select(*hit_columns)),
        process_batch,
        output,
        interval,
    )


def flush_open_sessions(spark: SparkSession, model: SavedModel, output: str) -> None:
    """Score all remaining open sessions. Use once the stream has stopped and no more input is expected."""
    tables = TableSet(spark, output)
    require_same_model_version(tables, model)
    _finalize_sessions(
        tables,
        model,
        tables.read(OPEN_SESSIONS),
        tables.read(OPEN_TALLIES),
        tables.read(OPEN_IDS).limit(0),
    )
    tables.commit()


def read_finished_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the final predictions so far, with ``late_hits`` counting the hits that arrived after scoring."""
    tables = TableSet(spark, output)
    late_hit_counts = (
        tables.read(SET_ASIDE)
        .filter("is_hit")
        .groupBy("session_id")
        .agg(count("*").alias("late_hits"))
    )
    return skew_join(
        tables.read(PREDICTIONS), late_hit_counts, "session_id", "left"
    ).fillna({"late_hits": 0})


def _with_rejection_reason(tables: TableSet, batch: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a row is rejected, or null for valid rows."""
    if PREDICTIONS in tables:
        scored_ids = tables.read(
            PREDICTIONS, only=get_affected_session_ids(batch)
        ).selectExpr("session_id", "true AS is_scored")
        # Few ids reappear after scoring. Materialize them so the join is planned on their size, not the full table's.
        batch = skew_join(
            batch,
            materialize_if_needed(scored_ids.distinct(), "scored"),
            "session_id",
            "left",
        )
    else:
        batch = batch.withColumn("is_scored", lit(False))
    reason_sql = """CASE WHEN is_scored THEN 'session already scored'
                     WHEN is_hit AND session_id IS NULL THEN 'no session_id' END"""
    return batch.withColumn("reason", expr(reason_sql)).drop("is_scored")


def _estimate_batch_epoch_day(batch: DataFrame) -> int | None:
    """Estimate the batch's event date in days since the Unix epoch, or return None if it has no valid dates.

    Dates up to one day in the future are accepted because the site's time zone may be ahead of ours.
    """
    event_day = unix_date(coalesce(parse_date("hit_date"), parse_date("visit_date")))
    valid_day = when(event_day <= unix_date(current_date()) + 1, event_day)
    return batch.select(percentile_approx(valid_day, _CLOCK_QUANTILE, 100)).first()[0]


def _advance_event_clock(metadata: dict[str, Any], batch_day: int | None) -> bool:
    """Advance the clock monotonically to the earlier of the last two batch dates, and return whether it advanced."""
    clock = metadata.setdefault("clock", None)
    previous_day = metadata.get("claimed_day")
    if batch_day is None:
        return False
    metadata["claimed_day"] = batch_day
    if previous_day is None or (
        clock is not None and min(previous_day, batch_day) <= clock
    ):
        return False
    metadata["clock"] = min(previous_day, batch_day)
    return True


def _update_open_sessions(
    tables: TableSet,
    model: SavedModel,
    sessions: DataFrame,
    hit_aggs: DataFrame,
    open_ids: DataFrame,
) -> None:
    """Update state for a batch in which no session expires, upserting hit aggregates only for affected sessions.

    Session rows with a null id cannot match any hits, so they are scored immediately.
    """
    empty_aggs = constant_table(tables.spark, [], hit_aggs.schema.toDDL())
    if OPEN_TALLIES in tables:
        hit_aggs = hit_aggs.unionByName(
            tables.read(OPEN_TALLIES, only=get_affected_session_ids(hit_aggs))
        )
    in_parallel(
        tables.spark,
        lambda: _score_finished_rows(
            tables, model, sessions.filter("session_id IS NULL"), empty_aggs
        ),
        lambda: tables.replace(OPEN_IDS, open_ids),
        lambda: tables.append(OPEN_SESSIONS, sessions.filter("session_id IS NOT NULL")),
        lambda: tables.upsert(
            OPEN_TALLIES, merge_hit_aggregates(hit_aggs), "session_id"
        ),
    )


def _finalize_sessions(
    tables: TableSet,
    model: SavedModel,
    sessions: DataFrame,
    hit_aggs: DataFrame,
    open_ids: DataFrame,
) -> None:
    """Retain state for ``open_ids``; score all other sessions and evict their state."""
    retained_ids = tables.replace(OPEN_IDS, open_ids).select("session_id")
    in_parallel(
        tables.spark,
        lambda: _score_finished_rows(
            tables,
            model,
            *(
                skew_join(df, retained_ids, "session_id", "anti")
                for df in (sessions, hit_aggs)
            ),
        ),
        lambda: tables.replace(
            OPEN_SESSIONS, skew_join(sessions, retained_ids, "session_id", "semi")
        ),
        lambda: tables.replace(
            OPEN_TALLIES, skew_join(hit_aggs, retained_ids, "session_id", "semi")
        ),
    )


def _score_finished_rows(
    tables: TableSet,
    model: SavedModel,
    finished_sessions: DataFrame,
    hit_aggs: DataFrame,
) -> None:
    behaviour = materialize_if_needed(summarise_hit_aggregates(hit_aggs), "behaviour")

    def write_predictions() -> None:
        predictions = model.score(
            finished_sessions, behaviour, keep=["n_hits"]
        ).selectExpr(
            *PREDICTION_COLUMNS,
            "coalesce(n_hits, 0) AS scored_hits",
            f"date_from_unix_date(int({sql_literal(tables.notes['clock'])})) AS finished_on",
        )
        tables.append(PREDICTIONS, predictions)

    def write_unmatched_hit_counts() -> None:
        finished_ids = finished_sessions.select("session_id").distinct()
        tables.append(
            UNCLAIMED,
            behaviour.join(finished_ids, "session_id", "anti").select(
                "session_id", "n_hits"
            ),
        )

    in_parallel(tables.spark, write_predictions, write_unmatched_hit_counts)
