"""Score each session on arrival and update its score as new hits come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from visitodds.jobs.incremental import (
    PREDICTIONS,
    SESSIONS,
    TALLIES,
    compute_current_behaviour,
    require_same_model_version,
    get_affected_session_ids,
)
from visitodds.operators.behaviour import aggregate_hits
from visitodds.schema import PREDICTION_COLUMNS, SCORING_HIT_COLUMNS, SESSION_COLUMNS
from visitodds.session import in_parallel
from visitodds.sources.registry import SavedModel
from visitodds.sources.table_set import TableSet
from visitodds.streaming.runner import union_sessions_and_hits, start_table_sink


def score_live_sessions(
    sessions: DataFrame,
    hits: DataFrame,
    model: SavedModel,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``predictions`` table, equivalent to batch scoring all sessions and hits received so far.

    Hits may arrive any time before or after their session row. Session rows and hit aggregates are kept in
    tables rather than a state store, where all data for a hot key would have to fit in a single value. Each
    micro-batch rescores only the affected sessions and upserts their predictions.
    """
    require_same_model_version(TableSet(sessions.sparkSession, output), model)

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        new_sessions, hit_aggs = in_parallel(
            tables.spark,
            lambda: tables.append(
                SESSIONS, batch.filter("NOT is_hit").selectExpr(*SESSION_COLUMNS)
            ),
            lambda: tables.append(
                TALLIES, aggregate_hits(batch.filter("is_hit"), model.rules)
            ),
        )
        affected_ids = get_affected_session_ids(new_sessions, hit_aggs)
        sessions_to_score = tables.read(SESSIONS, only=affected_ids).unionByName(
            new_sessions.filter("session_id IS NULL")
        )
        predictions = model.score(
            sessions_to_score, compute_current_behaviour(tables, affected_ids)
        )
        tables.upsert(
            PREDICTIONS, predictions.select(*PREDICTION_COLUMNS), "session_id"
        )
        tables.notes["model_version"] = model.version.number

    combined_stream = union_sessions_and_hits(
        sessions, hits.select(*SCORING_HIT_COLUMNS)
    )
    return start_table_sink(combined_stream, process_batch, output, interval)
