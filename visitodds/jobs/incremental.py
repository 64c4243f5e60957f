"""Incrementally update stored sessions, behaviour and predictions as CSV files are delivered.

Each store is a ``TableSet``. A run atomically commits its changes, the names of the files it applied
(``<kind>_files``) and their rejected lines (``<kind>_quarantine``). Redelivered files are therefore skipped,
and an interrupted run leaves the store unchanged. Rejected files are not applied and are revalidated on each run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import StoredTableError
from visitodds.operators.behaviour import (
    merge_hit_aggregates,
    summarise_hit_aggregates,
    aggregate_hits,
)
from visitodds.operators.ranking import with_running_counts
from visitodds.operators.reshape import union_all
from visitodds.operators.skew import materialize_if_needed, skew_join
from visitodds.schema import DELIVERY_COLUMNS, PREDICTION_COLUMNS, SESSION_COLUMNS
from visitodds.session import in_parallel
from visitodds.sources.deliveries import validate_delivery
from visitodds.sources.inputs import select_columns
from visitodds.sources.registry import SavedModel
from visitodds.sources.table_set import TableSet, updating

SESSIONS = "sessions"
TALLIES = "tallies"
BEHAVIOUR = "behaviour"
PREDICTIONS = "predictions"


def read_store_table(
    spark: SparkSession, store_path: str, table_name: str
) -> DataFrame:
    """Read the current snapshot of a table in the store."""
    return TableSet(spark, store_path).read(table_name)


def is_store_initialised(spark: SparkSession, store_path: str) -> bool:
    """Return whether the store has at least one commit."""
    return TableSet(spark, store_path).version > 0


def split_backlog(lines: DataFrame, max_runs: int) -> list[DataFrame]:
    """Split delivered lines into at most ``max_runs`` batches of whole files, in delivery order.

    Processing a large backlog in batches limits how much work is lost on failure.
    """
    if max_runs == 1:
        return [lines]
    files = with_running_counts(
        lines.groupBy("file_name").agg(count("*").alias("n")), [], ["file_name"], ["n"]
    )
    bounds = files.groupBy(expr(f"(running_n - n) * {max_runs} DIV total_n")).agg(
        F.min("file_name"), F.max("file_name")
    )
    return [
        lines.filter(col("file_name").between(first, last))
        for _, first, last in sorted(bounds.collect())
    ]


def get_affected_session_ids(*changes: DataFrame) -> DataFrame:
    """Return the distinct non-null session IDs across the given DataFrames."""
    session_ids = union_all(df.select("session_id") for df in changes).filter(
        "session_id IS NOT NULL"
    )
    return materialize_if_needed(session_ids.distinct(), "touched")


def compute_current_behaviour(tables: TableSet, session_ids: DataFrame) -> DataFrame:
    """Compute the given sessions' labels and behaviour features from stored aggregates, without rereading hits."""
    return summarise_hit_aggregates(
        merge_hit_aggregates(tables.read(TALLIES, only=session_ids))
    )


def refresh_behaviour(tables: TableSet, new_aggregates: DataFrame) -> None:
    """Upsert labels and behaviour features for sessions with new hit aggregates."""
    tables.upsert(
        BEHAVIOUR,
        compute_current_behaviour(tables, get_affected_session_ids(new_aggregates)),
        "session_id",
    )


def require_same_model_version(tables: TableSet, model: SavedModel) -> None:
    """Raise on a model version mismatch so that one table never mixes scores from different versions."""
    stored_version = tables.notes.get("model_version", model.version.number)
    if stored_version != model.version.number:
        raise StoredTableError(
            f"{tables.root} was scored with model version {stored_version}, not {model.version.number}. "
            "Ask for that version, or start a new store."
        )


def init_session_store(sessions: DataFrame, store_path: str) -> None:
    """Write the starting ``sessions`` table, unless the store already exists."""
    tables = TableSet(sessions.sparkSession, store_path)
    if not tables.version:
        _init_sessions_table(tables, sessions)
        tables.commit()


def upsert_sessions(lines: DataFrame, store_path: str) -> None:
    """Upsert session files. The latest record per ID, in delivery order, replaces all stored rows with that ID."""
    with updating(lines.sparkSession, store_path) as tables:
        _apply_session_files(tables, lines)


def init_behaviour_store(
    hits: DataFrame, store_path: str, rules: FeatureRules = DEFAULT_RULES
) -> None:
    """Write the starting ``behaviour`` table and the tallies behind it, unless the store already exists."""
    tables = TableSet(hits.sparkSession, store_path)
    if not tables.version:
        tables.replace(
            BEHAVIOUR,
            summarise_hit_aggregates(
                tables.replace(TALLIES, aggregate_hits(hits, rules))
            ),
        )
        tables.commit()


def merge_hits(
    lines: DataFrame, store_path: str, rules: FeatureRules = DEFAULT_RULES
) -> None:
    """Apply hit files, updating labels and behaviour features for the affected sessions only."""
    with updating(lines.sparkSession, store_path) as tables:
        refresh_behaviour(tables, _apply_hit_files(tables, lines, rules))


def init_prediction_store(
    sessions: DataFrame, hits: DataFrame, model: SavedModel, store_path: str
) -> None:
    """Write the starting ``predictions`` and what rescoring needs, unless the store already exists."""
    tables = TableSet(sessions.sparkSession, store_path)
    if tables.version:
        return
    stored_sessions, hit_aggregates = in_parallel(
        tables.spark,
        lambda: _init_sessions_table(tables, sessions),
        lambda: tables.replace(TALLIES, aggregate_hits(hits, model.rules)),
    )
    predictions = model.score(stored_sessions, summarise_hit_aggregates(hit_aggregates))
    tables.replace(
        PREDICTIONS, predictions.selectExpr(*PREDICTION_COLUMNS, "false AS rescored")
    )
    tables.commit(model_version=model.version.number)


def rescore_deliveries(
    session_lines: DataFrame, hit_lines: DataFrame, model: SavedModel, store_path: str
) -> None:
    """Apply session and hit files, then rescore only the sessions that are new, updated or have new hits."""
    with updating(session_lines.sparkSession, store_path) as tables:
        require_same_model_version(tables, model)
        changes = in_parallel(
            tables.spark,
            lambda: _apply_session_files(tables, session_lines),
            lambda: _apply_hit_files(tables, hit_lines, model.rules),
        )
        session_ids = get_affected_session_ids(*changes)
        predictions = model.score(
            tables.read(SESSIONS, only=session_ids),
            compute_current_behaviour(tables, session_ids),
        )
        tables.upsert(
            PREDICTIONS,
            predictions.selectExpr(*PREDICTION_COLUMNS, "true AS rescored"),
            "session_id",
        )
        tables.notes["model_version"] = model.version.number


def _init_sessions_table(tables: TableSet, sessions: DataFrame) -> DataFrame:
    projected = select_columns(sessions, SESSION_COLUMNS, "sessions")
    return tables.replace(
        SESSIONS,
        projected.selectExpr(
            "*", "string(NULL) AS file_name", "bigint(NULL) AS line_no"
        ),
    )


def _apply_new_files(
    tables: TableSet,
    lines: DataFrame,
    kind: str,
    apply_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pass valid rows from unprocessed files to ``apply_rows``, and record those files and their rejected lines.

    The file log and quarantine are upserted by file name to keep each file's latest report and rejected lines,
    so a file that is rejected on every run is not duplicated.
    """
    file_log = f"{kind}_files"
    if file_log in tables:
        lines = skew_join(
            lines,
            tables.read(file_log).filter("NOT refused").select("file_name"),
            "file_name",
            "anti",
        )
    delivery = validate_delivery(
        lines, DELIVERY_COLUMNS[kind], require_id=True
    ).stored()
    return in_parallel(
        tables.spark,
        lambda: apply_rows(delivery.rows()),
        lambda: tables.upsert(file_log, delivery.file_report(), "file_name"),
        lambda: tables.upsert(f"{kind}_quarantine", delivery.quarantine(), "file_name"),
    )[0]


def _apply_hit_files(
    tables: TableSet, lines: DataFrame, rules: FeatureRules
) -> DataFrame:
    return _apply_new_files(
        tables,
        lines,
        "hits",
        lambda hits: tables.append(TALLIES, aggregate_hits(hits, rules)),
    )


def _apply_session_files(tables: TableSet, lines: DataFrame) -> DataFrame:
    def upsert_latest_records(records: DataFrame) -> DataFrame:
        # Deduplicate against previously applied records so an out-of-order file cannot overwrite newer data.
        if SESSIONS in tables:
            existing_df = tables.read(
                SESSIONS, only=get_affected_session_ids(records)
            ).filter("file_name IS NOT NULL")
            records = records.unionByName(existing_df)
        value_columns = ", ".join(
            name for name in SESSION_COLUMNS if name != "session_id"
        )
        latest = records.groupBy("session_id").agg(
            expr(f"max(struct(file_name, line_no, {value_columns})) AS line")
        )
        updates = latest.select("session_id", "line.*").selectExpr(
            *SESSION_COLUMNS, "file_name", "line_no"
        )
        return tables.upsert(SESSIONS, updates, "session_id")

    return _apply_new_files(tables, lines, "sessions", upsert_latest_records)
