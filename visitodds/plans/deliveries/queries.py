"""Load and score delivered CSV files, merge them into stored tables, and backfill historical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from visitodds.jobs import incremental
from visitodds.jobs.backfill import backfill_features, read_backfill
from visitodds.jobs.loading import load_delivery, validate_deliveries
from visitodds.jobs.scoring import score_deliveries
from visitodds.plans.folder import DataFolder
from visitodds.sources.workspace import make_scratch_path

# Number of commits used to process the multi-day backlog of delivered files.
_CATCH_UP_RUNS = 2


def load_sessions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load session CSV files into a typed table, quarantining malformed lines and rejected files."""
    lines_path = DataFolder(spark, data_dir).path("session_csv_lines")
    return load_delivery(
        spark, "sessions", lines_path, make_scratch_path(spark, "load")
    )


def load_hits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hit CSV files into a typed table, quarantining malformed lines and rejected files."""
    lines_path = DataFolder(spark, data_dir).path("hit_csv_lines")
    return load_delivery(spark, "hits", lines_path, make_scratch_path(spark, "load"))


def validate_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its schema and return a report that accounts for every line."""
    data = DataFolder(spark, data_dir)
    return validate_deliveries(
        spark, data.path("session_csv_lines"), data.path("hit_csv_lines")
    )


def score_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session record parsed from the delivered files with the saved model."""
    data = DataFolder(spark, data_dir)
    input_paths = data.path("session_csv_lines"), data.path("hit_csv_lines")
    return score_deliveries(
        spark, *input_paths, data.saved_model(), make_scratch_path(spark, "scoring")
    )


def upsert_session_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered records into the new sessions, giving precedence to the latest delivery."""
    data = DataFolder(spark, data_dir)
    store_path = make_scratch_path(spark, "sessions")
    incremental.init_session_store(data.sessions("new"), store_path)
    for batch in incremental.split_backlog(
        data.lines("session_csv_lines"), _CATCH_UP_RUNS
    ):
        incremental.upsert_sessions(batch, store_path)
    return incremental.read_store_table(spark, store_path, incremental.SESSIONS)


def merge_late_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving hits into each session's label and behaviour features without rereading earlier hits."""
    data = DataFolder(spark, data_dir)
    store_path = make_scratch_path(spark, "behaviour")
    incremental.init_behaviour_store(data.hits("new"), store_path)
    for batch in incremental.split_backlog(data.lines("hit_csv_lines"), _CATCH_UP_RUNS):
        incremental.merge_hits(batch, store_path)
    return incremental.read_store_table(spark, store_path, incremental.BEHAVIOUR)


def rescore_changed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore only the sessions affected by the deliveries and return all stored predictions."""
    data = DataFolder(spark, data_dir)
    store_path = make_scratch_path(spark, "predictions")
    model = data.saved_model()
    incremental.init_prediction_store(
        data.sessions("new"), data.hits("new"), model, store_path
    )
    incremental.rescore_deliveries(
        data.lines("session_csv_lines"), data.lines("hit_csv_lines"), model, store_path
    )
    return incremental.read_store_table(spark, store_path, incremental.PREDICTIONS)


def backfill_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical scoring features into a date-partitioned table and return a daily summary."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "backfill")
    backfill_features(
        data.sessions("train"), data.hits("train"), data.saved_state(), output_path
    )
    return (
        read_backfill(spark, output_path)
        .groupBy("visit_date")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(is_car_page IS NULL) AS without_hits"),
            expr("count_if(is_car_page = 1) AS car_sessions"),
            expr("count_if(geo_city_new = 'other') AS other_city"),
            expr("coalesce(sum(hit_range), 0) AS hit_range_sum"),
        )
    )
