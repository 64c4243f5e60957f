"""End-to-end tests that run the load, merge, backfill and streaming commands on files and compare results with SQL."""

import shutil

import pytest

from tests.command_line import log_paths, run, saved_model_paths
from tests.comparison import assert_matches_sql
from visitodds.jobs.backfill import read_backfill
from visitodds.jobs.incremental import read_store_table
from visitodds.plans.definitions import resolve_sql_includes
from visitodds.schema import HIT_COLUMNS
from visitodds.streaming.attribution import read_attributions


@pytest.fixture
def check(small_dir):
    return lambda df, sql: assert_matches_sql(df, resolve_sql_includes(sql), small_dir)


@pytest.fixture
def streams(small_dir, tmp_path_factory, configure) -> dict:
    """Create landing directories containing the new sessions and hits."""
    configure("spark.sql.shuffle.partitions", "2")
    landing_dirs = {
        option: tmp_path_factory.mktemp(option)
        for option in ("session_stream", "hit_stream")
    }
    for source_path, landing_dir in zip(
        log_paths(small_dir, "new").values(), landing_dirs.values(), strict=True
    ):
        shutil.copy(source_path, landing_dir)
    return landing_dirs


def test_validate_and_load(spark, delivered, tmp_path, check):
    assert run("validate", **delivered, output=tmp_path) == 0
    report_df = spark.read.parquet(f"{tmp_path}/file_report")
    check(
        report_df.drop("file_name"),
        "SELECT * EXCLUDE file_name FROM $validate_csv_deliveries",
    )

    assert (
        run(
            "load",
            kind="hits",
            files=delivered["hit_files"] / "*" / "*.csv",
            output=tmp_path,
        )
        == 0
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/hits_lines/verdict=loaded").select(
        "line_no", *HIT_COLUMNS
    )
    check(loaded_df, "SELECT * EXCLUDE file_name FROM $load_hits_csv")


def test_upsert_sessions_with_and_without_input_files(
    spark, small_dir, delivered, tmp_path, check
):
    empty_dir = tmp_path / "nothing"
    store_dir = tmp_path / "store"
    empty_dir.mkdir()
    for input_dir in (empty_dir, delivered["session_files"]):
        options = {
            "sessions": log_paths(small_dir, "new")["sessions"],
            "session_files": input_dir,
        }
        assert run("upsert-sessions", **options, output=store_dir) == 0
    merged_df = read_store_table(spark, str(store_dir), "sessions")
    check(
        merged_df.drop("file_name"),
        "SELECT * EXCLUDE file_name FROM $upsert_session_deliveries",
    )


def test_merge_hits(spark, small_dir, delivered, tmp_path, check):
    options = {
        "hits": log_paths(small_dir, "new")["hits"],
        "hit_files": delivered["hit_files"],
    }
    assert run("merge-hits", **options, runs=2, output=tmp_path) == 0
    check(read_store_table(spark, str(tmp_path), "behaviour"), "FROM $merge_late_hits")


def test_rescore(spark, small_dir, delivered, tmp_path, check):
    assert (
        run(
            "rescore",
            **log_paths(small_dir, "new"),
            **delivered,
            **saved_model_paths(small_dir),
            output=tmp_path,
        )
        == 0
    )
    check(
        read_store_table(spark, str(tmp_path), "predictions"),
        "FROM $rescore_changed_sessions",
    )


def test_backfill_date_range_then_remaining_days(spark, small_dir, tmp_path, check):
    options = {
        **log_paths(small_dir, "new"),
        "state": saved_model_paths(small_dir)["saved_state"],
        "output": tmp_path,
    }
    assert run("backfill", **options, days=["2024-04-10", "2024-04-12"]) == 0
    assert run("backfill", **options, days_per_step=20) == 0
    check(
        read_backfill(spark, str(tmp_path)).drop("visit_date"),
        "FROM $build_scoring_table",
    )


def test_single_stream_commands(spark, small_dir, streams, tmp_path, check):
    assert (
        run("stream-behaviour", hit_stream=streams["hit_stream"], output=tmp_path / "a")
        == 0
    )
    check(
        read_store_table(spark, f"{tmp_path}/a", "behaviour"),
        "WITH hits AS (FROM new_hits) FROM $hit_rollup",
    )

    assert (
        run(
            "stream-goal-counts",
            hit_stream=streams["hit_stream"],
            output=tmp_path / "b",
        )
        == 0
    )
    daily_counts_df = read_store_table(spark, f"{tmp_path}/b", "goal_counts")
    check(daily_counts_df.selectExpr("sum(hits) n"), "SELECT count() n FROM new_hits")

    options = {
        "session_stream": streams["session_stream"],
        "state": saved_model_paths(small_dir)["saved_state"],
    }
    assert run("stream-fallback-rates", **options, output=tmp_path / "c") == 0
    city_rates_df = read_store_table(spark, f"{tmp_path}/c", "fallback_rates").filter(
        "column_name = 'geo_city'"
    )
    check(
        city_rates_df.selectExpr("sum(sessions) n"),
        "SELECT count() n FROM new_sessions",
    )


def test_two_stream_commands(spark, small_dir, streams, tmp_path, check):
    assert run("stream-attribution", **streams, output=tmp_path / "a") == 0
    sql = "SELECT session_id FROM new_hits JOIN new_sessions USING (session_id) WHERE event_action IN $goal_actions"
    check(read_attributions(spark, f"{tmp_path}/a").select("session_id"), sql)

    assert (
        run(
            "stream-scores",
            **streams,
            **saved_model_paths(small_dir),
            output=tmp_path / "b",
        )
        == 0
    )
    check(
        read_store_table(spark, f"{tmp_path}/b", "predictions"),
        "FROM $score_with_saved_model",
    )

    assert (
        run(
            "stream-finished",
            **streams,
            **saved_model_paths(small_dir),
            final=[],
            output=tmp_path / "c",
        )
        == 0
    )
    finished_df = read_store_table(spark, f"{tmp_path}/c", "predictions")
    check(
        finished_df.drop("scored_hits", "finished_on"), "FROM $score_with_saved_model"
    )
