"""Tests for session corrections, inactivity gaps and stalls in the collector feeds. All test data is synthetic."""

import pytest

from tests.command_line import run, saved_model_paths
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import GOAL_ACTION, make_df, hit, session
from visitodds.operators.feeds import (
    split_activity_periods,
    arrival_bursts,
    latest_sessions,
)
from visitodds.plans.definitions import load_query_sql
from visitodds.reports.arrivals import (
    hourly_health,
    quiet_period_losses,
    session_row_waits,
)
from visitodds.schema import ARRIVAL_COLUMNS, HIT_COLUMNS, SESSION_COLUMNS
from visitodds.sources.predictions import read_predictions


def make_feed_df(spark, arrivals, schema=HIT_COLUMNS):
    rows = [
        {**row, "record_id": index, "arrived_at": arrived_at}
        for index, (arrived_at, row) in enumerate(arrivals)
    ]
    return make_df(spark, rows, {**ARRIVAL_COLUMNS, **schema})


def test_deduplication_keeps_entire_latest_session_record(spark):
    arrivals = [(9, session("corrected")), (5, session("corrected", geo_city="Old"))]
    arrivals += [
        (7, session("tied", geo_city="Z")),
        (7, session("tied", geo_city="A")),
        *[(1, session(None))] * 2,
    ]
    latest_df = latest_sessions(make_feed_df(spark, arrivals, SESSION_COLUMNS)).select(
        "session_id", "geo_city"
    )
    assert_same_rows(
        latest_df.collect(),
        [("corrected", None), ("tied", "A"), (None, None), (None, None)],
    )


def test_new_activity_period_starts_only_when_gap_exceeds_threshold(spark):
    arrivals = [
        (-1, hit("a", 1)),
        (1799, hit("a", 2)),
        (1799, hit("a", 2)),
        (3600, hit("a", 3, action=GOAL_ACTION)),
    ]
    hits = make_feed_df(spark, [*arrivals, (2000, hit("b", 1)), (2000, hit(None, 1))])
    expected = [
        ("a", 1, -1, 1799, 3, 0),
        ("a", 2, 3600, 3600, 1, 1),
        ("b", 1, 2000, 2000, 1, 0),
    ]
    assert_same_rows(split_activity_periods(hits).collect(), expected)
    with pytest.raises(ValueError, match="second"):
        split_activity_periods(hits, 0)


def test_skewed_bot_session_is_aggregated_by_period_before_sorting(spark):
    bot_df = spark.range(2_000_000).selectExpr(
        "'robot' session_id", "id % 86400 arrived_at", "'view' event_action"
    )
    assert arrival_bursts(bot_df, 1800).count() == 48
    assert split_activity_periods(bot_df).collect() == [
        ("robot", 1, 0, 86399, 2_000_000, 0)
    ]


def test_all_hits_after_first_inactivity_timeout_are_late(spark):
    slow = [
        (0, hit("slow", 1)),
        (301, hit("slow", 2)),
        (302, hit("slow", 3, action=GOAL_ACTION)),
    ]
    early = [
        (0, hit("early", 1)),
        (300, hit("early", 2, action=GOAL_ACTION)),
        (2000, hit("early", 3, action=GOAL_ACTION)),
    ]
    losses_df = quiet_period_losses(make_feed_df(spark, slow + early), [60, 5, 15, 5])
    assert losses_df.collect() == [
        (5, 2, 2, 6, 3, 2, 1),
        (15, 2, 1, 6, 1, 2, 0),
        (60, 2, 0, 6, 0, 2, 0),
    ]


def test_wait_time_is_measured_from_first_hit_to_first_session_record(spark):
    sessions = [
        (300, session("timely")),
        (900, session("timely")),
        (301, session("late")),
        (0, session("no hits")),
    ]
    hits = [
        (0, hit("timely", 1)),
        (0, hit("late", 1)),
        (200, hit("late", 2, action=GOAL_ACTION)),
        (0, hit("no row", 1)),
    ]
    waits_df = session_row_waits(
        make_feed_df(spark, sessions, SESSION_COLUMNS),
        make_feed_df(spark, hits),
        [5, 15],
    )
    assert waits_df.collect() == [(5, 3, 1, 1, 1), (15, 3, 0, 1, 0)]


def test_stall_is_reported_in_hour_feed_resumes(spark):
    backlog = [(7300, hit("a", hit_number)) for hit_number in (1, 2, 2, None)]
    health_df = hourly_health(
        make_feed_df(spark, [(10, hit("a", 1)), *backlog, (7400, hit("a", None))])
    )
    assert_same_rows(health_df.collect(), [(0, 1, 0, 1, None), (7200, 5, 3, 4, 7290)])


def test_empty_feeds(spark):
    sessions = make_feed_df(spark, [], SESSION_COLUMNS)
    hits = make_feed_df(spark, [])
    assert all(
        df.isEmpty()
        for df in (
            latest_sessions(sessions),
            split_activity_periods(hits),
            hourly_health(hits),
        )
    )
    assert quiet_period_losses(hits, [5]).collect() == [(5, 0, 0, 0, 0, 0, 0)]
    assert session_row_waits(sessions, hits, [5]).collect() == [(5, 0, 0, 0, 0)]


def test_score_feeds_command_writes_predictions(spark, small_dir, tmp_path):
    feed_paths = {
        "sessions": f"{small_dir}/session_feed.parquet",
        "hits": f"{small_dir}/hit_feed.parquet",
    }
    assert (
        run(
            "score-feeds", **feed_paths, **saved_model_paths(small_dir), output=tmp_path
        )
        == 0
    )
    predictions_df = read_predictions(spark, f"{tmp_path}/predictions")
    assert_matches_sql(
        predictions_df, load_query_sql("score_collector_feeds"), small_dir
    )
