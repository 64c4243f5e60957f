"""Streaming jobs restarted between files produce the same results as a batch job over all files."""

import math
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows
from tests.made_up import (
    GOAL_ACTION,
    make_hit_range_model,
    make_df,
    hit,
    session,
    write_parquet,
)
from visitodds.errors import StoredTableError
from visitodds.jobs.incremental import read_store_table
from visitodds.operators.behaviour import roll_up_hits
from visitodds.operators.value_lists import ValueLists
from visitodds.schema import DELIVERY_COLUMNS, HIT_COLUMNS, LISTED_COLUMNS
from visitodds.sources import files, table_set
from visitodds.sources.workspace import make_scratch_path
from visitodds.streaming.attribution import attribute_goals, read_attributions
from visitodds.streaming.behaviour import track_session_behaviour
from visitodds.streaming.daily_counts import track_daily_goals, track_fallback_rates
from visitodds.streaming.finished_sessions import (
    flush_open_sessions,
    read_finished_sessions,
    score_finished_sessions,
)
from visitodds.streaming.live_scores import score_live_sessions
from visitodds.streaming.runner import read_log_stream


class StreamingHarness:
    """Manages the session and hit landing directories and the output directory of a streaming job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")
        self._numbers = count()
        for log_type in DELIVERY_COLUMNS:
            (folder / log_type).mkdir()

    def land(self, **logs):
        for log_type, rows in logs.items():
            write_parquet(
                self.folder / log_type / f"{next(self._numbers)}.parquet",
                rows,
                DELIVERY_COLUMNS[log_type],
            )

    def stream(self, log_type):
        return read_log_stream(
            self.spark,
            str(self.folder / log_type),
            DELIVERY_COLUMNS[log_type],
            files_per_batch=1,
        )

    def table(self, name):
        return read_store_table(self.spark, self.output, name)

    def ids_in(self, table_name):
        return {row.session_id for row in self.table(table_name).collect()}

    def finish_quiet_sessions(self, model):
        score_finished_sessions(
            self.stream("sessions"), self.stream("hits"), model, self.output
        ).awaitTermination()


@pytest.fixture
def site(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return StreamingHarness(spark, tmp_path)


def infer_hit_range(row) -> int:
    """Recover the hit range from a row scored with the model from ``make_hit_range_model``."""
    return round(10 * math.log(row.probability_of_1 / (1 - row.probability_of_1)))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_behaviour_stream_recovers_from_failure(spark, site, monkeypatch, committed):
    first_batch = [hit("a", 5, "kia/rio"), hit("b", 1), hit(None, 1)]
    second_batch = [
        hit("a", 2, "vw/polo"),
        hit("a", 1, "kia/rio", GOAL_ACTION),
        hit("c", None, "a b/c"),
    ]
    third_batch = [hit("a", 2, "vw/polo"), hit("c", 3, "a/b c")]
    original_publish = table_set.publish_commit

    def failing_publish(*args):
        if committed:
            original_publish(*args)
        raise OSError("storage is unreachable")

    site.land(hits=first_batch)
    track_session_behaviour(site.stream("hits"), site.output).awaitTermination()
    site.land(hits=second_batch)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(table_set, "publish_commit", failing_publish)
        track_session_behaviour(site.stream("hits"), site.output).awaitTermination()
    site.land(hits=third_batch)
    track_session_behaviour(site.stream("hits"), site.output).awaitTermination()
    expected = roll_up_hits(
        make_df(spark, first_batch + second_batch + third_batch, HIT_COLUMNS)
    )
    assert_same_rows(site.table("behaviour").collect(), expected.collect())


def test_scratch_tables_are_deleted_after_each_batch(spark, site, as_if_large):
    scratch_dir = make_scratch_path(spark, "any").rpartition("/")[0]
    entries_before = files.list_child_names(spark, scratch_dir)
    for hit_number in range(2):
        site.land(sessions=[session("a")], hits=[hit("a", hit_number)])
    site.finish_quiet_sessions(make_hit_range_model(spark))
    assert files.list_child_names(spark, scratch_dir) == entries_before
    assert site.table("open_tallies").first().n_hits == 2


def test_daily_counts_include_late_hits_and_deduplicate_sessions_per_day(site):
    def hit_on(day, *fields):
        return hit(*fields, hit_date=f"2024-4-{day}")

    for hits in (
        [
            hit_on(1, "a", 1, "k/r", GOAL_ACTION),
            hit_on(20, "a", 2, None, GOAL_ACTION),
            hit_on("x", "b", 1),
        ],
        [
            hit_on(1, "a", 3, None, GOAL_ACTION),
            hit_on(1, None, 1, "k/r", GOAL_ACTION),
            hit_on(1, "b", 1, None, GOAL_ACTION),
            hit("c", 1, None, GOAL_ACTION),
        ],
        [hit("c", 2, None, GOAL_ACTION)],
    ):
        site.land(hits=hits)
        track_daily_goals(site.stream("hits"), site.output).awaitTermination()
    expected = [
        (date(2024, 4, 1), 4, 2, 4, 2),
        (date(2024, 4, 20), 1, 0, 1, 1),
        (None, 3, 0, 2, 1),
    ]
    assert_same_rows(site.table("goal_counts").collect(), expected)


def test_fallback_rates_aggregate_across_batches(site):
    value_lists = ValueLists(
        dict.fromkeys(LISTED_COLUMNS, ["known"]) | {"utm_medium": ["(none)"]}
    )
    for value in ("known", None, "new"):
        site.land(sessions=[session("a", **dict.fromkeys(LISTED_COLUMNS, value))])
        track_fallback_rates(
            site.stream("sessions"), value_lists, site.output
        ).awaitTermination()
    expected = [(date(2024, 4, 1), column, 3, 1, 2, 2 / 3) for column in LISTED_COLUMNS]
    assert_same_rows(site.table("fallback_rates").collect(), expected)


def test_each_session_hit_pair_is_attributed_once_regardless_of_arrival_order(
    spark, site
):
    for batch in (
        {
            "sessions": [session("row first", utm_source="ad"), session(None)],
            "hits": [hit("hit first", 1, None, GOAL_ACTION)],
        },
        {
            "sessions": [session("hit first")] * 2,
            "hits": [hit("row first", 7, None, GOAL_ACTION)] * 2,
        },
        {
            "hits": [
                hit("row first", 8),
                hit(None, 1, None, GOAL_ACTION),
                hit("no row", 1, None, GOAL_ACTION),
            ]
        },
    ):
        site.land(**batch)
        attribute_goals(
            site.stream("sessions"), site.stream("hits"), site.output
        ).awaitTermination()
    untagged = ["(none)"] * 3
    expected = [
        ("row first", "1.10", 7, GOAL_ACTION, "ad", *untagged[1:]),
        ("hit first", "1.10", 1, GOAL_ACTION, *untagged),
    ]
    assert_same_rows(read_attributions(spark, site.output).collect(), expected * 2)


def test_only_hot_sessions_are_salted_and_salting_persists_across_restarts(spark, site):
    def run_attribution(**salt_options):
        query = attribute_goals(
            site.stream("sessions"), site.stream("hits"), site.output, **salt_options
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    site.land(sessions=[session(session_id) for session_id in ("robot", "a", "b")])
    state = run_attribution(hot_ids=["robot"], lanes=7)
    assert state.numRowsTotal == 7 + 2 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    site.land(
        hits=[hit("robot", hit_number, None, GOAL_ACTION) for hit_number in range(50)]
    )
    run_attribution()
    assert sorted(
        row.hit_number for row in read_attributions(spark, site.output).collect()
    ) == list(range(50))
    with pytest.raises(StoredTableError, match="other hot ids or lanes"):
        run_attribution(lanes=3)


def test_live_scores_are_updated_without_stale_or_missing_rows(spark, site):
    model = make_hit_range_model(spark)

    def score_batch(**batch):
        site.land(**batch)
        score_live_sessions(
            site.stream("sessions"), site.stream("hits"), model, site.output
        ).awaitTermination()
        return [
            (row.session_id, infer_hit_range(row))
            for row in site.table("predictions").collect()
        ]

    initial = score_batch(
        sessions=[session("a"), session(None)],
        hits=[hit("b", 1), hit("b", 4), hit("no row", 1)],
    )
    assert_same_rows(initial, [("a", 0), (None, 0)])
    updated = score_batch(
        sessions=[session("a"), session("b"), session(None)],
        hits=[hit("a", 1), hit("a", 8)],
    )
    assert_same_rows(updated, [("a", 7), ("a", 7), ("b", 3), (None, 0), (None, 0)])
    with pytest.raises(StoredTableError):
        score_live_sessions(
            site.stream("sessions"),
            site.stream("hits"),
            make_hit_range_model(spark, 2),
            site.output,
        )


@pytest.fixture
def days(spark, site):
    """Return a function that writes and processes one batch per given day, containing bot hits and any extra rows."""

    def process_days(*day_numbers, sessions=(), hits=()):
        for day in (f"2024-04-{day_number}" for day_number in day_numbers):
            bot_hits = [
                hit("robot", hit_number, hit_date=day) for hit_number in range(20)
            ]
            site.land(
                sessions=[
                    session(session_id, visit_date=day) for session_id in sessions
                ],
                hits=[*bot_hits, *hits],
            )
            site.finish_quiet_sessions(model)

    model = make_hit_range_model(spark)
    return process_days


def test_inactive_sessions_are_scored_once_and_evicted_from_state(spark, site, days):
    misdated_hit = hit("a", 4, hit_date="2099-01-01")
    first_hits = [
        hit("a", 1),
        misdated_hit,
        hit("slow row", 1),
        hit("no row", 1),
        hit(None, 1),
    ]
    days(1, sessions=["a", "robot", "no hits", None], hits=first_hits)
    days(3)
    assert site.ids_in("predictions") == {None}
    days(20)
    assert site.ids_in("predictions") == {None, "a", "no hits"}
    assert (
        site.ids_in("open_ids")
        == site.ids_in("open_tallies")
        == {"robot", "slow row", "no row"}
    )
    days(20, sessions=["slow row", "a"], hits=[hit("a", 9), hit("slow row", 6)])
    assert site.table("unclaimed").collect() == [("no row", 1)]
    assert_same_rows(
        site.table("set_aside").select("session_id", "is_hit", "reason").collect(),
        [
            ("a", True, "session already scored"),
            ("a", False, "session already scored"),
            (None, True, "no session_id"),
        ],
    )

    flush_open_sessions(spark, make_hit_range_model(spark), site.output)
    assert (
        site.ids_in("open_ids")
        == site.ids_in("open_sessions")
        == site.ids_in("open_tallies")
        == set()
    )
    finished = read_finished_sessions(spark, site.output).collect()
    assert_same_rows(
        [
            (
                row.session_id,
                infer_hit_range(row),
                row.scored_hits,
                row.late_hits,
                row.finished_on,
            )
            for row in finished
        ],
        [
            (None, 0, 0, 0, None),
            ("a", 3, 2, 1, date(2024, 4, 3)),
            ("no hits", 0, 0, 0, date(2024, 4, 3)),
            ("slow row", 5, 2, 0, date(2024, 4, 20)),
            ("robot", 19, 80, 0, date(2024, 4, 20)),
        ],
    )


@pytest.mark.parametrize("wrong_day", ["2099-01-01", "2024-12-24"])
def test_fully_misdated_batch_does_not_close_sessions_or_stall_watermark(
    spark, site, days, wrong_day
):
    def process_misdated_batch():
        site.land(hits=[hit("stray", 1, hit_date=wrong_day)])
        site.finish_quiet_sessions(make_hit_range_model(spark))

    process_misdated_batch()
    days(1, sessions=["a"], hits=[hit("a", 1)])
    process_misdated_batch()
    days(1, hits=[hit("a", 5)])
    assert site.ids_in("predictions") == site.ids_in("set_aside") == set()
    days(2, 3, 4)
    assert [
        (row.session_id, row.scored_hits) for row in site.table("predictions").collect()
    ] == [("a", 2)]
    assert "a" not in site.ids_in("open_ids")


def test_batch_that_closes_no_sessions_writes_only_new_rows(spark, site, as_if_large):
    model = make_hit_range_model(spark)
    site.land(
        sessions=[session("a"), session(None)], hits=[hit("a", 1), hit("waiting", 1)]
    )
    site.finish_quiet_sessions(model)
    site.land(sessions=[session("b")], hits=[hit("a", 4)])
    site.finish_quiet_sessions(model)
    assert site.ids_in("predictions") == {None}
    for table, expected_ids in (
        ("open_sessions", ["a", "b"]),
        ("open_tallies", ["a", "a", "waiting"]),
    ):
        all_written = spark.read.option("recursiveFileLookup", True).parquet(
            f"{site.output}/{table}"
        )
        assert sorted(row.session_id for row in all_written.collect()) == expected_ids

    flush_open_sessions(spark, model, site.output)
    [scored] = site.table("predictions").filter("session_id = 'a'").collect()
    assert (infer_hit_range(scored), scored.scored_hits) == (3, 2)
