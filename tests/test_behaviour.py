"""Test session-level hit aggregation against hand-computed results."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import BIGGEST, GOAL_ACTION, SMALLEST, make_df, hit
from visitodds.operators import behaviour
from visitodds.operators.behaviour import (
    merge_hit_aggregates,
    ordered_car_views,
    roll_up_hits_basic,
    roll_up_hits,
    roll_up_hits_before_goal,
    summarise_hit_aggregates,
    aggregate_hits,
)
from visitodds.schema import TRAINING_HIT_COLUMNS

NO_CAR = ("(not set)", "(not set)")

# Maps each session ID to its input hits (number, car path, action)
# and expected features (n_hits, target, is_car_page, hit_range, brand, model, distinct cars).
SESSION_CASES = {
    "usual": (
        [(9, "kia/rio"), (2, "kia/rio/7"), (5, "vw/polo"), (12, None, GOAL_ACTION)],
        (4, 1, 1, 10, "kia", "rio", 2),
    ),
    "one hit": ([(3,)], (1, 0, 0, 0, *NO_CAR, 0)),
    "tied numbers": ([(5, "vw/polo"), (5, "kia/rio")], (2, 0, 1, 0, "vw", "polo", 2)),
    "no number wins": ([(BIGGEST, "z/z"), (None, "a/a")], (2, 0, 1, 0, "a", "a", 2)),
    "no numbers": (
        [(None, "a/b"), (None, "a/a"), (None,)],
        (3, 0, 1, None, "a", "b", 2),
    ),
    "negative numbers": ([(-7, "long/x"), (-2, "b/y")], (2, 0, 1, 5, "b", "y", 2)),
    "span beyond 64 bits": (
        [(SMALLEST, "a/b"), (BIGGEST,)],
        (2, 0, 1, None, "a", "b", 1),
    ),
    "one text, tie": ([(1, "a/b c"), (1, "a b/c")], (2, 0, 1, 0, "a b", "c", 1)),
    "one text, no tie": ([(2, "a/b c"), (1, "a b/c")], (2, 0, 1, 1, "a", "b c", 1)),
    "brand before text": ([(1, "a/z"), (1, "a b/c")], (2, 0, 1, 0, "a b", "c", 2)),
    "code points": (
        [(1, "～/m"), (1, "\U0001f697/m")],
        (2, 0, 1, 0, "\U0001f697", "m", 2),
    ),
}
HITS = [
    hit(session_id, *fields)
    for session_id, (hits, _) in SESSION_CASES.items()
    for fields in hits
] + [hit(None, 1, "a/b", GOAL_ACTION)]
EXPECTED = [
    (session_id, *features) for session_id, (_, features) in SESSION_CASES.items()
]


def test_roll_up_computes_session_features(spark):
    assert_same_rows(
        roll_up_hits(make_df(spark, HITS, TRAINING_HIT_COLUMNS)).collect(), EXPECTED
    )


def test_basic_roll_up_matches_full_roll_up(spark):
    expected = [
        (session_id, target, is_car_page, hit_range)
        for session_id, _, target, is_car_page, hit_range, *_ in EXPECTED
    ]
    assert_same_rows(
        roll_up_hits_basic(make_df(spark, HITS, TRAINING_HIT_COLUMNS)).collect(),
        expected,
    )


@pytest.mark.parametrize("batches", [2, 3])
def test_merges_partial_aggregates_across_batches(spark, batches):
    partial_dfs = [
        aggregate_hits(make_df(spark, HITS[start::batches], TRAINING_HIT_COLUMNS))
        for start in range(batches)
    ]
    merged_df = partial_dfs.pop()
    for partial_df in partial_dfs:
        merged_df = merge_hit_aggregates(merged_df.unionByName(partial_df))
    assert_same_rows(summarise_hit_aggregates(merged_df).collect(), EXPECTED)


def test_target_is_null_without_event_action_column(spark):
    rolled_up_df = roll_up_hits(
        make_df(spark, HITS, TRAINING_HIT_COLUMNS).drop("event_action")
    )
    assert_same_rows(
        rolled_up_df.collect(),
        [
            (session_id, n_hits, None, *rest)
            for session_id, n_hits, _, *rest in EXPECTED
        ],
    )


def test_aggregates_only_hits_before_first_goal(spark, either_route):
    hits = [
        *(
            hit("converts", *fields)
            for fields in [
                (1, "a/a"),
                (3, "b/b"),
                (4, "c/c", GOAL_ACTION),
                (4, "d/d"),
                (None, "e/e"),
            ]
        ),
        *(
            hit("unnumbered goal", *fields)
            for fields in [(1, "a/a"), (None, None, GOAL_ACTION)]
        ),
        *(hit("browses", *fields) for fields in [(1, "a/a"), (None, "b/b")] * 20),
    ]
    assert_same_rows(
        roll_up_hits_before_goal(make_df(spark, hits, TRAINING_HIT_COLUMNS)).collect(),
        [
            ("converts", 2, 1, 1, 2, "b", "b", 2),
            ("unnumbered goal", 0, 1, 0, None, *NO_CAR, 0),
            ("browses", 40, 0, 1, 0, "b", "b", 2),
        ],
    )


def test_hits_of_sessions_without_a_goal_skip_the_join(spark, as_if_large, monkeypatch):
    join_input_counts = []
    original_skew_join = behaviour.skew_join
    monkeypatch.setattr(
        behaviour,
        "skew_join",
        lambda left, *args: join_input_counts.append(left.count())
        or original_skew_join(left, *args),
    )
    hits = [
        hit(str(session_id), hit_number, "a/a")
        for session_id in range(200)
        for hit_number in (1, 3)
    ]
    hits += [hit(str(session_id), 2, None, GOAL_ACTION) for session_id in range(10)]
    expected = [(str(session_id), 1, 1, 1, 0, "a", "a", 1) for session_id in range(10)]
    expected += [
        (str(session_id), 2, 0, 1, 2, "a", "a", 1) for session_id in range(10, 200)
    ]
    assert_same_rows(
        roll_up_hits_before_goal(make_df(spark, hits, TRAINING_HIT_COLUMNS)).collect(),
        expected,
    )
    assert join_input_counts == [30]

    # A saturated Bloom filter sends more false positives through the join, but the result is unchanged.
    monkeypatch.setattr("visitodds.operators.skew._FILTER_WORDS", 1)
    assert_same_rows(
        roll_up_hits_before_goal(make_df(spark, hits, TRAINING_HIT_COLUMNS)).collect(),
        expected,
    )
    assert join_input_counts[1] > 30


def test_car_views_are_numbered_without_gaps(spark, either_route):
    hits = [hit("robot", 5, "a/a")] * 30 + [
        hit("robot", None, "a/a"),
        hit("robot", 1, "z/z"),
        hit("robot", 2),
    ]
    views_df = ordered_car_views(
        make_df(
            spark, [*hits, hit("visitor", 8, "k/r")], TRAINING_HIT_COLUMNS
        ).repartition(5)
    )
    duplicate_views = [("robot", position, 5) for position in range(2, 32)]
    expected = [
        ("robot", 1, 1),
        *duplicate_views,
        ("robot", 32, None),
        ("visitor", 1, 8),
    ]
    assert_same_rows(
        views_df.select("session_id", "position", "hit_number").collect(), expected
    )


def test_plan_scans_once_prunes_columns_and_avoids_sorting_hits(
    spark, small_dir, capsys
):
    hits_df = spark.read.parquet(f"{small_dir}/train_hits.parquet")
    aggregate_hits(hits_df).explain()
    assert "Sort" not in capsys.readouterr().out

    roll_up_hits(hits_df).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == plan.count("regexp_extract(") == 1
    assert (
        "struct<session_id:string,hit_number:bigint,hit_page_path:string,event_action:string>"
        in plan
    )
    assert plan.count("hashpartitioning") == 2
