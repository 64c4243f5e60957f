"""Tests for value lists, outlier limits, and the training and scoring tables built from them."""

import json

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import GOAL_ACTION, make_df, hit, session
from visitodds import FeatureRules, MissingModelError
from visitodds.operators import value_lists
from visitodds.operators.behaviour import roll_up_hits
from visitodds.operators.feature_tables import (
    FeatureState,
    scoring_table,
    training_table,
)
from visitodds.operators.outliers import cap_outliers, drop_outliers, fit_limits
from visitodds.operators.value_lists import ValueLists, bucket_values, fit_value_lists
from visitodds.plans.catalog import discover_queries
from visitodds.plans.definitions import load_query_sql
from visitodds.plans.folder import DataFolder
from visitodds.schema import AD_COLUMNS, HIT_COLUMNS, LISTED_COLUMNS, SESSION_COLUMNS
from visitodds.sources.state_file import load_state, save_state

OUTLIER_COLUMNS = {"visit_number": "bigint", "hit_range": "bigint"}


def learn_column_value_list(spark, column, counts, rules=FeatureRules()):
    df = make_df(
        spark,
        [{column: value} for value, n in counts.items() for _ in range(n)],
        {column: "string"},
    )
    return fit_value_lists(df, rules, [column]).by_column[column]


def test_value_lists_break_ties_by_value_and_count_nulls_only_for_utm_columns(spark):
    rules = FeatureRules(top_ad_values=2, top_device_brands=2)
    assert learn_column_value_list(
        spark, "utm_source", {"c": 2, "a": 3, "b": 2, None: 1}, rules
    ) == ["a", "b"]
    assert learn_column_value_list(
        spark, "utm_source", {None: 2, "(none)": 2, "a": 3, "b": 1}, rules
    ) == ["(none)", "a"]
    assert learn_column_value_list(
        spark, "device_brand", {None: 5, "a": 3, "b": 1}, rules
    ) == ["a", "b"]


@pytest.mark.parametrize(
    ("counts", "kept"), [([5, 3, 1, 1], 3), ([8, 4, 3, 3, 2], 4), ([95, 5], 0), ([], 0)]
)
def test_city_coverage_threshold_is_inclusive(spark, counts, kept):
    city_counts = {f"city{index}": n for index, n in enumerate(counts)}
    assert (
        learn_column_value_list(spark, "geo_city", city_counts | {None: 50})
        == list(city_counts)[:kept]
    )


def test_unlisted_values_map_to_fallback(spark):
    lists = ValueLists(
        {
            "utm_source": ["a"],
            "utm_medium": ["(none)"],
            "device_brand": ["a"],
            "geo_city": [],
        }
    )
    schema = dict.fromkeys(lists.by_column, "string")
    df = make_df(
        spark, [dict.fromkeys(schema, value) for value in ("a", "b", None)], schema
    )
    assert_same_rows(
        bucket_values(df, lists)
        .select("utm_source", "utm_medium", "device_brand_new", "geo_city_new")
        .collect(),
        [
            ("a", "other", "a", "other"),
            ("other", "other", "(not set)", "other"),
            ("other", "(none)", "(not set)", "other"),
        ],
    )


def test_long_value_list_with_duplicates_and_nulls_does_not_duplicate_rows(
    spark, either_route
):
    lists = ValueLists(
        {"device_brand": [None, *map(str, range(400)), *map(str, range(400))]}
    )
    df = make_df(
        spark,
        [{"device_brand": value} for value in ("7", "7", "400", None)],
        {"device_brand": "string"},
    )
    actual = bucket_values(df, lists).select("device_brand_new").collect()
    assert not lists.is_short("device_brand")
    assert_same_rows(actual, [("7",), ("7",), ("(not set)",), ("(not set)",)])


@pytest.mark.parametrize("query", ["geo_features", "learn_feature_state"])
def test_query_matches_sql_when_city_list_exceeds_inline_limit(
    spark, small_dir, either_route, monkeypatch, query
):
    monkeypatch.setattr(value_lists, "MAX_INLINE_CATEGORIES", 15)
    assert_matches_sql(
        discover_queries()[query](spark, small_dir), load_query_sql(query), small_dir
    )


def test_outlier_limit_is_interpolated(spark):
    df = make_df(
        spark, [{"visit_number": n} for n in (1, 2, 3, 4, 100)], OUTLIER_COLUMNS
    )
    assert fit_limits(df) == {"visit_number": pytest.approx(96.16), "hit_range": None}


@pytest.mark.parametrize(
    ("limit", "kept", "capped"),
    [
        (30.0, [-5, 29], [-5, 29, 30, 31, 31, None]),
        (29.5, [-5, 29], [-5, 29, 30, 30, 30, None]),
        (-1.5, [-5], [-5, 0, 0, 0, 0, None]),
        (1e30, [-5, 29, 30, 31, 500], [-5, 29, 30, 31, 500, None]),
        (None, [], [-5, 29, 30, 31, 500, None]),
    ],
)
def test_training_drops_outliers_and_scoring_caps_them(spark, limit, kept, capped):
    df = make_df(
        spark,
        [{"visit_number": n} for n in (-5, 29, 30, 31, 500, None)],
        OUTLIER_COLUMNS,
    )
    assert [
        row.visit_number for row in drop_outliers(df, {"visit_number": limit}).collect()
    ] == kept
    assert [
        row.visit_number for row in cap_outliers(df, {"visit_number": limit}).collect()
    ] == capped


def test_scoring_table_matches_expected_rows(spark):
    lists = dict.fromkeys(AD_COLUMNS, ["ad"])
    lists |= {"device_brand": ["Xiaomi"], "geo_country": ["Land"], "geo_city": ["Town"]}
    state = FeatureState(ValueLists(lists), {"visit_number": 30.0, "hit_range": 84.0})
    shared = {
        **dict.fromkeys(AD_COLUMNS, "ad"),
        "device_browser": "Browser",
        "geo_country": "Land",
        "geo_city": "Town",
    }
    desktop = {
        "visit_date": "2021-09-21",
        "visit_time": "11:00:00",
        "visit_number": 3,
        "device_category": "desktop",
    }
    phone = {
        "visit_date": "2021-12-23",
        "visit_time": "17:51:49",
        "visit_number": 99,
        "device_category": "mobile",
    }
    sessions = [
        session("desk", **shared, **desktop, device_screen_resolution="1920x1080"),
        session(
            "phone",
            **shared,
            **phone,
            device_screen_resolution="393x851",
            device_brand="Xiaomi",
        ),
        {},
    ]
    hits = [
        hit("desk", 3),
        hit("desk", 32, action=GOAL_ACTION),
        hit("phone", 3, "kia/rio"),
        hit("phone", 470),
        hit(None, 1),
    ]
    behaviour_df = roll_up_hits(make_df(spark, hits, HIT_COLUMNS))
    not_set = "(not set)"
    assert_same_rows(
        scoring_table(
            make_df(spark, sessions, SESSION_COLUMNS), behaviour_df, state
        ).collect(),
        [
            (
                "desk",
                "1.10",
                3,
                *["ad"] * 4,
                "desktop",
                "Browser",
                not_set,
                not_set,
                "high",
                11,
                9,
                1,
                21,
            )
            + ("Land", "Town", 0, 29, not_set, not_set, 0),
            (
                "phone",
                "1.10",
                31,
                *["ad"] * 4,
                "mobile",
                "Browser",
                "Xiaomi",
                "Android",
                "low",
                17,
                12,
                3,
                23,
            )
            + ("Land", "Town", 1, 85, "kia", "rio", 1),
            (
                None,
                None,
                None,
                *["other"] * 4,
                None,
                None,
                not_set,
                not_set,
                "unknown",
                None,
                None,
                None,
                None,
            )
            + ("other", "other", None, None, not_set, not_set, 0),
        ],
    )


def test_training_rows_are_subset_of_scoring_rows(spark, small_dir):
    data = DataFolder(spark, small_dir)
    training = data.training_table()
    scoring_df = scoring_table(
        data.sessions("train"), data.behaviour("train"), training.state, keep=["target"]
    )
    assert training.rows.count() > 0
    assert training.rows.exceptAll(scoring_df).isEmpty()


def test_training_table_is_independent_of_input_order(spark, small_dir):
    data = DataFolder(spark, small_dir)
    sessions, hits = (
        df.repartition(7) for df in (data.sessions("train"), data.hits("train"))
    )
    shuffled = training_table(sessions, roll_up_hits(hits))
    expected = data.training_table()
    assert shuffled.state == expected.state
    assert_same_rows(shuffled.rows.collect(), expected.rows.collect())


def test_state_round_trips_and_is_overwritten_on_rerun(spark, tmp_path):
    path = tmp_path / "state.json"
    with pytest.raises(MissingModelError):
        load_state(spark, str(path))
    for values in (["first"], ["z", "Зен", "é", "\U0001f697", 'a"\n', "", "a"]):
        lists = ValueLists(dict.fromkeys(LISTED_COLUMNS, values))
        state = FeatureState(lists, {"visit_number": 0.1, "hit_range": None})
        save_state(spark, state, str(path))
        assert load_state(spark, str(path)) == state
    assert list(json.loads(path.read_text(encoding="utf-8"))) == [
        "top_15_ad_features",
        "device_brand_top",
        "top_country",
        "major_cities",
        "visit_number_threshold",
        "hit_range_threshold",
    ]
