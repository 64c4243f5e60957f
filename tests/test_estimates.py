"""Check that approximate queries stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tests.brute_force import pairwise_auc
from tests.comparison import connect
from tests.made_up import CAR_PAGE_PREFIX, make_df
from visitodds.plans.definitions import resolve_sql_includes
from visitodds.plans.estimates import queries
from visitodds.reports.estimates import (
    estimate_brand_audience,
    estimate_frequent_values,
    estimate_monthly_auc,
    estimate_quantiles,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    return connect(data_dir).execute(resolve_sql_includes(sql)).fetchall()


def test_quantiles(spark, data_dir):
    rows = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    for feature, percent, n, estimate in rows:
        values = [
            value
            for (value,) in run_duckdb_query(
                data_dir, f"SELECT {feature} FROM $labelled_sessions"
            )
            if value is not None
        ]
        assert n == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values) <= (percent / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percent / 100 - 0.001) * n - 1
        )


def test_quantiles_preserve_bigint_precision(spark):
    df = make_df(
        spark,
        [{"huge": 2**60 + offset} for offset in range(1, 6)],
        {"huge": "bigint", "empty": "bigint"},
    )
    medians = estimate_quantiles(df, df.columns, [50]).collect()
    assert medians == [("huge", 50, 5, 2**60 + 3), ("empty", 50, 0, None)]


def test_top_values(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in queries.approx_top_values(spark, data_dir).collect()
    }
    exact_sql = """
        SELECT *, sum(n) OVER (PARTITION BY column_name) FROM (
            SELECT column_name, value, n FROM $category_frequencies
            UNION ALL
            SELECT 'hit_page_path', hit_page_path, count(*) FROM train_hits WHERE hit_page_path NOT NULL GROUP BY ALL
        )"""
    for column, value, n, total in run_duckdb_query(data_dir, exact_sql):
        if (column, value) in actual:
            estimate, actual_total = actual.pop((column, value))
            assert (
                n >= 0.003 * total
                and abs(estimate - n) <= 0.002 * total
                and actual_total == total
            )
        else:
            assert n < 0.005 * total
    assert not actual


def test_top_values_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 1000 < 5 THEN 'frequent' WHEN id % 1000 < 7 THEN 'rare' ELSE string(id) END AS page"
    [actual] = estimate_frequent_values(
        spark.range(0, 300_000, numPartitions=12).selectExpr(expr), ["page"]
    ).collect()
    assert (actual.value, actual.total) == ("frequent", 300_000)
    assert actual.estimate == pytest.approx(1500, abs=300)


def test_car_audience(spark, data_dir):
    exact_sql = """
        WITH hits AS (FROM train_hits)
        SELECT brand, period, count(DISTINCT session_id), count(DISTINCT client_id)
        FROM (
            SELECT *, unnest(['all', coalesce(strftime(hit_date, '%Y-%m'), 'unknown')]) AS period FROM $described_hits
        )
        LEFT JOIN train_sessions USING (session_id)
        WHERE brand NOT NULL AND session_id NOT NULL
        GROUP BY ALL"""
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_car_audience(spark, data_dir).collect()
    }
    assert actual == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in run_duckdb_query(data_dir, exact_sql)
    }


def test_audience_with_session_id_shared_by_many_clients(spark):
    id_exprs = (
        "if(id % 3 = 0, 'shared', string(id)) AS session_id",
        "string(id) AS client_id",
    )
    sessions = spark.range(60_000).selectExpr(*id_exprs)
    hits = sessions.selectExpr(
        "session_id",
        "'2024-01-05' AS hit_date",
        f"'{CAR_PAGE_PREFIX}a/b' AS hit_page_path",
    )
    actual = {
        row.period: row[2:] for row in estimate_brand_audience(sessions, hits).collect()
    }
    assert actual == dict.fromkeys(
        ["2024-01", "all"], pytest.approx((40_001, 60_000), rel=0.03)
    )


def test_monthly_auc(spark, data_dir):
    scores_sql = """
        WITH sessions AS (FROM train_sessions), hits AS (FROM train_hits)
        SELECT unnest(['all', coalesce(strftime(visit_date, '%Y-%m'), 'unknown')]), probability_of_1, target
        FROM $saved_scores WHERE target NOT NULL"""
    pairs_by_period = defaultdict(list)
    for period, *pair in run_duckdb_query(data_dir, scores_sql):
        pairs_by_period[period].append(pair)
    assert {
        row.period: row[1:] for row in queries.approx_roc_auc(spark, data_dir).collect()
    } == {
        period: (
            len(pairs),
            sum(target for _, target in pairs),
            pytest.approx(pairwise_auc(pairs), abs=0.005),
        )
        for period, pairs in pairs_by_period.items()
    }


def test_auc_is_exact_when_scores_fall_in_one_bin(spark):
    df = spark.range(100).selectExpr(
        "'2024-01' AS month",
        "0.5D + id * 1e-9 AS probability_of_1",
        "int(id >= 50) AS target",
    )
    assert sorted(estimate_monthly_auc(df).collect()) == [
        ("2024-01", 100, 50, 1.0),
        ("all", 100, 50, 1.0),
    ]
