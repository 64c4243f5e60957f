"""Check that each catalog query matches its reference SQL and that its plan contains no unscalable operators."""

import pytest

from tests.comparison import assert_matches_sql
from visitodds.plans.catalog import discover_queries
from visitodds.plans.definitions import load_query_sql, sql_files

QUERIES_WITH_SQL = sorted(discover_queries().keys() & sql_files().keys())
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "collect_list",
    "collect_set",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, small_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, small_dir), load_query_sql(name), small_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_data_path_matches_sql_on_edge_cases_with_scalable_plan(
    spark, as_if_large, awkward_dir, name, capsys
):
    result_df = discover_queries()[name](spark, awkward_dir)
    assert_matches_sql(result_df, load_query_sql(name), awkward_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
