"""Joins, running totals, quantiles and lookups return exact results without concentrating a hot key in one task."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.comparison import assert_same_rows
from tests.made_up import make_df, hit, write_parquet
from visitodds.operators import lookup
from visitodds.operators.behaviour import ordered_car_views
from visitodds.operators.quantiles import exact_quantiles, histogram
from visitodds.operators.ranking import with_running_totals
from visitodds.operators.reshape import constant_table
from visitodds.operators.skew import find_hot_keys, is_small, skew_join
from visitodds.schema import HIT_COLUMNS


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and a quarter have a null key."""
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN string(id % 501) ELSE 'hot' END AS key"
    return spark.range(0, 4000, numPartitions=16).selectExpr("id", key_expr)


def test_is_small_respects_broadcast_threshold(spark, small_dir, configure):
    hits = spark.read.parquet(f"{small_dir}/train_hits.parquet")
    assert is_small(hits.join(hits, "session_id"))
    assert not is_small(spark.range(10**9))
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert not is_small(hits.limit(1))


def test_highly_compressed_bot_session_is_split_across_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100kb")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_parquet(
        tmp_path / "hits.parquet", [hit("robot", 1, "kia/rio")] * 40_000, HIT_COLUMNS
    )
    assert (tmp_path / "hits.parquet").stat().st_size < 10_000
    views = ordered_car_views(spark.read.parquet(f"{tmp_path}/hits.parquet"))
    assert views.select("position").distinct().count() == 40_000
    assert largest_task_share(views) < 0.5


def test_every_key_that_fills_half_a_partition_is_hot(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "200")
    assert (
        len(find_hot_keys(spark.range(6000).selectExpr("id % 300 AS key"), "key"))
        == 300
    )


def test_hot_key_in_single_partition_is_redistributed(spark, as_if_large):
    df = spark.range(0, 4000, numPartitions=1).selectExpr("id", "'hot' AS key")
    assert (
        largest_task_share(
            skew_join(
                df, make_df(spark, [{"key": "hot"}], {"key": "string"}), "key", "inner"
            )
        )
        < 0.35
    )


def test_hot_keys_include_null(as_if_large, skewed):
    assert find_hot_keys(skewed, "key") == {"hot": 0.5, None: 0.25}
    assert find_hot_keys(skewed.filter("id % 4 = 1"), "key") == {}
    assert find_hot_keys(skewed.limit(0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    keys = ["hot", "hot", None, *map(str, range(0, 600, 2))]
    right = make_df(
        spark,
        [{"key": key, "n": n} for n, key in enumerate(keys)],
        {"key": "string", "n": "bigint"},
    )
    salted = skew_join(skewed, right, "key", how)
    unsalted = skewed.join(right, "key", how)
    assert salted.columns == unsalted.columns
    assert_same_rows(salted.collect(), unsalted.collect())
    assert largest_task_share(salted) < 0.35 < 0.5 < largest_task_share(unsalted)


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_match_python_reference(either_route, skewed, groups):
    df = skewed.withColumn("n", expr("id % 7"))
    actual = with_running_totals(df, groups, [desc("id")], ["n"]).select(
        "id", "position", "running_n", "total_n"
    )

    def get_group_key(row):
        return [str(row[name]) for name in groups]

    expected = []
    for _, group_rows in groupby(
        sorted(df.collect(), key=lambda row: (get_group_key(row), -row.id)),
        get_group_key,
    ):
        group_rows = list(group_rows)
        totals = list(accumulate(row.n for row in group_rows))
        expected += [
            (row.id, index + 1, totals[index], totals[-1])
            for index, row in enumerate(group_rows)
        ]
    assert_same_rows(actual.collect(), expected)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, as_if_large):
    duplicates = spark.range(0, 4000, numPartitions=16).selectExpr(
        "'same' AS key", "1 AS rank"
    )
    numbered = with_running_totals(duplicates, ["key"], ["rank"])
    assert sorted(row.position for row in numbered.collect()) == list(range(1, 4001))
    assert largest_task_share(numbered) < 0.5


def test_quantiles_match_numpy(spark, either_route):
    rng = random.Random(5)
    values = {
        "wide": [rng.randint(-50, 10**12) for _ in range(333)],
        "narrow": rng.choices([0, 1, 5], k=333),
    }
    rows = [
        {name: column[index] for name, column in values.items()} for index in range(333)
    ] + [{}]
    df = make_df(spark, rows, {"wide": "bigint", "narrow": "bigint", "empty": "bigint"})
    probabilities = {"low": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1}
    expected = [
        (name, 333, *map(float, numpy.quantile(column, list(probabilities.values()))))
        for name, column in values.items()
    ]
    assert_same_rows(
        exact_quantiles(histogram(df, df.columns), probabilities).collect(), expected
    )


def test_quantile_at_integer_position_has_no_rounding_error(spark):
    # In double precision, 0.29 * 100 is slightly less than 29.
    counts = histogram(
        spark.range(101).selectExpr("id * 1000 AS value"), ["value"], "bigint"
    )
    assert exact_quantiles(counts, {"q": 0.29}).first().q == 29000


def test_lookup_uses_join_for_high_cardinality_features(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_INLINE_CATEGORIES", 3)
    mappings = {
        "long": {"a": 1, "b": 2, "": 3, "=": 4, None: 5},
        "short": {"a": 6, None: 7},
        "absent": {},
    }
    entries = [
        (name, key, n)
        for name, mapping in mappings.items()
        for key, n in mapping.items()
    ]
    categories = lookup.CategoryLookup(
        constant_table(spark, entries, "feature string, category string, n bigint")
    )
    assert categories.joined == {"long"}
    assert [categories.size(name) for name in mappings] == [5, 2, 0]

    keys = ["a"] * 40 + ["", "=", "unknown", None]
    df = make_df(
        spark,
        [dict.fromkeys(mappings, key) for key in keys],
        dict.fromkeys(mappings, "string"),
    )
    actual = categories.attach(df, list(mappings), "n").select(
        "long", "long_n", "short_n", "absent_n"
    )
    assert_same_rows(
        actual.collect(),
        [(key, *(mapping.get(key) for mapping in mappings.values())) for key in keys],
    )
