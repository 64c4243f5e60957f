"""Fit lists of frequent values for high-cardinality columns and map all other values to a fallback bucket."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.literals import is_one_of
from visitodds.operators.lookup import MAX_INLINE_CATEGORIES
from visitodds.operators.ranking import with_running_counts
from visitodds.operators.reshape import constant_table, unpivot_features
from visitodds.operators.skew import skew_join
from visitodds.schema import AD_COLUMNS, LISTED_COLUMNS, NONE, NOT_SET, OTHER

# Maps each source column to (output feature, fallback for unlisted values).
_BUCKETS = {
    **{column: (column, OTHER) for column in AD_COLUMNS},
    "device_brand": ("device_brand_new", NOT_SET),
    "geo_country": ("geo_country_new", OTHER),
    "geo_city": ("geo_city_new", OTHER),
}


@dataclass(frozen=True)
class ValueLists:
    """Retained values per column, most frequent first. The city list has no fixed length."""

    by_column: Mapping[str, Sequence[str]]

    def is_short(self, column: str) -> bool:
        """Return whether the column's value list is small enough to inline in a query plan."""
        return len(self.by_column[column]) <= MAX_INLINE_CATEGORIES

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return all list entries as (``column_name``, ``position``, ``value``) rows."""
        rows = [
            (column, position, value)
            for column, values in self.by_column.items()
            for position, value in enumerate(values, start=1)
        ]
        return constant_table(
            spark, rows, "column_name string, position bigint, value string"
        )


def listed_columns(features: Sequence[str]) -> list[str]:
    """Return the source columns whose value lists are required by ``features``."""
    return [column for column, (feature, _) in _BUCKETS.items() if feature in features]


def fill_ad_tags(sessions: DataFrame) -> DataFrame:
    """Fill null advertising tags with ``(none)`` so that untagged traffic is its own category."""
    return sessions.fillna(
        NONE, [column for column in AD_COLUMNS if column in sessions.columns]
    )


def rank_values(
    sessions: DataFrame, columns: Sequence[str] = LISTED_COLUMNS
) -> DataFrame:
    """Compute value frequencies for several columns in one scan, ranked by count and then by value.

    Returns ``column_name``, ``value``, ``n``, ``position``, ``running_n`` and ``total_n``. Missing
    advertising tags count as ``(none)``; other nulls are ignored.
    """
    values = unpivot_features(
        fill_ad_tags(sessions), columns, "string", name="column_name"
    ).filter("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n"))
    return with_running_counts(counts, ["column_name"], [desc("n"), "value"], ["n"])


def mark_kept_values(
    ranked_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``kept`` flag to the output of ``rank_values``, marking the values to retain for each column.

    City coverage compares integer counts, because summed floating-point shares can miss an exact boundary.
    """
    numerator, denominator = Fraction(str(rules.city_coverage)).as_integer_ratio()
    keep_condition = f"""
        CASE column_name
            WHEN 'geo_city' THEN running_n * {denominator} <= total_n * {numerator}
            WHEN 'geo_country' THEN position <= {rules.top_countries}
            WHEN 'device_brand' THEN position <= {rules.top_device_brands}
            ELSE position <= {rules.top_ad_values}
        END"""
    return ranked_df.withColumn("kept", expr(keep_condition))


def fit_value_lists(
    sessions: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    columns: Sequence[str] = LISTED_COLUMNS,
) -> ValueLists:
    """Collect the most frequent tags, device brands and countries, and the top cities up to the coverage limit."""
    if not columns:
        return ValueLists({})
    top_values_df = mark_kept_values(rank_values(sessions, columns), rules).filter(
        "kept"
    )
    by_column: dict[str, list[str]] = {column: [] for column in columns}
    for column, _, value in sorted(
        top_values_df.select("column_name", "position", "value").collect()
    ):
        by_column[column].append(value)
    return ValueLists(by_column)


def flag_listed_values(sessions: DataFrame, value_lists: ValueLists) -> DataFrame:
    """Fill null advertising tags and add a ``<column>_listed`` flag for every column with a value list.

    Short lists are inlined as literals; long lists are joined as lookup tables.
    """
    df, flags = fill_ad_tags(sessions), {}
    for column, values in value_lists.by_column.items():
        flag = f"{column}_listed"
        if value_lists.is_short(column):
            flags[flag] = is_one_of(column, values)
        else:
            entries_df = value_lists.entries(sessions.sparkSession).filter(
                col("column_name") == column
            )
            lookup_df = entries_df.selectExpr(
                f"value AS {column}", f"true AS {flag}"
            ).distinct()
            df, flags[flag] = (
                skew_join(df, lookup_df, column, "left"),
                col(flag).isNotNull(),
            )
    return df.withColumns(flags)


def bucket_values(sessions: DataFrame, value_lists: ValueLists) -> DataFrame:
    """Keep listed values and replace all others with their column's fallback.

    Advertising tag columns are overwritten; brand, country and city get a new column with the suffix ``_new``.
    """
    bucket_exprs = {
        feature: expr(f"if({column}_listed, {column}, '{fallback}')")
        for column, (feature, fallback) in _BUCKETS.items()
        if column in value_lists.by_column
    }
    flagged_df = flag_listed_values(sessions, value_lists)
    return flagged_df.withColumns(bucket_exprs).drop(
        *(f"{column}_listed" for column in value_lists.by_column)
    )
