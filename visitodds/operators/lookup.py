"""Numeric lookups for categorical features of any cardinality."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, desc, expr, row_number

from visitodds.functions.literals import map_to_number
from visitodds.operators.skew import is_small, materialize_if_needed, skew_join
from visitodds.sources.workspace import materialize

# Map literals are searched linearly, so larger ones are slower than a join.
MAX_INLINE_CATEGORIES = 512


class CategoryLookup:
    """A lookup table with one row per (``feature``, ``category``), where a null category matches null values.

    Low-cardinality features are inlined in the plan as literals to avoid a join. High-cardinality features, such
    as car models polluted by query strings, stay distributed and are joined. If the table has a frequency
    column ``n``, the literals are ordered most frequent first, so that most lookups exit early.

    Attributes:
        table: The full lookup table.
        inline: The collected rows of each feature with at most ``MAX_INLINE_CATEGORIES`` categories.
        joined: The features above that limit, which require a join.
    """

    def __init__(self, table: DataFrame):
        order_by = [desc("n"), "category"] if "n" in table.columns else ["category"]
        rank = row_number().over(Window.partitionBy("feature").orderBy(*order_by))
        top_categories: dict[str, list[Row]] = defaultdict(list)
        for row in (
            table.withColumn("_place", rank)
            .filter(f"_place <= {MAX_INLINE_CATEGORIES + 1}")
            .collect()
        ):
            top_categories[row.feature].append(row)
        self.inline = {
            feature: rows
            for feature, rows in top_categories.items()
            if len(rows) <= MAX_INLINE_CATEGORIES
        }
        self.joined = frozenset(top_categories) - frozenset(self.inline)
        self.table = materialize(table, "categories") if self.joined else table

    def size(self, feature: str) -> int:
        """Return the number of categories of a feature."""
        if feature in self.joined:
            return self.table.filter(col("feature") == feature).count()
        return len(self.inline.get(feature, ()))

    def attach(self, df: DataFrame, features: Sequence[str], field: str) -> DataFrame:
        """Look up ``field`` for each feature and add it as ``<feature>_<field>``, null for unmatched categories."""
        field_type = self.table.schema[field].dataType.simpleString()
        inline_columns = {}
        for feature in features:
            if feature in self.joined:
                df = self._join(df, feature, field)
            else:
                value_by_category = {
                    row.category: row[field] for row in self.inline.get(feature, ())
                }
                inline_columns[f"{feature}_{field}"] = map_to_number(
                    feature, value_by_category, field_type
                )
        return df.withColumns(inline_columns)

    def _join(self, df: DataFrame, feature: str, field: str) -> DataFrame:
        lookup_df = self.table.filter(col("feature") == feature).select(
            _null_safe_join_key("category").alias("_category"),
            col(field).alias(f"{feature}_{field}"),
        )
        keyed_df = df.withColumn("_category", _null_safe_join_key(feature))
        if not is_small(lookup_df):
            keyed_df = materialize_if_needed(keyed_df, "rows")
        return skew_join(keyed_df, lookup_df, "_category", "left").drop("_category")


def _null_safe_join_key(column: str) -> Column:
    """Build a join key where null matches null and never collides with a string value."""
    return expr(f"coalesce(concat('=', `{column}`), '')")
