"""Column expression helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    transform,
)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or in nested lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any existing columns with the same names.

    The struct is evaluated once per row. Passing it through ``explode`` prevents predicate pushdown from duplicating
    the whole expression in a later filter on one of its fields.
    """
    field_names = df.select(struct_col.alias("fields")).select("fields.*").columns
    temp_name = "_" * (1 + max(map(len, [*df.columns, *field_names])))
    exploded = df.withColumn(temp_name, explode(array(struct_col)))
    return exploded.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)
