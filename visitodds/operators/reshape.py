"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    value_type: str,
    keep: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per input row and feature, so that one pass covers all features."""
    if not features:
        return df.selectExpr(
            *keep, f"'' AS {name}", f"CAST(NULL AS {value_type}) AS value"
        ).limit(0)
    typed_df = df.selectExpr(
        *keep,
        *(f"CAST(`{feature}` AS {value_type}) AS `{feature}`" for feature in features),
    )
    return typed_df.unpivot(list(keep), None, name, "value")


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so that its expression is evaluated only once per row.

    Spark pushes a downstream filter below a projection by inlining the expression once per reference.
    It cannot push that filter below an ``explode`` of a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
