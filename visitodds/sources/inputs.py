"""Readers for job inputs in any supported format, with columns resolved by name."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from visitodds.errors import MissingColumnsError
from visitodds.schema import LINE_COLUMNS, Columns
from visitodds.sources import files
from visitodds.sources.deliveries import validate_delivery, is_csv_name, read_lines

# A DataFrame, "table:<name>" for a catalog table, or a path to Parquet files or CSV files with headers.
Source = DataFrame | str

_CATALOG_PREFIX = "table:"


def require_columns(df: DataFrame, required_columns, input_name: str) -> None:
    """Raise ``MissingColumnsError`` if the DataFrame lacks any required column."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"The {input_name} input lacks the column(s) {', '.join(missing_columns)}."
        )


def select_columns(df: DataFrame, columns: Columns, input_name: str) -> DataFrame:
    """Select and cast the declared columns, dropping all others so that they cannot leak into features."""
    require_columns(df, columns, input_name)
    actual_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                name
                if actual_types[name] == dtype
                else f"try_cast({name} AS {dtype}) AS {name}"
            )
            for name, dtype in columns.items()
        )
    )


def read_table(
    spark: SparkSession, source: Source, **parquet_options: bool
) -> DataFrame:
    """Read a catalog table or Parquet path. A DataFrame source is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith(_CATALOG_PREFIX):
        return spark.table(source.removeprefix(_CATALOG_PREFIX))
    return spark.read.parquet(source, **parquet_options)


def read_raw_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read raw lines from CSV files or from a table that already has one row per line."""
    if _detect_source_format(spark, source) != "table":
        return read_lines(spark, source)
    return select_columns(read_table(spark, source), LINE_COLUMNS, "delivery")


def read_log(
    spark: SparkSession,
    source: Source,
    columns: Columns,
    input_name: str,
    output_dir: str,
) -> DataFrame:
    """Read the declared columns of a session or hit log.

    Raises ``MissingColumnsError`` if a table or CSV file lacks a column. Malformed CSV lines, empty files and
    non-CSV files don't fail the job: they are excluded and written to ``<output_dir>/quarantine/<input_name>``.
    """
    if _detect_source_format(spark, source) != "csv":
        return select_columns(read_table(spark, source), columns, input_name)
    delivery = validate_delivery(read_lines(spark, source), columns).stored()
    rejected_file = (
        delivery.unusable_headers()
        .select(F.min(struct("file_name", "reason")))
        .first()[0]
    )
    if rejected_file:
        raise MissingColumnsError(
            f"The {input_name} file {rejected_file.file_name} cannot be read: {rejected_file.reason}."
        )
    delivery.quarantine().write.mode("overwrite").parquet(
        f"{output_dir}/quarantine/{input_name}"
    )
    return delivery.rows()


def _detect_source_format(
    spark: SparkSession, source: Source
) -> Literal["csv", "table", "unknown"]:
    """Infer the format from the first file with a known extension, or from a glob pattern such as ``*.csv``."""
    if isinstance(source, DataFrame) or source.startswith(_CATALOG_PREFIX):
        return "table"
    for name in (
        files.iter_file_names(spark, source)
        if files.exists(spark, source)
        else [source.rpartition("/")[2]]
    ):
        if name.startswith((".", "_")):
            continue
        if name.endswith(".parquet"):
            return "table"
        if is_csv_name(name):
            return "csv"
    return "unknown"
