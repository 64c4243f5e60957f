"""Validate delivered CSV files and load them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.operators.reshape import union_all
from visitodds.schema import DELIVERY_COLUMNS
from visitodds.sources.deliveries import validate_delivery
from visitodds.sources.inputs import Source, read_raw_lines


def load_delivery(
    spark: SparkSession, kind: str, source: Source, output: str
) -> DataFrame:
    """Load ``sessions`` or ``hits`` files as the typed table ``<output>/<kind>_lines/verdict=loaded``.

    Every line is parsed once and written once, under its verdict. The rejected ones are also copied to
    ``<output>/quarantine/<kind>``, where the other jobs put theirs. A rerun replaces both.
    """
    delivery = validate_delivery(
        read_raw_lines(spark, source), DELIVERY_COLUMNS[kind]
    ).stored(f"{output}/{kind}_lines")
    delivery.quarantine().write.parquet(f"{output}/quarantine/{kind}", mode="overwrite")
    return delivery.rows()


def validate_deliveries(
    spark: SparkSession, sessions: Source, hits: Source
) -> DataFrame:
    """Return a validation report for each delivered file without loading any data."""
    return union_all(
        validate_delivery(read_raw_lines(spark, source), DELIVERY_COLUMNS[kind])
        .file_report()
        .selectExpr(f"'{kind}' AS kind", "*")
        for kind, source in (("sessions", sessions), ("hits", hits))
    )
