"""Predictions as CSV with a header, written in parallel with one part file per partition."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from visitodds.schema import PREDICTION_COLUMNS

# Column names expected by downstream consumers.
_CSV_HEADER = ("session_id", "client_id", "Prediction", "Probability_of_1")

_SCHEMA = "session_id string, client_id string, prediction int, probability_of_1 double"

# Use RFC 4180 quoting and disable trimming so that IDs round-trip exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the predictions. Null IDs are written as empty fields, and empty IDs as ``""``."""
    predictions_df.selectExpr(*PREDICTION_COLUMNS).toDF(*_CSV_HEADER).write.csv(
        path, mode="overwrite", **_CSV_OPTIONS
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``write_predictions``."""
    # Use a random nullValue sentinel, otherwise the reader would also parse quoted empty IDs as null.
    return spark.read.csv(
        path, schema=_SCHEMA, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
