"""Shared helpers for streaming jobs: sources, query startup and an exactly-once sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitodds.operators.reshape import union_all
from visitodds.schema import SESSION_COLUMNS, Columns, ddl
from visitodds.sources.table_set import TableSet, updating


def read_log_stream(
    spark: SparkSession, input_dir: str, columns: Columns, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema. ``files_per_batch`` bounds the work per batch."""
    return (
        spark.readStream.schema(ddl(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def union_sessions_and_hits(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Union the session and hit streams with an ``is_hit`` flag, so that a single checkpoint tracks both."""
    return union_all(
        [
            sessions.selectExpr("false AS is_hit", *SESSION_COLUMNS),
            hits.selectExpr("true AS is_hit", "*"),
        ]
    )


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as ``"5 minutes"``.

    Without an interval, the query processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_table_sink(
    stream: DataFrame,
    process_batch: Callable[[TableSet, DataFrame], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch and commit its changes to the tables under ``output``.

    Spark may replay the last batch after a restart. Each commit records its batch id, so batches that were already
    committed are skipped. Temporary tables are cleaned up after each batch.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with updating(batch.sparkSession, output) as tables:
            if batch_id > tables.notes.get("batch_id", -1):
                process_batch(tables, batch)
                tables.notes["batch_id"] = batch_id

    return start(stream.writeStream.foreachBatch(commit_batch), output, interval)
