"""Incrementally update each session's label and behaviour features from the hit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.jobs.incremental import TALLIES, refresh_behaviour
from visitodds.operators.behaviour import aggregate_hits
from visitodds.schema import TRAINING_HIT_COLUMNS
from visitodds.sources.table_set import TableSet
from visitodds.streaming.runner import start_table_sink


def track_session_behaviour(
    hits: DataFrame,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``behaviour`` table, equivalent to running ``roll_up_hits`` over all hits received so far.

    There is no watermark, so late hits are always counted. Each micro-batch is scanned once and reduced to partial
    aggregates, which are appended to the stored ones. Only the affected sessions are then read and rewritten.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        refresh_behaviour(tables, tables.append(TALLIES, aggregate_hits(batch, rules)))

    return start_table_sink(
        hits.select(*TRAINING_HIT_COLUMNS), process_batch, output, interval
    )
