"""Execution helpers for the operators: size-bounded Arrow batches and checkpoints on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from visitodds.llm.arrays import chunk_by_size, runs
from visitodds.session import set_default
from visitodds.sources.shipping import distribute_package
from visitodds.sources.workspace import materialize

BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and set a small Arrow batch size unless one is already configured."""
    distribute_package(spark)
    set_default(spark, _BATCH_BYTES_SETTING, str(BATCH_BYTES))


def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows under ``spark.checkpoint.dir`` and read them back, so that no lost executor can take them along.

    Spark is asked to free the shuffle files behind them at once instead of at some later garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``BATCH_BYTES`` without splitting any text, regardless of Spark's batch size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` in chunks through an Arrow UDF, returning one value per text. Texts must not be null."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return arrow_udf(apply_in_chunks, result_type)(text)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after making this package available on the workers."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no group is split across batches.

    This amortises the per-call overhead over many small groups. Groups must have a bounded size.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        *_, last_group = runs(batch[key].to_numpy())
        if last_group.start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[: last_group.start]])
            buffered = []
        buffered.append(batch[last_group])
    if buffered:
        yield pa.concat_batches(buffered)
