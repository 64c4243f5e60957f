"""Size estimation and a salted join that distributes skewed keys across the cluster.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and nothing
downstream relies on its partitioning. Joins against per-session aggregates meet neither condition, so
hot keys are detected and salted here.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from visitodds.functions.literals import is_one_of, map_to_number
from visitodds.sources.workspace import materialize

Key = str | int | None

_SAMPLED_BYTES = 16 << 20
_SMALLEST_SAMPLE_FRACTION = 1e-5
_MIN_SAMPLED_ROWS = 10
_MIN_BYTES_PER_ROW = 16
_SOURCE_CACHE_SIZE = 256

# Salt buckets are hashed to partitions, so several per partition are needed for an even distribution.
_BUCKETS_PER_PARTITION = 8

# Bloom filter size in 64-bit words. The false-positive rate is about 1 in 16 per million keys inserted.
_FILTER_WORDS = 1 << 18


@dataclass(frozen=True)
class _Source:
    """A table or other input of a query plan. Sources with the same files and size compare equal."""

    identity: tuple
    rows: DataFrame = field(compare=False)


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _leaf_bytes(leaf) -> int:
    return int(str(leaf.stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's files and other inputs."""
    return sum(map(_leaf_bytes, _get_plan_leaves(df)))


def _source_from_leaf(spark: SparkSession, leaf) -> _Source:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    df = DataFrame(dataset_class.ofRows(spark._jsparkSession, leaf), spark)
    return _Source((_leaf_bytes(leaf), *(df.inputFiles() or [leaf.semanticHash()])), df)


@functools.lru_cache(_SOURCE_CACHE_SIZE)
def _row_count(source: _Source) -> int:
    """Count rows in a single stage without reading any columns. For Parquet, only the footers are read."""
    return source.rows.select()._jdf.queryExecution().toRdd().count()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def is_small(df: DataFrame) -> bool:
    """Whether all sources behind these rows together fit ``spark.sql.autoBroadcastJoinThreshold``.

    Data that Spark would copy to every executor needs no protection against skew. Millions of like rows compress
    to next to nothing, so sources whose files fit are counted too, and must fit at 16 bytes a row. A source of
    unknown size is never small, and a threshold of -1 makes everything take the large-data route.
    """
    spark = df.sparkSession
    leaves = _get_plan_leaves(df)
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if sum(map(_leaf_bytes, leaves)) > threshold:
        return False
    return (
        _MIN_BYTES_PER_ROW
        * sum(_row_count(_source_from_leaf(spark, leaf)) for leaf in leaves)
        <= threshold
    )


def materialize_if_needed(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df, label)


def find_hot_keys(df: DataFrame, key: str) -> dict[Key, float]:
    """Find the values of a string or integer key, including null, that would each fill at least half a shuffle partition.

    Returns each hot key's fraction of the rows, estimated from a sample of the key column. The estimate only
    affects how work is distributed, never the results.
    """
    if is_small(df):
        return {}
    fraction = min(
        1.0, max(_SMALLEST_SAMPLE_FRACTION, _SAMPLED_BYTES / max(source_bytes(df), 1))
    )
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(grouping(key), count("*"))
    )
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    top_counts = (
        counts.toDF("key", "is_total", "n")
        .orderBy(desc("is_total"), desc("n"))
        .take(max_hot_keys + 1)
    )
    if not top_counts:
        return {}
    total, *candidates = top_counts
    min_count = max(_MIN_SAMPLED_ROWS, total.n / max_hot_keys)
    return {
        candidate.key: candidate.n / total.n
        for candidate in candidates
        if candidate.n >= min_count
    }


def is_hot(key: str, hot_keys: Collection[Key]) -> Column:
    """Return a predicate for whether the key column is in ``hot_keys``. It never evaluates to null."""
    in_hot_keys = is_one_of(key, hot_keys)
    return in_hot_keys | col(key).isNull() if None in hot_keys else in_hot_keys


def row_salt(df: DataFrame) -> Column:
    """Build a salt that distinguishes identical rows and, unlike a random salt, is stable across task retries.

    It is derived from the partition id and the Parquet row index. Other sources use a hash of the row's values
    instead of the index, so identical rows within a partition share a salt.
    """
    try:
        row_id = df.metadataColumn("_metadata")["row_index"]
        df.select(row_id)
    except AnalysisException:
        atomic_cols = [
            df[index]
            for index, column in enumerate(df.schema)
            if isinstance(column.dataType, AtomicType)
        ]
        row_id = F.abs(F.hash(lit(0), *atomic_cols).cast("bigint"))
    return spark_partition_id() + coalesce(row_id, lit(0))


def split_by_possible_match(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``left``, without shuffling it, into rows that may match ``right`` and rows that definitely don't.

    The right keys are broadcast as a Bloom filter of bounded size. The key must have the same type on both sides.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bloom_filter = materialize(
        right.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits")),
        "marks",
    )
    probed = left.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a string or integer key that may be skewed on the left.

    A small right side is broadcast. Otherwise the left rows of each hot key are salted, with a bucket count
    proportional to the key's frequency, and its right rows are replicated to every bucket. Without hot keys
    this is a plain join that reuses any existing partitioning.

    If the left side is expensive to compute, pass a cheaper DataFrame as ``sample`` for hot key detection.
    """
    if is_small(right):
        return left.join(broadcast(right), key, how)
    hot_keys = find_hot_keys(left if sample is None else sample, key)
    if not hot_keys:
        return left.join(right, key, how)
    total_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    buckets_by_key = {
        value: math.ceil(fraction * total_buckets)
        for value, fraction in hot_keys.items()
    }
    n_buckets = when(
        is_hot(key, hot_keys), map_to_number(key, buckets_by_key, "int")
    ).otherwise(1)
    salted_left = left.withColumn("_lane", row_salt(left) % n_buckets)
    replicated_right = right.withColumn(
        "_lane", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_left.join(replicated_right, [key, "_lane"], how).drop("_lane")
