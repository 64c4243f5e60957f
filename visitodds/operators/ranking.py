"""Exact running totals and row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from visitodds.functions.literals import sql_literal
from visitodds.operators.skew import is_small, materialize_if_needed, row_salt
from visitodds.sources.workspace import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order_by: Order, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers and running totals of the non-null ``sum_cols`` within each group, in the given order.

    Adds a 1-based ``position`` and, for each summed column, ``running_<column>`` up to and including the
    current row and ``total_<column>`` over the whole group.

    A plain window would sort an entire group in one task. Unless the input is small, it is instead range-partitioned
    evenly, totals are computed within each partition, and offsets from preceding partitions are added.
    """
    if is_small(df):
        return with_window_totals(df, groups, order_by, sum_cols)

    partitioned = materialize(
        _range_partition_with_salt(df, [*groups, *order_by]), "pieces"
    )
    keys = ["_piece", *groups]
    offsets = _compute_partition_offsets(partitioned, groups, sum_cols)
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
    joined = with_window_totals(partitioned, keys, order_by, sum_cols).join(
        broadcast(offsets), join_condition, "left"
    )

    adjusted_columns = {"position": expr("position + coalesce(_before_rows, 0)")}
    for column in sum_cols:
        adjusted_columns[f"running_{column}"] = expr(
            f"running_{column} + coalesce(_before_{column}, 0)"
        )
        adjusted_columns[f"total_{column}"] = expr(
            f"coalesce(_whole_{column}, total_{column})"
        )
    return joined.withColumns(adjusted_columns).drop("_piece", *offsets.columns)


def with_running_counts(
    counts: DataFrame,
    groups: Sequence[str],
    order_by: Order,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_running_totals`` to an aggregate, which may be much smaller than its source.

    The aggregate is materialized first if needed, so that the strategy is chosen by its own size.
    """
    return with_running_totals(
        materialize_if_needed(counts, "counts"), groups, order_by, sum_cols
    )


def with_window_totals(
    df: DataFrame, groups: Sequence[str], order_by: Order, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``with_running_totals`` columns using a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*groups).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {"position": row_number().over(window).cast("bigint")}
    for column in sum_cols:
        new_columns[f"running_{column}"] = F.sum(column).over(running_window)
        new_columns[f"total_{column}"] = F.sum(column).over(full_window)
    return df.withColumns(new_columns)


def materialize_positions(df: DataFrame, group: str, order_by: Order) -> DataFrame:
    """Add ``position`` as in ``with_running_totals``, for a small number of groups. The result is cheap to re-read.

    Rows are shuffled once, sorted and numbered within partitions, and written once. The partition and group
    offsets are inlined in the plan as literals.
    """
    if is_small(df):
        return materialize(with_window_totals(df, [group], order_by), "positions")

    sorted_df = _range_partition_with_salt(df, [group, *order_by]).sortWithinPartitions(
        group, *order_by
    )
    partitioned = materialize(
        sorted_df.withColumn("_row", monotonically_increasing_id()), "positions"
    )
    partition_stats = (
        partitioned.groupBy("_piece", group)
        .agg(F.min("_row").alias("first_row"), F.count("*"))
        .collect()
    )
    offsets, group_starts, preceding_rows = {}, {}, 0
    for partition_id, value, first_row, count in sorted(
        partition_stats, key=lambda row: row.first_row
    ):
        offsets.setdefault(partition_id, preceding_rows + 1 - first_row)
        group_starts.setdefault(value, preceding_rows)
        preceding_rows += count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    subtract_start_sql = "".join(
        f" - if(`{group}` <=> {sql_literal(value)}, {start}L, 0)"
        for value, start in group_starts.items()
    )
    position = expr(f"_row + array({offsets_sql})[_piece]{subtract_start_sql}")
    return partitioned.withColumn("position", position).drop("_piece", "_row")


def _range_partition_with_salt(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows evenly and add the partition id as ``_piece``.

    A salt is the last sort key, so that even large runs of identical rows are split. Spark samples the
    range boundaries, so the result must be materialized for every consumer to see the same partitioning.
    """
    partitioned = df.withColumn("_salt", row_salt(df)).repartitionByRange(
        *order_by, "_salt"
    )
    return partitioned.withColumn("_piece", spark_partition_id()).drop("_salt")


def _compute_partition_offsets(
    partitioned: DataFrame, groups: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute offsets and totals for groups that span multiple partitions. Returns at most two rows per partition."""
    partition_totals = partitioned.groupBy("_piece", *groups).agg(
        F.count("*").alias("_rows"),
        *(F.sum(column).alias(column) for column in sum_cols),
    )
    window = Window.partitionBy(*groups).orderBy("_piece")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_totals.select(
        *(col(key).alias(f"_of_{key}") for key in ("_piece", *groups)),
        F.count("*").over(full_window).alias("_pieces"),
        F.sum("_rows").over(preceding_window).alias("_before_rows"),
        *(
            F.sum(column).over(preceding_window).alias(f"_before_{column}")
            for column in sum_cols
        ),
        *(
            F.sum(column).over(full_window).alias(f"_whole_{column}")
            for column in sum_cols
        ),
    ).filter("_pieces > 1")
