"""Find candidate tree splits and encode training rows as one compact bin index per feature."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy
import pyarrow
from pyspark import RDD
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from visitodds.models.encoding import DesignEncoderModel
from visitodds.operators.ranking import with_window_totals
from visitodds.operators.reshape import unpivot_features

_ROWS_PER_BLOCK = 200_000
_ONE_HOT_THRESHOLD = 0.5
_NO_SLOT = -1


class BinnedBlock(NamedTuple):
    """Rows of a single class, stored as one array of bin indices per feature."""

    target: int
    codes: list[numpy.ndarray]

    @property
    def rows(self) -> int:
        return len(self.codes[0])

    def take(self, indices: numpy.ndarray) -> BinnedBlock:
        return BinnedBlock(
            self.target, [bin_indices.take(indices) for bin_indices in self.codes]
        )


class Split(NamedTuple):
    """A split condition: design matrix column ``slot`` exceeds ``threshold``, with the equivalent bin index test."""

    slot: int
    threshold: float
    feature: int
    code: int
    is_numeric: bool

    def goes_right(self, block: BinnedBlock) -> numpy.ndarray:
        bin_indices = block.codes[self.feature]
        return bin_indices >= self.code if self.is_numeric else bin_indices == self.code


class FeatureSplits(NamedTuple):
    """Candidate splits for one feature, in ascending order: thresholds if numeric, one-hot slots if categorical."""

    column: str
    is_numeric: bool
    values: numpy.ndarray

    def encode(self, column: numpy.ndarray) -> numpy.ndarray:
        """Map feature values to bin indices.

        A numeric value maps to the number of thresholds it exceeds. A category maps to the 1-based position of its
        slot in ``values``, or 0 if it is absent.
        """
        positions = numpy.searchsorted(self.values, column)
        return (
            positions
            if self.is_numeric
            else (positions + 1) * numpy.isin(column, self.values)
        )

    def splits(self, feature_index: int) -> Iterator[Split]:
        """Yield this feature's candidate splits. Numeric features come first, so their index is also their slot."""
        for bin_index, value in enumerate(self.values.tolist(), start=1):
            condition = (
                (feature_index, value)
                if self.is_numeric
                else (value, _ONE_HOT_THRESHOLD)
            )
            yield Split(*condition, feature_index, bin_index, self.is_numeric)


def find_cuts(
    df: DataFrame, encoder: DesignEncoderModel, max_bins: int, min_leaf_rows: int
) -> list[FeatureSplits]:
    """Compute candidate splits for every feature in slot order, without sampling.

    Each category with at least ``min_leaf_rows`` rows gets one split.
    """
    numeric_cols = [f"{feature}_scaled" for feature in encoder.scaling]
    thresholds = _compute_thresholds(df, numeric_cols, max_bins).collect()
    slots = numpy.sort(
        encoder.category_slots()
        .filter(col("n") >= min_leaf_rows)
        .select("slot")
        .toArrow()["slot"]
    )
    return [
        *(
            FeatureSplits(
                name,
                True,
                numpy.sort([value for column, value in thresholds if column == name]),
            )
            for name in numeric_cols
        ),
        *(
            FeatureSplits(
                f"{feature}_slot",
                False,
                slots[(slot_range.start <= slots) & (slots < slot_range.stop)],
            )
            for feature, slot_range in encoder.slots.items()
        ),
    ]


def _compute_thresholds(
    df: DataFrame, numeric_cols: Sequence[str], max_bins: int
) -> DataFrame:
    """Return (``feature``, ``threshold``) rows at the midpoints between consecutive distinct values.

    With more than ``max_bins`` distinct values, each weighted quantile uses the nearest midpoint not already assigned
    to a lower quantile.
    """
    unpivoted = unpivot_features(df, numeric_cols, "double", keep=["weight"])
    value_weights = unpivoted.groupBy("feature", "value").agg(
        F.sum("weight").alias("weight")
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # Cumulative quantile count minus midpoint count. A new minimum means no quantile is left for this midpoint.
    quantile_surplus = expr(
        f"if(position = 1, 0, ceil((running_weight - weight / 2) / (total_weight / {max_bins})) - position)"
    )
    midpoints = with_window_totals(
        value_weights, ["feature"], ["value"], ["weight"]
    ).select(
        "feature",
        ((lag("value").over(ordered_window) + col("value")) / 2).alias("threshold"),
        (
            (count("*").over(feature_window) <= max_bins)
            | (quantile_surplus >= F.min(quantile_surplus).over(preceding_window))
        ).alias("is_taken"),
    )
    return midpoints.filter("is_taken AND threshold IS NOT NULL").drop("is_taken")


def build_binned_blocks(
    df: DataFrame, cuts: Sequence[FeatureSplits], partitions: int
) -> RDD[BinnedBlock]:
    """Bin all rows into evenly partitioned blocks. Binning first limits the shuffle to about one byte per value."""
    layout = numpy.dtype(
        [
            ("target", numpy.uint8),
            *(
                (feature.column, numpy.min_scalar_type(len(feature.values)))
                for feature in cuts
            ),
        ]
    )
    packed = df.select(*layout.names).mapInArrow(
        partial(_pack_batches, cuts, layout), "records binary"
    )
    return packed.repartition(partitions).rdd.mapPartitions(
        partial(_unpack_blocks, layout)
    )


def _pack_batches(
    cuts: Sequence[FeatureSplits],
    layout: numpy.dtype,
    batches: Iterable[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    for batch in batches:
        records = numpy.empty(batch.num_rows, layout)
        records["target"] = batch["target"].to_numpy()
        for feature in cuts:
            records[feature.column] = feature.encode(
                batch[feature.column].fill_null(_NO_SLOT).to_numpy()
            )
        yield pyarrow.record_batch({"records": [records.tobytes()]})


def _unpack_blocks(layout: numpy.dtype, pieces: Iterable[Row]) -> Iterator[BinnedBlock]:
    def split_by_class(buffer: bytearray) -> Iterator[BinnedBlock]:
        records = numpy.frombuffer(buffer, layout)
        for target in numpy.unique(records["target"]).tolist():
            class_mask = records["target"] == target
            yield BinnedBlock(
                target, [records[column][class_mask] for column in layout.names[1:]]
            )

    buffer = bytearray()
    for packed_row in pieces:
        buffer += packed_row.records
        if len(buffer) >= _ROWS_PER_BLOCK * layout.itemsize:
            yield from split_by_class(buffer)
            buffer = bytearray()
    yield from split_by_class(buffer)
