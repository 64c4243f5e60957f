"""Encode features as a sparse vector: robust-scaled numeric values followed by one-hot encoded categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy
import pyarrow
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col
from pyspark.sql.types import NumericType, StringType

from visitodds.functions.literals import map_to_number, sql_literal
from visitodds.operators.lookup import CategoryLookup
from visitodds.operators.quantiles import exact_quantiles, histogram
from visitodds.operators.ranking import with_running_counts
from visitodds.operators.reshape import constant_table
from visitodds.schema import FEATURES
from visitodds.session import in_parallel
from visitodds.sources.shipping import distribute_package

NAN_MESSAGE = "A numeric feature is NaN. Use null for a missing value."

_CATEGORY_SCHEMA = "feature string, category string, place int, n bigint"


class Scaling(NamedTuple):
    """Fitted scaling statistics for one numeric feature. The defaults apply to a feature with no values."""

    n: int = 0
    fill_value: float = 0.0
    q1: float = 0.0
    median: float = 0.0
    q3: float = 0.0

    @property
    def scale(self) -> float:
        """The interquartile range, or 1 if it is 0, so that scaling preserves rare binary flags."""
        return self.q3 - self.q1 or 1.0

    def scaled_sql(self, column: str) -> str:
        """Return SQL that imputes nulls with ``fill_value``, subtracts the median and divides by ``scale``."""
        fill_value, median, scale = map(
            sql_literal, (self.fill_value, self.median, self.scale)
        )
        return f"(coalesce({column}, {fill_value}) - {median}) / {scale}"


def split_features_by_type(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical (string) feature names, ignoring IDs, labels and extra columns."""
    schema = df.schema
    numeric = [
        name for name in features if isinstance(schema[name].dataType, NumericType)
    ]
    categorical = [
        name for name in features if isinstance(schema[name].dataType, StringType)
    ]
    return numeric, categorical


def fit_scaling(df: DataFrame, features: Sequence[str]) -> dict[str, Scaling]:
    """Compute each feature's exact quartiles and its minimum, which is used to impute nulls.

    MLlib's ``RobustScaler`` would approximate the quartiles and zero out a feature whose interquartile range is 0.
    """
    quantiles_df = exact_quantiles(
        histogram(df, features),
        {"fill_value": 0, "q1": 0.25, "median": 0.5, "q3": 0.75},
    )
    return dict.fromkeys(features, Scaling()) | {
        feature: Scaling(*stats) for feature, *stats in quantiles_df.collect()
    }


def fit_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return all categories per feature with their count ``n`` and 0-based index ``place`` (ascending, nulls last)."""
    counts_df = histogram(df, features, "string").withColumnRenamed("value", "category")
    ranked_df = with_running_counts(
        counts_df, ["feature"], [asc_nulls_last("category")]
    )
    return ranked_df.selectExpr(
        "feature", "category", "int(position - 1) AS place", "n"
    )


class DesignEncoder(Estimator):
    """Estimator that fits scaling statistics and the one-hot layout on training data."""

    def __init__(self, features: Sequence[str] = FEATURES):
        super().__init__()
        self.features = features

    def _fit(self, dataset: DataFrame) -> DesignEncoderModel:
        numeric, categorical = split_features_by_type(dataset, self.features)
        scaling, categories = in_parallel(
            dataset.sparkSession,
            lambda: fit_scaling(dataset, numeric),
            lambda: CategoryLookup(fit_categories(dataset, categorical)),
        )
        return DesignEncoderModel(scaling, categorical, categories)


class DesignEncoderModel(Model, MLWritable, MLReadable):
    """Fitted encoder that adds the ``features`` vector. Unseen categories are encoded as all zeros.

    Attributes:
        scaling: Scaling statistics for each numeric feature, in slot order.
        slots: The range of one-hot slots for each categorical feature, in slot order.
        width: The length of the vector.
    """

    def __init__(
        self,
        scaling: Mapping[str, Scaling],
        categorical: Sequence[str],
        categories: CategoryLookup,
    ):
        super().__init__()
        self.scaling = scaling
        self.categories = categories
        offsets = list(
            accumulate(map(categories.size, categorical), initial=len(scaling))
        )
        self.slots = {
            feature: range(offsets[index], offsets[index + 1])
            for index, feature in enumerate(categorical)
        }
        self.width = offsets[-1]
        self._scaled_columns = [f"{feature}_scaled" for feature in scaling]
        self._slot_columns = [f"{feature}_slot" for feature in categorical]

    def feature_at(self, slot: int) -> str:
        """Return the feature name for a vector slot."""
        if slot < len(self.scaling):
            return list(self.scaling)[slot]
        return next(feature for feature, slots in self.slots.items() if slot in slots)

    def category_slots(self) -> DataFrame:
        """Return the one-hot layout as (``slot``, ``feature``, ``category``, ``n``)."""
        return self._with_slots().select("slot", "feature", "category", "n")

    def _with_slots(self) -> DataFrame:
        first_slot = map_to_number(
            "feature",
            {feature: slots.start for feature, slots in self.slots.items()},
            "int",
        )
        return self.categories.table.withColumn("slot", first_slot + col("place"))

    def narrowed(self, predicate: Column) -> DesignEncoderModel:
        """Return an encoder with the same layout, pruned to the ``category_slots`` rows matching ``predicate``.

        Other categories may be treated as unseen. The long tail of rare categories grows with the data, and each
        feature whose lookup is too large to broadcast requires materializing and shuffling all rows.
        """
        if not self.categories.joined:
            return self
        pruned_encoder = self.copy()
        pruned_encoder.categories = CategoryLookup(
            self._with_slots().filter(predicate).drop("slot")
        )
        return pruned_encoder

    def all_slots(self) -> DataFrame:
        """Return (``slot``, ``feature``, ``category``) for every slot; ``category`` is null for numeric slots."""
        one_hot_df = self.category_slots().drop("n")
        numeric_df = constant_table(
            one_hot_df.sparkSession, enumerate(self.scaling), "slot int, feature string"
        )
        return numeric_df.unionByName(one_hot_df, allowMissingColumns=True)

    def scale(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return only the ``keep`` and ``<feature>_scaled`` columns of ``describe``, skipping the category lookup."""
        return df.selectExpr(*keep, *self._scaled_sql())

    def _scaled_sql(self) -> list[str]:
        return [
            f"{scaling.scaled_sql(feature)} AS {feature}_scaled"
            for feature, scaling in self.scaling.items()
        ]

    def describe(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Encode each row as scalar columns: ``width``, ``<feature>_scaled`` and ``<feature>_slot``.

        ``<feature>_slot`` is the one-hot index of the row's category, or null for an unseen category.
        """
        return self.categories.attach(df, list(self.slots), "place").selectExpr(
            *keep,
            f"{self.width} AS width",
            *self._scaled_sql(),
            *(
                f"{slots.start} + {feature}_place AS {feature}_slot"
                for feature, slots in self.slots.items()
            ),
        )

    def assemble(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Assemble the output of ``describe`` into a ``features`` vector, retaining the ``keep`` columns.

        Vectors are built in batches. Per-slot metadata is omitted because it would be serialized with every task.
        """
        distribute_package(encoded_df.sparkSession)
        num_numeric, width = len(self.scaling), self.width
        assemble_udf = arrow_udf(
            lambda *cols: _sparse_vectors(
                cols[:num_numeric], cols[num_numeric:], width
            ),
            VectorUDT(),
        )
        vector = assemble_udf(*self._scaled_columns, *self._slot_columns)
        return encoded_df.select(
            *keep, vector.alias("features", metadata={"ml_attr": {"num_attrs": width}})
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.assemble(self.describe(dataset, dataset.columns), dataset.columns)

    def write(self) -> MLWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncoderReader()


def _sparse_vectors(
    numeric_cols: Sequence[pyarrow.Array],
    slot_cols: Sequence[pyarrow.Array],
    width: int,
) -> pyarrow.Array:
    """Build sparse vectors in MLlib's storage format: the numeric values, then a 1 at each non-null slot."""
    values = numpy.column_stack(
        [*numeric_cols, *(column.is_valid() for column in slot_cols)]
    ).astype(float, copy=False)
    if numpy.isnan(values).any():
        raise ValueError(NAN_MESSAGE)
    slots = numpy.tile(
        numpy.arange(values.shape[1], dtype=numpy.int32), (len(values), 1)
    )
    for col_index, column in enumerate(slot_cols, start=len(numeric_cols)):
        slots[:, col_index] = column.fill_null(0)
    nonzero_mask = values != 0
    offsets = numpy.append(0, nonzero_mask.sum(axis=1).cumsum())
    fields = {
        "type": numpy.zeros(len(values), numpy.int8),
        "size": numpy.full(len(values), width, numpy.int32),
        "indices": pyarrow.ListArray.from_arrays(offsets, slots[nonzero_mask]),
        "values": pyarrow.ListArray.from_arrays(offsets, values[nonzero_mask]),
    }
    return pyarrow.StructArray.from_arrays(list(fields.values()), list(fields))


class _EncoderWriter(MLWriter):
    def __init__(self, model: DesignEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        metadata = {
            "scaling": list(self.model.scaling.items()),
            "categorical": list(self.model.slots),
        }
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, extraMetadata=metadata
        )
        self.model.categories.table.write.parquet(f"{path}/categories")


class _EncoderReader(MLReader):
    def load(self, path: str) -> DesignEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        scaling = {feature: Scaling(*stats) for feature, stats in metadata["scaling"]}
        categories_df = self.sparkSession.read.schema(_CATEGORY_SCHEMA).parquet(
            f"{path}/categories"
        )
        return DesignEncoderModel(
            scaling, metadata["categorical"], CategoryLookup(categories_df)
        )
