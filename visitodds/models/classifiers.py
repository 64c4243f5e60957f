"""Candidate classifiers, each fitted together with its feature encoder using balanced class weights."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy
import pyarrow
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from visitodds.functions.literals import map_to_number
from visitodds.models.boosting import boost
from visitodds.models.encoding import DesignEncoder, DesignEncoderModel
from visitodds.models.linear import INTERCEPT, TERM_COLUMNS, with_prediction
from visitodds.operators.reshape import constant_table, union_all
from visitodds.operators.splits import (
    ClassCounts,
    count_classes,
    require_both_classes,
    with_class_weights,
)
from visitodds.session import in_parallel
from visitodds.sources.workspace import enable_checkpoints

_MIN_ROWS_PER_TASK = 12_000
_MAX_ROWS_PER_TASK = 500_000
_MIN_BINS = 32

# Run fits that saturate the cluster one at a time. Concurrent fits would evict each other's cached vectors.
_LARGE_FIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises the weighted log loss plus the L2 term ``penalty * ||w||^2 / 2``."""

    name: ClassVar[str] = "logistic"

    penalty: float = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-3

    def learner(self, total_weight: int) -> LogisticRegression:
        # MLlib averages the loss while our objective sums it, so divide the penalty by the total weight.
        return LogisticRegression(
            labelCol="target",
            weightCol="weight",
            family="binomial",
            regParam=self.penalty / total_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees trained on the full feature vector.

    ``min_leaf_rows`` is an absolute count rather than a fraction, so more data allows splits on rarer categories.
    """

    name: ClassVar[str] = "boosted_trees"

    trees: int = 40
    depth: int = 2
    learning_rate: float = 0.3
    min_leaf_rows: int = 20
    seed: int = 1

    def learner(self, total_weight: int) -> GBTClassifier:
        # MLlib picks thresholds from a sample of maxBins^2 rows and cannot split on a category missing from it.
        # Set maxBins so the sample covers all rows; each feature still gets at most one bin per distinct value.
        return GBTClassifier(
            labelCol="target",
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            maxBins=max(_MIN_BINS, math.isqrt(total_weight) + 1),
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


Candidate = Logistic | BoostedTrees

DEFAULT_CANDIDATES: tuple[Candidate, ...] = (Logistic(), BoostedTrees())


def fit_model(
    rows: DataFrame, candidate: Candidate, class_counts: ClassCounts | None = None
) -> PipelineModel:
    """Fit class weights, scaling, encoding and the classifier as one pipeline, using only ``rows``.

    Pass ``class_counts`` if already known to avoid recomputing them.
    """
    return fit_models(rows, [candidate], class_counts)[0]


def fit_models(
    rows: DataFrame,
    candidates: Sequence[Candidate],
    class_counts: ClassCounts | None = None,
) -> list[PipelineModel]:
    """Fit one pipeline per candidate, sharing one encoder and encoding the rows once per candidate type."""
    class_counts = class_counts or count_classes(rows)
    require_both_classes(class_counts, 1, "Fitting a classifier")
    enable_checkpoints(rows.sparkSession)
    total = class_counts[0] + class_counts[1]
    weighted_df = with_class_weights(rows, class_counts)
    encoder = DesignEncoder().fit(weighted_df)
    model_types = list(dict.fromkeys(map(type, candidates)))

    def fit_by_type(model_type: type[Candidate]) -> Iterator[Model]:
        learners = [
            candidate.learner(total)
            for candidate in candidates
            if type(candidate) is model_type
        ]
        return iter(
            (boost if issubclass(model_type, BoostedTrees) else _fit_to_vectors)(
                weighted_df, total, encoder, learners
            )
        )

    models_by_type = in_parallel(
        rows.sparkSession,
        *(partial(fit_by_type, model_type) for model_type in model_types),
    )
    return [
        PipelineModel(
            [encoder, next(models_by_type[model_types.index(type(candidate))])]
        )
        for candidate in candidates
    ]


def _fit_to_vectors(
    rows: DataFrame,
    total: int,
    encoder: DesignEncoderModel,
    learners: Sequence[LogisticRegression],
) -> list[Model]:
    # Repartition so the learners' cached blocks are evenly sized regardless of how well the input compressed.
    # Assemble vectors afterwards to balance that expensive step too and shuffle only scalar columns.
    # Persist because each learner plans its input up to four times, which would repeat the encoding and shuffle.
    keep = ["target", "weight"]
    num_partitions = _fit_partitions(rows.sparkSession, total)
    saturates_cluster = (
        num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    )
    with _LARGE_FIT_LOCK if saturates_cluster else nullcontext():
        features_df = encoder.assemble(
            encoder.describe(rows, keep).repartition(num_partitions), keep
        ).persist()
        try:
            return in_parallel(
                rows.sparkSession,
                *(partial(learner.fit, features_df) for learner in learners),
            )
        finally:
            features_df.unpersist()


def _fit_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count within the task size limits, preferring the smallest multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(rows / _MIN_ROWS_PER_TASK),
        num_cores * math.ceil(rows / (num_cores * _MAX_ROWS_PER_TASK)),
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability_of_1`` and ``prediction``, preserving all input columns."""
    encoder, classifier = model.stages
    if isinstance(classifier, GBTClassificationModel):
        # A slot has nonzero importance exactly when a tree splits on it, so other slots cannot affect the score.
        encoder = encoder.narrowed(
            col("slot").isin(classifier.featureImportances.indices.tolist())
        )
    transformed_df = classifier.transform(encoder.transform(rows))
    scored_df = transformed_df.withColumn(
        "probability_of_1", vector_to_array("probability")[1]
    )
    return with_prediction(scored_df.selectExpr(*rows.columns, "probability_of_1"))


def predict_each(
    models: Sequence[PipelineModel], rows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return ``probability_of_1`` per row and model (indexed by ``candidate``) from a single ``fit_models`` call."""
    scored_df = models[0].stages[0].transform(rows).select(*keep, "features")
    probability_cols = [f"probability_{index}" for index in range(len(models))]
    for model, col_name in zip(models, probability_cols, strict=True):
        probability = vector_to_array("probability")[1].alias(col_name)
        scored_df = (
            model.stages[1].transform(scored_df).select(*scored_df.columns, probability)
        )
    return scored_df.select(
        *keep,
        posexplode(array(*probability_cols)).alias("candidate", "probability_of_1"),
    )


def coefficients(model: PipelineModel) -> DataFrame:
    """Return a logistic model's (``slot``, ``feature``, ``category``, ``weight``) rows; slot -1 is the intercept."""
    encoder, classifier = model.stages
    slots_df = encoder.all_slots()
    spark = slots_df.sparkSession
    weights = numpy.append(classifier.intercept, classifier.coefficients.toArray())
    weights_table = pyarrow.table(
        {"slot": numpy.arange(-1, encoder.width, dtype=numpy.int32), "weight": weights}
    )
    terms_df = union_all(
        [constant_table(spark, [(-1, INTERCEPT)], "slot int, feature string"), slots_df]
    )
    return terms_df.join(spark.createDataFrame(weights_table), "slot")


def extract_linear_terms(model: PipelineModel) -> DataFrame:
    """Export a fitted logistic model as a weights table from which ``LinearModel`` reproduces its scores."""
    scaling = model.stages[0].scaling

    def lookup_scaling_stat(stat_name: str, default: float) -> Column:
        stat_by_feature = {
            feature: getattr(stats, stat_name) for feature, stats in scaling.items()
        }
        return coalesce(
            map_to_number("feature", stat_by_feature, "double"), lit(default)
        )

    scaling_cols = {
        "fill_value": lookup_scaling_stat("fill_value", 0.0),
        "center": lookup_scaling_stat("median", 0.0),
        "scale": lookup_scaling_stat("scale", 1.0),
    }
    return coefficients(model).withColumns(scaling_cols).select(*TERM_COLUMNS)
