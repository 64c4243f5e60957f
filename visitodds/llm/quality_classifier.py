"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from visitodds.llm.execution import Batches, map_batches, map_texts, chunk_texts
from visitodds.llm.expressions import text_or_empty
from visitodds.llm.words import split_words, window_hashes
from visitodds.sources import files

MIN_SCORE = 0.7

# Sentinel hash for a word that repeats the previous word, so repetition is learned once rather than per word.
_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of up to ``longest`` words to ``2 ** bits`` buckets.

    Tokenisation is case-sensitive and treats punctuation as separate words.
    """

    longest: int = 2
    bits: int = 20

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError(
                "N-grams need at least one word, and 1 to 24 bits: the weights are broadcast."
            )

    @property
    def slots(self) -> int:
        return 1 << self.bits

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in COO format (rows, feature indices, values), sorted by row.

        Each value is the square root of the feature's relative frequency in the text, giving vectors unit L2 norm.
        """
        words = split_words(texts, punctuation_apart=True)
        hashes = words.hashes()
        word_rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        hashes[1:][
            (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
        ] = _REPEAT_MARKER
        keys = []
        for ngram_size in range(1, self.longest + 1):
            indices = (
                window_hashes(hashes, ngram_size) >> np.uint64(64 - self.bits)
            ).view(np.int64)
            rows = word_rows[: len(indices)]
            keys.append(
                (rows << self.bits | indices)[rows == word_rows[ngram_size - 1 :]]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits
        return (
            rows,
            keys & (self.slots - 1),
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the quality model.

    At most ``max_examples`` labelled documents are sampled by ID hash, which bounds the size of the label broadcast.
    The sample is partitioned into shards of about ``shard_examples`` rows. ``alpha`` and ``beta`` control the
    per-coordinate learning rate, and ``l1`` and ``l2`` are the regularisation strengths.
    """

    features: HashedNgrams = HashedNgrams()
    max_examples: int = 20_000
    shard_examples: int = 4_000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model. ``weights`` holds one weight per hashed feature, followed by the bias."""

    features: HashedNgrams
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, computed with a single sparse dot product."""
        rows, indices, values = self.features.vectors(texts)
        dot_products = np.bincount(
            rows, self.weights[indices] * values, minlength=len(texts)
        )
        return pa.array(_sigmoid(dot_products + float(self.weights[-1])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        indices = np.flatnonzero(self.weights)
        data = {
            "features": asdict(self.features),
            "slots": indices.tolist(),
            "weights": self.weights[indices].tolist(),
        }
        files.write_json(spark, path, data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        data = files.read_json(spark, path)
        features = HashedNgrams(**data["features"])
        weights = np.zeros(features.slots + 1, np.float32)
        weights[data["slots"]] = data["weights"]
        return cls(features, weights)


class FtrlOptimiser:
    """FTRL-Proximal (follow-the-regularised-leader) optimiser.

    Weights are computed on demand from each feature's adjusted gradient sum and sum of squared gradients.
    """

    def __init__(self, config: TrainingConfig) -> None:
        self._training = config
        self._adjusted, self._squares = np.zeros((2, config.features.slots + 1))

    def weights(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss.

        A weight is exactly zero while the magnitude of its adjusted gradient sum is at most ``l1``.
        """
        config = self._training
        adjusted_sums = self._adjusted[indices]
        soft_thresholded = np.copysign(
            np.maximum(np.abs(adjusted_sums) - config.l1, 0), adjusted_sums
        )
        return -soft_thresholded / (
            (config.beta + np.sqrt(self._squares[indices])) / config.alpha + config.l2
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the optimiser with one training example. Its feature indices must be unique."""
        weights = self.weights(indices)
        sum_sq = self._squares[indices]
        gradients = (_sigmoid((weights * values).sum()) - label) * values
        new_sum_sq = sum_sq + gradients**2
        self._adjusted[indices] += (
            gradients
            - (np.sqrt(new_sum_sq) - np.sqrt(sum_sq)) / self._training.alpha * weights
        )
        self._squares[indices] = new_sum_sq


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> QualityModel:
    """Train a model to predict ``label`` (0 or 1) from ``text`` alone, joining labels to documents on ``doc_id``.

    Each shard trains its own optimiser for all epochs in a deterministic hash order, and the weights are averaged
    across shards. Rows with a null ID, no matching document or a label other than 0 or 1 are ignored. Duplicate labels
    count once, and conflicting labels are both used. With no examples, all weights are zero and every text scores 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    sample = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "label")
        .limit(config.max_examples)
    )
    num_shards = max(1, math.ceil(sample.count() / config.shard_examples))
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    sharded = examples.repartitionById(num_shards, pmod(F.hash("doc_id"), num_shards))
    with_epochs = sharded.withColumn(
        "epoch", explode(sequence(lit(1), lit(config.epochs)))
    )
    bias_index = config.features.slots

    def fit_shard(batches: Batches) -> Batches:
        optimiser, num_examples = FtrlOptimiser(config), 0
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in chunk_texts(input_batch["text"])
        ):
            rows, indices, values = config.features.vectors(batch["text"])
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            for (start, stop), label in zip(
                pairwise(offsets), batch["label"].to_pylist(), strict=True
            ):
                optimiser.learn(
                    np.append(indices[start:stop], bias_index),
                    np.append(values[start:stop], 1.0),
                    label,
                )
            num_examples += len(batch)
        if num_examples:
            weights = optimiser.weights(slice(None)).astype(np.float32)
            indices = np.append(np.flatnonzero(weights[:bias_index]), bias_index)
            yield pa.record_batch({"slot": indices, "weight": weights[indices]})

    train_df = with_epochs.sortWithinPartitions(
        "epoch", xxhash64("epoch", "doc_id"), "label"
    ).select("text", "label")
    shard_weights = map_batches(train_df, fit_shard, "slot long, weight float")
    sums = (
        shard_weights.groupBy("slot")
        .agg(F.sum("weight").alias("weight"), count("*").alias("shards"))
        .toArrow()
    )
    weights = np.zeros(bias_index + 1, np.float32)
    weights[sums["slot"].to_numpy()] = sums["weight"].to_numpy() / sums[
        "shards"
    ].to_numpy().max(initial=1)
    return QualityModel(config.features, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a quality ``score`` for the full ``text``, and ``predicted``, which is 1 when ``score >= min_score``.

    Text that is null or has no words is scored on the bias alone. Existing columns with these names are overwritten.
    No other column is read, so nulls in other columns and duplicate rows pass through, and empty input gives empty
    output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        docs.sparkSession,
        text_or_empty(),
        lambda texts: broadcast_model.value.scores(texts),
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= min_score).cast("int")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged.

    An untrained model (all weights zero) cannot distinguish between texts, so all rows are returned.
    """
    if not model.weights.any():
        return docs
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        score_quality(wrapped, model, min_score).filter("predicted = 1").select("row.*")
    )
