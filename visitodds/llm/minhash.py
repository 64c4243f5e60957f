"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from visitodds.llm.arrays import (
    split_buffer,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from visitodds.llm.words import split_words, window_hashes

SIGNATURE_DTYPE = np.dtype("<u2")
FINGERPRINT_TYPE = "struct<n_shingles: long, digest: string, signature: binary>"
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity_percent``. A pair is a candidate if any of its ``bands`` bands of ``band_values`` signature values
    matches; with the defaults, a pair exactly at the threshold is missed with probability 2.3e-6. Candidate signatures
    are then compared ``batch_values`` values at a time for up to ``batches`` rounds, with the false-negative budget
    ``miss_probability`` split evenly across the rounds.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    bands: int = 48
    band_values: int = 5
    batches: int = 8
    batch_values: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_values) < 1
            or not 0 < self.similarity_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the similarity must lie between 1 and 100 percent."
            )
        if self.bands * self.band_values > self.values:
            raise ValueError("The bands need more values than the signature has.")
        if not 0 <= self.miss_probability < 1:
            raise ValueError("The miss probability must be at least 0 and below 1.")

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.batches * self.batch_values

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid being pruned.

        Under a uniform prior, ``m`` matches in ``n`` values give the similarity a Beta(m + 1, n - m + 1) posterior,
        whose mass above the threshold ``t`` equals P(Binomial(n + 1, t) <= m). Accidental matches from hash collisions
        can only retain extra pairs.
        """
        hit_pct = self.similarity_percent
        miss_pct = 100 - self.similarity_percent
        thresholds = []
        for n in range(self.batch_values, self.values + 1, self.batch_values):
            trials = n + 1
            pmf = (
                math.comb(trials, m)
                * hit_pct**m
                * miss_pct ** (trials - m)
                / 100**trials
                for m in range(n)
            )
            thresholds.append(
                sum(
                    cdf < self.miss_probability / self.batches
                    for cdf in accumulate(pmf)
                )
            )
        return thresholds

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(self.values)],
            np.uint32,
        )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_sets = self._hashed_sets(texts)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                map(xxhash.xxh3_128_hexdigest, shingle_sets), pa.string()
            ),
            "signature": pa.array(map(self._signature, shingle_sets), pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        hashes = self._hashed_sets(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, hashes))),
            np.concatenate(hashes).view(np.int64),
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as collision-free dictionary codes, comparable only within this call."""
        words = split_words(pc.ascii_lower(texts))
        padded, starts, offsets = self._shingle_layout(words.codes + 1, words.offsets)
        shingles = np.stack(
            [padded[starts + position] for position in range(self.shingle_words)],
            axis=1,
        )
        byte_offsets = (
            np.arange(len(starts) + 1) * self.shingle_words * shingles.itemsize
        )
        shingle_ids = (
            split_buffer(shingles.ravel(), byte_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        return [
            sorted_distinct(text_shingles)
            for text_shingles in np.split(shingle_ids, offsets[1:-1])
        ]

    def is_similar(
        self, overlap: int | Column, left_size: int | Column, right_size: int | Column
    ) -> bool | Column:
        """Check whether the exact Jaccard similarity meets the threshold. Accepts integers or integer columns."""
        return 100 * overlap >= self.similarity_percent * (
            left_size + right_size - overlap
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass every pruning round. Most unrelated pairs are pruned in the first."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.split(signatures, self.batches, axis=1), self.least_matches, strict=True
        ):
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each pair of signature rows."""
        banded = signatures[:, : self.bands * self.band_values]
        return (
            (banded[left] == banded[right])
            .reshape(-1, self.bands, self.band_values)
            .all(axis=2)
            .argmax(axis=1)
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        padded, starts, offsets = self._shingle_layout(words.hashes(), words.offsets)
        shingles = window_hashes(padded, self.shingle_words)[starts]
        return [
            sorted_distinct(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]

    def _shingle_layout(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words zero-padded after each text, the shingle start indices, and per-text offsets into those.

        The padding completes the single shingle of a text with fewer than ``shingle_words`` words.
        """
        padding = self.shingle_words - 1
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        starts = concat_ranges(offsets[:-1] + padding * np.arange(len(lengths)), counts)
        return (
            np.insert(words, np.repeat(offsets[1:], padding), 0),
            starts,
            lengths_to_offsets(counts),
        )

    def _signature(self, shingles: np.ndarray) -> bytes:
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.full(self.values, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
            np.minimum(
                minima,
                (self._multipliers * keys[start : start + _SHINGLES_PER_CHUNK]).min(
                    axis=1
                ),
                out=minima,
            )
        return (minima ^ (minima >> 16)).astype(SIGNATURE_DTYPE).tobytes()
