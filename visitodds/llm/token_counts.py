"""Token counting with a unigram model, using the Viterbi algorithm over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in a batch are therefore
inserted into a trie, the forward score and token count are computed once per node, and each occurrence of a pre-token
looks up the count at its terminal node. No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from visitodds.llm.arrays import (
    decode_code_points,
    split_buffer,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from visitodds.llm.execution import map_texts
from visitodds.llm.expressions import text_or_empty

WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_CHARACTER_BITS = 21
_NODE_BATCH_SIZE = 16_384
_ROOT = 0

# The lowest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = np.array([0x80, 0x800, 0x10000])


@dataclass(frozen=True)
class PrefixTrie:
    """Array-backed trie of distinct, non-empty words. Nodes are numbered in level order from 1; the root is 0.

    ``characters`` holds the concatenated code points of the sorted words, and ``node_at`` maps each character position
    to its node. Node ``n`` has depth ``depths[n - 1]`` and first occurs at ``positions[n - 1]``.
    """

    characters: np.ndarray
    node_at: np.ndarray
    positions: np.ndarray
    depths: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> PrefixTrie:
        """Build the trie in sorted order. Each word adds nodes only after its common prefix with the previous word."""
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        characters = decode_code_points(flatten_to_bytes(words)[0])
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        depths = concat_ranges(1, lengths)
        previous_length = np.repeat(np.append(0, lengths[:-1]), lengths)
        is_mismatch = (depths > previous_length) | (
            characters != characters[np.arange(len(depths)) - previous_length]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )

        level_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        node_at = np.empty(len(depths), np.int64)
        terminals = np.empty(len(words), np.int64)
        node_at[level_order] = np.cumsum(is_new[level_order])
        terminals[order] = node_at[offsets[1:] - 1]
        positions = level_order[is_new[level_order]]
        return cls(characters, node_at, positions, depths[positions], terminals)


class UnigramModel:
    """Unigram tokenizer model of subword pieces and their log probabilities.

    An out-of-vocabulary character scores below every piece and uses byte fallback: one token per UTF-8 byte.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = dict(scores)
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        vocab = {
            piece.replace(WORD_BOUNDARY_MARKER, " "): score
            for piece, score in scores.items()
        }

        # Pieces are matched right to left: each transition maps (suffix ID, preceding character) to a longer suffix.
        suffixes = sorted(
            {piece[start:] for piece in vocab for start in range(len(piece))}
        )
        suffix_ids = {
            suffix: suffix_id for suffix_id, suffix in enumerate(["", *suffixes])
        }
        self._steps = pd.Index(
            [
                suffix_ids[suffix[1:]] << _CHARACTER_BITS | ord(suffix[0])
                for suffix in suffixes
            ]
        )
        self._suffix_scores = np.array(
            [vocab.get(suffix, -math.inf) for suffix in suffix_ids]
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramModel:
        """Load the pieces and scores of a SentencePiece model, excluding special tokens.

        A BPE model stores ranks instead of probabilities. These are converted using Zipf's law, so the token counts
        are those of a unigram tokenizer with the same vocabulary and only approximate the BPE counts.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Every space starts a new pre-token."""
        data, offsets = flatten_to_bytes(texts)
        if not data:
            return pa.array(np.zeros(len(texts), np.int64))
        is_boundary = np.append(np.frombuffer(data, np.uint8) == ord(" "), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_buffer(data, boundaries).dictionary_encode()
        trie = PrefixTrie.of(words.dictionary.view(pa.large_string()))
        counts = self._forward(trie)[trie.terminals][words.indices.to_numpy()]
        return pa.array(
            np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])
        )

    def _forward(self, trie: PrefixTrie) -> np.ndarray:
        """Return the token count of each node's most likely segmentation. Ties prefer the longer final piece."""
        best_scores = np.zeros(len(trie.depths) + 1)
        counts = np.zeros(len(trie.depths) + 1, np.int64)
        lengths = np.arange(self._longest, 0, -1)
        for offset in range(0, len(trie.depths), _NODE_BATCH_SIZE):
            positions, depths = (
                values[offset : offset + _NODE_BATCH_SIZE]
                for values in (trie.positions, trie.depths)
            )
            scores = self._last_piece_scores(trie.characters, positions, depths)
            is_oov = np.isneginf(scores[:, -1])
            scores[is_oov, -1] = self._unknown_score
            costs = np.ones(scores.shape, np.int8)
            costs[is_oov, -1] += np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS,
                trie.characters[positions[is_oov]],
                side="right",
            )
            ancestors = trie.node_at.take(positions[:, None] - lengths, mode="clip")
            ancestors[lengths >= depths[:, None]] = _ROOT
            for level in runs(depths):
                best_idx = np.arange(level.start, level.stop), (
                    best_scores[ancestors[level]] + scores[level]
                ).argmax(axis=1)
                nodes = slice(1 + offset + level.start, 1 + offset + level.stop)
                prev = ancestors[best_idx]
                best_scores[nodes], counts[nodes] = (
                    best_scores[prev] + scores[best_idx],
                    counts[prev] + costs[best_idx],
                )
        return counts

    def _last_piece_scores(
        self, characters: np.ndarray, positions: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return the scores of the pieces ending at each node, ordered from the maximum piece length down to 1."""
        scores = np.full((len(positions), self._longest), -math.inf)
        rows = np.arange(len(positions))
        suffix_ids = np.zeros(len(positions), np.int64)
        for length in range(1, self._longest + 1):
            transition_keys = (
                suffix_ids << _CHARACTER_BITS | characters[positions[rows] + 1 - length]
            )
            suffix_ids = self._steps.get_indexer(transition_keys) + 1
            scores[rows, -length] = self._suffix_scores[suffix_ids]
            can_extend = (suffix_ids > 0) & (depths[rows] > length)
            rows = rows[can_extend]
            suffix_ids = suffix_ids[can_extend]
        return scores


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or overwrite ``n_tokens`` with the token count of the full ``text``.

    As in SentencePiece, a space is prepended to the text and the word boundary marker U+2581 is treated as a space.
    Null or empty text has zero tokens. No other column is read, so nulls in other columns and duplicate rows pass
    through, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    leading_space = when(col("text") != "", " ").otherwise("")
    text = concat(
        leading_space, replace(text_or_empty(), lit(WORD_BOUNDARY_MARKER), lit(" "))
    )
    counts = map_texts(
        docs.sparkSession,
        text,
        lambda texts: broadcast_model.value.count(texts),
        "long",
    )
    return docs.withColumn("n_tokens", counts)
