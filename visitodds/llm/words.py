"""Tokenize batches of text and hash their words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from visitodds.llm.arrays import split_buffer, flatten_to_bytes

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if chr(byte) in string.whitespace else _WORD for byte in range(256)
)
_BYTE_CLASSES_WITH_PUNCTUATION = bytes(
    _PUNCTUATION if chr(byte) in string.punctuation else _BYTE_CLASSES[byte]
    for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per token. Unlike dictionary codes, hashes are stable across batches."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def split_words(texts: pa.Array, punctuation_apart: bool = False) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. With ``punctuation_apart``, each run of ASCII punctuation is a separate token."""
    data, offsets = flatten_to_bytes(texts)
    byte_classes = np.frombuffer(
        data.translate(
            _BYTE_CLASSES_WITH_PUNCTUATION if punctuation_apart else _BYTE_CLASSES
        ),
        np.uint8,
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    encoded = split_buffer(data, boundaries).filter(is_token).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_token], offsets),
    )


def window_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each n-gram, indexed by its start position. The high bits are the best distributed."""
    num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes ^= token_hashes[offset : offset + num_ngrams]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes
