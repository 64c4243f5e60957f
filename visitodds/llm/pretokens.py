"""Vectorised pre-tokenisation of text batches for byte-level BPE.

Produces the same splits as this regex, but several times faster::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from visitodds.llm.arrays import decode_code_points

# Contraction suffixes from the regex, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CHAR_CLASS_CACHE = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def find_pretoken_offsets(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pre-tokens in the UTF-8 texts delimited by ``offsets``."""
    code_points = decode_code_points(data)
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    )
    is_text_boundary = np.zeros(len(byte_offsets), bool)
    is_text_boundary[np.searchsorted(byte_offsets, offsets)] = True

    char_classes = _classify_characters(code_points)
    is_boundary = np.ones(len(byte_offsets), bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run if more text follows. A space is prepended to the next
    # pre-token; any other whitespace character becomes its own pre-token.
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    is_boundary |= is_text_boundary

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return byte_offsets[is_boundary]


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Unicode versions differ on newer characters, so each class is looked up once via the tokenizers library and cached.
    """
    char_classes = _CHAR_CLASS_CACHE.take(code_points)
    if char_classes.all():
        return char_classes
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
        matches = (
            label
            for label, example in _CHAR_CLASS_EXAMPLES.items()
            if len(split(example + chr(code_point))) == 1
        )
        _CHAR_CLASS_CACHE[code_point] = next(matches, _SPACE)
    return _CHAR_CLASS_CACHE.take(code_points)
