"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each short word is stored as a row of token boundaries and a row of merge ranks for adjacent tokens. A merge step finds
the minimum rank, deletes that boundary and updates the two neighbouring ranks. The step is vectorised over all distinct
words in a batch with the same token count. Scanning is quadratic in word length, so long words use a min-heap instead,
which produces the same merges. No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from visitodds.llm.arrays import (
    split_buffer,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from visitodds.llm.execution import map_texts, prepare_workers
from visitodds.llm.expressions import text_or_empty
from visitodds.llm.pretokens import find_pretoken_offsets

SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.uint32).max
_MERGED_AWAY = -1


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pretok = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    violations = [
        model.get("type") != "BPE" or any(map(model.get, unsupported_options)),
        pretok.get("type") != "ByteLevel"
        or pretok.get("add_prefix_space")
        or not pretok.get("use_regex", True),
        config["normalizer"],
        any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
    ]
    if any(violations):
        raise ValueError(
            "Only byte-level BPE without normaliser, prefix space, word markers or dropout is supported."
        )


class BytePairCodec:
    """BPE encoder and decoder that loads its vocabulary and merges from a ``tokenizers`` JSON file.

    As in that library, special tokens found in the input are encoded as their ids unless ``match_special`` is false.
    """

    def __init__(self, path: str | Path, match_special: bool = True) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._byte_ids = np.array(
            [vocabulary[character] for character in alphabet], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        added = {token["content"].encode(): token for token in config["added_tokens"]}
        self._added = {
            text: token["id"]
            for text, token in added.items()
            if match_special or not token["special"]
        }
        id_to_bytes = {token["id"]: text for text, token in added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(alphabet.get, token))
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        data, offsets = flatten_to_bytes(texts)
        word_offsets = self._word_edges(data, offsets)
        words = split_buffer(data, word_offsets).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(word_offsets, offsets)), tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, skipping unknown and null ids and replacing invalid UTF-8 with U+FFFD."""
        unk_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, token_offsets = flatten_to_bytes(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                data[start:stop].decode(errors="replace")
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    def _word_edges(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return pre-token offsets, treating each added token as a single word that splits the surrounding text."""
        present_tokens = sorted(
            (token for token in self._added if token in data), key=len, reverse=True
        )
        if not present_tokens:
            return find_pretoken_offsets(data, offsets)
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in pattern.finditer(data, *bounds)
        ]
        spans = np.array(spans, np.int64).reshape(-1, 2)
        word_offsets = find_pretoken_offsets(data, np.union1d(offsets, spans))
        first, last = np.searchsorted(word_offsets, spans.T)
        return np.delete(word_offsets, concat_ranges(first + 1, last - first - 1))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each word. A token's first byte holds its id, and the rest hold ``_MERGED_AWAY``."""
        data, offsets = flatten_to_bytes(words)
        ids = self._byte_ids.take(np.frombuffer(data, np.uint8))
        lengths = np.diff(offsets)
        for token, token_id in self._added.items():
            if token in data and (word_idx := pc.index(words, token).as_py()) >= 0:
                ids[offsets[word_idx] : offsets[word_idx + 1]] = _MERGED_AWAY
                ids[offsets[word_idx]], lengths[word_idx] = token_id, 1
        self._merge_short_words(ids, offsets[:-1].astype(np.int32), lengths)
        if len(long_words := np.flatnonzero(lengths > SHORT_WORD_BYTES)):
            ranks = dict(
                zip(self._pairs.tolist(), range(len(self._pairs)), strict=True)
            )
            for start, stop in zip(
                offsets[long_words], offsets[long_words + 1], strict=True
            ):
                ids[start:stop] = self._merge_long_word(ids[start:stop].tolist(), ranks)
        starts = np.flatnonzero(ids != _MERGED_AWAY)
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), ids[starts])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair. The -1 for an unknown pair wraps around to ``_NO_MERGE``."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place, longest first. A word joins once the batch's token count drops to its length."""
        max_len = lengths.max(initial=1, where=lengths <= SHORT_WORD_BYTES)
        boundaries = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for num_tokens in range(max_len, 1, -1):
            new_boundaries = starts[lengths == num_tokens, None] + np.arange(
                num_tokens, dtype=np.int32
            )
            byte_ids = ids[new_boundaries]
            boundaries = np.concatenate([boundaries, new_boundaries])
            ranks = np.concatenate(
                [ranks, self._ranks(byte_ids[:, :-1], byte_ids[:, 1:])]
            )
            boundaries, ranks = self._merge_lowest(ids, boundaries, ranks)

    def _merge_lowest(
        self, ids: np.ndarray, boundaries: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the leftmost lowest-ranked pair in each row, dropping rows that have no merges left."""
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(pos)), pos]
        active = np.flatnonzero(min_ranks != _NO_MERGE)
        boundaries = boundaries[active]
        ranks = ranks[active]
        pos = pos[active]
        rows = np.arange(len(active))

        ids[boundaries[rows, pos]] = self._merged_ids[min_ranks[active]]
        ids[boundaries[rows, pos + 1]] = _MERGED_AWAY
        unshifted = np.arange(ranks.shape[1]) <= pos[:, None]
        boundaries = np.where(unshifted, boundaries[:, :-1], boundaries[:, 1:])
        ranks = np.where(unshifted[:, 1:], ranks[:, :-1], ranks[:, 1:])

        for neighbour in (pos - 1, pos):
            row = np.flatnonzero((neighbour >= 0) & (neighbour < ranks.shape[1]))
            pair = neighbour[row]
            ranks[row, pair] = self._ranks(
                ids[boundaries[row, pair]], ids[boundaries[row, pair + 1]]
            )
        return boundaries, ranks

    def _merge_long_word(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        end = len(ids)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def rank_at(start: int) -> int | None:
            has_pair = (
                start >= 0 and ids[start] != _MERGED_AWAY and next_pos[start] < end
            )
            return (
                ranks.get(ids[start] << 32 | ids[next_pos[start]]) if has_pair else None
            )

        heap = sorted(
            (rank, start)
            for start in range(end)
            if (rank := rank_at(start)) is not None
        )
        while heap:
            rank, start = heapq.heappop(heap)
            if rank == rank_at(start):
                right_pos = next_pos[start]
                ids[start], ids[right_pos] = int(self._merged_ids[rank]), _MERGED_AWAY
                next_pos[start], prev_pos[next_pos[right_pos]] = (
                    next_pos[right_pos],
                    start,
                )
                for neighbour in (prev_pos[start], start):
                    if (new_rank := rank_at(neighbour)) is not None:
                        heapq.heappush(heap, (new_rank, neighbour))
        return ids


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise the full ``text`` of each row into an ``ids`` column, replacing any existing column of that name.

    Null or empty text produces no tokens. No other column is read, so nulls in other columns and duplicate rows pass
    through. Empty input returns an empty DataFrame.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    ids = map_texts(
        docs.sparkSession,
        text_or_empty(),
        lambda texts: codec_bc.value.encode(texts),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Special tokens are included, and unknown or null ids are skipped.
    """
    prepare_workers(df.sparkSession)
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(id_lists)

    return df.withColumn(
        "decoded", arrow_udf(decode, "string")(col("ids").cast("array<long>"))
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF, using one Python worker per task instead of two."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec_bc.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(
        docs.sparkSession,
        text_or_empty(),
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
