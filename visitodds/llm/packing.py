"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, pmod, xxhash64

from visitodds.llm.arrays import split_buffer, lengths_to_offsets, concat_ranges
from visitodds.llm.bpe import BytePairCodec
from visitodds.llm.execution import Batches, map_batches, chunk_texts
from visitodds.llm.expressions import text_or_empty

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 2048
TOKEN_DTYPE = np.dtype("<u4")
_WAVES_PER_SHARD = 8
_SEQUENCE_BITS = 36


class OpenBins:
    """Best-fit packer with at most ``max_open`` open bins. Bitset bit ``n`` is set if a bin has ``n`` tokens free."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self.opened = 0
        self.open = 0
        self._capacity = capacity
        self._most_open = max_open
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting open bin, or a new bin if none fits, and return the bin id and offset.

        If this exceeds the limit on open bins, the fullest one is closed.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.opened
            self.opened += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self.open > self._most_open:
            self._take(_lowest_set_bit(self._bitset))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self.open += 1

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_free_space[free_space]
        if len(bin_ids) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bin_ids.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each chunk.

    ``eos_id`` is appended to each document's tokens, so null or empty text yields only that token. Only documents
    longer than ``capacity`` are split, and every chunk after the first fills a whole sequence. Rows with null or
    duplicate ids are processed like any other. Other columns are ignored, and empty input produces empty output.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def chunk_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in chunk_texts(batch["text"]):
                yield _pieces(
                    batch["doc_id"][rows],
                    codec_bc.value.encode(batch["text"][rows]),
                    capacity,
                    eos_id,
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy()
    token_ids = np.insert(
        tokens.values.to_numpy().astype(TOKEN_DTYPE), offsets[1:], eos_id
    )
    full_chunks, remainders = np.divmod(np.diff(offsets).astype(np.int64), capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), full_chunks + 1)
    chunk_indices = concat_ranges(0, full_chunks + 1)
    stops = remainders[doc_indices] + 1 + chunk_indices * capacity
    lengths = np.minimum(stops, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": split_buffer(
                token_ids, TOKEN_DTYPE.itemsize * lengths_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )


def pack_chunks(
    chunks: DataFrame,
    n_docs: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    ``n_docs`` is the approximate document count. Chunks are hash-partitioned into waves of about ``open_bins``
    documents each. A task streams a few waves through its bins, each in descending length order, so that the gaps left
    by long chunks are still open when short ones arrive. Ties are broken by id, so packing is deterministic across task
    retries and input partitionings. All other columns are shuffled too, so drop ``ids`` first if only the layout is
    needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    n_waves = max(1, math.ceil(n_docs / open_bins))
    n_shards = math.ceil(n_waves / _WAVES_PER_SHARD)
    wave_id = pmod(xxhash64("doc_id", "piece", "length"), n_waves)
    partitioned = chunks.repartitionById(n_shards, (wave_id % n_shards).cast("int"))

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in batches:
            placements = np.array(
                [bins.place(length or 0) for length in batch["length"].to_pylist()],
                np.int64,
            )
            bin_ids, offsets = placements.reshape(-1, 2).T
            yield batch.append_column("sequence_id", base_id + bin_ids).append_column(
                "offset", pa.array(offsets)
            )

    ordered = partitioned.sortWithinPartitions(
        wave_id, desc("length"), "doc_id", "piece"
    )
    return map_batches(
        ordered,
        pack_partition,
        f"{chunks.schema.toDDL()}, sequence_id long, offset long",
    )


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Run ``chunk_documents`` and ``pack_chunks``, returning each chunk with its token ids, sequence id and offset."""
    return pack_chunks(
        chunk_documents(docs, codec, capacity), docs.count(), capacity, open_bins
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the chunks' ``doc_ids`` and ``offsets`` for building masks."""
    grouped = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
