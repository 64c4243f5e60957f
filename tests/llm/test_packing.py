"""Test bounded-space best-fit packing against a linear scan, and packed pieces against the tokenizers library."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from visitodds.llm.packing import (
    TOKEN_DTYPE,
    OpenBins,
    assemble_sequences,
    pack_documents,
)
from visitodds.llm.queries import packed_document_spans


def expected_pieces(ids: list[int], capacity: int) -> list[tuple]:
    ids = [*ids, 0]
    stops = sorted(range(len(ids), 0, -capacity))
    spans = enumerate(zip([0, *stops], stops, strict=False))
    return [
        (piece, start, stop - start, np.array(ids[start:stop], TOKEN_DTYPE).tobytes())
        for piece, (start, stop) in spans
    ]


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("most_open", [1, 3, 1000])
def test_bitset_placement_matches_linear_scan_of_open_bins(most_open):
    bins, loads = OpenBins(100, most_open), []
    for length in random.Random(most_open).choices(range(1, 101), k=3000):
        best_load = max((load for load in loads if load + length <= 100), default=0)
        assert bins.place(length)[1] == best_load
        if best_load:
            loads.remove(best_load)
        loads = sorted(load for load in [*loads, best_load + length] if load < 100)[
            :most_open
        ]
        assert bins.open == len(loads)


def test_closes_fullest_bin_first():
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError, match="1 to 10"):
        bins.place(11)


def test_sample_documents_pack_near_optimally(
    spark, medium_dir, sample_texts, tokenizer
):
    pieces = packed_document_spans(spark, medium_dir).collect()
    expected = [
        (doc_id, *span, zlib.crc32(ids))
        for doc_id, text in sample_texts.items()
        for *span, ids in expected_pieces(tokenizer.encode(text).ids, 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_edge_case_packing_is_partition_invariant_and_assembles_correctly(
    spark, codec, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * count for count in range(13, 34)),
        *["tie"] * 40,
        " ".join(generate_words(1, 5000)),
    ]
    doc_ids = [None, None, 2, 2, *range(4, len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "length", "offset", "sequence_id"
    )
    packed = pack_documents(docs, codec, capacity=16, open_bins=3)
    pieces = packed.collect()
    encoded = zip(
        doc_ids, (tokenizer.encode(text or "").ids for text in texts), strict=True
    )
    expected = [
        (doc_id, *piece)
        for doc_id, token_ids in encoded
        for piece in expected_pieces(token_ids, 16)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert max(sequence_lengths(pieces)) == 16
    assert_same_rows(
        pack_documents(docs.repartition(5), codec, capacity=16, open_bins=3).collect(),
        pieces,
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input(spark, codec):
    assert pack_documents(documents(spark, []), codec).collect() == []
