"""Test BPE encoding and unigram token counts against the tokenizers library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from visitodds.llm.bpe import BytePairCodec, decode_ids, encode_texts, round_trip
from visitodds.llm.queries import document_token_counts, encoded_documents
from visitodds.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from visitodds.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    vocabulary_path,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'",
    "s",
    "re",
    "ll",
    "'t",
    "the",
    "é",
    "1",
    "²",
    "!",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "中",
    "\U0001f697",
    "\x00",
    "ab" * 33,
    "=" * 129,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), min_size=1
)
LONG_TEXTS = [
    " ".join(generate_words(1, 60_000)),
    "".join(generate_words(2, 4000)),
    " " * 3000,
    "中文" * 2000,
]


@pytest.fixture(scope="module")
def unigram() -> UnigramModel:
    return UnigramModel.from_sentencepiece(vocabulary_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def unigram_tokenizer(unigram) -> Tokenizer:
    reserved_pieces = [
        (piece, -1.0)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram([*reserved_pieces, *unigram.scores.items()], 0, True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    return tokenizer


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_documents_are_encoded_and_decoded(
    spark, medium_dir, sample_texts, tokenizer
):
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert_same_rows(encoded_documents(spark, medium_dir).collect(), expected)


@settings(deadline=None, database=None, max_examples=150)
@given(texts=TEXTS_STRATEGY)
def test_bpe_matches_reference_and_round_trips_generated_texts(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_decoding_random_ids_matches_reference(codec, tokenizer):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(256), 50_256, 60_000, 1000], k=rng.randrange(8))
        for _ in range(3000)
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert codec.decode(pa.array(id_lists)).to_pylist() == expected


def test_special_tokens_can_be_encoded_as_plain_text(codec):
    texts = pa.array(["a<|endoftext|>"])
    plain_text_ids = BytePairCodec(
        vocabulary_path(BYTE_BPE_FILE), match_special=False
    ).encode(texts)
    assert (
        50_256 in codec.encode(texts)[0].as_py()
        and 50_256 not in plain_text_ids[0].as_py()
    )
    assert codec.decode(plain_text_ids) == texts


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(vocabulary_path("word_bpe_49k.json"))


def test_bpe_round_trips_edge_case_rows(spark, codec, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    expected = [
        (None, text, tokenizer.encode(text or "").ids, text or "") for text in texts
    ]
    assert_same_rows(
        decode_ids(encode_texts(docs_df, codec), codec).collect(), expected
    )
    assert_same_rows(round_trip(docs_df, codec).collect(), expected)
    assert round_trip(documents(spark, []), codec).collect() == []

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 0, 2**40],)], "ids array<long>"
    )
    assert [row.decoded for row in decode_ids(invalid_ids_df, codec).collect()] == [
        "",
        "!",
    ]


def test_trie_has_one_node_per_distinct_prefix():
    words = ["tea", "to", "team", "a", "té", "teb"]
    trie = PrefixTrie.of(pa.array(words))
    prefix_spans = zip(trie.positions + 1, trie.depths, strict=True)
    prefixes = [
        "",
        *(
            "".join(map(chr, trie.characters[stop - depth : stop]))
            for stop, depth in prefix_spans
        ),
    ]
    assert prefixes == ["", "a", "t", "te", "to", "té", "tea", "teb", "team"]
    assert [prefixes[node] for node in trie.terminals] == words


def test_unigram_uses_most_likely_segmentation_and_breaks_ties_by_longer_piece():
    model = UnigramModel(
        {"a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.5, "▁": -1.0, "▁a": -1.0}
    )
    assert model.count(pa.array(["ab", "ba", " a a", "aé中", ""])).to_pylist() == [
        1,
        2,
        2,
        6,
        0,
    ]


@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_token_counts_match_reference_on_generated_texts(
    unigram, unigram_tokenizer, texts
):
    texts = [text.replace("▁", " ") for text in texts]
    assert unigram.count(pa.array(texts)).to_pylist() == [
        len(unigram_tokenizer.encode(text)) for text in texts
    ]


def test_sample_token_counts_match_reference_and_approximate_bpe(
    spark, medium_dir, sample_texts, unigram_tokenizer
):
    counts = dict(document_token_counts(spark, medium_dir).collect())
    assert counts == {
        doc_id: len(unigram_tokenizer.encode(" " + text))
        for doc_id, text in sample_texts.items()
    }
    bpe_processor = SentencePieceProcessor(
        model_file=str(vocabulary_path(SENTENCEPIECE_FILE))
    )
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, bpe_processor.encode(list(sample_texts.values())))), rel=0.03
    )


def test_token_counts_match_reference_on_edge_case_rows(
    spark, unigram, unigram_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS, "a▁b"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    expected = [
        (None, text, len(unigram_tokenizer.encode(" " + text)) if text else 0)
        for text in texts
    ]
    assert_same_rows(count_tokens(docs_df, unigram).collect(), expected)
    assert count_tokens(documents(spark, []), unigram).collect() == []
