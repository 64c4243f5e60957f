"""Test near-duplicate detection against pairwise comparison, and Bayesian pruning against the posterior."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    brute_force_components,
    with_conflicting_columns,
)
from visitodds.llm import near_duplicates
from visitodds.llm.definitions import NEAR_DUPLICATE_DOCUMENTS_SQL
from visitodds.llm.minhash import SIGNATURE_DTYPE, MinHash
from visitodds.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from visitodds.llm.queries import near_duplicate_documents


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    roots = brute_force_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def replace_random_words(words: list[str], rng: random.Random, num_edits: int) -> str:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"new{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def test_sample_documents_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, medium_dir),
        NEAR_DUPLICATE_DOCUMENTS_SQL,
        medium_dir,
    )


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark, as_if_large):
    rng = random.Random(2)
    sliding_words = generate_words(2, 400)
    long_doc_words = generate_words(3, 30_000)
    texts = [
        replace_random_words(generate_words(1, 120), rng, rng.randrange(7))
        for _ in range(150)
    ]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [
        " ".join(generate_words(seed, length))
        for seed in range(10, 30)
        for length in (104, 79 - seed % 2)
    ]
    texts += [
        " ".join(generate_words(4, 60) + generate_words(seed, 30))
        for seed in range(100, 130)
    ]
    texts += [" ".join(generate_words(5, 50))] * 100 + [
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, rng, 50),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few  WORDS",
        "few\nwords",
        "few words more",
        "É",
        "é",
        "a a a a a",
        "a " * 9,
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "digest", "band", "component_id", "print"
    )
    assert_same_rows(
        find_near_duplicates(docs, block_documents=8).collect(),
        brute_force_near_duplicates(texts),
    )


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    probe_counts = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(groups, block_size):
        probe_counts.append(groups.filter("is_probe").count())
        return original_tiles(groups, block_size)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    texts = [
        " ".join(generate_words(0, 100) + generate_words(seed, 20 + seed % 9))
        for seed in range(1, 2000)
    ]
    assert find_near_duplicates(documents(spark, [*texts, texts[7] + " more"])).filter(
        "NOT kept"
    ).collect() == [(1999, 125, 7, False)]
    pivot_count, remaining_count = probe_counts
    assert pivot_count < 200 and remaining_count == 0


def test_null_and_duplicate_ids(spark, monkeypatch):
    docs = documents(spark, ["same"] * 5, [None, 7, 7, 9, 9])
    expected = [(None, 1, None, True), *[(7, 1, 7, True), (9, 1, 7, False)] * 2]
    result = find_near_duplicates(docs)
    assert_same_rows(result.collect(), expected)
    monkeypatch.setattr(near_duplicates, "find_near_duplicates", lambda *_: result)
    assert_same_rows(
        drop_near_duplicates(docs).collect(), [(None, "same"), (7, "same")]
    )


def test_empty_input_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark, []), "kept")
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.dtypes, deduped_df.collect()) == (docs.dtypes, [])


def test_skewed_bucket_is_split_into_bounded_tiles_without_materialising_pairs(spark):
    constant_exprs = (
        "1 AS group",
        "0 AS band",
        "3000 AS probe_load",
        "20000000 AS other_load",
    )
    bucket = spark.range(20_003).selectExpr(
        "id AS doc_id", "id AS component_id", "id < 3 AS is_probe", *constant_exprs
    )
    tile_sizes = (
        near_duplicates._tiles(bucket, block_documents=256).groupBy("tile").count()
    )
    total_rows, max_tile_size = tile_sizes.select(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 21_000 and max_tile_size < 2 * 256


def test_pruning_thresholds_match_posterior():
    minhash = MinHash(miss_probability=0.008)
    similarity = np.linspace(0, 1, 200_001)
    for batch, min_matches in enumerate(minhash.least_matches, 1):
        num_hashes = batch * minhash.batch_values
        densities = [
            similarity**matches * (1 - similarity) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[similarity >= 0.75].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < 0.001 <= retained_posterior


@pytest.mark.parametrize(("shared", "least", "most"), [(75, 0.99, 1), (45, 0, 0.01)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    minhash = MinHash(miss_probability=0.01)
    left_indices = np.arange(0, 2000, 2)
    texts = [
        " ".join(generate_words(seed, length + 4))
        for seed in range(len(left_indices))
        for length in (100, shared)
    ]
    signatures = minhash.fingerprints(pa.array(texts)).field("signature").to_pylist()
    candidates, _ = minhash.survivors(
        np.array([np.frombuffer(sig, SIGNATURE_DTYPE) for sig in signatures]),
        left_indices,
        left_indices + 1,
    )
    assert least <= len(candidates) / len(left_indices) <= most


def test_rejects_invalid_minhash_config():
    with pytest.raises(ValueError, match="more values"):
        MinHash(bands=100)
