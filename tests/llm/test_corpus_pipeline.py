"""Per-stage and end-to-end tests of the corpus pipeline. The injected documents and email address are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.made_up import generate_words, with_conflicting_columns
from visitodds.llm.packing import TOKEN_DTYPE
from visitodds.llm.queries import read_table

EMAIL_ADDRESS = "jo.doe@mail.example.com"
ORIGINAL, COPY, NEAR_COPY, SHORT, MISSING, STUTTER = range(10**6, 10**6 + 6)


@pytest.fixture
def data_dir(spark, medium_dir, tmp_path) -> str:
    """Write the sample data with injected documents and extra columns that collide with names the stages use."""
    docs = read_table(spark, medium_dir, "documents")
    text = (
        ". ".join(" ".join(generate_words(seed, 12)) for seed in range(20))
        + f" {EMAIL_ADDRESS}."
    )
    repetitive_text = " ".join(
        word for word in generate_words(50, 16) for _ in range(3)
    )
    injected = {
        ORIGINAL: text,
        COPY: text,
        NEAR_COPY: f"New {text}",
        SHORT: "Short.",
        MISSING: None,
        STUTTER: repetitive_text,
    }
    injected_df = spark.createDataFrame(
        list(injected.items()), "doc_id long, text string"
    )
    combined_df = with_conflicting_columns(
        docs.unionByName(injected_df, allowMissingColumns=True),
        "kept",
        "score",
        "n_pseudonyms",
        "ids",
    )
    combined_df.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, medium_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_applies_every_stage_and_keeps_clean_documents(
    spark, data_dir, tokenizer, monkeypatch
):
    stage_outputs = {}
    original_checkpoint = corpus_pipeline.checkpoint

    def checkpoint_spy(df, name):
        return stage_outputs.setdefault(name, original_checkpoint(df, name))

    monkeypatch.setattr(corpus_pipeline, "checkpoint", checkpoint_spy)
    pieces = corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "piece").collect()

    *stage_dfs, _ = stage_outputs.values()
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    after_rules, after_classifier, deduped, pseudonymised = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    injected_ids = [
        {doc_id for doc_id in texts if doc_id >= ORIGINAL}
        for texts in (after_rules, after_classifier, deduped)
    ]
    assert injected_ids == [
        {ORIGINAL, COPY, NEAR_COPY, STUTTER},
        {ORIGINAL, COPY, NEAR_COPY},
        {ORIGINAL},
    ]
    assert (
        len(set(deduped.values())) == len(deduped)
        and pseudonymised.keys() == deduped.keys()
    )
    assert (
        EMAIL_ADDRESS in deduped[ORIGINAL]
        and EMAIL_ADDRESS not in pseudonymised[ORIGINAL]
    )

    labels = read_table(spark, data_dir, "labels").collect()
    assert (
        np.mean([row.doc_id in after_classifier for row in labels if row.quality])
        > 0.95
    )
    assert (
        np.mean([row.doc_id in after_classifier for row in labels if not row.quality])
        < 0.02
    )

    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_DTYPE)
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in pseudonymised.items()
    }


def test_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
