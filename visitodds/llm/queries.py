"""Queries that run each corpus operator with its default settings on a full table from a data directory.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha1, sha2, size

from visitodds.llm.bpe import BytePairCodec, round_trip
from visitodds.llm.embedding_duplicates import find_duplicate_embeddings
from visitodds.llm.execution import checkpoint
from visitodds.llm.near_duplicates import find_near_duplicates
from visitodds.llm.packing import chunk_documents, pack_chunks
from visitodds.llm.pseudonyms import pseudonymise
from visitodds.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from visitodds.llm.quality_rules import apply_quality_rules
from visitodds.llm.token_counts import UnigramModel, count_tokens
from visitodds.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    vocabulary_path,
)
from visitodds.llm.warc import read_archives, resolve_revisits, write_archives
from visitodds.sources.workspace import make_scratch_path

SECRET_SETTING = "spark.visitodds.pseudonymSecret"
_FALLBACK_SECRET = "for trial runs only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model_from_dir(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the directory's labelled documents, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return ``spark.visitodds.pseudonymSecret``. If unset, log a warning and fall back to a publicly known secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_SETTING
        )
    return secret or _FALLBACK_SECRET


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag (five-word shingles, similarity threshold 0.75)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity threshold 0.93), cluster and keep flag."""
    return find_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, using a unigram model built from the SentencePiece vocabulary."""
    model = UnigramModel.from_sentencepiece(vocabulary_path(SENTENCEPIECE_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "n_tokens"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label (threshold 0.7) and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_model_from_dir(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of PII values replaced."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonymise(docs, get_pseudonym_secret(spark)).select(
        "doc_id", "text", "n_pseudonyms"
    )


def packed_document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, BytePairCodec(vocabulary_path(BYTE_BPE_FILE)))
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def document_quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, pass/fail flags and failed rule names."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each page's payload size, SHA-1 and revisit target."""
    archive_dir = make_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        read_archives(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "file", "url")
    )
    resolved = resolve_revisits(checkpoint(records, "records"), payload_cols)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "error"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token IDs and decoded text."""
    round_tripped = round_trip(
        read_table(spark, data_dir, "documents"),
        BytePairCodec(vocabulary_path(BYTE_BPE_FILE)),
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
