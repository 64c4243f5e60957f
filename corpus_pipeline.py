"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the expensive near-duplicate detection. Text is pseudonymised before
tokenisation. Each stage is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from visitodds.llm.bpe import BytePairCodec
from visitodds.llm.execution import checkpoint
from visitodds.llm.near_duplicates import drop_near_duplicates
from visitodds.llm.packing import pack_documents
from visitodds.llm.pseudonyms import pseudonymise_text
from visitodds.llm.quality_classifier import filter_by_quality_score
from visitodds.llm.quality_rules import filter_by_quality_rules
from visitodds.llm.queries import (
    train_quality_model_from_dir,
    get_pseudonym_secret,
    read_table,
)
from visitodds.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return filter_by_quality_rules(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that the quality classifier accepts.

    The model is trained on the unfiltered documents in ``sf_dir``, because the rules remove most negative examples.
    """
    return filter_by_quality_score(docs, train_quality_model_from_dir(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in each document. Text length is preserved, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymise_text(col("text"), get_pseudonym_secret(spark))["text"]
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's token ids, checksum and position."""
    return pack_documents(
        docs, BytePairCodec(vocabulary_path(BYTE_BPE_FILE))
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
