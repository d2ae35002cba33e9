"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve
the columns of ``docs``, including any extra ones. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.llm.bpe import Vocabulary
from tickgauge.llm.filters import (
    drop_exact_duplicates,
    drop_low_quality,
    drop_near_duplicates,
)
from tickgauge.llm.packing import pack_documents
from tickgauge.llm.queries import read_table
from tickgauge.llm.secret_scan import redact_secrets
from tickgauge.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source (null is its own group)."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text (null counts as empty), keeping the lowest ``doc_id``. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every row and recompute ``n_chars``. A null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per chunk with its token ids and checksum."""
    return pack_documents(docs, Vocabulary()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = source_docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for name, stage in STAGES:
            previous_docs, docs = docs, scratch.materialize(
                stage(spark, docs, sf_dir), name
            )
            if previous_docs is not source_docs:
                scratch.drop(previous_docs)
        return scratch.keep(docs)
