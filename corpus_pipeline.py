"""Build training batches from raw documents: clean, deduplicate, decontaminate, redact secrets and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import Corpus
from gaugeline.llm.decontamination import decontaminate
from gaugeline.llm.jaccard.join import drop_near_duplicates
from gaugeline.llm.packing import pack_sequences
from gaugeline.llm.quality import clean_documents
from gaugeline.llm.scaling import stored
from gaugeline.llm.secret_scan import redact_secrets
from gaugeline.llm.tokens import Vocabulary, with_token_counts


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return _update_char_count(clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    return decontaminate(
        docs, Corpus(spark, sf_dir).table("benchmark"), width=5, threshold=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return _update_char_count(redact_secrets(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a batch."""
    return pack_sequences(with_token_counts(docs, Vocabulary.word_bpe()))


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
