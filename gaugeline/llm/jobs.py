"""Predefined corpus jobs. Each takes a Spark session and the directory of the tables defined in ``corpus.py``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import secret_scan
from gaugeline.llm.corpus import Corpus
from gaugeline.llm.decontamination import contamination_report, find_leaks
from gaugeline.llm.jaccard.join import cluster_near_duplicates
from gaugeline.llm.licenses import with_licenses
from gaugeline.llm.packing import pack_sequences
from gaugeline.llm.pii import patterns
from gaugeline.llm.pii.tagger import with_personal_data
from gaugeline.llm.quality import with_quality
from gaugeline.llm.spans import span_summary_columns
from gaugeline.llm.token_shards import TokenShards
from gaugeline.llm.tokens import Vocabulary, with_token_counts
from gaugeline.llm.toxicity import fit_toxicity
from gaugeline.llm.urls import apply_url_rules, build_rule_table
from gaugeline.session import new_work_folder

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
NUM_FOLDS = 5


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training batches, minimizing padding."""
    return pack_sequences(
        with_token_counts(Corpus(spark, data_dir).documents(), Vocabulary.word_bpe())
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    return cluster_near_duplicates(
        Corpus(spark, data_dir).table("documents"), width=3, threshold=0.9
    )


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back to return each document's offset, length and checksum."""
    shards = TokenShards(spark, new_work_folder(spark, "token-shards").path)
    shards.write(Corpus(spark, data_dir).table("documents"), Vocabulary.word_bpe())
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules for its URL, falling back to the rules for its aliases."""
    return apply_url_rules(
        Corpus(spark, data_dir).table("pages"),
        build_rule_table(spark, BLOCKED_URLS, ALLOWED_URLS),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the documents are held out for evaluation."""
    corpus = Corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    model = fit_toxicity(
        corpus.table("documents"), corpus.table("labels").where(~held_out)
    )
    return model.with_scores(corpus.documents()).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans in each document: addresses, card numbers, phone numbers and names."""
    pii_df = with_personal_data(Corpus(spark, data_dir).documents())
    return pii_df.select(
        "doc_id", *span_summary_columns(F.col("personal_data"), patterns.BASE_KINDS)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secret spans in each document: passwords, keys and tokens."""
    secrets_df = secret_scan.with_secrets(Corpus(spark, data_dir).documents())
    return secrets_df.select(
        "doc_id", *span_summary_columns(F.col("secrets"), secret_scan.BASE_KINDS)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with a confidence score."""
    licenses_df = (
        with_licenses(Corpus(spark, data_dir).documents())
        .select("doc_id", "licenses.*")
        .drop("detections")
    )
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning would remove from each document and whether the document passes the quality filter."""
    return (
        with_quality(Corpus(spark, data_dir).documents())
        .select("doc_id", "quality.*")
        .drop("clean_text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document quotes, to keep test data from leaking into training."""
    corpus = Corpus(spark, data_dir)
    return contamination_report(
        corpus.table("documents"),
        find_leaks(corpus.documents(), corpus.table("benchmark")),
    )
