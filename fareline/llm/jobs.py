"""Jobs of the text operators over a folder of Parquet tables.

Each takes ``(spark, folder)``, reads whole tables and applies one operator
with its production settings.  Tokenizer files are found in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (backoff_model, byte_bpe, outliers, packing, perspectives, repeated_lines, repeated_strings, simhash, spelling, text_tries,
                          token_counts, weak_labels, weighted_sampling)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether rules and outlier test keep it."""
    return outliers.quality_rules(_documents(spark, folder))


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Votes, scores and verdict of the weakly trained quality classifier."""
    return weak_labels.classify_quality(_documents(spark, folder))


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_documents(spark, folder)).select("doc_id", "fingerprint", "component_id")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in the packed 2048-token sequences."""
    return packing.pack(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"))


def repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because 100-byte strings occur earlier."""
    cut = repeated_strings.remove_repeated_strings(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Byte spans removed from every document because their lines, or passages of whole sentences, occur earlier."""
    cut = repeated_lines.remove_repeated_lines(_documents(spark, folder).select("doc_id", "text"), {"line": 20, "sentence": 30})
    return cut.select("doc_id", "n_bytes", "n_removed", "removed", F.sha2("kept", 256).alias("kept_sha256"))


def perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for training from the view of each participant."""
    return perspectives.rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and their likeness."""
    return weighted_sampling.compare_with_edits(_documents(spark, folder))


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and digest of the bytes they decode to."""
    coded = byte_bpe.encode_decode(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select(F.col("doc_id").cast("long").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a backoff model of the corpus, and under single words."""
    return backoff_model.score_corpus(_documents(spark, folder))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes at each place of each order, per language."""
    return text_tries.audit_orders(text_tries.failures(_documents(spark, folder)), spark.read.parquet(f"{folder}/labels.parquet"))


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usual form of every word of the documents, which get known misspellings first."""
    return spelling.group_variants(spelling.word_counts(_documents(spark, folder), every=97))
