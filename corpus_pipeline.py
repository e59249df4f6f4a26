"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table; it is written
as Parquet and read again before the next one, so a failure repeats one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import outliers, packing, repeated_strings, simhash, weak_labels
from fareline.llm.tables import row_key, stored


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its further columns under names that no operator uses, and the way back."""
    names = {c: f"_column{k}" for k, c in enumerate(docs.columns) if c not in COLUMNS}
    return docs.withColumnsRenamed(names), {new: old for old, new in names.items()}


def _passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``judge`` keeps.  Each gets an id of its own for
    that, since ids may be missing or repeated."""
    docs, names = _apart(docs)
    own = docs.withColumn("_key", F.xxhash64("doc_id", "text", F.to_json(F.struct("lang", "source"))))
    kept = judge(own.withColumn("doc_id", F.col("_key"))).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return own.join(kept, F.col("_key") == F.col("_kept"), "left_semi").drop("_key").withColumnsRenamed(names)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that break the fixed limits or are outliers of their language and source."""
    return _passing(docs, outliers.quality_rules)


def apply_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the weakly trained classifier rejects."""
    return _passing(docs, weak_labels.classify_quality)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    docs, names = _apart(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = simhash.near_duplicates(docs).groupBy("component").agg(F.min(place).alias("first")).select(F.col("first.row_key").alias("_first"))
    own = docs.withColumn("_key", row_key("doc_id", "text"))
    return own.join(first, F.col("_key") == F.col("_first"), "left_semi").dropDuplicates(["_key"]).drop("_key").withColumnsRenamed(names)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 100-byte strings that occur earlier; a text that is nothing else goes."""
    docs, names = _apart(docs)
    cut = repeated_strings.remove_repeated_strings(docs)
    # A cut can fall inside a character; what is left of it is dropped.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = cut.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))
    return (changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .where("n_removed = 0 or trim(text) <> ''").select(*docs.columns).withColumnsRenamed(names))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into 2048-token sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
