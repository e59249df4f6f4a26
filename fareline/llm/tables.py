"""Stored intermediate tables and Python-worker settings of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import ship_library, storage_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder below the shared storage folder and
    read it back.  Later steps then start from files every executor can read,
    so a lost executor repeats one step and not the whole chain.  What the step
    shuffled is deleted as soon as it ends, so steps don't add up on the disks."""
    spark = df.sparkSession
    path = f"{storage_root(spark)}/fareline/llm/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """128-bit key of an id and a text: tells texts apart whose ids are missing or repeated."""
    return F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(" "), F.coalesce(F.col(text_col), F.lit(""))))


def for_python(df: DataFrame, *columns) -> DataFrame:
    """Select ``columns`` for a Python step: batches are bounded in bytes, so
    very long texts do not meet in one batch, and workers can import this package."""
    spark: SparkSession = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    ship_library(spark)
    return df.select(*columns)


_MEMORY: dict[str, dict] = {}


def worker_memory(operator: str) -> dict:
    """What the worker process remembers for ``operator``.  Workers outlive a step,
    so the memory of any other operator is dropped first."""
    if operator not in _MEMORY:
        _MEMORY.clear()
        _MEMORY[operator] = {}
    return _MEMORY[operator]
