"""Sink tables to which every writer adds batches under its own name.

A batch is a folder, ``writer=<name>/part=batch-<number>``.  A repeated batch
overwrites its folder, so it never doubles rows, and writers never touch each
other's folders: a stream and a backfill can fill one table at the same time.

Sums over all batches need no streaming state.  ``fold_batches`` adds up the
batches of a writer so far; readers then take that one folder for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareline.sinks.tables import filesystem, overwrite_folder, path_exists

BATCH, FOLDED = "part=batch", "part=folded"


def batch_folder(sink: str, writer: str, batch: int) -> str:
    return f"{sink}/writer={writer}/{BATCH}-{batch}"


def write_batch(rows: DataFrame, sink: str, writer: str, batch: int) -> None:
    overwrite_folder(rows, batch_folder(sink, writer, batch))


def _complete(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the complete subfolders ``<prefix>-<number>``."""
    fs, p = filesystem(spark, folder)
    names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.rsplit("-", 1)[1]) for n in names if n.startswith(prefix + "-") and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def _writers(spark: SparkSession, sink: str) -> list[str]:
    fs, p = filesystem(spark, sink)
    names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("writer="))


def batch_folders(spark: SparkSession, sink: str, writer: str) -> list[str]:
    """The folders that together hold the writer's rows once: the newest sum of
    its first batches, if there is one, and the batches after it."""
    own = f"{sink}/writer={writer}"
    folded = _complete(spark, own, FOLDED)[-1:]
    later = [b for b in _complete(spark, own, BATCH) if not folded or b > folded[0]]
    return [*[f"{own}/{FOLDED}-{n}" for n in folded], *[f"{own}/{BATCH}-{b}" for b in later]]


def read_batches(spark: SparkSession, sink: str, schema: StructType, writers: Sequence[str] | None = None) -> DataFrame:
    """All rows of the sink with the name of their ``writer``."""
    full = StructType([*schema.fields, StructField("writer", StringType()), StructField("part", StringType())])
    folders = [f for w in (_writers(spark, sink) if writers is None else writers) for f in batch_folders(spark, sink, w)]
    if not folders:
        return spark.createDataFrame([], full).drop("part")
    return spark.read.schema(full).option("basePath", sink).parquet(*folders).drop("part")


def fold_batches(spark: SparkSession, sink: str, writer: str, schema: StructType, keys: Sequence[str], sums: dict[str, Column]) -> None:
    """Add up the writer's batches so far: one row per key, with ``sums``.
    Batches written meanwhile stay apart.  A fold that was cut short is ignored and can be repeated."""
    last = _complete(spark, f"{sink}/writer={writer}", BATCH)[-1:]
    folders = batch_folders(spark, sink, writer)
    if len(folders) < 2:
        return
    rows = spark.read.schema(schema).parquet(*folders).groupBy(*keys).agg(*[c.alias(name) for name, c in sums.items()])
    overwrite_folder(rows.select(*schema.fieldNames()), f"{sink}/writer={writer}/{FOLDED}-{last[0]}")
