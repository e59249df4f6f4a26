"""Joins to lookup tables.

No side is marked for broadcast: Spark broadcasts one whose bytes are under its
own threshold, by file size when it plans and by measured size as it runs, and
shuffles both otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                how: str = "inner") -> DataFrame:
    """Join facts to a lookup."""
    return df.join(dim, on, how)


def left_lookup(df: DataFrame, dim: DataFrame, on) -> DataFrame:
    """Left join to a lookup: unmatched rows keep NULL attributes."""
    return join_lookup(df, dim, on, "left")


def lookup_with_default(df: DataFrame, dim: DataFrame, key: str, dim_key: str, label: str,
                        null_key=0, default_label: str = "Unknown") -> DataFrame:
    """Replace a NULL ``key`` by ``null_key``, then add ``label`` from the
    lookup; a code missing from the lookup keeps its value and gets
    ``default_label``."""
    keyed = df.withColumn(key, F.coalesce(F.col(key), F.lit(null_key)).cast(df.schema[key].dataType))
    d = dim.select(F.col(dim_key).alias("__dim_key"), F.col(label).alias("__dim_label"))
    joined = keyed.join(d, F.col(key) == F.col("__dim_key"), "left")
    return joined.withColumn(label, F.coalesce(F.col("__dim_label"), F.lit(default_label))).drop("__dim_key", "__dim_label")
