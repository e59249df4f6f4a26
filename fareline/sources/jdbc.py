"""Relational databases over JDBC: a replacing load in insert batches and a
parallel read split on a numeric column.  Needs the database's JDBC driver
on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch: int = 100_000, properties: dict | None = None,
               writers: int | None = None) -> None:
    """Replace ``table`` with the rows of ``df``: the table is dropped and
    recreated, then every task inserts its rows in batches of ``batch``.
    ``writers`` caps the concurrent connections."""
    out = df.coalesce(writers) if writers else df
    (out.write.mode("overwrite").option("batchsize", batch).option("truncate", "false")
        .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str, num_partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries over
    ``split_column``; the bounds come from one ``min``/``max`` query."""
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)
