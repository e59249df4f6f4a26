"""Aggregations beyond plain ``groupBy``: sketches, hierarchical totals,
pivots, shares and top-k lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Exact distinct count, NULL ignored."""
    return df.agg(F.count_distinct(col).alias(name or f"distinct_{col}"))


def approx_distinct(df: DataFrame, col: Column | str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count; partial sketches merge across tasks, so
    no value set is ever gathered in one place."""
    return df.agg(F.approx_count_distinct(col, rsd=rsd).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile with an approximate value of ``col`` (rank error
    about 1/accuracy of the row count)."""
    qs = [float(q) for q in quantiles]
    values = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, qs, accuracy).alias("v"))
    pairs = values.select(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                       F.col("v").alias(col)).alias("p"))
    return pairs.select(F.inline("p")).select(F.col("quantile").cast("double"), F.col(col).cast("double"))


def share_where(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """Percentage of rows meeting ``condition``; NULL on empty input."""
    return df.agg(F.try_divide(F.lit(100.0) * F.count_if(condition), F.count(F.lit(1))).cast("double").alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "trip_count") -> DataFrame:
    """Rows per key, most first (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).orderBy(
        F.desc(name), *[F.asc_nulls_last(k) for k in keys])


def average_by(df: DataFrame, keys: Sequence[str], col: str, places: int = 2) -> DataFrame:
    """Rows and the mean of ``col`` rounded half up per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"),
                                 F.round(F.avg(col), places).alias(f"avg_{col}"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = "position") -> DataFrame:
    """First ``k`` rows in ``order`` (planned as a per-partition top-k, so
    nothing is fully sorted), with their 1-based position."""
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    ranked = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(position, *df.columns)


def drill_totals(df: DataFrame, levels: Sequence[str], measures: Sequence[Column],
                 level_name: str = "level") -> DataFrame:
    """Totals at each level of a hierarchy (``ROLLUP``); ``level`` counts
    the rolled-up columns, telling subtotal NULLs from data NULLs."""
    lvl = sum((F.grouping(c) for c in levels[1:]), F.grouping(levels[0])).cast("int").alias(level_name)
    return df.rollup(*levels).agg(lvl, *measures).select(level_name, *levels, *[m for m in _names(measures)])


def cube_totals(df: DataFrame, dims: Sequence[str], flags: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Totals for every combination of ``dims`` (``CUBE``); each flag is
    true where its dimension is rolled up."""
    flag_cols = [(F.grouping(d) == 1).alias(f) for d, f in zip(dims, flags)]
    return df.cube(*dims).agg(*flag_cols, *measures).select(*flags, *dims, *_names(measures))


def pivot_measure(df: DataFrame, rows: Sequence[str], col: str, values: Sequence, agg: Column) -> DataFrame:
    """One output column per listed value of ``col``; listing the values
    avoids an extra pass to discover them."""
    return df.groupBy(*rows).pivot(col, list(values)).agg(agg)


def filter_groups(df: DataFrame, keys: Sequence[str], measures: Sequence[Column], condition: Column) -> DataFrame:
    """``GROUP BY ... HAVING``."""
    return df.groupBy(*keys).agg(*measures).where(condition)


def top_by_count(df: DataFrame, col: str, k: int) -> DataFrame:
    """Most frequent values (exact counts, then top k)."""
    return top_k(df.groupBy(col).agg(F.count(F.lit(1)).alias("trip_count")),
                 [F.desc("trip_count"), F.asc_nulls_last(col)], k)


def top_by_sum(df: DataFrame, col: str, weight: str, k: int) -> DataFrame:
    """Values with the largest total weight."""
    return top_k(df.groupBy(col).agg(F.sum(weight).alias(f"total_{weight}")),
                 [F.desc_nulls_last(f"total_{weight}"), F.asc_nulls_last(col)], k)


def _names(measures: Sequence[Column]) -> list[str]:
    out = []
    for m in measures:
        s = str(m)
        # Column repr is Column<'expr AS name'>; the alias is the output name.
        out.append(s.rsplit(" AS ", 1)[-1].rstrip("'>").strip("`"))
    return out


def exact_median(df: DataFrame, col: str, max_collect: int = 200_000, accuracy: int = 10_000) -> float | None:
    """Exact median of a numeric column (mean of the two middle values for
    an even count), without gathering the column in one place.

    An approximate percentile pass brackets the middle ranks; one counting
    pass checks the bracket; only the values inside it (at most
    ``max_collect``) are brought back and sorted.  A bracket that is too
    wide is narrowed by repeating the approximate pass inside it."""
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.count()
    if n == 0:
        return None
    ranks = [(n - 1) // 2, n // 2]
    below, lo, hi, inside = 0, None, None, vals
    m = n
    while True:
        if m <= max_collect:
            got = sorted(r[0] for r in inside.collect())
            picked = [got[k - below] for k in ranks]
            return (picked[0] + picked[1]) / 2.0
        eps = 4.0 / accuracy
        q_lo = max(0.0, (ranks[0] - below) / m - eps)
        q_hi = min(1.0, (ranks[1] - below) / m + eps)
        lo, hi = inside.agg(F.percentile_approx("v", [q_lo, q_hi], accuracy)).first()[0]
        row = inside.agg(F.count_if(F.col("v") < lo).alias("b"),
                         F.count_if((F.col("v") >= lo) & (F.col("v") <= hi)).alias("i")).first()
        b, i = row["b"], row["i"]
        if not (below + b <= ranks[0] and ranks[1] < below + b + i) or i >= m:
            # Bracket missed the middle ranks (or did not shrink): fall back
            # to a distributed sort of the remaining values.
            return _median_by_sort(inside, [k - below for k in ranks])
        below += b
        inside = inside.where((F.col("v") >= lo) & (F.col("v") <= hi))
        m = i


def _median_by_sort(vals: DataFrame, ranks: list[int]) -> float:
    """Values at 0-based ``ranks`` of a range-partitioned, sorted column:
    per-partition counts locate the partitions, then one window over each
    of those partitions picks the values."""
    parts = vals.repartitionByRange("v").withColumn("pid", F.spark_partition_id())
    parts = parts.checkpoint()
    counts = sorted((r["pid"], r["c"]) for r in parts.groupBy("pid").agg(F.count(F.lit(1)).alias("c")).collect())
    picked = []
    for k in ranks:
        start = 0
        for pid, c in counts:
            if k < start + c:
                local = k - start
                from pyspark.sql import Window
                w = Window.partitionBy("pid").orderBy("v")
                picked.append(parts.where(F.col("pid") == pid).withColumn("rn", F.row_number().over(w) - 1)
                              .where(F.col("rn") == local).first()["v"])
                break
            start += c
    return (picked[0] + picked[1]) / 2.0
