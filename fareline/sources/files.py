"""File sources: Parquet and CSV scans, name-aligned reads, external tables,
monthly file sets and lookup seeds."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructType,
)

from fareline.functions.codes import snake_case
from fareline.functions.timefns import ts_lit
from fareline.session import apply_job_conf

log = logging.getLogger(__name__)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType)


def table_file(source_dir: str, name: str) -> str:
    """Path of the Parquet file set of table ``name`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name``; selecting columns here prunes the scan.  Trip
    times are read as UTC wall clock, so the session time zone is pinned
    to UTC."""
    apply_job_conf(spark)
    df = spark.read.parquet(table_file(source_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, paths: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet scan of the chosen columns."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Plain or gzip CSV with a header, read with a declared schema; an empty
    field is NULL and header names are checked against the schema."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False)
            .option("timestampNTZFormat", timestamp_format).option("mode", "FAILFAST")
            .csv(paths))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV with a header and inferred column types (an extra pass over the
    data; prefer a declared schema for large inputs)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(paths)


def _widen(types: list) -> object:
    if all(isinstance(t, _INTEGRAL) for t in types):
        return LongType()
    if all(isinstance(t, _INTEGRAL + _FRACTIONAL) for t in types):
        return DoubleType()
    first = types[0]
    if all(t == first for t in types):
        return first
    raise TypeError(f"cannot align column types {types}")


def align_by_name(frames: Sequence[DataFrame], lower: bool = True,
                  rename=None) -> DataFrame:
    """Stack tables whose columns differ, matching names case-insensitively.

    A column missing from a table reads NULL; integer and floating types of
    one column are widened to double; other types must agree.  Output names
    are lower case (or ``rename(name)``), in order of first appearance."""
    namer = rename or (str.lower if lower else (lambda n: n))
    order: list[str] = []
    types: dict[str, list] = {}
    for df in frames:
        for f in df.schema.fields:
            n = namer(f.name)
            if n not in types:
                order.append(n)
                types[n] = []
            types[n].append(f.dataType)
    target = {n: _widen(ts) for n, ts in types.items()}
    aligned = []
    for df in frames:
        cols = {namer(f.name): f.name for f in df.schema.fields}
        aligned.append(df.select(*[
            (F.col(f"`{cols[n]}`").cast(target[n]) if n in cols else F.lit(None).cast(target[n])).alias(n)
            for n in order]))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def read_parquet_by_name(spark: SparkSession, paths: Sequence[str], lower: bool = True) -> DataFrame:
    """Read Parquet files whose schemas drift and align them by name (one
    scan per distinct path, then a name-aligned union)."""
    return align_by_name([spark.read.parquet(p) for p in paths], lower=lower)


def external_table(spark: SparkSession, name: str, fmt: str, paths: str | Sequence[str],
                   **options) -> DataFrame:
    """Name files that stay where they are, as a view queried in place."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.format(fmt).options(**options).load(paths)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views and answer ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def load_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A small lookup CSV with a declared schema; the text ``NA`` stays text."""
    return (spark.read.schema(schema).option("header", True)
            .option("nullValue", None).option("emptyValue", "").csv(path))


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months from ``start``'s month up to, not
    including, ``end``'s month."""
    months, m = [], dt.date(start.year, start.month, 1)
    stop = dt.date(end.year, end.month, 1)
    while m < stop:
        months.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return months


PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}


def read_months(spark: SparkSession, source_dir: str, services: Sequence[str],
                start: dt.date, end: dt.date) -> DataFrame:
    """Trips of each service whose pickup month is in [start's month, end's
    month), with snake-case names aligned across services and ``taxi_type``.

    Each service is one pruned scan of its feed with the month range pushed
    down as a pickup-time filter."""
    months = month_starts(start, end)
    lo = dt.datetime.combine(months[0], dt.time()) if months else None
    hi = dt.datetime.combine(dt.date(end.year, end.month, 1), dt.time()) if months else None
    frames = []
    for service in services:
        raw = read_source(spark, source_dir, f"{service}_trips")
        ts = PICKUP_COLUMN[service]
        cond = (F.col(ts) >= ts_lit(lo)) & (F.col(ts) < ts_lit(hi)) if months else F.lit(False)
        frames.append(raw.where(cond).withColumn("taxi_type", F.lit(service)))
    return align_by_name(frames, rename=snake_case)


def warn_missing_months(df: DataFrame, services: Sequence[str], start: dt.date, end: dt.date) -> list:
    """Log a warning for each listed service-month without rows and return
    them; rows are counted in one small aggregate."""
    pickup = F.coalesce(*[F.col(PICKUP_COLUMN[s]) for s in services if PICKUP_COLUMN[s] in df.columns])
    seen = {(r[0], r[1]) for r in df.select("taxi_type", F.trunc(pickup.cast("date"), "month"))
            .distinct().collect()}
    missing = [(s, m) for s in services for m in month_starts(start, end) if (s, m) not in seen]
    for s, m in missing:
        log.warning("no %s trips for %s", s, m.strftime("%Y-%m"))
    return missing


def stamp_extraction(df: DataFrame, service: str | None, extracted_at: dt.datetime) -> DataFrame:
    """Add ``taxi_type`` (when given) and one UTC ``extracted_at`` for the run."""
    if service is not None:
        df = df.withColumn("taxi_type", F.lit(service))
    return df.withColumn("extracted_at", F.lit(extracted_at).cast("timestamp"))
