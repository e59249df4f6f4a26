"""Landing, interval staging and the daily report.

Monthly extractions land in an append-only landing table partitioned by
taxi type and pickup month.  Staging reprocesses one time interval at a
time: it keeps the latest extraction of each trip, adds the payment name and
replaces exactly that interval of the staging table (partitioned by pickup
date), then runs the staging checks.  The daily report replaces its days in
the same way.  Backfills replace whole service-month partitions, so reruns
are idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

from fareline.functions.casts import money_sum
from fareline.functions.timefns import month_start, ts_lit
from fareline.operators.dedup import keep_latest
from fareline.operators.joins import left_lookup
from fareline.operators.quality import (
    DataCheckFailed, check_report, enforce, non_negative_failures, not_null_failures,
)
from fareline.session import table_path
from fareline.sinks.tables import (
    append_rows, overwrite_listed_partitions, read_table, replace_interval,
)
from fareline.sources.files import (
    PICKUP_COLUMN, read_months, read_source, stamp_extraction, warn_missing_months,
)

_TS = TimestampNTZType()
LANDING_SCHEMA = StructType([
    StructField("vendor_id", LongType()),
    StructField("tpep_pickup_datetime", _TS), StructField("tpep_dropoff_datetime", _TS),
    StructField("lpep_pickup_datetime", _TS), StructField("lpep_dropoff_datetime", _TS),
    StructField("passenger_count", DoubleType()), StructField("trip_distance", DoubleType()),
    StructField("ratecode_id", DoubleType()), StructField("store_and_fwd_flag", StringType()),
    StructField("pu_location_id", LongType()), StructField("do_location_id", LongType()),
    StructField("payment_type", DoubleType()),
    *[StructField(c, DoubleType()) for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                             "improvement_surcharge", "total_amount", "congestion_surcharge",
                                             "ehail_fee", "trip_type"]],
    StructField("taxi_type", StringType()), StructField("extracted_at", TimestampType()),
])
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

DEFAULT_CLOCK = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

STAGING_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                   "fare_amount", "payment_type", "payment_type_name", "taxi_type", "extracted_at"]
TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in order: present ones cast, missing ones NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
                       .alias(f.name) for f in schema.fields])


def _pickup():
    """Pickup time of a landed row: yellow or green column, whichever is set."""
    return F.coalesce(F.col("tpep_pickup_datetime"), F.col("lpep_pickup_datetime"))


def _in_interval(start: dt.datetime, end: dt.datetime):
    """Landed rows picked up in [start, end).  The OR of the two raw
    columns is a superset that Parquet can push down; the coalesced test
    keeps the result exact."""
    lo, hi = ts_lit(start), ts_lit(end)
    pushable = (((F.col("tpep_pickup_datetime") >= lo) & (F.col("tpep_pickup_datetime") < hi))
                | ((F.col("lpep_pickup_datetime") >= lo) & (F.col("lpep_pickup_datetime") < hi)))
    p = _pickup()
    return pushable & (p >= lo) & (p < hi)


def extract_months(spark: SparkSession, sf_dir: str, services: Sequence[str], start: dt.date, end: dt.date,
                   extracted_at: dt.datetime) -> DataFrame:
    """Rows of the service-months in range, in the landing schema, stamped
    with the run clock."""
    trips = read_months(spark, sf_dir, services, start, end)
    return conform(stamp_extraction(trips, None, extracted_at), LANDING_SCHEMA)


def ingest_months(spark: SparkSession, sf_dir: str, landing_path: str, services: Sequence[str],
                  start: dt.date, end: dt.date, extracted_at: dt.datetime) -> DataFrame:
    """Append one extraction run to the landing table and return its rows.
    Service-months without rows are logged as warnings."""
    batch = extract_months(spark, sf_dir, services, start, end, extracted_at)
    warn_missing_months(batch, services, start, end)
    append_rows(batch.withColumn("pickup_month", month_start(_pickup())), landing_path,
                ["taxi_type", "pickup_month"])
    return batch


def ingest_months_job(spark: SparkSession, sf_dir: str, start: str = "2024-01-01", end: str = "2024-04-01",
                      services: Sequence[str] = ("yellow",),
                      extracted_at: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Land a month range of the listed services into the landing table, stamped with the run clock."""
    return ingest_months(spark, sf_dir, table_path(spark, sf_dir, "landing"), list(services),
                         dt.date.fromisoformat(start), dt.date.fromisoformat(end), extracted_at)


def backfill(spark: SparkSession, sf_dir: str, landing_path: str, pairs: Sequence[tuple[str, str]],
             extracted_at: dt.datetime) -> DataFrame:
    """Load the listed (service, 'YYYY-MM') pairs in one run: one pruned
    scan per service, then each pair replaces only its own landing
    partition.  Returns the landing rows of those pairs after the run."""
    frames = []
    listed = []
    for service in sorted({s for s, _ in pairs}):
        months = sorted({dt.date.fromisoformat(m + "-01") for s, m in pairs if s == service})
        listed += [(service, m) for m in months]
        rows = read_months(spark, sf_dir, [service], months[0],
                           dt.date(months[-1].year + (months[-1].month == 12), months[-1].month % 12 + 1, 1))
        rows = conform(stamp_extraction(rows, None, extracted_at), LANDING_SCHEMA)
        rows = rows.withColumn("pickup_month", month_start(_pickup()))
        frames.append(rows.where(F.col("pickup_month").isin(months)))
    batch = frames[0]
    for f in frames[1:]:
        batch = batch.unionByName(f)
    overwrite_listed_partitions(spark, landing_path, batch, ["taxi_type", "pickup_month"], listed)
    stored = read_table(spark, landing_path, batch.schema)
    cond = F.lit(False)
    for s, m in listed:
        cond = cond | ((F.col("taxi_type") == s) & (F.col("pickup_month") == F.lit(m)))
    return stored.where(cond).select(*LANDING_COLUMNS, "pickup_month")


DEFAULT_BACKFILL = (("yellow", "2024-11"), ("green", "2024-11"), ("green", "2024-12"))


def monthly_backfill_job(spark: SparkSession, sf_dir: str, pairs: Sequence[tuple[str, str]] = DEFAULT_BACKFILL,
                         extracted_at: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Reload the listed service-months into the landing table, each replacing its own partition."""
    return backfill(spark, sf_dir, table_path(spark, sf_dir, "landing"), pairs, extracted_at)


# ------------------------------------------------------------------ staging

def stage_landed(landed: DataFrame, payments: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Landed rows picked up in [start, end), one per trip key (the latest
    extraction wins), with the payment name."""
    rows = landed.where(_in_interval(start, end)).select(
        _pickup().alias("pickup_datetime"),
        F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"),
        "fare_amount", F.col("payment_type").cast("bigint").alias("payment_type"), "taxi_type", "extracted_at")
    latest = keep_latest(rows, TRIP_KEY, ["extracted_at"])
    named = left_lookup(latest, payments.select(F.col("payment_type").cast("bigint").alias("__pt"),
                                                "payment_type_name"),
                        F.col("payment_type") == F.col("__pt"))
    return named.select(*STAGING_COLUMNS)


def staging_checks(staged: DataFrame) -> DataFrame:
    """Not-null checks on the staged columns (fare excepted) and the
    duplicate check, both on the staged rows of the interval."""
    nn = staged.agg(*[not_null_failures(c).alias(f"{c}_not_null") for c in STAGING_COLUMNS if c != "fare_amount"])
    return check_report([(None, nn), ("trip_key_duplicates", dedup_surplus(staged).select("surplus"))])


def stage_interval(spark: SparkSession, landed: DataFrame, payments: DataFrame, staging_path: str,
                   report_path: str, start: dt.datetime, end: dt.datetime, fail_on_check: bool = False) -> DataFrame:
    """Replace [start, end) of the staging table, record the checks, and
    return the staged rows of the interval.  With ``fail_on_check`` a failed
    check raises after the table and the report are written."""
    batch = stage_landed(landed, payments, start, end).withColumn("pickup_date", F.to_date("pickup_datetime"))
    replace_interval(spark, staging_path, batch, "pickup_datetime", start, end, "pickup_date")
    stored = read_table(spark, staging_path, batch.schema)
    interval = stored.where((F.col("pickup_datetime") >= ts_lit(start)) & (F.col("pickup_datetime") < ts_lit(end)))
    report = staging_checks(interval).withColumn(
        "interval_start", ts_lit(start)).withColumn("interval_end", ts_lit(end))
    append_rows(report, report_path)
    if fail_on_check:
        failed = report.where(F.col("status") != "pass").collect()
        if failed:
            raise DataCheckFailed("; ".join(f"{r['check_name']}: {r['failures']}" for r in failed))
    return interval.select(*STAGING_COLUMNS)


def stage_interval_job(spark: SparkSession, sf_dir: str, start: str = "2024-02-01",
                       end: str = "2024-03-01") -> DataFrame:
    """Stage [start, end) of the landed trips into the staging table and record its checks."""
    return stage_interval(spark, read_source(spark, sf_dir, "landed_trips"),
                          read_source(spark, sf_dir, "payment_lookup"),
                          table_path(spark, sf_dir, "trips_staging"), table_path(spark, sf_dir, "staging_checks"),
                          dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))


def _raw_interval(landed: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    p = _pickup()
    return landed.where(_in_interval(start, end)).select(
        p.alias("pickup_datetime"),
        F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"), "fare_amount")


def dedup_surplus(rows: DataFrame) -> DataFrame:
    """Rows minus distinct trip keys (NULLs equal, fields compared as
    values), via a partially aggregated count per key."""
    per_key = rows.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus")).withColumn(
        "passed", F.col("surplus") == 0)


def trip_dedup_check_job(spark: SparkSession, sf_dir: str, start: str = "2024-02-01",
                         end: str = "2024-03-01") -> DataFrame:
    """Surplus rows sharing a trip key among the raw landed rows of [start, end)."""
    landed = read_source(spark, sf_dir, "landed_trips")
    return dedup_surplus(_raw_interval(landed, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)))


# ------------------------------------------------------------- daily report

REPORT_COLUMNS = ["pickup_date", "taxi_type", "payment_type_name", "trip_count", "total_fare"]


def daily_payment_report(staged: DataFrame) -> DataFrame:
    return (staged.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type", "payment_type_name")
            .agg(F.count(F.lit(1)).alias("trip_count"), money_sum("fare_amount").alias("total_fare")))


def daily_payment_report_job(spark: SparkSession, sf_dir: str, start: str = "2024-02-01",
                             end: str = "2024-03-01") -> DataFrame:
    """Stage the interval, then replace the report's days in it."""
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    staged = stage_interval_job(spark, sf_dir, start, end)
    report = daily_payment_report(staged)
    path = table_path(spark, sf_dir, "daily_payment_report")
    days = [(d,) for d in (s.date() + dt.timedelta(days=i) for i in range((e.date() - s.date()).days))]
    overwrite_listed_partitions(spark, path, report, ["pickup_date"], days)
    stored = read_table(spark, path, report.schema).where(F.col("pickup_date").isin([d[0] for d in days]))
    enforce(check_report([("trip_count_non_negative", stored.agg(non_negative_failures("trip_count")))]))
    return stored.select(*REPORT_COLUMNS)


# ----------------------------------------------------- key replacement

# ---------------------------------------------------------------- freshness

def freshness(sources: Sequence[tuple[str, DataFrame, str]], now: dt.datetime,
              warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Newest pickup per source and its age at ``now``: 'error' over
    ``error_hours`` or when there is none, 'warn' over ``warn_hours``."""
    parts = [df.agg(F.max(ts).alias("newest")).select(F.lit(name).alias("source"), "newest")
             for name, df, ts in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = ((F.unix_micros(ts_lit(now).cast("timestamp"))
            - F.unix_micros(F.col("newest").cast("timestamp"))) / 3.6e9).cast("double")
    return out.withColumn("age_hours", age).withColumn(
        "status", F.when(F.col("newest").isNull() | (F.col("age_hours") > error_hours), "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))


def freshness_check_job(spark: SparkSession, sf_dir: str,
                        now: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Age of the newest pickup of each raw feed at ``now``: pass, warn (over 24 h) or error (over 48 h)."""
    return freshness([(f"{s}_trips", read_source(spark, sf_dir, f"{s}_trips", [PICKUP_COLUMN[s]]), PICKUP_COLUMN[s])
                      for s in ("yellow", "green")], now)


# ------------------------------------------------------- oracle SQL (DuckDB)

_LANDING_SELECT = """
  CAST(VendorID AS BIGINT) AS vendor_id, {tp} AS tpep_pickup_datetime, {td} AS tpep_dropoff_datetime,
  {lp} AS lpep_pickup_datetime, {ld} AS lpep_dropoff_datetime,
  CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS ratecode_id,
  store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
  CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, {ehail} AS ehail_fee, {tt} AS trip_type,
  '{svc}' AS taxi_type, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS extracted_at"""

_YELLOW_LANDING = _LANDING_SELECT.format(
    tp="tpep_pickup_datetime", td="tpep_dropoff_datetime", lp="CAST(NULL AS TIMESTAMP)",
    ld="CAST(NULL AS TIMESTAMP)", ehail="CAST(NULL AS DOUBLE)", tt="CAST(NULL AS DOUBLE)", svc="yellow")
_GREEN_LANDING = _LANDING_SELECT.format(
    tp="CAST(NULL AS TIMESTAMP)", td="CAST(NULL AS TIMESTAMP)", lp="lpep_pickup_datetime",
    ld="lpep_dropoff_datetime", ehail="ehail_fee", tt="trip_type", svc="green")

INGEST_MONTHS_SQL = f"""
SELECT {_YELLOW_LANDING} FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
"""

MONTHLY_BACKFILL_SQL = f"""
SELECT *, CAST(date_trunc('month', coalesce(tpep_pickup_datetime, lpep_pickup_datetime)) AS DATE) AS pickup_month FROM (
  SELECT {_YELLOW_LANDING} FROM yellow_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND tpep_pickup_datetime < TIMESTAMP '2024-12-01'
  UNION ALL
  SELECT {_GREEN_LANDING} FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-01-01')
"""

_STAGE_INTERVAL_CTE = """
WITH r AS (
  SELECT coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
         coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
         pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id, fare_amount,
         payment_type, taxi_type, extracted_at
  FROM landed_trips),
i AS (SELECT * FROM r WHERE pickup_datetime >= TIMESTAMP '2024-02-01' AND pickup_datetime < TIMESTAMP '2024-03-01'),
k AS (SELECT *, row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, fare_amount
        ORDER BY extracted_at DESC NULLS LAST, payment_type DESC NULLS LAST, taxi_type DESC NULLS LAST) AS rn FROM i),
s AS (SELECT k.pickup_datetime, k.dropoff_datetime, k.pickup_location_id, k.dropoff_location_id, k.fare_amount,
        k.payment_type, p.payment_type_name, k.taxi_type, k.extracted_at
      FROM k LEFT JOIN payment_lookup p ON k.payment_type = p.payment_type WHERE k.rn = 1)
"""

STAGE_INTERVAL_SQL = _STAGE_INTERVAL_CTE + "SELECT * FROM s"

DAILY_PAYMENT_REPORT_SQL = _STAGE_INTERVAL_CTE + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name,
       count(*) AS trip_count, CAST(sum(CAST(fare_amount AS DECIMAL(18,3))) AS DOUBLE) AS total_fare
FROM s GROUP BY 1, 2, 3
"""

TRIP_DEDUP_CHECK_SQL = """
WITH i AS (
  SELECT coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS p,
         coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS d, pu_location_id, do_location_id, fare_amount
  FROM landed_trips
  WHERE coalesce(tpep_pickup_datetime, lpep_pickup_datetime) >= TIMESTAMP '2024-02-01'
    AND coalesce(tpep_pickup_datetime, lpep_pickup_datetime) < TIMESTAMP '2024-03-01'),
g AS (SELECT count(*) AS n FROM i GROUP BY p, d, pu_location_id, do_location_id, fare_amount)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus, coalesce(sum(n - 1), 0) = 0 AS passed FROM g
"""

FRESHNESS_CHECK_SQL = """
WITH n AS (
  SELECT 'yellow_trips' AS source, max(tpep_pickup_datetime) AS newest FROM yellow_trips
  UNION ALL SELECT 'green_trips', max(lpep_pickup_datetime) FROM green_trips),
a AS (SELECT source, newest, (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours FROM n)
SELECT source, newest, age_hours,
  CASE WHEN newest IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""
