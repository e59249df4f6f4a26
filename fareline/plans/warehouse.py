"""Trip warehouse: staging, union, deduplication, star schema and the
monthly revenue mart, plus the warehouse's declared data tests.

Layers compose into one lazy plan per stored table.  Staging and the union
are views; the trip fact is a stored table merged incrementally by
``trip_id`` (only trips newer than the stored maximum pickup are merged);
the mart is rebuilt from the stored fact on every build.  Lookups are
broadcast after a row-count check, deduplication is a partial aggregate, so
the only full shuffles are the dedup and the mart's group-by.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import MONEY, money, strict_cast, whole_int
from fareline.functions.codes import surrogate_key, vendor_name
from fareline.functions.timefns import duration_minutes, month_start, ts_lit
from fareline.operators.dedup import keep_first
from fareline.operators.joins import lookup_with_default
from fareline.operators.quality import check_report, enforce
from fareline.session import table_path
from fareline.sinks.tables import (
    input_state, is_built_from, max_value, merge_by_key, newer_than_target, overwrite_listed_partitions, read_table, remove_own_folder,
    replace_keys, replace_table, stage, staging_folder,
)
from fareline.sources.files import read_source, table_file

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount"]

STAGED_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                  "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                  "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type"]

DEDUP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

CLEAN_COLUMNS = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
                 "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                 "passenger_count", "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
                 "payment_type_description"]

FACT_COLUMNS = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
                "pickup_borough", "pickup_zone", "dropoff_location_id", "dropoff_borough",
                "dropoff_zone", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                "passenger_count", "trip_distance", "trip_type", "trip_duration_minutes",
                *MONEY_COLUMNS, "payment_type", "payment_type_description"]

MART_KEY = ["pickup_zone", "revenue_month", "service_type"]


# ---------------------------------------------------------------- staging

def stage_green(raw: DataFrame) -> DataFrame:
    """Green trips in the 19-column trip schema; code columns that are not
    whole numbers become NULL; rows without a vendor are dropped."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        whole_int("RatecodeID").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        whole_int("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        whole_int("trip_type").alias("trip_type"),
        *[money(c).alias(c) for c in MONEY_COLUMNS],
        whole_int("payment_type").alias("payment_type"),
    )


def stage_yellow(raw: DataFrame, extra_money: Sequence[str] = ()) -> DataFrame:
    """Yellow trips in the 19-column trip schema with strict casts; yellow
    cabs are street hails (``trip_type`` 1) without an e-hail fee.
    ``extra_money`` raw columns are carried after them as money."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        strict_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        strict_cast("passenger_count", "int").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        F.lit(1).alias("trip_type"),
        *[(F.lit(0).cast(MONEY) if c == "ehail_fee" else money(c)).alias(c) for c in MONEY_COLUMNS],
        strict_cast("payment_type", "int").alias("payment_type"),
        *[money(c).alias(c) for c in extra_money],
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips in the trip schema: locations and times only, fixed
    placeholders elsewhere; rows without a dispatching base are dropped."""
    zero = F.lit(0).cast(MONEY)
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.lit(999).alias("vendor_id"),
        F.lit(0).alias("rate_code_id"),
        strict_cast("PUlocationID", "int").alias("pickup_location_id"),
        strict_cast("DOlocationID", "int").alias("dropoff_location_id"),
        F.col("pickup_datetime").alias("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.lit(" ").alias("store_and_fwd_flag"),
        F.lit(0).alias("passenger_count"),
        zero.alias("trip_distance"),
        F.lit(0).alias("trip_type"),
        *[zero.alias(c) for c in MONEY_COLUMNS],
        F.lit(0).alias("payment_type"),
    )


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """``UNION ALL`` of staged green and yellow trips tagged by service."""
    return (green.withColumn("service_type", F.lit("Green"))
            .unionByName(yellow.withColumn("service_type", F.lit("Yellow"))))


def clean_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """One row per (vendor, pickup time, pickup location, service): the
    earliest drop-off wins (NULL last); adds ``trip_id`` and the payment
    description (a NULL code becomes 0, an unknown code 'Unknown')."""
    deduped = keep_first(unioned, DEDUP_KEY, ["dropoff_datetime"])
    described = lookup_with_default(deduped, payment_types, "payment_type", "payment_type",
                                    "description", null_key=0, default_label="Unknown")
    return (described.withColumnRenamed("description", "payment_type_description")
            .withColumn("trip_id", surrogate_key(*DEDUP_KEY))
            .select(*CLEAN_COLUMNS))


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: ``locationid`` renamed to ``location_id``."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"),
                        "borough", "zone", "service_zone")


def fact_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with pickup and drop-off borough and zone (left joins, so
    no trip is lost) and the trip duration in minutes."""
    z = dim_zones(zones)
    pu = z.select(F.col("location_id").alias("__pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("location_id").alias("__do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    joined = clean.join(pu, F.col("pickup_location_id") == F.col("__pu_id"), "left")
    joined = joined.join(do, F.col("dropoff_location_id") == F.col("__do_id"), "left")
    return (joined.withColumn("trip_duration_minutes",
                              duration_minutes("pickup_datetime", "dropoff_datetime"))
            .select(*FACT_COLUMNS))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Money totals, trips and means per pickup zone name, month and
    service.  A NULL zone is 'Unknown Zone'; means are exact sums over
    counts, as double."""
    sums = [F.sum(c).cast("decimal(28,3)").alias(
        "revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}") for c in MONEY_COLUMNS]
    return (fact.groupBy(F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone"),
                         month_start("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(*sums,
                 F.count(F.lit(1)).alias("total_monthly_trips"),
                 (F.sum("passenger_count").cast("double") / F.count("passenger_count"))
                 .alias("avg_monthly_passenger_count"),
                 (F.sum("trip_distance").cast("double") / F.count("trip_distance"))
                 .alias("avg_monthly_trip_distance")))


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors seen in the fact with their company names."""
    return fact.select("vendor_id").distinct().withColumn("vendor_name", vendor_name("vendor_id"))


# ------------------------------------------------------------ stored layers

def _clean_from_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    green = stage_green(read_source(spark, sf_dir, "green_trips"))
    yellow = stage_yellow(read_source(spark, sf_dir, "yellow_trips"))
    return clean_trips(union_services(green, yellow), read_source(spark, sf_dir, "payment_type_lookup"))


def _fact_from_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fact_trips(_clean_from_source(spark, sf_dir), read_source(spark, sf_dir, "taxi_zones"))


def _by_time(fact: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """The fact with its month, range-partitioned by time before a write: each
    task writes few files per month folder, and time filters skip row groups."""
    return fact.withColumn("pickup_month", month_start(ts)).repartitionByRange("pickup_month", ts)


def load_fact_incremental(spark: SparkSession, path: str, fact: DataFrame,
                          ts: str = "pickup_datetime", key: str = "trip_id",
                          lookback: dt.timedelta | None = None) -> None:
    """Store the fact partitioned by pickup month.  An absent or empty table
    gets a full load; otherwise only rows with ``ts`` strictly later than the
    stored maximum (less ``lookback``, when given, so late-arriving trips
    are merged too) are merged by ``key``.  New columns of the source are
    added to the table (older rows read NULL)."""
    staged = _by_time(fact, ts)
    if max_value(spark, path, ts) is None:
        replace_table(staged, path, ["pickup_month"])
        return
    if lookback is None:
        batch = newer_than_target(spark, path, staged, ts)
    else:
        batch = staged.where(F.col(ts) > ts_lit(max_value(spark, path, ts) - lookback))
    # trip_id is derived from the pickup time, so a key never changes month.
    replace_keys(spark, path, batch, [key], ["pickup_month"], key_determines_partition=True)


def build_fact(spark: SparkSession, sf_dir: str, full_refresh: bool = False) -> DataFrame:
    """Bring the stored fact up to date and return it.  A normal run adds trips
    later than the newest stored one; ``full_refresh`` rebuilds the fact, which
    also brings in trips that came late."""
    path = table_path(spark, sf_dir, "fact_trips")
    if full_refresh:
        replace_table(_by_time(_fact_from_source(spark, sf_dir)), path, ["pickup_month"])
    else:
        load_fact_incremental(spark, path, _fact_from_source(spark, sf_dir))
    return read_table(spark, path).select(*FACT_COLUMNS)


WAREHOUSE_SOURCES = ["yellow_trips", "green_trips", "payment_type_lookup", "taxi_zones"]


def build_mart(spark: SparkSession, sf_dir: str, full_refresh: bool = False) -> DataFrame:
    """Rebuild the stored monthly revenue mart from the stored fact."""
    path = table_path(spark, sf_dir, "monthly_zone_revenue")
    state = input_state(spark, [table_file(sf_dir, t) for t in WAREHOUSE_SOURCES])
    mart = monthly_zone_revenue(build_fact(spark, sf_dir, full_refresh))
    replace_table(mart, path, state=state)
    return read_table(spark, path).select(*mart.columns)


def stored_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored monthly revenue mart, built first only if a source table has
    changed since (or there is none)."""
    path = table_path(spark, sf_dir, "monthly_zone_revenue")
    if is_built_from(spark, path, input_state(spark, [table_file(sf_dir, t) for t in WAREHOUSE_SOURCES])):
        return read_table(spark, path)
    return build_mart(spark, sf_dir)


def refresh_warehouse(spark: SparkSession, fact: DataFrame, fact_path: str, mart_path: str) -> DataFrame:
    """Replace the stored fact by ``fact`` and rebuild the mart from it.  Returns
    the trips stored before and after per service and month, which shows what
    incremental runs had left out."""
    def counted(name: str) -> DataFrame:
        return (read_table(spark, fact_path, _by_time(fact).schema).groupBy("service_type", "pickup_month")
                .agg(F.count(F.lit(1)).alias(name)))

    before_path = f"{fact_path}_rows_before_refresh"
    replace_table(counted("trips_before"), before_path)
    replace_table(_by_time(fact), fact_path, ["pickup_month"])
    replace_table(monthly_zone_revenue(read_table(spark, fact_path)), mart_path)
    before = read_table(spark, before_path).withColumnsRenamed({"service_type": "_service", "pickup_month": "_month"})
    same = F.col("service_type").eqNullSafe(F.col("_service")) & F.col("pickup_month").eqNullSafe(F.col("_month"))
    return counted("trips_after").join(before, same, "left").select(
        "service_type", "pickup_month", F.coalesce("trips_before", F.lit(0)).alias("trips_before"), "trips_after")


def merge_changed(spark: SparkSession, fact_path: str, batch: DataFrame) -> list[dt.date | None]:
    """Merge ``batch`` into the stored fact by ``trip_id`` and return the pickup
    months in which that added or changed a trip.  Trips that are stored as they
    are, are left alone, so a repeated merge changes no month."""
    batch = batch.select(*FACT_COLUMNS)
    folder = staging_folder(spark)
    try:
        mark = F.xxhash64(F.to_json(F.struct(*FACT_COLUMNS), {"ignoreNullFields": "false"}))
        stored = read_table(spark, fact_path).select(F.col("trip_id").alias("_id"), mark.alias("_mark"))
        new = batch.withColumn("mark", mark).join(stored, (F.col("trip_id") == F.col("_id")) & (F.col("mark") == F.col("_mark")), "left_anti")
        changed = stage(_by_time(new.drop("mark")), folder)
        months = [r[0] for r in changed.select("pickup_month").distinct().collect()]
        if months:
            merge_by_key(spark, fact_path, changed, ["trip_id"], ["pickup_month"], key_determines_partition=True)
        return months
    finally:
        remove_own_folder(spark, folder)


def refresh_mart(spark: SparkSession, fact_path: str, mart_path: str, months: Sequence[dt.date | None] | None = None) -> None:
    """Sum the ``months`` of the stored fact again and replace them in the mart,
    which is stored by month; other months' files stay.  Without ``months`` the whole mart is built."""
    fact = read_table(spark, fact_path)
    if months is None:
        replace_table(monthly_zone_revenue(fact).repartitionByRange("revenue_month", "pickup_zone"), mart_path, ["revenue_month"])
    elif months:
        listed = [m for m in months if m is not None]
        touched = F.col("pickup_month").isin(listed) if listed else F.lit(False)
        if None in months:
            touched = touched | F.col("pickup_month").isNull()
        mart = monthly_zone_revenue(fact.where(touched)).repartitionByRange("revenue_month", "pickup_zone")
        overwrite_listed_partitions(spark, mart_path, mart, ["revenue_month"], [(m,) for m in months])


# ------------------------------------------------------------ query jobs

def stage_green_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Green trips in the typed trip schema (rows without a vendor dropped)."""
    return stage_green(read_source(spark, sf_dir, "green_trips"))


def stage_yellow_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow trips in the typed trip schema (rows without a vendor dropped)."""
    return stage_yellow(read_source(spark, sf_dir, "yellow_trips"))


def stage_fhv_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For-hire trips in the trip schema (rows without a base dropped)."""
    return stage_fhv(read_source(spark, sf_dir, "fhv_trips"))


def union_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged green and yellow trips stacked and tagged with the service."""
    return union_services(stage_green_trips_job(spark, sf_dir), stage_yellow_trips_job(spark, sf_dir))


def clean_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated green and yellow trips with trip ids and payment descriptions."""
    return _clean_from_source(spark, sf_dir)


def fact_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the stored trip fact up to date (incremental merge) and return it."""
    return build_fact(spark, sf_dir)


def monthly_zone_revenue_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the stored monthly revenue mart (per pickup zone, month and service) and return it."""
    return build_mart(spark, sf_dir)


def dim_zones_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zone dimension, stored from the zone lookup."""
    path = table_path(spark, sf_dir, "dim_zones")
    dim = dim_zones(read_source(spark, sf_dir, "taxi_zones"))
    replace_table(dim, path)
    return read_table(spark, path).select(*dim.columns)


def dim_vendors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendors seen in the stored trip fact, with company names."""
    return dim_vendors(build_fact(spark, sf_dir))


def warehouse_tests(clean: DataFrame, fact: DataFrame, mart: DataFrame, zones: DataFrame) -> DataFrame:
    """The warehouse's declared data tests, one row per test with its
    failure count and status."""
    dup_ids = (clean.groupBy("trip_id").count().where(F.col("count") > 1)
               .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v")))
    clean_counts = clean.agg(
        F.count_if(F.col("trip_id").isNull()).alias("trip_id_not_null"),
        F.count_if(F.col("vendor_id").isNull()).alias("vendor_id_not_null"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("pickup_datetime_not_null"),
        F.count_if(F.col("total_amount").isNull()).alias("total_amount_not_null"),
        F.count_if(~F.col("service_type").isin("Green", "Yellow")).alias("service_type_accepted"))
    fact_counts = fact.agg(
        F.count_if(~F.col("payment_type").isin(1, 2, 3, 4, 5)).alias("payment_type_accepted"),
        F.count_if(F.col("trip_distance").isNull()).alias("trip_distance_not_null"))
    mart_dups = (mart.groupBy(*MART_KEY).count().where(F.col("count") > 1)
                 .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v")))
    zone_dups = (zones.groupBy("locationid").count().where(F.col("count") > 1)
                 .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v")))
    return check_report([
        ("trip_id_unique", dup_ids),
        (None, clean_counts),
        (None, fact_counts),
        ("mart_key_unique", mart_dups),
        ("zone_location_unique", zone_dups),
    ])


def warehouse_tests_job(spark: SparkSession, sf_dir: str, full_refresh: bool = False) -> DataFrame:
    """Report of the declared tests over the built warehouse (the report
    itself; ``run_build`` is the entry point that fails on a failed test)."""
    mart = build_mart(spark, sf_dir, full_refresh)
    fact = read_table(spark, table_path(spark, sf_dir, "fact_trips"))
    return warehouse_tests(_clean_from_source(spark, sf_dir), fact, mart,
                           read_source(spark, sf_dir, "taxi_zones"))


def run_build(spark: SparkSession, sf_dir: str, full_refresh: bool = False) -> DataFrame:
    """Full warehouse build: layers, mart and tests; raises when a test
    fails, after returning nothing."""
    report = warehouse_tests_job(spark, sf_dir, full_refresh)
    enforce(report)
    return report


# ------------------------------------------------------- oracle SQL (DuckDB)

STAGE_GREEN_TRIPS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
  CASE WHEN isfinite(RatecodeID) AND RatecodeID = round(RatecodeID) AND abs(RatecodeID) < 2147483648 THEN CAST(RatecodeID AS INTEGER) END AS rate_code_id,
  CAST(PULocationID AS INTEGER) AS pickup_location_id,
  CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CASE WHEN isfinite(passenger_count) AND passenger_count = round(passenger_count) AND abs(passenger_count) < 2147483648 THEN CAST(passenger_count AS INTEGER) END AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
  CASE WHEN isfinite(trip_type) AND trip_type = round(trip_type) AND abs(trip_type) < 2147483648 THEN CAST(trip_type AS INTEGER) END AS trip_type,
  CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
  CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
  CASE WHEN isfinite(payment_type) AND payment_type = round(payment_type) AND abs(payment_type) < 2147483648 THEN CAST(payment_type AS INTEGER) END AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_TRIPS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
  CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, 1 AS trip_type,
  CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
  CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGE_FHV_TRIPS_SQL = """
SELECT 999 AS vendor_id, 0 AS rate_code_id,
  CAST(PUlocationID AS INTEGER) AS pickup_location_id, CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
  pickup_datetime, dropOff_datetime AS dropoff_datetime, ' ' AS store_and_fwd_flag,
  0 AS passenger_count, CAST(0 AS DECIMAL(18,3)) AS trip_distance, 0 AS trip_type,
  CAST(0 AS DECIMAL(18,3)) AS fare_amount, CAST(0 AS DECIMAL(18,3)) AS extra,
  CAST(0 AS DECIMAL(18,3)) AS mta_tax, CAST(0 AS DECIMAL(18,3)) AS tip_amount,
  CAST(0 AS DECIMAL(18,3)) AS tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
  CAST(0 AS DECIMAL(18,3)) AS improvement_surcharge, CAST(0 AS DECIMAL(18,3)) AS total_amount,
  0 AS payment_type
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

UNION_TRIPS_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_TRIPS_SQL})
UNION ALL
SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_TRIPS_SQL})
"""

CLEAN_TRIPS_SQL = f"""
WITH u AS ({UNION_TRIPS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id NULLS FIRST, dropoff_location_id NULLS FIRST,
      store_and_fwd_flag NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
      trip_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
      tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
      improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, payment_type NULLS FIRST) AS rn
  FROM u)
SELECT md5(concat_ws('-', coalesce(CAST(r.vendor_id AS VARCHAR), '_null_'),
                          coalesce(CAST(r.pickup_datetime AS VARCHAR), '_null_'),
                          coalesce(CAST(r.pickup_location_id AS VARCHAR), '_null_'),
                          coalesce(r.service_type, '_null_'))) AS trip_id,
  r.vendor_id, r.service_type, r.rate_code_id, r.pickup_location_id, r.dropoff_location_id,
  r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd_flag, r.passenger_count, r.trip_distance,
  r.trip_type, r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.ehail_fee,
  r.improvement_surcharge, r.total_amount, coalesce(r.payment_type, 0) AS payment_type,
  coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_type_lookup p ON coalesce(r.payment_type, 0) = p.payment_type
WHERE r.rn = 1
"""

FACT_TRIPS_SQL = f"""
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, c.dropoff_location_id,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, c.pickup_datetime, c.dropoff_datetime,
  c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
  CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
  c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
  c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
  CAST(sum(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
  count(*) AS total_monthly_trips,
  CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
  CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id,
  CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                 WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({FACT_TRIPS_SQL})
"""

WAREHOUSE_TESTS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}), f AS ({FACT_TRIPS_SQL}), m AS ({MONTHLY_ZONE_REVENUE_SQL}),
t AS (
  SELECT 'trip_id_unique' AS check_name,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM c GROUP BY trip_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'trip_id_not_null', (SELECT count(*) FROM c WHERE trip_id IS NULL)
  UNION ALL SELECT 'vendor_id_not_null', (SELECT count(*) FROM c WHERE vendor_id IS NULL)
  UNION ALL SELECT 'pickup_datetime_not_null', (SELECT count(*) FROM c WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'total_amount_not_null', (SELECT count(*) FROM c WHERE total_amount IS NULL)
  UNION ALL SELECT 'service_type_accepted', (SELECT count(*) FROM c WHERE service_type NOT IN ('Green', 'Yellow'))
  UNION ALL SELECT 'payment_type_accepted', (SELECT count(*) FROM f WHERE payment_type NOT IN (1, 2, 3, 4, 5))
  UNION ALL SELECT 'trip_distance_not_null', (SELECT count(*) FROM f WHERE trip_distance IS NULL)
  UNION ALL SELECT 'mart_key_unique',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM m GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1))
  UNION ALL SELECT 'zone_location_unique',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM taxi_zones GROUP BY locationid HAVING count(*) > 1)))
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
"""
