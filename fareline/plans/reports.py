"""Ad-hoc trip reports: counts, top-k lists, hierarchical totals, pivots,
growth and moving averages, and the marts' period queries.

Every report filters on the raw pickup column (so Parquet row groups are
skipped by min/max), aggregates before joining to the zone lookup, and
joins the lookup by a checked broadcast.  Top-k lists use ``orderBy().limit``
which Spark plans as a per-partition top-k (no full sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import money_sum, money_total
from fareline.functions.timefns import duration_hours, month_start, ts_lit
from fareline.operators.aggregates import (
    approx_distinct, approx_quantiles, cube_totals, drill_totals, pivot_measure, top_k,
)
from fareline.operators.joins import join_lookup
from fareline.operators.windows import moving_average, period_growth
from fareline.plans.warehouse import MONTHLY_ZONE_REVENUE_SQL, stored_mart
from fareline.sources.files import external_table, read_source


def _month_range(month: str) -> tuple[dt.datetime, dt.datetime]:
    y, m = (int(x) for x in month.split("-"))
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return start, end


def _day_range(day: str) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.fromisoformat(day)
    return start, start + dt.timedelta(days=1)


def _between(col: str, start: dt.datetime, end: dt.datetime):
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


# ------------------------------------------------------------ yellow reports

def approx_distinct_zone_pairs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct (pickup, drop-off) location pairs (HyperLogLog++,
    2% relative standard deviation)."""
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID", "DOLocationID"])
    pairs = y.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return approx_distinct(pairs, F.struct("PULocationID", "DOLocationID"), "approx_pairs")


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_fare_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate fare percentiles (Greenwald-Khanna summaries merged
    across partitions, rank error well under 1%)."""
    y = read_source(spark, sf_dir, "yellow_trips", ["fare_amount"])
    return approx_quantiles(y, "fare_amount", QUANTILES)


def top_pickup_zones_by_count_job(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup locations with the most yellow trips."""
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID"]).where(F.col("PULocationID").isNotNull())
    counts = y.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    return top_k(counts, [F.desc("trip_count"), F.asc("PULocationID")], k)


TOP_PICKUP_ZONES_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, PULocationID) AS INTEGER) AS position,
       PULocationID, count(*) AS trip_count
FROM yellow_trips WHERE PULocationID IS NOT NULL
GROUP BY PULocationID ORDER BY position LIMIT 10
"""


def top_zones_by_revenue_job(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Revenue per pickup zone name: sums per location first, then the
    265-row lookup is joined and names sharing ids add up."""
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID", "total_amount"])
    per_loc = y.groupBy("PULocationID").agg(money_total("total_amount").alias("revenue"))
    zones = read_source(spark, sf_dir, "taxi_zones", ["locationid", "zone"])
    named = join_lookup(per_loc, zones, F.col("PULocationID") == F.col("locationid"), "left")
    per_zone = (named.groupBy(F.coalesce("zone", F.lit("Unknown Zone")).alias("zone"))
                .agg(F.sum("revenue").cast("double").alias("revenue")))
    return top_k(per_zone, [F.desc("revenue"), F.asc("zone")], k)


TOP_ZONES_BY_REVENUE_SQL = """
WITH z AS (
  SELECT coalesce(t.zone, 'Unknown Zone') AS zone, CAST(sum(CAST(y.total_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue
  FROM yellow_trips y LEFT JOIN taxi_zones t ON y.PULocationID = t.locationid
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, zone) AS INTEGER) AS position, zone, revenue
FROM z ORDER BY position LIMIT 10
"""


def revenue_drill_down_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow trips and revenue by borough, zone and month, with subtotals and a grand total."""
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID", "tpep_pickup_datetime", "total_amount"])
    zones = read_source(spark, sf_dir, "taxi_zones", ["locationid", "borough", "zone"])
    # Sum per (location, month) before the lookup so the join sees few rows.
    per_loc = (y.groupBy("PULocationID", month_start("tpep_pickup_datetime").alias("month"))
               .agg(F.count(F.lit(1)).alias("trips"), money_total("total_amount").alias("revenue")))
    named = join_lookup(per_loc, zones, F.col("PULocationID") == F.col("locationid"), "left")
    return drill_totals(named, ["borough", "zone", "month"],
                        [F.sum("trips").cast("bigint").alias("trips"),
                         F.sum("revenue").cast("double").alias("revenue")])


REVENUE_DRILL_DOWN_SQL = """
SELECT CAST(grouping(z.borough) + grouping(z.zone) + grouping(m) AS INTEGER) AS level,
       z.borough, z.zone, m AS month, count(*) AS trips,
       CAST(sum(CAST(y.total_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue
FROM (SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m FROM yellow_trips) y
LEFT JOIN taxi_zones z ON y.PULocationID = z.locationid
GROUP BY ROLLUP (z.borough, z.zone, m)
"""


def revenue_cube_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow trips and revenue for every combination of vendor and payment type, with subtotals."""
    y = read_source(spark, sf_dir, "yellow_trips", ["VendorID", "payment_type", "total_amount"])
    return cube_totals(y, ["VendorID", "payment_type"], ["vendor_all", "payment_all"],
                       [F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")])


REVENUE_CUBE_SQL = """
SELECT grouping(VendorID) = 1 AS vendor_all, grouping(payment_type) = 1 AS payment_all,
       VendorID, payment_type, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue
FROM yellow_trips GROUP BY CUBE (VendorID, payment_type)
"""


def revenue_pivot_by_service_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue with one column per service."""
    y = read_source(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime", "total_amount"])
    g = read_source(spark, sf_dir, "green_trips", ["lpep_pickup_datetime", "total_amount"])
    both = (y.select(month_start("tpep_pickup_datetime").alias("pickup_month"), F.lit("yellow").alias("service"),
                     "total_amount")
            .unionByName(g.select(month_start("lpep_pickup_datetime").alias("pickup_month"),
                                  F.lit("green").alias("service"), "total_amount")))
    wide = pivot_measure(both, ["pickup_month"], "service", ["yellow", "green"], money_sum("total_amount"))
    return wide.select("pickup_month", F.col("yellow").alias("yellow_revenue"),
                       F.col("green").alias("green_revenue"))


REVENUE_PIVOT_BY_SERVICE_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, 'yellow' AS service, total_amount FROM yellow_trips
  UNION ALL
  SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), 'green', total_amount FROM green_trips)
SELECT pickup_month,
  CASE WHEN count(*) FILTER (WHERE service = 'yellow') > 0
       THEN CAST(sum(CAST(total_amount AS DECIMAL(18,3))) FILTER (WHERE service = 'yellow') AS DOUBLE) END AS yellow_revenue,
  CASE WHEN count(*) FILTER (WHERE service = 'green') > 0
       THEN CAST(sum(CAST(total_amount AS DECIMAL(18,3))) FILTER (WHERE service = 'green') AS DOUBLE) END AS green_revenue
FROM t GROUP BY pickup_month
"""


def busy_zones_having_job(spark: SparkSession, sf_dir: str, month: str = "2024-11",
                          threshold: int = 100) -> DataFrame:
    """Pickup locations with more than ``threshold`` yellow trips in ``month``."""
    start, end = _month_range(month)
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID", "tpep_pickup_datetime"])
    counts = (y.where(_between("tpep_pickup_datetime", start, end))
              .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count")))
    return counts.where(F.col("trip_count") > threshold)


BUSY_ZONES_HAVING_SQL = """
SELECT PULocationID, count(*) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND tpep_pickup_datetime < TIMESTAMP '2024-12-01'
GROUP BY PULocationID HAVING count(*) > 100
"""


def revenue_growth_yoy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue per pickup location with the same month a year earlier and the growth."""
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID", "tpep_pickup_datetime", "total_amount"])
    monthly = (y.where(F.col("tpep_pickup_datetime").isNotNull())
               .groupBy("PULocationID", month_start("tpep_pickup_datetime").alias("month"))
               .agg(money_sum("total_amount").alias("revenue")))
    grown = period_growth(monthly, ["PULocationID"], "month", "revenue", lag_months=12)
    return grown.select("PULocationID", "month", "revenue", "prior_revenue", "growth")


REVENUE_GROWTH_YOY_SQL = """
WITH m AS (
  SELECT PULocationID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
         CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS revenue
  FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.PULocationID, a.month, a.revenue, b.revenue AS prior_revenue,
  CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON a.PULocationID IS NOT DISTINCT FROM b.PULocationID
  AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""


def moving_average_daily_trips_job(spark: SparkSession, sf_dir: str, n: int = 7) -> DataFrame:
    """Trips per pickup date and the trailing mean over ``n`` rows.  The
    window runs over one row per day (a calendar-bounded set), not trips."""
    y = read_source(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime"])
    daily = (y.where(F.col("tpep_pickup_datetime").isNotNull())
             .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips")))
    return moving_average(daily, [], "pickup_date", "trips", n, "avg_7")


MOVING_AVERAGE_DAILY_TRIPS_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pickup_date, trips, avg(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7
FROM d
"""


def trips_on_day_job(spark: SparkSession, sf_dir: str, day: str = "2024-11-15") -> DataFrame:
    """Yellow trips starting on ``day``."""
    start, end = _day_range(day)
    y = read_source(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime"])
    return y.where(_between("tpep_pickup_datetime", start, end)).agg(F.count(F.lit(1)).alias("trip_count"))


TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-15' AND tpep_pickup_datetime < TIMESTAMP '2024-11-16'
"""


def longest_trip_hours_job(spark: SparkSession, sf_dir: str, month: str = "2024-11") -> DataFrame:
    """Longest yellow trip of ``month``, in hours."""
    start, end = _month_range(month)
    y = read_source(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return (y.where(_between("tpep_pickup_datetime", start, end) & F.col("tpep_dropoff_datetime").isNotNull())
            .agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("max_hours")))


LONGEST_TRIP_HOURS_SQL = """
SELECT max(CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS DOUBLE) / 3600.0) AS max_hours
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND tpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND tpep_dropoff_datetime IS NOT NULL
"""


def least_frequent_zones_job(spark: SparkSession, sf_dir: str, month: str = "2024-11", k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with the fewest yellow trips in ``month``."""
    start, end = _month_range(month)
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID", "tpep_pickup_datetime"])
    per_loc = (y.where(_between("tpep_pickup_datetime", start, end))
               .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count")))
    zones = read_source(spark, sf_dir, "taxi_zones", ["locationid", "zone"])
    named = join_lookup(per_loc, zones, F.col("PULocationID") == F.col("locationid"), "inner")
    per_zone = named.groupBy("zone").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    return top_k(per_zone, [F.asc("trip_count"), F.asc_nulls_last("zone")], k)


LEAST_FREQUENT_ZONES_SQL = """
WITH z AS (
  SELECT t.zone, count(*) AS trip_count FROM yellow_trips y JOIN taxi_zones t ON y.PULocationID = t.locationid
  WHERE y.tpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND y.tpep_pickup_datetime < TIMESTAMP '2024-12-01'
  GROUP BY t.zone)
SELECT CAST(row_number() OVER (ORDER BY trip_count, zone NULLS LAST) AS INTEGER) AS position, zone, trip_count
FROM z ORDER BY position LIMIT 5
"""


def zero_fare_count_job(spark: SparkSession, sf_dir: str, start: str = "2024-01-01",
                        end: str = "2024-07-01") -> DataFrame:
    """All yellow trips and zero-fare trips picked up in [start, end)."""
    y = read_source(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime", "fare_amount"])
    return (y.where(_between("tpep_pickup_datetime", dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips")))


ZERO_FARE_COUNT_SQL = """
SELECT count(*) AS row_count, count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
"""


def distinct_pickup_zones_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and exact number of distinct pickup locations of the yellow trips."""
    y = read_source(spark, sf_dir, "yellow_trips", ["PULocationID"])
    return y.agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


DISTINCT_PICKUP_ZONES_SQL = """
SELECT count(*) AS row_count, count(DISTINCT PULocationID) AS distinct_pickup_locations FROM yellow_trips
"""


def distinct_vendors_in_range(trips: DataFrame, first: dt.date, last: dt.date,
                              partition_col: str | None = None) -> DataFrame:
    """Distinct vendors among trips picked up from ``first`` to ``last``
    (both included).  On a copy partitioned by pickup date the predicate is
    also put on the partition column, so only those folders are listed."""
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    cond = _between("tpep_pickup_datetime", lo, hi)
    if partition_col:
        cond = cond & F.col(partition_col).between(F.lit(first), F.lit(last))
    return trips.where(cond).select("VendorID").distinct()


def distinct_vendors_in_range_job(spark: SparkSession, sf_dir: str, first: str = "2024-03-01",
                                  last: str = "2024-03-15") -> DataFrame:
    """Query the raw files in place through an external table."""
    trips = external_table(spark, "yellow_trips_external", "parquet", f"{sf_dir.rstrip('/')}/yellow_trips.parquet")
    return distinct_vendors_in_range(trips, dt.date.fromisoformat(first), dt.date.fromisoformat(last))


DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""


# ------------------------------------------------------------- green reports

def short_trip_counts_job(spark: SparkSession, sf_dir: str, month: str = "2024-11") -> DataFrame:
    """Green trips of ``month`` covering at most one mile."""
    start, end = _month_range(month)
    g = read_source(spark, sf_dir, "green_trips", ["lpep_pickup_datetime", "trip_distance"])
    return (g.where(_between("lpep_pickup_datetime", start, end) & (F.col("trip_distance") <= 1))
            .agg(F.count(F.lit(1)).alias("trip_count")))


SHORT_TRIP_COUNTS_SQL = """
SELECT count(*) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""


def longest_trip_day_job(spark: SparkSession, sf_dir: str, month: str = "2024-11") -> DataFrame:
    """Pickup date of the longest green trip under 100 miles in ``month``."""
    start, end = _month_range(month)
    g = read_source(spark, sf_dir, "green_trips", ["lpep_pickup_datetime", "trip_distance"])
    cand = g.where(_between("lpep_pickup_datetime", start, end) & (F.col("trip_distance") < 100))
    return top_k(cand.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance"),
                 [F.desc("trip_distance"), F.asc("pickup_date")], 1, position=None)


LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance < 100
ORDER BY trip_distance DESC, pickup_date LIMIT 1
"""


def top_pickup_zone_on_day_job(spark: SparkSession, sf_dir: str, day: str = "2024-11-18") -> DataFrame:
    """Sum per location first, pick the top one, then name it."""
    start, end = _day_range(day)
    g = read_source(spark, sf_dir, "green_trips", ["PULocationID", "lpep_pickup_datetime", "total_amount"])
    per_loc = (g.where(_between("lpep_pickup_datetime", start, end))
               .groupBy(F.col("PULocationID").alias("pickup_location_id"))
               .agg(money_sum("total_amount").alias("total_amount")))
    best = top_k(per_loc, [F.desc_nulls_last("total_amount"), F.asc_nulls_last("pickup_location_id")], 1,
                 position=None)
    zones = read_source(spark, sf_dir, "taxi_zones", ["locationid", "zone"])
    named = join_lookup(best, zones, F.col("pickup_location_id") == F.col("locationid"), "left")
    return named.select("pickup_location_id", "zone", "total_amount")


TOP_PICKUP_ZONE_ON_DAY_SQL = """
WITH s AS (
  SELECT PULocationID AS pickup_location_id, CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS total_amount
  FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-18' AND lpep_pickup_datetime < TIMESTAMP '2024-11-19'
  GROUP BY 1 ORDER BY total_amount DESC NULLS LAST, pickup_location_id NULLS LAST LIMIT 1)
SELECT s.pickup_location_id, z.zone, s.total_amount FROM s LEFT JOIN taxi_zones z ON s.pickup_location_id = z.locationid
"""

DEFAULT_TIP_ZONE = "Sable Commons"


def top_tip_destination_job(spark: SparkSession, sf_dir: str, month: str = "2024-11",
                            zone: str = DEFAULT_TIP_ZONE) -> DataFrame:
    """Drop-off zone of the largest tip among green trips picked up in ``zone`` during ``month``."""
    start, end = _month_range(month)
    g = read_source(spark, sf_dir, "green_trips",
                    ["PULocationID", "DOLocationID", "lpep_pickup_datetime", "tip_amount"])
    zones = read_source(spark, sf_dir, "taxi_zones", ["locationid", "zone"])
    origin = zones.where(F.col("zone") == zone).select(F.col("locationid").alias("__pu"))
    dest = zones.select(F.col("locationid").alias("__do"), F.col("zone").alias("dropoff_zone"))
    trips = g.where(_between("lpep_pickup_datetime", start, end))
    trips = join_lookup(trips, origin, F.col("PULocationID") == F.col("__pu"), "inner")
    trips = join_lookup(trips, dest, F.col("DOLocationID") == F.col("__do"), "inner")
    best = trips.where(F.col("tip_amount").isNotNull()).select("dropoff_zone", F.col("tip_amount").alias("max_tip"))
    return top_k(best, [F.desc("max_tip"), F.asc_nulls_last("dropoff_zone")], 1, position=None)


TOP_TIP_DESTINATION_SQL = """
SELECT d.zone AS dropoff_zone, g.tip_amount AS max_tip
FROM green_trips g JOIN taxi_zones p ON g.PULocationID = p.locationid JOIN taxi_zones d ON g.DOLocationID = d.locationid
WHERE p.zone = 'Sable Commons' AND g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01'
  AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01' AND g.tip_amount IS NOT NULL
ORDER BY max_tip DESC, dropoff_zone NULLS LAST LIMIT 1
"""


# ----------------------------------------------------------- mart queries

def trips_in_period(mart: DataFrame, service_type: str, start: dt.date, end: dt.date) -> DataFrame:
    sel = mart.where((F.col("service_type") == service_type) & (F.col("revenue_month") >= ts_lit(start))
                     & (F.col("revenue_month") < ts_lit(end)))
    return sel.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("total_trips"))


def trips_in_period_job(spark: SparkSession, sf_dir: str, service_type: str = "Green",
                        start: str = "2024-10-01", end: str = "2024-11-01") -> DataFrame:
    """Trips of one service over a range of months, from the mart."""
    return trips_in_period(stored_mart(spark, sf_dir), service_type,
                           dt.date.fromisoformat(start), dt.date.fromisoformat(end))


TRIPS_IN_PERIOD_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS total_trips FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month >= DATE '2024-10-01' AND revenue_month < DATE '2024-11-01'
"""


def top_revenue_zone(mart: DataFrame, service_type: str, year: int) -> DataFrame:
    sel = mart.where((F.col("service_type") == service_type) & (F.year("revenue_month") == year))
    per_zone = sel.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"))
    return top_k(per_zone, [F.desc("revenue"), F.asc("pickup_zone")], 1, position=None)


def top_revenue_zone_job(spark: SparkSession, sf_dir: str, service_type: str = "Green",
                         year: int = 2024) -> DataFrame:
    """Pickup zone with the highest yearly revenue of a service, from the mart."""
    return top_revenue_zone(stored_mart(spark, sf_dir), service_type, year)


TOP_REVENUE_ZONE_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND year(revenue_month) = 2024
GROUP BY pickup_zone ORDER BY revenue DESC, pickup_zone LIMIT 1
"""


# --------------------------------------------------------- service counts

def shard_row_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per service and pickup month plus a grand total, in one
    grouping-sets aggregate over both feeds."""
    y = read_source(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime"])
    g = read_source(spark, sf_dir, "green_trips", ["lpep_pickup_datetime"])
    both = (y.select(F.lit("yellow").alias("service"), month_start("tpep_pickup_datetime").alias("pickup_month"))
            .unionByName(g.select(F.lit("green").alias("service"),
                                  month_start("lpep_pickup_datetime").alias("pickup_month"))))
    both.createOrReplaceTempView("__shard_rows")
    return spark.sql("""
        SELECT service, pickup_month, grouping(service) = 1 AS is_total, count(*) AS row_count
        FROM __shard_rows GROUP BY GROUPING SETS ((service, pickup_month), ())""")


SHARD_ROW_COUNTS_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month FROM yellow_trips
  UNION ALL SELECT 'green', CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) FROM green_trips)
SELECT service, pickup_month, grouping(service) = 1 AS is_total, count(*) AS row_count
FROM t GROUP BY GROUPING SETS ((service, pickup_month), ())
"""


# ------------------------------------------------------------ for-hire bases

def fhv_trips_by_base_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly for-hire trips per dispatching base.  Base codes arrive in
    mixed case with stray blanks, so they are trimmed and upper-cased
    (rows without a base are left out); shared rides are those flagged 1;
    the active span runs from the first to the last pickup day of the
    month, both included."""
    f = read_source(spark, sf_dir, "fhv_trips", ["dispatching_base_num", "pickup_datetime", "SR_Flag"])
    base = F.upper(F.regexp_replace(F.col("dispatching_base_num"), r"^\s+|\s+$", ""))
    rows = (f.where(F.col("dispatching_base_num").isNotNull() & F.col("pickup_datetime").isNotNull())
            .select(base.alias("dispatching_base"), month_start("pickup_datetime").alias("pickup_month"),
                    F.to_date("pickup_datetime").alias("pickup_day"), "SR_Flag"))
    return (rows.groupBy("dispatching_base", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"),
                 F.count_distinct("pickup_day").alias("active_days"),
                 (F.datediff(F.max("pickup_day"), F.min("pickup_day")) + 1).alias("span_days")))


FHV_TRIPS_BY_BASE_SQL = r"""
WITH r AS (
  SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS dispatching_base,
         CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         CAST(pickup_datetime AS DATE) AS pickup_day, SR_Flag
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL)
SELECT dispatching_base, pickup_month, count(*) AS trips, count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips,
       count(DISTINCT pickup_day) AS active_days,
       CAST(date_diff('day', min(pickup_day), max(pickup_day)) + 1 AS INTEGER) AS span_days
FROM r GROUP BY 1, 2
"""
