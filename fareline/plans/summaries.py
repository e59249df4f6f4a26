"""Answers from small summaries instead of the trips.

A summary holds sketches: their size does not grow with the trips they have
seen, and two of them merge into the sketch of both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import table_path
from fareline.sinks.tables import input_state, is_built_from, read_table, replace_table
from fareline.sources.files import read_source, table_file

# 2 ** 14 registers: a standard error of 0.8% for distinct routes.
ROUTE_PRECISION = 14
# Fare ranks are off by half a percent at most times.
FARE_PRECISION = 800


def zone_day_summaries(yellow: DataFrame) -> DataFrame:
    """One row per pickup location and day: trips, a sketch of their routes and one of their fares."""
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                   F.concat_ws(":", F.col("PULocationID").cast("string"), F.col("DOLocationID").cast("string")))
    return (yellow.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(route, ROUTE_PRECISION).alias("routes"),
                 F.count("fare_amount").alias("fares"), F.kll_sketch_agg_double("fare_amount", FARE_PRECISION).alias("fare_sketch")))


def range_estimates(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips, distinct routes and fare percentiles of each range of days, both ends
    included, from the summaries of its days.  A range without trips has 0 of each and no fares."""
    spark = summaries.sparkSession
    known = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    days = summaries.where((F.col("pickup_date") >= min(a for a, _ in ranges)) & (F.col("pickup_date") <= max(b for _, b in ranges)))
    within = F.filter(known, lambda r: (F.col("pickup_date") >= r["first_day"]) & (F.col("pickup_date") <= r["last_day"]))
    merged = (days.select("*", F.explode(within).alias("r")).groupBy("r")
              .agg(F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"), F.sum("fares").alias("fares"),
                   F.kll_merge_agg_double("fare_sketch", FARE_PRECISION).alias("fare_sketch")))

    def fare(rank: float):
        return F.when(F.col("fares") > 0, F.kll_sketch_get_quantile_double("fare_sketch", F.lit(rank)))

    found = merged.select(F.col("r.first_day").alias("_first"), F.col("r.last_day").alias("_last"), "trips", "routes",
                          fare(0.5).alias("median_fare"), fare(0.9).alias("p90_fare"))
    asked = spark.createDataFrame(list(dict.fromkeys(ranges)), "first_day date, last_day date")
    return (asked.join(found, (F.col("first_day") == F.col("_first")) & (F.col("last_day") == F.col("_last")), "left")
            .select("first_day", "last_day", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("routes", F.lit(0)).alias("distinct_routes"),
                    "median_fare", "p90_fare"))


def calendar_ranges(year: int) -> list[tuple[dt.date, dt.date]]:
    """The months of a year, its quarters and the year."""
    firsts = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(firsts[m], firsts[m + n] - dt.timedelta(days=1)) for n in (1, 3, 12) for m in range(0, 12, n)]


def trip_range_estimates_job(spark: SparkSession, sf_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Trips, distinct routes and fare percentiles of ranges of days, answered from stored summaries per zone and day."""
    path = table_path(spark, sf_dir, "zone_day_summaries")
    state = input_state(spark, [table_file(sf_dir, "yellow_trips")])
    if not is_built_from(spark, path, state):
        replace_table(zone_day_summaries(read_source(spark, sf_dir, "yellow_trips")), path, state=state)
    return range_estimates(read_table(spark, path), ranges or calendar_ranges(2024))


def frequent_routes(trips: DataFrame, one_in: int = 1000, tracked: int = 100_000) -> DataFrame:
    """Routes that make up at least one in ``one_in`` of ``trips(pickup_location_id,
    dropoff_location_id)``, with an estimate of their trips.

    Every task keeps counters for at most ``tracked`` routes and merges them with
    those of others.  An estimate is off by less than ``5 / tracked`` of all
    trips, so a route slightly below the limit may appear but none above it is missed."""
    known = trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    route = F.concat_ws(":", F.col("pickup_location_id").cast("string"), F.col("dropoff_location_id").cast("string"))
    most = known.select(route.alias("route")).agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(route, {2 * one_in}, {tracked})").alias("top"))
    ends = F.split("item", ":")
    return (most.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (1 / one_in - 5 / tracked))
            .select(ends[0].cast("bigint").alias("pickup_location_id"), ends[1].cast("bigint").alias("dropoff_location_id"), F.col("count").alias("trips")))


def frequent_routes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Routes with at least a thousandth of all yellow, green and for-hire trips."""
    trips = None
    for name, pickup, dropoff in (("yellow_trips", "PULocationID", "DOLocationID"), ("green_trips", "PULocationID", "DOLocationID"),
                                  ("fhv_trips", "PUlocationID", "DOlocationID")):
        part = read_source(spark, sf_dir, name).select(F.col(pickup).cast("bigint").alias("pickup_location_id"), F.col(dropoff).cast("bigint").alias("dropoff_location_id"))
        trips = part if trips is None else trips.unionByName(part)
    return frequent_routes(trips)
