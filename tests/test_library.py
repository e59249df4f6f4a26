"""Library functions not covered by a registered job."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fareline.operators.aggregates import average_by, count_by, filter_groups, top_by_count, top_by_sum
from fareline.operators.nested import normalize_columns, row_id, split_child_tables
from fareline.sinks.tables import day_partitions
from fareline.sources.files import load_seed, sql_over_views


def test_seed_keeps_na_text_and_sql_over_views(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    # A made-up three-row zone lookup for the test.
    with open(f"{folder}/zones.csv", "w") as fh:
        fh.write("locationid,borough,zone\n1,EWR,Newark Airport\n264,Unknown,\n265,Unknown,NA\n")
    zones = load_seed(spark, f"{folder}/zones.csv", "locationid int, borough string, zone string")
    rows = {r.locationid: r.zone for r in zones.collect()}
    assert rows == {1: "Newark Airport", 264: None, 265: "NA"}
    out = sql_over_views(spark, "SELECT count(*) AS n FROM z WHERE borough = 'Unknown'", z=zones)
    assert out.first().n == 2


def test_counts_averages_and_top_lists(spark):
    df = spark.createDataFrame([("cash", 1, 10.0), ("card", 1, 20.0), ("card", 2, 30.0), (None, None, 5.0)],
                               "payment string, passengers int, fare double")
    assert [(r.payment, r.trip_count) for r in count_by(df, ["payment"]).collect()] == [
        ("card", 2), ("cash", 1), (None, 1)]
    avg = {r.passengers: (r.trips, r.avg_fare) for r in average_by(df, ["passengers"], "fare").collect()}
    assert avg == {1: (2, 15.0), 2: (1, 30.0), None: (1, 5.0)}
    assert top_by_count(df, "payment", 1).first().payment == "card"
    assert top_by_sum(df, "payment", "fare", 1).first().total_fare == 50.0
    busy = filter_groups(df, ["payment"], [F.count(F.lit(1)).alias("n")], F.col("n") > 1)
    assert [r.payment for r in busy.collect()] == ["card"]


def test_normalize_flattens_and_snake_cases(spark):
    df = spark.createDataFrame([(1, (2, (3,)))], "TripID int, Pickup struct<ZoneID:int, Geo:struct<LatE6:int>>")
    assert normalize_columns(df).columns == ["trip_id", "pickup__zone_id", "pickup__geo__lat_e6"]


def test_child_tables_recurse_into_nested_lists(spark):
    # Made-up nested documents: authors with books with editions.
    df = spark.createDataFrame(
        [("a1", [("b1", [("e1",), ("e2",)]), ("b2", [])])],
        "key string, books array<struct<title:string, editions:array<struct<isbn:string>>>>",
    ).withColumn("_row_id", row_id("key"))
    tables = split_child_tables(df, "authors")
    assert set(tables) == {"authors", "authors__books", "authors__books__editions"}
    books = tables["authors__books"].collect()
    assert sorted((r._list_idx, r.title) for r in books) == [(0, "b1"), (1, "b2")]
    editions = tables["authors__books__editions"].join(
        tables["authors__books"].select(F.col("_row_id").alias("_parent_id"), "title"), "_parent_id")
    assert sorted((r.title, r._list_idx, r.isbn) for r in editions.collect()) == [("b1", 0, "e1"), ("b1", 1, "e2")]


def test_day_partitions_cover_half_open_interval():
    assert day_partitions(dt.datetime(2024, 1, 30, 12), dt.datetime(2024, 2, 1)) == [
        (dt.date(2024, 1, 30),), (dt.date(2024, 1, 31),)]
    assert day_partitions(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1)) == [(dt.date(2024, 1, 1),)]
