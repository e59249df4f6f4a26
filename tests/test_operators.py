"""Edge cases of the generic operators on small tables built in the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fareline.functions.codes import snake_case, surrogate_key
from fareline.functions.timefns import duration_minutes, ts_lit
from fareline.operators.aggregates import exact_median, share_where
from fareline.operators.dedup import keep_first, keep_latest
from fareline.operators.joins import lookup_with_default
from fareline.sources.files import align_by_name

T = dt.datetime


def test_keep_first_earliest_dropoff_null_last(spark):
    rows = [(1, T(2024, 1, 1, 10), T(2024, 1, 1, 10, 20), 5.0),
            (1, T(2024, 1, 1, 10), T(2024, 1, 1, 10, 10), 6.0),
            (1, T(2024, 1, 1, 10), None, 7.0),
            (None, None, None, 1.0), (None, None, T(2024, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "v int, pickup timestamp_ntz, dropoff timestamp_ntz, fare double")
    got = {(r.v, r.fare) for r in keep_first(df, ["v", "pickup"], ["dropoff"]).collect()}
    assert got == {(1, 6.0), (None, 2.0)}


def test_keep_latest_extraction_wins(spark):
    rows = [("a", 10.0, T(2024, 3, 3)), ("a", 10.0, T(2024, 3, 10)), ("a", 11.0, T(2024, 3, 3)),
            ("b", 1.0, None), ("b", 1.0, T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "k string, fare double, at timestamp_ntz")
    got = sorted((r.k, r.fare, r.at) for r in keep_latest(df, ["k", "fare"], ["at"]).collect())
    assert got == [("a", 10.0, T(2024, 3, 10)), ("a", 11.0, T(2024, 3, 3)), ("b", 1.0, T(2024, 1, 1))]


def test_lookup_with_default(spark):
    facts = spark.createDataFrame([(None,), (1,), (9,)], "payment_type int")
    dim = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type int, description string")
    got = sorted((r.payment_type, r.description)
                 for r in lookup_with_default(facts, dim, "payment_type", "payment_type", "description").collect())
    assert got == [(0, "Unknown"), (1, "Credit card"), (9, "Unknown")]


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 1)),
                                (T(2024, 1, 1, 10, 5), T(2024, 1, 1, 10, 1)), (None, T(2024, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(duration_minutes("a", "b").alias("d")).collect()] == [1, -4, None]


def test_surrogate_key_nulls_equal_and_keys_distinct(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, 1), (1, 2)], "a int, b int")
    ids = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3


def test_share_where_empty_is_null(spark):
    empty = spark.createDataFrame([], "payment_type string")
    assert share_where(empty, F.col("payment_type") == "Credit", "pct").first()[0] is None


def test_align_by_name_fills_and_widens(spark):
    a = spark.createDataFrame([(1, 2.5)], "VendorID long, fare double")
    b = spark.createDataFrame([(3.0, "x")], "vendorid double, flag string")
    rows = align_by_name([a, b]).orderBy("flag").collect()
    assert [tuple(r) for r in rows] == [(1.0, 2.5, None), (3.0, None, "x")]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median_matches_python(spark, n):
    random.seed(n)
    values = [round(random.gauss(0, 10), 3) for _ in range(n)] + [1.5] * (n // 3)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_median(df, "v") == pytest.approx(statistics.median(values), abs=0)
    # A tiny collect limit forces the narrowing passes and the sort path.
    assert exact_median(df, "v", max_collect=5) == pytest.approx(statistics.median(values), abs=0)


def test_snake_case_names():
    assert [snake_case(n) for n in ["Trip_Pickup_DateTime", "PULocationID", "VendorID", "Tip_Amt",
                                    "RatecodeID", "store_and_fwd_flag"]] == [
        "trip_pickup_date_time", "pu_location_id", "vendor_id", "tip_amt", "ratecode_id", "store_and_fwd_flag"]


def test_timestamp_literals_ignore_local_zone(spark):
    row = spark.range(1).select(ts_lit(T(2024, 3, 5)).alias("w"),
                                ts_lit(T(2024, 3, 5, tzinfo=dt.timezone.utc)).alias("i")).first()
    assert row.w == T(2024, 3, 5) and str(spark.range(1).select(
        F.date_format(ts_lit(T(2024, 3, 5, tzinfo=dt.timezone.utc)), "yyyy-MM-dd HH:mm")).first()[0]) == "2024-03-05 00:00"


def test_messages_are_single_complete_objects(spark):
    """Payloads are made up for the test, some broken on purpose."""
    from fareline.streaming.messages import well_formed

    good = ['{"a":1}', '\n {"a":{"b":[1,2]}}\n', "{}", '{"a":"NaN"}']
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":', '{"a":NaN}', "NaN", "[1]", "", None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "payload string").select(well_formed().alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True] * len(good) + [False] * len(bad)


def test_pages_after_an_empty_one_count(spark):
    from fareline.sources.api import page_records

    pages = spark.createDataFrame([(1, '[{"a":1}]'), (2, "[]"), (3, '[{"a":2},{"a":3}]')], "page_number long, body string")
    assert sorted((r["page_number"], r["position"]) for r in page_records(pages).collect()) == [(1, 0), (3, 0), (3, 1)]
