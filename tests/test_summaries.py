"""Estimates from sketches lie within their stated errors of the exact answers."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.plans import summaries


def test_range_estimates_are_close_to_the_trips(spark, sf_dir, duck_sf):
    empty = (dt.date(1999, 1, 1), dt.date(1999, 1, 31))
    rows = summaries.trip_range_estimates_job(spark, sf_dir, [*summaries.calendar_ranges(2024), empty]).collect()
    assert len(rows) == 18
    for r in rows:
        days = f"CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '{r.first_day}' AND DATE '{r.last_day}'"
        trips, routes, fares = duck_sf.sql(f"""
            SELECT count(*), count(DISTINCT (PULocationID, DOLocationID)) FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
                   list(fare_amount ORDER BY fare_amount) FILTER (WHERE fare_amount IS NOT NULL) FROM yellow_trips WHERE {days}""").fetchall()[0]
        assert r.trips == trips
        assert abs(r.distinct_routes - routes) <= 0.05 * routes
        for rank, fare in ((0.5, r.median_fare), (0.9, r.p90_fare)):
            if not fares:
                assert fare is None
                continue
            low = sum(x < fare for x in fares) / len(fares)
            high = sum(x <= fare for x in fares) / len(fares)
            slack = max(0.02, 1 / len(fares))
            assert low - slack <= rank <= high + slack


def test_frequent_routes_within_bounded_counters(spark):
    # One route holds a tenth of the trips, twenty hold a hundredth each, the others are all different.
    trips = spark.range(100_000).selectExpr(
        "CASE WHEN id % 10 = 0 THEN 1 WHEN id % 10 < 3 THEN 2 + id DIV 10 % 20 ELSE id + 100 END AS pickup_location_id", "5L AS dropoff_location_id").repartition(7)
    rows = {(r.pickup_location_id, r.dropoff_location_id): r.trips for r in summaries.frequent_routes(trips, one_in=200, tracked=4000).collect()}
    assert set(rows) == {(i, 5) for i in range(1, 22)}
    assert rows[1, 5] == pytest.approx(10_000, abs=125)
    assert all(n == pytest.approx(1000, abs=125) for k, n in rows.items() if k != (1, 5))


def test_frequent_routes_of_the_feeds(spark, sf_dir, duck_sf):
    exact = {(a, b): n for a, b, n in duck_sf.sql("""
        SELECT p, d, count(*) FROM (SELECT PULocationID AS p, DOLocationID AS d FROM yellow_trips UNION ALL SELECT PULocationID, DOLocationID FROM green_trips
        UNION ALL SELECT PUlocationID, DOlocationID FROM fhv_trips) WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2""").fetchall()}
    total = sum(exact.values())
    rows = summaries.frequent_routes_job(spark, sf_dir).collect()
    found = {(r.pickup_location_id, r.dropoff_location_id): r.trips for r in rows}
    assert len(found) == len(rows)
    assert {k for k, n in exact.items() if n >= total / 1000} <= set(found) <= {k for k, n in exact.items() if n >= 0.9 * total / 1000}
    assert all(abs(n - exact[k]) <= total / 10_000 for k, n in found.items())
