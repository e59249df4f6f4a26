"""API ingest and nested documents: ids, load history, retries, and the
round-trip laws of nesting and child tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.operators.nested import nest_children, split_child_tables, unnest
from fareline.plans import documents


def test_api_ingest_ids_columns_and_history(spark, sf_dir):
    trips = documents.api_trips_ingest_job(spark, sf_dir)
    assert trips.select("_load_id").distinct().count() == 1
    assert trips.select("_row_id").distinct().count() == trips.count()
    assert not {"rate_code", "store_and_forward", "mta_tax"} & set(trips.columns)
    assert dict(trips.dtypes)["trip_pickup_date_time"] == "timestamp"
    rows = trips.count()
    # The audit job runs its own load, which replaces the stored table.
    audit = documents.load_audit_job(spark, sf_dir).collect()
    assert [(r.table_name, r.row_count) for r in audit] == [("trips", rows)]
    # A second load with another clock keeps the first one in the history.
    _, second, dataset = documents.api_trips(spark, sf_dir, clock=dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    history = spark.read.parquet(f"{dataset}/_loads")
    assert history.select("load_id").distinct().count() >= 2 and second in [r.load_id for r in history.collect()]


def test_latest_good_fetch_wins(spark):
    # Made-up fetch log: page 1 failed, then retried; page 2 fetched twice.
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    fetches = spark.createDataFrame([
        ("trips", 1, t, 503, None),
        ("trips", 1, t + dt.timedelta(seconds=5), 200, '[{"A":1},{"A":2}]'),
        ("trips", 2, t + dt.timedelta(seconds=6), 200, '[{"A":3}]'),
        ("trips", 2, t + dt.timedelta(seconds=9), 200, '[{"A":4}]'),
        ("trips", 3, t + dt.timedelta(seconds=10), 200, "[]"),
        ("trips", 4, t + dt.timedelta(seconds=11), 200, '[{"A":5}]'),
    ], "endpoint string, page_number long, fetched_at timestamp, http_status int, body string")
    from fareline.sources.api import latest_pages, page_records

    recs = sorted(r.record for r in page_records(latest_pages(fetches, "trips")).collect())
    assert recs == ['{"A":1}', '{"A":2}', '{"A":4}', '{"A":5}']


@pytest.mark.parametrize("parts", [1, 3, 64])
def test_nesting_gives_one_sorted_document_per_key(spark, parts):
    rows = [(1, i % 3, float(i)) for i in range(100)] + [(1, None, 2.0), (2, None, None), (2, None, None), (None, 5, 1.0)]
    df = spark.createDataFrame(rows, "k int, a int, b double").repartition(5)
    docs = nest_children(df, ["k"], ["a", "b"], ["a", "b"], parts=parts)
    found = {r.k: [tuple(x) for x in r["items"]] for r in docs.collect()}
    assert docs.count() == len(found) == 3
    for k, items in found.items():
        assert items == sorted(((a, b) for key, a, b in rows if key == k), key=lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or 0))
    assert sorted(map(tuple, unnest(docs, "items", ["k"]).collect()), key=str) == sorted(rows, key=str)


def test_child_tables_rebuild_documents(spark, sf_dir):
    docs = documents.stored_zone_days(spark, sf_dir)
    from fareline.operators.nested import row_id

    keyed = docs.withColumn("_row_id", row_id("PULocationID", "pickup_date"))
    tables = split_child_tables(keyed, "zone_days")
    assert set(tables) == {"zone_days", "zone_days__trips"}
    child = tables["zone_days__trips"]
    rebuilt = child.groupBy("_parent_id").agg(F.array_sort(F.collect_list(F.struct(
        "_list_idx", *documents.TRIP_FIELDS))).alias("items")).select(
        "_parent_id", F.transform("items", lambda x: F.struct(*[x[f].alias(f) for f in documents.TRIP_FIELDS]))
        .alias("trips"))
    original = keyed.select(F.col("_row_id").alias("_parent_id"), "trips")
    assert rebuilt.exceptAll(original).count() == 0 and original.exceptAll(rebuilt).count() == 0
    assert tables["zone_days"].count() == docs.count()
