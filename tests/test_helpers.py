"""Smaller helpers: splits, stream start position, high-water marks,
exports, views, individual checks, freshness and the page fetcher."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from fareline.ml.features import split_data
from fareline.plans.interval import freshness
from fareline.sinks.tables import export_tables, materialize_view, newer_than_target, replace_table
from fareline.sources.api import fetch_pages
from fareline.streaming.messages import MESSAGE_SCHEMA, message_stream

T = dt.datetime


def test_split_methods(spark):
    df = spark.range(1000).withColumn("flag", F.col("id") % 10 == 0)
    seq = split_data(df, "sequential", 0.2, order_col="id")
    assert seq.where("split = 'eval'").agg(F.min("id")).first()[0] >= 790
    assert 180 <= seq.where("split = 'eval'").count() <= 220
    assert split_data(df, "custom", custom_col="flag").where("split = 'eval'").count() == 100
    assert split_data(df, "none").where("split = 'eval'").count() == 0
    rnd = split_data(df, "random", 0.2).where("split = 'eval'").count()
    assert 130 <= rnd <= 270


def test_newer_than_target(spark):
    path = tempfile.mkdtemp(prefix="t-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(T(2024, 1, 1),), (T(2024, 1, 2),), (T(2024, 1, 3),)], "ts timestamp_ntz")
    assert newer_than_target(spark, path, df, "ts").count() == 3
    replace_table(df.where(F.col("ts") <= F.lit("2024-01-02").cast("timestamp_ntz")), path)
    assert [r.ts for r in newer_than_target(spark, path, df, "ts").collect()] == [T(2024, 1, 3)]


def test_export_and_view(spark):
    root = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    export_tables({"a": spark.range(3), "b": spark.range(2)}, root)
    assert spark.read.parquet(f"{root}/a").count() == 3 and spark.read.parquet(f"{root}/b").count() == 2
    view = materialize_view(spark.range(5), "five_rows")
    assert spark.sql("SELECT count(*) FROM five_rows").first()[0] == 5 and view.count() == 5


def test_freshness_levels(spark):
    now = T(2025, 1, 3, 0, 0)
    a = spark.createDataFrame([(T(2025, 1, 2, 12),)], "ts timestamp_ntz")
    b = spark.createDataFrame([(T(2025, 1, 1, 12),)], "ts timestamp_ntz")
    c = spark.createDataFrame([(T(2024, 12, 30),)], "ts timestamp_ntz")
    d = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    got = {r.source: (r.age_hours, r.status) for r in
           freshness([("a", a, "ts"), ("b", b, "ts"), ("c", c, "ts"), ("d", d, "ts")], now).collect()}
    assert got == {"a": (12.0, "pass"), "b": (36.0, "warn"), "c": (96.0, "error"), "d": (None, "error")}


def _page(folder):
    def fetch(page: int) -> str:
        path = os.path.join(folder, f"page-{page}.json")
        return open(path).read() if os.path.exists(path) else "[]"
    return fetch


def test_fetch_pages_stops_at_first_empty_page(spark):
    folder = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    # Made-up API pages: three full pages, then nothing.
    for p in range(1, 4):
        with open(os.path.join(folder, f"page-{p}.json"), "w") as fh:
            json.dump([{"id": p * 10 + i} for i in range(3)], fh)
    start = time.time()
    pages = fetch_pages(spark, _page(folder), wave=2)
    assert sorted(r.page_number for r in pages.collect()) == [1, 2, 3]
    assert time.time() - start < 120


def test_multiclass_and_boosted_classifiers(spark, sf_dir):
    from fareline.ml.classification import boosted_classifier_pipeline, logistic_pipeline

    y = spark.read.parquet(f"{sf_dir}/yellow_trips.parquet").where("payment_type IN (1, 2, 3)")
    rows = y.select((F.col("payment_type") - 1).cast("double").alias("label"), "fare_amount", "tip_amount",
                    F.col("PULocationID").cast("string").alias("zone"))
    multi = logistic_pipeline(["fare_amount", "tip_amount"], ["zone"]).fit(rows)
    assert multi.stages[-1].numClasses == 3
    acc = multi.transform(rows).where("prediction = label").count() / rows.count()
    assert acc > 0.5
    binary = rows.where("label < 2")
    gbt = boosted_classifier_pipeline(["fare_amount", "tip_amount"]).fit(binary)
    assert gbt.transform(binary).where("prediction = label").count() / binary.count() > 0.8


def test_rides_payloads_round_trip(spark, sf_dir):
    from fareline.streaming.messages import RIDES_SCHEMA, rides_payloads

    y = spark.read.parquet(f"{sf_dir}/yellow_trips.parquet").limit(50)
    back = rides_payloads(y).select(F.from_json(F.decode("value", "UTF-8"), RIDES_SCHEMA).alias("m")).select("m.*")
    got = sorted((r.PULocationID, r.tpep_pickup_datetime) for r in back.collect())
    want = sorted((r.PULocationID, int(r.tpep_pickup_datetime.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
                   if r.tpep_pickup_datetime else None) for r in y.collect())
    assert got == want
