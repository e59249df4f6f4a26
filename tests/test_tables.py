"""Stored-table writes: interval replacement, keyed merges, partition
rewrites, incremental fact loads and layouts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from fareline.plans import interval, warehouse
from fareline.sinks.tables import (
    is_built_from, merge_by_key, old_builds, overwrite_listed_partitions, read_table, replace_interval, replace_keys, replace_table,
)
from fareline.sources.files import read_source

T = dt.datetime
SCHEMA = "ts timestamp_ntz, k int, v double"


def _folder():
    return tempfile.mkdtemp(prefix="table-", dir="/tmp")


def _rows(df):
    return sorted((r.ts, r.k, r.v) for r in df.select("ts", "k", "v").collect())


def test_replace_interval_bounds_rerun_and_empty(spark):
    path = _folder() + "/t"
    first = spark.createDataFrame([(T(2024, 1, 1, 5), 1, 1.0), (T(2024, 1, 2, 0), 2, 2.0), (T(2024, 1, 3, 9), 3, 3.0)],
                                  SCHEMA).withColumn("day", F.to_date("ts"))
    replace_table(first, path, ["day"])
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/day=2024-01-03/*.parquet")}
    batch = spark.createDataFrame([(T(2024, 1, 1, 0), 4, 4.0), (T(2024, 1, 2, 0), 5, 5.0)], SCHEMA) \
        .withColumn("day", F.to_date("ts"))
    start, end = T(2024, 1, 1), T(2024, 1, 2)
    for _ in range(2):  # a rerun changes nothing
        replace_interval(spark, path, batch, "ts", start, end, "day")
        # A row exactly at the end bound is outside [start, end).
        assert _rows(read_table(spark, path)) == [(T(2024, 1, 1, 0), 4, 4.0), (T(2024, 1, 2, 0), 2, 2.0),
                                                  (T(2024, 1, 3, 9), 3, 3.0)]
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/day=2024-01-03/*.parquet")} == before
    empty = batch.limit(0)
    replace_interval(spark, path, empty, "ts", T(2024, 1, 3), T(2024, 1, 4), "day")
    assert _rows(read_table(spark, path)) == [(T(2024, 1, 1, 0), 4, 4.0), (T(2024, 1, 2, 0), 2, 2.0)]


def test_replace_keys_deletes_then_inserts_repeats(spark):
    path = _folder() + "/t"
    target = spark.createDataFrame([(T(2024, 1, 1), 1, 1.0), (T(2024, 1, 1), 1, 1.5), (T(2024, 2, 1), 2, 2.0),
                                    (T(2024, 3, 1), 3, 3.0)], SCHEMA).withColumn("m", F.trunc(F.to_date("ts"), "month"))
    replace_table(target, path, ["m"])
    # Key 1 moves to March; key 2 repeats in the batch.
    batch = spark.createDataFrame([(T(2024, 3, 9), 1, 9.0), (T(2024, 2, 1), 2, 7.0), (T(2024, 2, 1), 2, 7.0)],
                                  SCHEMA).withColumn("m", F.trunc(F.to_date("ts"), "month"))
    replace_keys(spark, path, batch, ["k"], ["m"])
    assert _rows(read_table(spark, path)) == [(T(2024, 2, 1), 2, 7.0), (T(2024, 2, 1), 2, 7.0),
                                              (T(2024, 3, 1), 3, 3.0), (T(2024, 3, 9), 1, 9.0)]
    # January lost its only key: that partition is now empty.
    assert read_table(spark, path).where(F.col("m") == dt.date(2024, 1, 1)).count() == 0


def test_merge_by_key_upserts_with_null_keys(spark):
    path = _folder() + "/t"
    schema = "k int, v double, p int"
    replace_table(spark.createDataFrame([(None, 1.0, 0), (1, 1.0, 0)], schema), path, ["p"])
    merge_by_key(spark, path, spark.createDataFrame([(None, 2.0, 0), (2, 2.0, 0)], schema), ["k"], ["p"])
    assert sorted((r.k or -1, r.v) for r in read_table(spark, path).collect()) == [(-1, 2.0), (1, 1.0), (2, 2.0)]


def test_overwrite_listed_partitions_empties_listed_only(spark):
    path = _folder() + "/t"
    schema = "s string, m int, v int"
    replace_table(spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 3)], schema), path, ["s", "m"])
    overwrite_listed_partitions(spark, path, spark.createDataFrame([("a", 2, 9)], schema), ["s", "m"],
                                [("a", 1), ("a", 2)])
    assert sorted(tuple(r) for r in read_table(spark, path).select("s", "m", "v").collect()) == [("a", 2, 9), ("b", 1, 3)]


def test_incremental_fact_keeps_only_strictly_newer(spark):
    path = _folder() + "/fact"
    fact = spark.createDataFrame([("a", T(2024, 1, 1)), ("b", T(2024, 1, 5)), ("c", T(2024, 1, 5)), ("d", T(2024, 1, 9))],
                                 "trip_id string, pickup_datetime timestamp_ntz")
    replace_table(fact.where(F.col("trip_id").isin("a", "b")).withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "month")),
                  path, ["pickup_month"])
    for _ in range(2):
        warehouse.load_fact_incremental(spark, path, fact)
        assert sorted(r.trip_id for r in read_table(spark, path).collect()) == ["a", "b", "d"]


def test_incremental_fact_lookback_merges_late_trips(spark):
    path = _folder() + "/fact"
    stored = spark.createDataFrame([("a", T(2024, 1, 1), 1.0), ("d", T(2024, 1, 9), 1.0)],
                                   "trip_id string, pickup_datetime timestamp_ntz, v double")
    replace_table(stored.withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "month")),
                  path, ["pickup_month"])
    # "c" arrived late; "d" was revised.
    source = spark.createDataFrame([("a", T(2024, 1, 1), 1.0), ("c", T(2024, 1, 8), 3.0), ("d", T(2024, 1, 9), 2.0)],
                                   "trip_id string, pickup_datetime timestamp_ntz, v double")
    warehouse.load_fact_incremental(spark, path, source, lookback=dt.timedelta(days=2))
    assert sorted((r.trip_id, r.v) for r in read_table(spark, path).collect()) == [("a", 1.0), ("c", 3.0), ("d", 2.0)]


def test_empty_target_is_a_first_full_load(spark):
    path = _folder() + "/fact"
    fact = spark.createDataFrame([("a", T(2024, 1, 1)), ("b", None)], "trip_id string, pickup_datetime timestamp_ntz")
    warehouse.load_fact_incremental(spark, path, fact)
    assert read_table(spark, path).count() == 2


def test_schema_drift_unions_by_name(spark):
    folder = _folder()
    spark.createDataFrame([(1, 2.0)], "VendorID long, fare double").write.parquet(folder + "/a")
    spark.createDataFrame([(2.5, "N")], "vendorid double, flag string").write.parquet(folder + "/b")
    from fareline.sources.files import read_parquet_by_name

    rows = sorted(tuple(r) for r in read_parquet_by_name(spark, [folder + "/a", folder + "/b"]).collect())
    assert rows == [(1.0, 2.0, None), (2.5, None, "N")]


def test_staging_rejects_bad_strict_cast(spark):
    raw = spark.createDataFrame([(1, 3_000_000_000)], "VendorID long, RatecodeID long")
    for c in ["tpep_pickup_datetime", "tpep_dropoff_datetime"]:
        raw = raw.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ["passenger_count", "PULocationID", "DOLocationID", "payment_type"]:
        raw = raw.withColumn(c, F.lit(1).cast("long"))
    for c in ["trip_distance", *warehouse.MONEY_COLUMNS]:
        raw = raw.withColumn(c, F.lit(1.0))
    raw = raw.withColumn("store_and_fwd_flag", F.lit("N"))
    try:
        warehouse.stage_yellow(raw).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_green_codes_that_are_not_whole_become_null(spark):
    raw = spark.createDataFrame([(1, 2.5, float("nan"), 1e12, 2.0)],
                                "VendorID long, RatecodeID double, passenger_count double, payment_type double, trip_type double")
    for c in ["lpep_pickup_datetime", "lpep_dropoff_datetime"]:
        raw = raw.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ["PULocationID", "DOLocationID"]:
        raw = raw.withColumn(c, F.lit(7).cast("long"))
    for c in ["trip_distance", *warehouse.MONEY_COLUMNS]:
        raw = raw.withColumn(c, F.lit(1.0005))
    raw = raw.withColumn("store_and_fwd_flag", F.lit(" y"))
    row = warehouse.stage_green(raw).first()
    assert (row.rate_code_id, row.passenger_count, row.payment_type, row.trip_type) == (None, None, None, 2)
    assert str(row.fare_amount) == "1.001" and row.store_and_fwd_flag == " y"


def test_first_runs_on_intervals_without_rows_give_empty_tables(spark, sf_dir):
    landed, payments = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("landed_trips", "payment_lookup"))
    day = dt.datetime(1990, 1, 1)
    staged = interval.stage_interval(spark, landed, payments, _folder(), _folder(), day, day + dt.timedelta(days=1))
    assert staged.count() == 0 and staged.columns == interval.STAGING_COLUMNS
    loaded = interval.backfill(spark, sf_dir, _folder(), [("yellow", "1990-01")], interval.DEFAULT_CLOCK)
    assert loaded.count() == 0 and "pickup_month" in loaded.columns


def test_duplicate_check_passes_when_a_month_was_extracted_twice(spark, sf_dir):
    landed, payments = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("landed_trips", "payment_lookup"))
    report, start = _folder(), dt.datetime(2024, 2, 1)
    interval.stage_interval(spark, landed.unionByName(landed), payments, _folder(), report, start, dt.datetime(2024, 3, 1))
    found = {r["check_name"]: r["status"] for r in spark.read.parquet(report).collect()}
    assert found["trip_key_duplicates"] == "pass"


def test_results_of_an_earlier_run_can_still_be_read(spark, sf_dir):
    from fareline.plans.documents import api_total_tips_job, api_trips_ingest_job
    from fareline.plans.reports import trips_in_period_job
    from fareline.plans.warehouse import monthly_zone_revenue_job

    mart, trips = monthly_zone_revenue_job(spark, sf_dir), api_trips_ingest_job(spark, sf_dir)
    months, tips = trips_in_period_job(spark, sf_dir), api_total_tips_job(spark, sf_dir)
    again = monthly_zone_revenue_job(spark, sf_dir), api_trips_ingest_job(spark, sf_dir)
    assert mart.count() == again[0].count() > 0
    assert trips.count() == again[1].count() > 0
    assert months.first()[0] > 0 and tips.first()[0] > 0


def test_a_refresh_keeps_the_old_build_and_says_what_it_was_made_from(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path, state="one")
    before = read_table(spark, path)
    replace_table(spark.range(5), path, state="two")
    assert (before.count(), read_table(spark, path).count()) == (3, 5)
    assert is_built_from(spark, path, "two") and not is_built_from(spark, path, "one")
    assert len(old_builds(spark, path)) == 1


def test_only_months_with_changed_trips_are_summed_again(spark, sf_dir):
    from fareline.plans import warehouse

    root = tempfile.mkdtemp(prefix="mart-", dir="/tmp")
    fact_path, mart_path = f"{root}/fact", f"{root}/mart"
    fact = warehouse._fact_from_source(spark, sf_dir).cache()
    late = F.coalesce(F.to_date("pickup_datetime") == F.lit(dt.date(2024, 6, 15)), F.lit(False))
    replace_table(warehouse._by_time(fact.where(~late)), fact_path, ["pickup_month"])
    warehouse.refresh_mart(spark, fact_path, mart_path)
    before = set(read_table(spark, mart_path).inputFiles())
    # Most rows of the batch are stored already and touch nothing.
    assert warehouse.merge_changed(spark, fact_path, fact) == [dt.date(2024, 6, 1)]
    warehouse.refresh_mart(spark, fact_path, mart_path, [dt.date(2024, 6, 1)])
    after = set(read_table(spark, mart_path).inputFiles())
    assert before != after and all("revenue_month=2024-06-01" in f for f in before ^ after)
    mart = warehouse.monthly_zone_revenue(fact)
    stored = read_table(spark, mart_path).select(*mart.columns)
    assert stored.exceptAll(mart).count() == mart.exceptAll(stored).count() == 0
    assert warehouse.merge_changed(spark, fact_path, fact) == []


def test_scan_tasks_stay_small_on_large_tables(spark, tmp_path):
    spark.range(6_000_000).select(F.rand(1).alias("x")).coalesce(1).write.parquet(f"{tmp_path}/numbers.parquet")
    few = "spark.sql.files.minPartitionNum"
    spark.conf.set(few, "1")
    try:
        assert read_source(spark, str(tmp_path), "numbers").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(few)


def test_append_with_open_partitions_keeps_every_row(spark, tmp_path):
    from fareline.sinks.tables import OPEN_WRITERS, append_rows

    rows = spark.range(0, 300, 1, 2).selectExpr("id", "id % 5 AS part")
    for limit in (2, 8):
        append_rows(rows, f"{tmp_path}/t{limit}", ["part"], open_partitions=limit)
        found = spark.read.parquet(f"{tmp_path}/t{limit}")
        assert sorted(map(tuple, found.select("id", "part").collect())) == [(i, i % 5) for i in range(300)]
    assert spark.conf.get(OPEN_WRITERS, "0") == "0"
