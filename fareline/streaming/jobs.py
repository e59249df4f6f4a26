"""Streaming jobs over the trip topics.

Each job reads the landed topic files as a stream, keeps its state in a
checkpoint below the shared storage folder, and writes to a sink table:

* append sinks (file sink with its own commit log: exactly once) for
  pass-through rows, closed windows, closed sessions and quarantined
  messages;
* upsert sinks (``foreachBatch`` with a keyed partition rewrite, so a
  retried micro-batch leaves the same rows) for windows revised in place;
  windows that take rides of any age are added up from stored sums.

By default a job processes everything available and stops
(``availableNow``); pass ``trigger="10 seconds"`` to keep it running with a
10-second micro-batch and checkpoint interval.  A running query is named
after its sink (for example ``rides_pass_through``) and can be found in
``spark.streams.active`` to be stopped; restarting it resumes from its
checkpoint.  Event time is an instant
(UTC); watermarks trail the largest event time seen by 5 seconds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StructField, StructType, TimestampType

from fareline.functions.casts import money_sum, money_total
from fareline.functions.timefns import ts_lit
from fareline.operators.windows import sessionize
from fareline.session import table_path
from fareline.sinks.tables import merge_by_key, overwrite_folder, read_table, replace_table, table_exists
from fareline.sources.files import read_source
from fareline.streaming.batches import batch_folder, fold_batches, read_batches, write_batch
from fareline.streaming.messages import (
    bad_messages, green_events, message_stream, read_messages, rides_events,
)

WATERMARK = "5 seconds"
TOPIC_FILES = "trip_messages*.parquet"


def topic_glob(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/{TOPIC_FILES}"


def _paths(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    base = table_path(spark, sf_dir, f"streams/{name}")
    return f"{base}/sink", f"{base}/checkpoint"


def _start(writer, checkpoint: str, trigger: str | None, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run(query: StreamingQuery, trigger: str | None) -> None:
    """Wait for an ``availableNow`` run to finish; continuous runs return
    at once and keep running."""
    if trigger is None:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def append_to_files(stream: DataFrame, sink: str, checkpoint: str, name: str,
                    trigger: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", sink).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, trigger, name)


def upsert_batches(sink: str, keys: Sequence[str], partition_by: Sequence[str]) -> Callable:
    """``foreachBatch`` function that upserts each micro-batch by key; a
    repeated batch rewrites the same rows, so counts never double.  The keys
    must determine the partition, so that a batch reads only those it changes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            merge_by_key(spark, sink, rows, keys, partition_by, key_determines_partition=True)
        finally:
            rows.unpersist()
    return write


def upsert_to_table(stream: DataFrame, sink: str, checkpoint: str, name: str, keys: Sequence[str],
                    partition_by: Sequence[str], trigger: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batches(sink, keys, partition_by))
    return _start(writer, checkpoint, trigger, name)


def _read_sink(spark: SparkSession, sink: str, columns: Sequence[str], stream: DataFrame) -> DataFrame:
    """The sink table; an empty table with the stream's columns while no
    micro-batch has written it yet."""
    if not table_exists(spark, sink):
        return spark.createDataFrame([], StructType([stream.schema[c] for c in columns]))
    return read_table(spark, sink).select(*columns)


# ----------------------------------------------------------------- jobs

def stream_pass_through_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Every well-formed ride, with the epoch-millisecond pickup as an
    instant, appended to a sink table."""
    sink, ckpt = _paths(spark, sf_dir, "rides_pass_through")
    rides = rides_events(message_stream(spark, topic_glob(sf_dir)))
    out = rides.select("PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime")
    run(append_to_files(out, sink, ckpt, "rides_pass_through", trigger), trigger)
    return _read_sink(spark, sink, out.columns, out)


def running_counts(green: DataFrame) -> DataFrame:
    """Messages so far and those longer than five miles (a missing distance
    counts as 0)."""
    return green.agg(F.count(F.lit(1)).alias("messages"),
                     F.count_if(F.coalesce("trip_distance", F.lit(0.0)) > 5).alias("long_trips"))


def stream_running_counts_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Running count of green-trips messages and of those over five miles."""
    sink, ckpt = _paths(spark, sf_dir, "green_running_counts")
    counts = running_counts(green_events(message_stream(spark, topic_glob(sf_dir))))

    def replace(batch: DataFrame, batch_id: int) -> None:
        overwrite_folder(batch, sink)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace)
    run(_start(writer, ckpt, trigger, "green_running_counts"), trigger)
    return _read_sink(spark, sink, ["messages", "long_trips"], counts)


def zone_revenue_windows(rides: DataFrame, size: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Trips and revenue per event-time window start and pickup location.
    Without a watermark late rides always correct their window (state is
    kept for every window); with one, state older than it is released."""
    events = rides.where(F.col("pickup_datetime").isNotNull())
    if watermark:
        events = events.withWatermark("pickup_datetime", watermark)
    return (events.groupBy(F.window("pickup_datetime", size).alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"), money_sum("total_amount").alias("total_revenue"))
            .select(F.col("w.start").alias("window_start"), "PULocationID", "num_trips", "total_revenue"))


WINDOW_KEY = ["window_start", "PULocationID"]
# Sums of one micro-batch; the amounts stay exact until they are added up.
REVENUE_PARTS = StructType([StructField("window_start", TimestampType()), StructField("PULocationID", IntegerType()),
                            StructField("window_date", DateType()), StructField("num_trips", LongType()),
                            StructField("revenue", DecimalType(38, 3))])
# After so many micro-batches their sums are added up into one.
FOLD_EVERY = 100


def revenue_parts(rides: DataFrame, size: str = "1 hour") -> DataFrame:
    """Trips and exact revenue per window and location among ``rides``."""
    events = rides.where(F.col("pickup_datetime").isNotNull())
    return (events.groupBy(F.window("pickup_datetime", size).alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"), money_total("total_amount").cast("decimal(38,3)").alias("revenue"))
            .select(F.col("w.start").alias("window_start"), "PULocationID", F.to_date("w.start").alias("window_date"), "num_trips", "revenue"))


def upsert_sums(parts: str, sink: str, size: str = "1 hour", finish: Callable[[DataFrame], DataFrame] = lambda windows: windows) -> Callable:
    """``foreachBatch`` function that keeps all windows of ``sink`` right, however
    late their rides come, and holds no state for them.

    A micro-batch of rides stores its own sums under its batch id in ``parts``;
    the windows that it touches are then added up over all batches and
    upserted.  A repeated micro-batch overwrites its sums, so it adds nothing.
    ``finish`` adds columns to the windows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(revenue_parts(batch, size), parts, "stream", batch_id)
        touched = spark.read.schema(REVENUE_PARTS).parquet(batch_folder(parts, "stream", batch_id))
        days = [r[0] for r in touched.select("window_date").distinct().collect()]
        if not days:
            return
        keys = touched.select(*[F.col(k).alias(f"_{k}") for k in WINDOW_KEY])
        same = F.col("window_start").eqNullSafe(F.col("_window_start")) & F.col("PULocationID").eqNullSafe(F.col("_PULocationID"))
        windows = (read_batches(spark, parts, REVENUE_PARTS).where(F.col("window_date").isin(days)).join(keys, same, "left_semi")
                   .groupBy(*WINDOW_KEY, "window_date")
                   .agg(F.sum("num_trips").alias("num_trips"), F.sum("revenue").cast("double").alias("total_revenue")))
        merge_by_key(spark, sink, finish(windows), WINDOW_KEY, ["window_date"], key_determines_partition=True)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            fold_batches(spark, parts, "stream", REVENUE_PARTS, [*WINDOW_KEY, "window_date"],
                         {"num_trips": F.sum("num_trips"), "revenue": F.sum("revenue").cast("decimal(38,3)")})
    return write


def stream_zone_revenue_windows_job(spark: SparkSession, sf_dir: str, trigger: str | None = None,
                                    policy: str = "correct") -> DataFrame:
    """Hourly trips and revenue per pickup location, upserted by key.
    ``policy='correct'``: late rides always revise their window, from stored
    sums and without streaming state; ``policy='drop'``: a 5-second watermark
    drops rides behind it and releases old windows' state."""
    if policy not in ("correct", "drop"):
        raise ValueError(f"unknown lateness policy {policy!r}")
    name = "rides_zone_revenue" if policy == "correct" else "rides_zone_revenue_drop"
    sink, ckpt = _paths(spark, sf_dir, name)
    rides = rides_events(message_stream(spark, topic_glob(sf_dir)))
    windows = zone_revenue_windows(rides, watermark=WATERMARK).withColumn("window_date", F.to_date("window_start"))
    if policy == "correct":
        run(_start(rides.writeStream.foreachBatch(upsert_sums(f"{sink}_sums", sink)), ckpt, trigger, name), trigger)
    else:
        run(upsert_to_table(windows, sink, ckpt, name, WINDOW_KEY, ["window_date"], trigger), trigger)
    return _read_sink(spark, sink, [*WINDOW_KEY, "num_trips", "total_revenue"], windows)


def usual_trips(trips: DataFrame, end: dt.datetime, ts: str = "tpep_pickup_datetime", weeks: int = 13) -> DataFrame:
    """Mean trips per location, weekday and hour of the day over the ``weeks`` before ``end``."""
    past = trips.where((F.col(ts) >= ts_lit(end - dt.timedelta(weeks=weeks))) & (F.col(ts) < ts_lit(end)) & F.col("PULocationID").isNotNull())
    return (past.groupBy(F.col("PULocationID").alias("_location"), F.weekday(ts).alias("_weekday"), F.hour(ts).alias("_hour"))
            .agg((F.count(F.lit(1)) / weeks).alias("usual_trips")))


def with_surge(windows: DataFrame, usual: DataFrame) -> DataFrame:
    """Hourly ``windows`` with a location, their ``usual_trips`` and how many times as many there are."""
    same = ((F.col("PULocationID") == F.col("_location")) & (F.weekday("window_start") == F.col("_weekday"))
            & (F.hour("window_start") == F.col("_hour")))
    found = windows.where(F.col("PULocationID").isNotNull()).join(usual, same, "left").drop("_location", "_weekday", "_hour")
    return found.withColumn("usual_trips", F.coalesce("usual_trips", F.lit(0.0))).withColumn(
        "surge_factor", F.when(F.col("usual_trips") > 0, F.col("num_trips") / F.col("usual_trips")))


def stream_surge_factors_job(spark: SparkSession, sf_dir: str, history_end: str = "2024-10-01", trigger: str | None = None) -> DataFrame:
    """Hourly rides per location as they stream in, against the usual trips at that weekday and hour."""
    name = f"rides_surge_{history_end}"
    sink, ckpt = _paths(spark, sf_dir, name)
    history = table_path(spark, sf_dir, f"usual_trips_{history_end}")
    replace_table(usual_trips(read_source(spark, sf_dir, "yellow_trips"), dt.datetime.fromisoformat(history_end)), history)
    usual = read_table(spark, history)
    rides = rides_events(message_stream(spark, topic_glob(sf_dir)))
    write = upsert_sums(f"{sink}_sums", sink, finish=lambda windows: with_surge(windows, usual))
    run(_start(rides.writeStream.foreachBatch(write), ckpt, trigger, name), trigger)
    return _read_sink(spark, sink, [*WINDOW_KEY, "num_trips", "usual_trips", "surge_factor"], with_surge(zone_revenue_windows(rides), usual))


def zone_counts(green: DataFrame, size: str = "5 minutes", watermark: str = WATERMARK) -> DataFrame:
    """``COUNT(PULocationID)`` per closed event-time window and location."""
    events = green.where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    return (events.groupBy(F.window("event_time", size).alias("w"), "PULocationID")
            .agg(F.count("PULocationID").alias("num_trips"))
            .select(F.col("w.start").alias("window_start"), "PULocationID", "num_trips"))


def stream_zone_counts_5min_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Trips per closed five-minute window and pickup location on the green-trips stream."""
    sink, ckpt = _paths(spark, sf_dir, "green_zone_counts_5min")
    counts = zone_counts(green_events(message_stream(spark, topic_glob(sf_dir))))
    run(append_to_files(counts, sink, ckpt, "green_zone_counts_5min", trigger), trigger)
    return _read_sink(spark, sink, counts.columns, counts)


def hourly_tips(green: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Tips per event-time hour over all locations, labelled by the window
    end."""
    events = green.where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    return (events.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(money_sum("tip_amount").alias("total_tip"))
            .select(F.col("w.end").alias("window_end"), "total_tip"))


def stream_hourly_tips_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Tips per event-time hour on the green-trips stream, labelled by window end, upserted."""
    sink, ckpt = _paths(spark, sf_dir, "green_hourly_tips")
    tips = hourly_tips(green_events(message_stream(spark, topic_glob(sf_dir))))
    tips = tips.withColumn("window_date", F.to_date("window_end"))
    run(upsert_to_table(tips, sink, ckpt, "green_hourly_tips", ["window_end"], ["window_date"], trigger), trigger)
    return _read_sink(spark, sink, ["window_end", "total_tip"], tips)


def zone_sessions(green: DataFrame, gap: str = "5 minutes", watermark: str = WATERMARK) -> DataFrame:
    """Sessions of pickups per location: a gap over ``gap`` starts a new
    one; the end is the last pickup plus the gap."""
    events = (green.where(F.col("event_time").isNotNull() & F.col("PULocationID").isNotNull())
              .withWatermark("event_time", watermark))
    return (events.groupBy(F.session_window("event_time", gap).alias("s"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips_in_session"))
            .select(F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "PULocationID", "trips_in_session"))


def stream_zone_sessions_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Closed pickup sessions per location on the green-trips stream (gap over five minutes splits)."""
    sink, ckpt = _paths(spark, sf_dir, "green_zone_sessions")
    sessions = zone_sessions(green_events(message_stream(spark, topic_glob(sf_dir))))
    run(append_to_files(sessions, sink, ckpt, "green_zone_sessions", trigger), trigger)
    return _read_sink(spark, sink, sessions.columns, sessions)


def sliding_counts(rides: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                   watermark: str = WATERMARK) -> DataFrame:
    """Trips per sliding event-time window over all locations."""
    events = rides.where(F.col("pickup_datetime").isNotNull()).withWatermark("pickup_datetime", watermark)
    return (events.groupBy(F.window("pickup_datetime", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "num_trips"))


def stream_sliding_counts_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Trips per one-hour window sliding every fifteen minutes on the rides stream."""
    sink, ckpt = _paths(spark, sf_dir, "rides_sliding_counts")
    counts = sliding_counts(rides_events(message_stream(spark, topic_glob(sf_dir))))
    run(append_to_files(counts, sink, ckpt, "rides_sliding_counts", trigger), trigger)
    return _read_sink(spark, sink, counts.columns, counts)


def stream_late_corrections_job(spark: SparkSession, sf_dir: str, grace: str = "10 minutes",
                                trigger: str | None = None) -> DataFrame:
    """Hourly trips per location revised in place while late rides arrive
    within the watermark delay plus ``grace``; later rides are dropped and
    the state of older windows is released."""
    sink, ckpt = _paths(spark, sf_dir, "rides_late_corrections")
    windows = zone_revenue_windows(rides_events(message_stream(spark, topic_glob(sf_dir))),
                                   watermark=f"{grace} {WATERMARK}")
    windows = windows.drop("total_revenue").withColumn("window_date", F.to_date("window_start"))
    run(upsert_to_table(windows, sink, ckpt, "rides_late_corrections", ["window_start", "PULocationID"],
                        ["window_date"], trigger), trigger)
    return _read_sink(spark, sink, ["window_start", "PULocationID", "num_trips"], windows)


def stream_bad_messages_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Quarantine unparsable messages into a side table as they stream."""
    sink, ckpt = _paths(spark, sf_dir, "quarantine")
    bad = bad_messages(message_stream(spark, topic_glob(sf_dir)))
    run(append_to_files(bad, sink, ckpt, "quarantine", trigger), trigger)
    return _read_sink(spark, sink, bad.columns, bad)


# ------------------------------------------------- batch reports over topics

# Arrival-delay bands (seconds, upper bound included); a negative delay is
# 'early' and anything past the last bound is 'late_over_1h'.
DELAY_BANDS = [("on_time", 5.0), ("late_1m", 60.0), ("late_10m", 600.0), ("late_1h", 3600.0)]


def lateness_audit(messages: DataFrame) -> DataFrame:
    """Arrival delay of every well-formed message with an event time,
    banded, and counted per topic and band."""
    rides = rides_events(messages, keep=("topic", "arrival_time")).select(
        "topic", "arrival_time", F.col("pickup_datetime").alias("event_time"))
    green = green_events(messages, keep=("topic", "arrival_time")).select("topic", "arrival_time", "event_time")
    events = rides.unionByName(green).where(F.col("event_time").isNotNull())
    delay = ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6).cast("double")
    band = F.when(F.col("delay") < 0, "early")
    for name, limit in DELAY_BANDS:
        band = band.when(F.col("delay") <= limit, name)
    band = band.otherwise("late_over_1h")
    return (events.withColumn("delay", delay).withColumn("delay_band", band)
            .groupBy("topic", "delay_band")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("delay").alias("max_delay_seconds")))


def lateness_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed messages per topic and arrival-delay band, with the largest delay of each band."""
    return lateness_audit(read_messages(spark, f"{sf_dir.rstrip('/')}/trip_messages.parquet"))


def window_totals(windows: DataFrame) -> DataFrame:
    """Per window: distinct locations, trips and revenue to two places."""
    return (windows.groupBy("window_start")
            .agg(F.count_distinct("PULocationID").alias("locations"),
                 F.sum("num_trips").cast("bigint").alias("trips"),
                 F.round(money_total("total_revenue"), 2).cast("double").alias("revenue")))


def window_totals_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hourly window of the revenue sink: locations, trips and revenue to two places."""
    return window_totals(stream_zone_revenue_windows_job(spark, sf_dir))


def busiest_window(green: DataFrame) -> DataFrame:
    """Over all well-formed green trips (none dropped as late): the busiest
    five-minute window and location, the longest session and the best tip
    hour.  Ties go to the earliest time, then the smallest location."""
    events = green.where(F.col("event_time").isNotNull())
    counts = (events.groupBy(F.window("event_time", "5 minutes").alias("w"), "PULocationID")
              .agg(F.count("PULocationID").alias("value"))
              .select(F.lit("busiest_5min").alias("metric"), F.col("w.start").alias("window_time"),
                      "PULocationID", F.col("value").cast("double").alias("value")))
    sessions = (sessionize(events.where(F.col("PULocationID").isNotNull()), ["PULocationID"], "event_time", 300,
                           count_name="value")
                .select(F.lit("longest_session").alias("metric"), F.col("session_start").alias("window_time"),
                        "PULocationID", F.col("value").cast("double").alias("value")))
    tips = (events.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(money_sum("tip_amount").alias("value"))
            .select(F.lit("best_tip_hour").alias("metric"), F.col("w.end").alias("window_time"),
                    F.lit(None).cast("int").alias("PULocationID"), "value"))
    out = None
    for part in (counts, sessions, tips):
        best = part.orderBy(F.desc_nulls_last("value"), F.asc("window_time"), F.asc_nulls_last("PULocationID")).limit(1)
        out = best if out is None else out.unionByName(best)
    return out


def busiest_window_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Busiest five-minute window and location, longest session and best tip hour over all green trips."""
    return busiest_window(green_events(read_messages(spark, f"{sf_dir.rstrip('/')}/trip_messages.parquet")))


# ----------------------------------------------------------------- publish

def publish_trips_job(spark: SparkSession, sf_dir: str, month: str = "2024-10") -> DataFrame:
    """Publish a month of green trips as unkeyed JSON messages to the
    green-trips message folder, then read them back parsed."""
    from fareline.streaming.messages import GREEN_SCHEMA, green_payloads, publish_to_folder

    start = dt.datetime.fromisoformat(month + "-01")
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    green = read_source(spark, sf_dir, "green_trips")
    month_rows = green.where((F.col("lpep_pickup_datetime") >= ts_lit(start))
                             & (F.col("lpep_pickup_datetime") < ts_lit(end)))
    folder = table_path(spark, sf_dir, f"topics/green-trips/{month}")
    publish_to_folder(green_payloads(month_rows), folder)
    text = spark.read.text(folder)
    return text.select(F.from_json("value", GREEN_SCHEMA).alias("m")).select("m.*")


# ------------------------------------------------------- oracle SQL (DuckDB)

_WELL_FORMED = r"""
WITH m AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM trip_messages),
ok AS (SELECT * FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
       AND NOT regexp_matches(j, '[:,\[]\s*[-+]?(NaN|Infinity)\s*[,}\]]')),
rides AS (
  SELECT topic, arrival_time,
    TRY_CAST(json_extract_string(j, '$.PULocationID') AS INTEGER) AS PULocationID,
    TRY_CAST(json_extract_string(j, '$.DOLocationID') AS INTEGER) AS DOLocationID,
    TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
    TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS total_amount,
    make_timestamp(TRY_CAST(json_extract_string(j, '$.tpep_pickup_datetime') AS BIGINT) * 1000) AS pickup_datetime
  FROM ok WHERE topic = 'rides'),
green AS (
  SELECT topic, arrival_time,
    TRY_CAST(json_extract_string(j, '$.PULocationID') AS INTEGER) AS PULocationID,
    TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
    TRY_CAST(json_extract_string(j, '$.tip_amount') AS DOUBLE) AS tip_amount,
    try_strptime(json_extract_string(j, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM ok WHERE topic = 'green-trips')
"""

STREAM_PASS_THROUGH_SQL = _WELL_FORMED + """
SELECT PULocationID, DOLocationID, trip_distance, total_amount, pickup_datetime FROM rides
"""

STREAM_RUNNING_COUNTS_SQL = _WELL_FORMED + """
SELECT count(*) AS messages, count(*) FILTER (WHERE coalesce(trip_distance, 0) > 5) AS long_trips FROM green
"""

_REVENUE_WINDOWS = """
, w AS (SELECT to_timestamp(floor(epoch(pickup_datetime) / 3600) * 3600)::TIMESTAMP AS window_start, PULocationID,
             count(*) AS num_trips, CAST(sum(CAST(total_amount AS DECIMAL(18,3))) AS DOUBLE) AS total_revenue
      FROM rides WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
"""

STREAM_ZONE_REVENUE_WINDOWS_SQL = _WELL_FORMED + _REVENUE_WINDOWS + "SELECT * FROM w"

STREAM_SURGE_FACTORS_SQL = _WELL_FORMED + _REVENUE_WINDOWS + """
, u AS (SELECT PULocationID AS loc, isodow(tpep_pickup_datetime) AS d, hour(tpep_pickup_datetime) AS h, count(*) / 13.0 AS usual
        FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-10-01' - INTERVAL 91 DAY
          AND tpep_pickup_datetime < TIMESTAMP '2024-10-01' GROUP BY 1, 2, 3)
SELECT window_start, PULocationID, num_trips, CAST(coalesce(usual, 0) AS DOUBLE) AS usual_trips, CAST(num_trips / usual AS DOUBLE) AS surge_factor
FROM w LEFT JOIN u ON PULocationID = loc AND isodow(window_start) = d AND hour(window_start) = h
WHERE PULocationID IS NOT NULL
"""

WINDOW_TOTALS_SQL = _WELL_FORMED + _REVENUE_WINDOWS + """
SELECT window_start, count(DISTINCT PULocationID) AS locations, CAST(sum(num_trips) AS BIGINT) AS trips,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(18,3))), 2) AS DOUBLE) AS revenue
FROM w GROUP BY window_start
"""

STREAM_BAD_MESSAGES_SQL = r"""
SELECT topic, msg_partition, msg_offset, payload FROM trip_messages
WHERE NOT coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
      AND NOT regexp_matches(payload, '[:,\[]\s*[-+]?(NaN|Infinity)\s*[,}\]]'), false)
"""

LATENESS_AUDIT_SQL = _WELL_FORMED + """
, e AS (SELECT topic, arrival_time, pickup_datetime AS event_time FROM rides
        UNION ALL SELECT topic, arrival_time, event_time FROM green),
d AS (SELECT topic, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay FROM e WHERE event_time IS NOT NULL)
SELECT topic,
  CASE WHEN delay < 0 THEN 'early' WHEN delay <= 5 THEN 'on_time' WHEN delay <= 60 THEN 'late_1m'
       WHEN delay <= 600 THEN 'late_10m' WHEN delay <= 3600 THEN 'late_1h' ELSE 'late_over_1h' END AS delay_band,
  count(*) AS messages, max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

BUSIEST_WINDOW_SQL = _WELL_FORMED + """
, ev AS (SELECT * FROM green WHERE event_time IS NOT NULL),
c AS (SELECT 'busiest_5min' AS metric, to_timestamp(floor(epoch(event_time) / 300) * 300)::TIMESTAMP AS window_time,
             PULocationID, CAST(count(PULocationID) AS DOUBLE) AS value FROM ev GROUP BY 2, 3),
g AS (SELECT PULocationID, event_time,
             CASE WHEN lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time) IS NULL
                    OR event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time) > INTERVAL 5 MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM ev WHERE PULocationID IS NOT NULL),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY PULocationID ORDER BY event_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
s AS (SELECT 'longest_session' AS metric, min(event_time) AS window_time, PULocationID,
             CAST(count(*) AS DOUBLE) AS value FROM n GROUP BY PULocationID, sid),
t AS (SELECT 'best_tip_hour' AS metric, (to_timestamp(floor(epoch(event_time) / 3600) * 3600) + INTERVAL 1 HOUR)::TIMESTAMP AS window_time,
             CAST(NULL AS INTEGER) AS PULocationID, CAST(sum(CAST(tip_amount AS DECIMAL(18,3))) AS DOUBLE) AS value
      FROM ev GROUP BY 2)
(SELECT * FROM c ORDER BY value DESC NULLS LAST, window_time, PULocationID NULLS LAST LIMIT 1)
UNION ALL (SELECT * FROM s ORDER BY value DESC NULLS LAST, window_time, PULocationID NULLS LAST LIMIT 1)
UNION ALL (SELECT * FROM t ORDER BY value DESC NULLS LAST, window_time LIMIT 1)
"""

PUBLISH_TRIPS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       passenger_count, trip_distance, tip_amount, total_amount
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND lpep_pickup_datetime < TIMESTAMP '2024-11-01'
"""
