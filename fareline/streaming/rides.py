"""Streams that compare rides with the ones before them: resends and silences.

Both keep what they must remember in a small table per micro-batch and not in
streaming state.  A micro-batch reads what the one before it left, and writes
its results and its own memory under its batch id, so repeating it changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from fareline.operators.windows import sessionize
from fareline.sinks.tables import merge_by_key, overwrite_folder, path_exists, read_table, table_exists
from fareline.streaming.batches import read_batches, write_batch
from fareline.streaming.gap import TRIP
from fareline.streaming.jobs import _paths, _start, run, topic_glob
from fareline.streaming.messages import message_stream, rides_events

UNIQUE = StructType([StructField("PULocationID", IntegerType()), StructField("DOLocationID", IntegerType()), StructField("trip_distance", DoubleType()),
                     StructField("total_amount", DoubleType()), StructField("pickup_datetime", TimestampType()), StructField("arrival_time", TimestampType())])
SILENCE = StructType([StructField("PULocationID", IntegerType()), StructField("last_pickup", TimestampType()), StructField("resumed_at", TimestampType())])
LAST = StructType([StructField("PULocationID", IntegerType()), StructField("pickup_datetime", TimestampType()), StructField("latest", LongType())])


def _remembered(spark: SparkSession, memory: str, batch_id: int, schema: StructType) -> DataFrame:
    """What the micro-batch before this one left."""
    folder = f"{memory}/{batch_id - 1}"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, f"{folder}/_SUCCESS") else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- resends

def without_resends(rides: DataFrame, before: DataFrame, seconds: int = 600) -> DataFrame:
    """Rows of ``rides`` that are no resend: no equal message, in ``rides`` or
    ``before``, arrived earlier but at most ``seconds`` before.

    Both have the trip columns and ``arrival_time``.  Of messages that arrive at
    the same instant one stays.  Equal messages of an instant are made one before
    they are compared, so sending everything twice costs no more."""
    rows = rides.select(*TRIP, "arrival_time", F.lit(True).alias("new")).unionByName(before.select(*TRIP, "arrival_time", F.lit(False).alias("new")))
    once = rows.groupBy(*TRIP, "arrival_time").agg(F.min("new").alias("new"))
    last = F.lag("arrival_time").over(Window.partitionBy(*TRIP).orderBy("arrival_time"))
    gap = F.unix_micros("arrival_time") - F.unix_micros("last")
    return once.withColumn("last", last).where("new").where(F.col("last").isNull() | (gap > seconds * 1_000_000)).select(*TRIP, "arrival_time")


def still_resendable(rides: DataFrame, before: DataFrame, seconds: int = 600) -> DataFrame:
    """The latest arrival of every message that can still be resent after ``rides``."""
    rows = rides.select(*UNIQUE.fieldNames()).unionByName(before.select(*UNIQUE.fieldNames()))
    latest = rows.agg(F.max("arrival_time")).first()[0]
    if latest is None:
        return rows
    since = F.unix_micros("arrival_time") >= F.unix_micros(F.lit(latest)) - seconds * 1_000_000
    return rows.where(since).groupBy(*TRIP).agg(F.max("arrival_time").alias("arrival_time"))


def stream_unique_rides_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Rides of the stream, each once, though producers send messages again within ten minutes."""
    name = "unique_rides"
    sink, ckpt = _paths(spark, sf_dir, name)
    rides = rides_events(message_stream(spark, topic_glob(sf_dir)), keep=("arrival_time",)).select(*UNIQUE.fieldNames())

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _remembered(batch.sparkSession, f"{sink}_recent", batch_id, UNIQUE)
        write_batch(without_resends(batch, before), sink, "stream", batch_id)
        overwrite_folder(still_resendable(batch, before), f"{sink}_recent/{batch_id}")

    run(_start(rides.writeStream.foreachBatch(write), ckpt, trigger, name), trigger)
    return read_batches(spark, sink, UNIQUE).drop("writer")


# --------------------------------------------------------------- silences

def silences(pickups: DataFrame, seconds: int = 1800) -> DataFrame:
    """``(PULocationID, last_pickup, resumed_at)``: pickups that no other of their
    location follows within ``seconds``, and the next one, NULL if there is none yet."""
    busy = sessionize(pickups, ["PULocationID"], "pickup_datetime", seconds)
    resumed = F.lead("session_start").over(Window.partitionBy("PULocationID").orderBy("session_start"))
    last = F.timestamp_micros(F.unix_micros("session_end") - seconds * 1_000_000)
    return busy.select("PULocationID", last.alias("last_pickup"), resumed.alias("resumed_at"))


def update_silences(batch: DataFrame, batch_id: int, sink: str, memory: str, seconds: int = 1800, delay: int = 5) -> None:
    """Bring the silences in ``sink`` up to date with a micro-batch of rides.

    Event time runs ``delay`` seconds behind the latest pickup seen; pickups before
    that of the last micro-batch are too late and left out.  A silence is reported
    when ``seconds`` of event time have gone by without a pickup, and gets
    ``resumed_at`` with the location's next one.  Only each location's last pickup is remembered."""
    spark = batch.sparkSession
    before = _remembered(spark, memory, batch_id, LAST)
    seen = before.agg(F.max("latest")).first()[0]
    known = batch.where(F.col("PULocationID").isNotNull() & F.col("pickup_datetime").isNotNull()).select("PULocationID", "pickup_datetime")
    if seen is not None:
        known = known.where(F.unix_micros("pickup_datetime") >= seen - delay * 1_000_000)
    pickups = known.unionByName(before.select("PULocationID", "pickup_datetime"))
    latest = pickups.agg(F.max(F.unix_micros("pickup_datetime"))).first()[0]
    if latest is None:
        return overwrite_folder(before, f"{memory}/{batch_id}")
    over = F.unix_micros("last_pickup") + seconds * 1_000_000 <= latest - delay * 1_000_000
    found = silences(pickups, seconds).where(F.col("resumed_at").isNotNull() | over).withColumn("day", F.to_date("last_pickup"))
    merge_by_key(spark, sink, found, ["PULocationID", "last_pickup"], ["day"], key_determines_partition=True)
    overwrite_folder(pickups.groupBy("PULocationID").agg(F.max("pickup_datetime").alias("pickup_datetime")).withColumn("latest", F.lit(latest).cast("long")),
                     f"{memory}/{batch_id}")


def stream_silent_zones_job(spark: SparkSession, sf_dir: str, trigger: str | None = None) -> DataFrame:
    """Locations that had no pickup for 30 minutes, and when their pickups resumed, as the rides stream in."""
    name = "silent_zones"
    sink, ckpt = _paths(spark, sf_dir, name)
    rides = rides_events(message_stream(spark, topic_glob(sf_dir)))

    def write(batch: DataFrame, batch_id: int) -> None:
        update_silences(batch, batch_id, sink, f"{sink}_last")

    run(_start(rides.writeStream.foreachBatch(write), ckpt, trigger, name), trigger)
    return read_table(spark, sink).select(*SILENCE.fieldNames()) if table_exists(spark, sink) else spark.createDataFrame([], SILENCE)
