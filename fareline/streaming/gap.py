"""Rides loaded by streams and, where no stream ran, by a batch job.

A stream that starts anew knows nothing of the one before it.  What arrived in
between is a gap, which ``backfill`` fills.  Both write to one table, keyed by
the message's partition and offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from fareline.functions.timefns import ts_lit
from fareline.session import table_path
from fareline.streaming.batches import read_batches, write_batch
from fareline.streaming.jobs import _start, run, topic_glob
from fareline.streaming.messages import RIDES_SCHEMA, message_stream, read_messages, rides_events

KEY = ["msg_partition", "msg_offset"]
TRIP = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]
LOADED = StructType([StructField("msg_partition", IntegerType()), StructField("msg_offset", LongType()),
                     *[f for f in RIDES_SCHEMA.fields if f.name in TRIP], StructField("pickup_datetime", TimestampType())])
BACKFILL = "backfill"


def stream_rides(spark: SparkSession, topic: str, sink: str, checkpoint: str, name: str, start_from="latest",
                 until: dt.datetime | None = None, trigger: str | None = None) -> None:
    """Stream well-formed rides into ``sink`` as writer ``name``.

    ``start_from`` is 'earliest', 'latest' or an instant and counts for the first
    start alone; a restart goes on where the stream stopped.  A stream that is to end for good takes ``until``."""
    messages = message_stream(spark, topic, start_from=start_from, checkpoint=checkpoint)
    if until is not None:
        messages = messages.where(F.col("arrival_time") < ts_lit(until))
    rides = rides_events(messages, keep=tuple(KEY)).select(*KEY, *TRIP)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, name, batch_id)

    run(_start(rides.writeStream.foreachBatch(write), checkpoint, trigger, name), trigger)


def backfill_rides(spark: SparkSession, messages: DataFrame, sink: str, start: dt.datetime, end: dt.datetime) -> None:
    """Load the rides that arrived in ``[start, end)`` and that no other writer
    has loaded.  Repeating it, also for a range that overlaps, adds no rows."""
    name = f"{BACKFILL}-{start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}"
    gap = messages.where((F.col("arrival_time") >= ts_lit(start)) & (F.col("arrival_time") < ts_lit(end)))
    rides = rides_events(gap, keep=tuple(KEY)).select(*KEY, *TRIP)
    loaded = read_batches(spark, sink, LOADED).where(F.col("writer") != name).select(*KEY)
    write_batch(rides.join(loaded, KEY, "left_anti"), sink, name, 0)


def loaded_rides(spark: SparkSession, sink: str) -> DataFrame:
    """All loaded rides, and whether a 'stream' or a 'backfill' brought them."""
    by = F.when(F.col("writer").startswith(BACKFILL), F.lit(BACKFILL)).otherwise(F.lit("stream"))
    return read_batches(spark, sink, LOADED).select(*KEY, *TRIP, by.alias("loaded_by"))


def rides_gap_backfill_job(spark: SparkSession, sf_dir: str, start: str = "2024-10-05", outage: str = "2024-10-15",
                           restart: str = "2024-10-16") -> DataFrame:
    """Rides since ``start``: one stream until ``outage``, a new one from ``restart`` on, and a batch job for the gap."""
    first, gone, again = (dt.datetime.fromisoformat(x).replace(tzinfo=dt.timezone.utc) for x in (start, outage, restart))
    base = table_path(spark, sf_dir, f"streams/rides_gap/{start}_{outage}_{restart}")
    topic, sink = topic_glob(sf_dir), f"{base}/sink"
    stream_rides(spark, topic, sink, f"{base}/before", "before_outage", start_from=first, until=gone)
    stream_rides(spark, topic, sink, f"{base}/after", "after_outage", start_from=again)
    backfill_rides(spark, read_messages(spark, topic), sink, gone, again)
    return loaded_rides(spark, sink)


RIDES_GAP_BACKFILL_SQL = r"""
WITH m AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM trip_messages
           WHERE topic = 'rides' AND arrival_time >= TIMESTAMP '2024-10-05')
SELECT msg_partition, msg_offset,
  TRY_CAST(json_extract_string(j, '$.PULocationID') AS INTEGER) AS PULocationID,
  TRY_CAST(json_extract_string(j, '$.DOLocationID') AS INTEGER) AS DOLocationID,
  TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
  TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS total_amount,
  make_timestamp(TRY_CAST(json_extract_string(j, '$.tpep_pickup_datetime') AS BIGINT) * 1000) AS pickup_datetime,
  CASE WHEN arrival_time >= TIMESTAMP '2024-10-15' AND arrival_time < TIMESTAMP '2024-10-16' THEN 'backfill' ELSE 'stream' END AS loaded_by
FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND NOT regexp_matches(j, '[:,\[]\s*[-+]?(NaN|Infinity)\s*[,}\]]')
"""
