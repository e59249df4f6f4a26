"""Trip topic messages: schemas, parsing, quarantine and publishing.

A message is well formed when its payload is a JSON object that parses
without ``NaN`` or ``Infinity`` number tokens.  Missing, null and extra
fields are fine.  Parsing is one ``from_json`` per message with a
corrupt-record field, so bad messages are separated without failing a job
and without any Python in the data path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from fareline.functions.timefns import format_text, millis_to_instant, parse_text_utc, ts_lit
from fareline.session import apply_job_conf
from fareline.sinks.tables import filesystem

RIDES = "rides"
GREEN = "green-trips"

RIDES_SCHEMA = StructType([
    StructField("PULocationID", IntegerType()), StructField("DOLocationID", IntegerType()),
    StructField("trip_distance", DoubleType()), StructField("total_amount", DoubleType()),
    StructField("tpep_pickup_datetime", LongType()),
])

GREEN_SCHEMA = StructType([
    StructField("lpep_pickup_datetime", StringType()), StructField("lpep_dropoff_datetime", StringType()),
    StructField("PULocationID", IntegerType()), StructField("DOLocationID", IntegerType()),
    StructField("passenger_count", DoubleType()), StructField("trip_distance", DoubleType()),
    StructField("tip_amount", DoubleType()), StructField("total_amount", DoubleType()),
])

TOPIC_SCHEMAS = {RIDES: RIDES_SCHEMA, GREEN: GREEN_SCHEMA}

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()), StructField("arrival_time", TimestampType()),
    StructField("payload", StringType()),
])

_CORRUPT = "_corrupt_record"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowNonNumericNumbers": "false"}


def _parsed(payload: Column, schema: StructType) -> Column:
    full = StructType([*schema.fields, StructField(_CORRUPT, StringType())])
    return F.from_json(payload, full, PARSE_OPTIONS)


def well_formed(payload: Column | str = "payload") -> Column:
    """True for a payload that is a JSON object without NaN/Infinity
    numbers (field types do not matter)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # As the only element of an array, an object has no text after it.
    probe = F.from_json(F.concat(F.lit("["), p, F.lit("]")), "array<string>", {"allowNonNumericNumbers": "false"})
    return F.coalesce(F.size(probe) == 1, F.lit(False)) & F.coalesce(p.rlike(r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"), F.lit(False))


def parse_topic(messages: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed messages of ``topic`` with their payload fields as typed
    columns (missing or null fields are NULL; extra fields ignored)."""
    schema = TOPIC_SCHEMAS[topic]
    rows = messages.where(F.col("topic") == topic).withColumn("__p", _parsed(F.col("payload"), schema))
    # A field of the wrong type reads NULL; the message itself stays.
    ok = rows.where(well_formed("payload"))
    return ok.select(*keep, *[F.col(f"__p.{f.name}").alias(f.name) for f in schema.fields])


def rides_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rides with ``pickup_datetime`` (epoch milliseconds as an instant)."""
    rides = parse_topic(messages, RIDES, keep)
    return rides.withColumn("pickup_datetime", millis_to_instant("tpep_pickup_datetime"))


def green_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green trips with ``event_time`` (the text pickup read as UTC; NULL
    when it does not parse)."""
    green = parse_topic(messages, GREEN, keep)
    return green.withColumn("event_time", parse_text_utc("lpep_pickup_datetime"))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed: NULL payloads, text that is not a
    complete JSON object, or objects with NaN/Infinity numbers."""
    return messages.where(~well_formed("payload")).select("topic", "msg_partition", "msg_offset", "payload")


def from_broker(rows: DataFrame) -> DataFrame:
    """Rows as a Kafka source gives them (``key, value, topic, partition,
    offset, timestamp``) in the message schema, for batches and streams."""
    return rows.select("topic", F.col("partition").cast("int").alias("msg_partition"), F.col("offset").cast("bigint").alias("msg_offset"),
                       F.col("timestamp").cast("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("payload"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic table as a batch DataFrame."""
    apply_job_conf(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def first_start(spark: SparkSession, checkpoint: str, start_from) -> dt.datetime | None:
    """The instant from which the stream with this ``checkpoint`` reads, None for
    the earliest message.  It is settled at the first start and kept in a file
    beside the checkpoint, so 'latest' means the same after a restart."""
    fs, p = filesystem(spark, f"{checkpoint.rstrip('/')}_start")
    if not fs.exists(p):
        if start_from == "latest":
            start_from = dt.datetime.now(dt.timezone.utc)
        text = "earliest" if start_from in (None, "earliest") else start_from.isoformat()
        out = fs.create(p, False)
        out.write(bytearray(text.encode()))
        out.close()
    stored = spark.read.text(p.toString()).first()[0]
    return None if stored == "earliest" else dt.datetime.fromisoformat(stored)


def message_stream(spark: SparkSession, path_glob: str, max_files_per_trigger: int | None = None,
                   start_from=None, checkpoint: str | None = None) -> DataFrame:
    """The landed topic files as an unbounded stream (new files matching
    ``path_glob`` are picked up as they land).  ``start_from`` is None or
    'earliest' for every message, or an instant or 'latest' (now) for those
    that arrive at or after it.  With the stream's ``checkpoint`` it counts for
    the first start only, which 'latest' needs."""
    apply_job_conf(spark)
    if checkpoint is not None:
        start_from = first_start(spark, checkpoint, start_from)
    elif start_from == "latest":
        raise ValueError("a stream from the latest message needs its checkpoint")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path_glob)
    if start_from not in (None, "earliest"):
        stream = stream.where(F.col("arrival_time") >= ts_lit(start_from))
    return stream


# ------------------------------------------------------------- publishing

def green_payloads(trips: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message per green trip: times as
    ``yyyy-MM-dd HH:mm:ss`` text, ids as int, amounts as double, NULLs
    written as JSON null."""
    body = F.struct(
        format_text("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_text("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"))
    return trips.select(F.lit(None).cast("binary").alias("key"),
                        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def rides_payloads(trips: DataFrame) -> DataFrame:
    """One unkeyed JSON message per yellow trip for the rides topic, with
    the pickup time as epoch milliseconds."""
    from fareline.functions.timefns import instant_to_millis

    body = F.struct(F.col("PULocationID").cast("int").alias("PULocationID"),
                    F.col("DOLocationID").cast("int").alias("DOLocationID"),
                    F.col("trip_distance").cast("double").alias("trip_distance"),
                    F.col("total_amount").cast("double").alias("total_amount"),
                    instant_to_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime"))
    return trips.select(F.lit(None).cast("binary").alias("key"),
                        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Write message values as text lines (a message folder standing in
    for a topic when no broker connector is installed)."""
    messages.select(F.decode("value", "UTF-8").alias("value")).write.mode("overwrite").text(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write key/value messages to a Kafka topic (needs the Kafka
    connector on the classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
