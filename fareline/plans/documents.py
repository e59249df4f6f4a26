"""API trip ingest and nested trip documents.

The API load follows extract, normalize, load: records of the latest good
fetch of every page are landed as JSON lines, their schema is inferred over
all records (keys NULL everywhere give no column), names are snake-cased,
each row gets a row id and the load id, the destination table is replaced
and the load history gets one row per table written.

Trip documents nest a zone-day's trips into an array of structs; the
relational form splits them back into a parent and a child table linked by
row ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import money_mean, money_sum
from fareline.functions.codes import snake_case
from fareline.operators.aggregates import share_where
from fareline.operators.nested import nest_children, row_id, split_child_tables, unnest
from fareline.session import table_path
from fareline.sinks.tables import append_rows, input_state, is_built_from, read_table, replace_table
from fareline.sources.api import (
    extract_records, infer_records, latest_pages, page_records, read_offset_paged,
)
from fareline.sources.files import read_source, table_file

DEFAULT_CLOCK = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def load_id_of(clock: dt.datetime) -> str:
    """Load id: the run clock as epoch seconds with microseconds."""
    return f"{clock.timestamp():.6f}"


def normalize_records(raw: DataFrame, key_order: list[str] | None, load_id: str) -> DataFrame:
    """Snake-case the record columns (in ``key_order`` first), add
    ``_load_id`` and a ``_row_id`` per (load, page, position)."""
    fields = raw.schema["r"].dataType.fieldNames()
    ordered = [k for k in (key_order or []) if k in fields] + sorted(f for f in fields if f not in (key_order or []))
    cols = [F.col(f"r.`{k}`").alias(snake_case(k)) for k in ordered]
    return raw.select(*cols, F.lit(load_id).alias("_load_id"),
                      row_id(F.lit(load_id), "_k0", "_k1").alias("_row_id"))


def load_records(spark: SparkSession, records: DataFrame, dataset: str, table: str, clock: dt.datetime,
                 keys: tuple[str, str] = ("page_number", "position"),
                 types: dict[str, str] | None = None, state: str = "") -> tuple[DataFrame, str]:
    """Land raw JSON ``records`` (ordered by ``keys``), infer their schema,
    normalize, replace ``dataset/table`` and append this load to
    ``dataset/_loads``.  Columns in ``types`` get that type, and are NULL when no
    record has them.  Returns the stored table and the load id."""
    load_id = load_id_of(clock)
    package = f"{dataset}/_packages/{load_id}/{table}"
    extract_records(records, package, keys)
    # Column order follows the keys of the first record.
    first = records.orderBy(*keys).limit(1).select(F.json_object_keys("record")).first()
    rows = normalize_records(infer_records(spark, package), first[0] if first else None, load_id)
    if types:
        typed = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        rows = rows.select(*typed, *[c for c in rows.columns if c not in types])
    replace_table(rows, f"{dataset}/{table}", state=state)
    stored = read_table(spark, f"{dataset}/{table}")
    audit = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(load_id).alias("load_id"), F.lit(table).alias("table_name"), "row_count",
        F.lit(clock).cast("timestamp").alias("loaded_at"))
    append_rows(audit, f"{dataset}/_loads")
    return stored, load_id


def ingest_api(spark: SparkSession, fetches: DataFrame, endpoint: str, dataset: str, table: str,
               clock: dt.datetime, types: dict[str, str] | None = None, state: str = "") -> tuple[DataFrame, str]:
    """Replace ``dataset/table`` with the records of the latest good page
    fetches of ``endpoint`` and record the load."""
    records = page_records(latest_pages(fetches, endpoint))
    return load_records(spark, records, dataset, table, clock, types=types, state=state)


def ingest_offset_api(spark: SparkSession, url: str, dataset: str, table: str, clock: dt.datetime,
                      limit: int = 1000, total_path: str = "total", records_path: str = "results") -> DataFrame:
    """Load an offset/limit API (the first response states the total;
    every offset range is fetched by its own task) into ``dataset/table``."""
    records = read_offset_paged(spark, url, limit, total_path, records_path)
    keyed = records.select(F.lit(0).alias("part"), F.col("record_offset"), "record")
    return load_records(spark, keyed, dataset, table, clock, keys=("part", "record_offset"))[0]


# Declared types of the trip API's columns: a load of whole amounts only would
# otherwise be stored as whole numbers, and a key without values not at all.
API_TRIP_TYPES = {
    "vendor_name": "string", "trip_pickup_date_time": "timestamp", "trip_dropoff_date_time": "timestamp", "passenger_count": "bigint",
    **dict.fromkeys(["trip_distance", "start_lon", "start_lat", "end_lon", "end_lat"], "double"), "payment_type": "string",
    **dict.fromkeys(["fare_amt", "surcharge", "tip_amt", "tolls_amt", "total_amt"], "double"),
}


def api_trips(spark: SparkSession, sf_dir: str, clock: dt.datetime | None = None) -> tuple[DataFrame, str, str]:
    """The stored trips of a new API load, its id and its dataset folder.  The
    load id is the time of the load unless ``clock`` gives another."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    dataset = table_path(spark, sf_dir, "api_dataset")
    state = input_state(spark, [table_file(sf_dir, "api_pages")])
    stored, load_id = ingest_api(spark, read_source(spark, sf_dir, "api_pages"), "trips", dataset, "trips", clock, API_TRIP_TYPES, state)
    return stored, load_id, dataset


def stored_api_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The API trips of the last load; loads them first only if pages were fetched since."""
    path = f"{table_path(spark, sf_dir, 'api_dataset')}/trips"
    if is_built_from(spark, path, input_state(spark, [table_file(sf_dir, "api_pages")])):
        return read_table(spark, path)
    return api_trips(spark, sf_dir)[0]


def api_trips_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the page-numbered trip API into the trips table (replaced per run), with row and load ids."""
    return api_trips(spark, sf_dir)[0]


def load_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load history rows of this run's load (earlier loads stay stored)."""
    _, load_id, dataset = api_trips(spark, sf_dir)
    history = read_table(spark, f"{dataset}/_loads")
    return history.where(F.col("load_id") == load_id).select("load_id", "table_name", "row_count")


def api_date_span_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earliest pickup and latest drop-off of the API trips."""
    trips = stored_api_trips(spark, sf_dir)
    return trips.agg(F.min("trip_pickup_date_time").alias("start_date"),
                     F.max("trip_dropoff_date_time").alias("end_date"))


def api_credit_share_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Percentage of API trips paid by card ('Credit' exactly); NULL without trips."""
    trips = stored_api_trips(spark, sf_dir)
    return share_where(trips, F.coalesce(F.col("payment_type") == "Credit", F.lit(False)), "credit_card_pct")


def api_total_tips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of the API trips' tips."""
    return stored_api_trips(spark, sf_dir).agg(money_sum("tip_amt").alias("total_tips"))


def api_trips_by_payment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """API trips per payment type text (case kept), most first."""
    trips = stored_api_trips(spark, sf_dir)
    return (trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.desc("trip_count"), F.asc_nulls_last("payment_type")))


def api_avg_fare_by_passengers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips and mean fare (two places) per passenger count of the API trips."""
    trips = stored_api_trips(spark, sf_dir)
    return (trips.groupBy("passenger_count")
            .agg(F.count(F.lit(1)).alias("trips"), F.round(money_mean("fare_amt"), 2).alias("avg_fare"))
            .orderBy(F.asc_nulls_last("passenger_count")))


# ------------------------------------------------------- nested documents

TRIP_FIELDS = ["pickup_datetime", "dropoff_datetime", "dropoff_location_id", "trip_distance", "total_amount"]


def zone_day_documents(yellow: DataFrame) -> DataFrame:
    """Trips nested per pickup location and pickup date."""
    rows = yellow.select("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date"),
                         F.col("tpep_pickup_datetime").alias("pickup_datetime"),
                         F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
                         F.col("DOLocationID").alias("dropoff_location_id"), "trip_distance", "total_amount")
    return nest_children(rows, ["PULocationID", "pickup_date"], TRIP_FIELDS, TRIP_FIELDS,
                         name="trips", count_name="trip_count")


def stored_zone_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = table_path(spark, sf_dir, "zone_day_documents")
    replace_table(zone_day_documents(read_source(spark, sf_dir, "yellow_trips")), path)
    return read_table(spark, path)


def nest_trips_by_zone_day_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow trips stored nested as arrays per pickup location and pickup date."""
    return stored_zone_days(spark, sf_dir).select("PULocationID", "pickup_date", "trip_count", "trips")


def unnest_trips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored zone-day documents flattened back to one row per trip."""
    return unnest(stored_zone_days(spark, sf_dir), "trips", ["PULocationID", "pickup_date"])


def split_child_tables_job(spark: SparkSession, sf_dir: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Parent ``zone_days`` and child ``zone_days__trips`` tables written
    under the documents dataset; returns the child table."""
    docs = stored_zone_days(spark, sf_dir)
    docs = docs.withColumn("_row_id", row_id("PULocationID", "pickup_date"))
    tables = split_child_tables(docs, "zone_days")
    dataset = table_path(spark, sf_dir, "documents_dataset")
    load_id = load_id_of(clock)
    for name, df in tables.items():
        replace_table(df.withColumn("_load_id", F.lit(load_id)), f"{dataset}/{name}")
    child = read_table(spark, f"{dataset}/zone_days__trips")
    return child.select("_parent_id", "_list_idx", *TRIP_FIELDS)


# ------------------------------------------------------- oracle SQL (DuckDB)

_API_TRIPS = """
WITH f AS (
  SELECT page_number, body, row_number() OVER (PARTITION BY page_number ORDER BY fetched_at DESC) AS rn
  FROM api_pages WHERE endpoint = 'trips' AND http_status = 200 AND body IS NOT NULL),
p AS (SELECT page_number, CAST(body AS JSON) AS j FROM f WHERE rn = 1),
stop AS (SELECT min(page_number) AS s FROM p WHERE json_array_length(j) = 0),
r AS (SELECT unnest(CAST(j AS JSON[])) AS rec FROM p WHERE page_number < coalesce((SELECT s FROM stop), 9223372036854775807)),
t AS (SELECT
  CAST(strptime(json_extract_string(rec, '$.Trip_Pickup_DateTime'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS trip_pickup_date_time,
  CAST(strptime(json_extract_string(rec, '$.Trip_Dropoff_DateTime'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS trip_dropoff_date_time,
  json_extract_string(rec, '$.Payment_Type') AS payment_type,
  TRY_CAST(json_extract_string(rec, '$.Tip_Amt') AS DOUBLE) AS tip_amt,
  TRY_CAST(json_extract_string(rec, '$.Fare_Amt') AS DOUBLE) AS fare_amt,
  TRY_CAST(json_extract_string(rec, '$.Passenger_Count') AS BIGINT) AS passenger_count
  FROM r)
"""

API_DATE_SPAN_SQL = _API_TRIPS + """
SELECT min(trip_pickup_date_time) AS start_date, max(trip_dropoff_date_time) AS end_date FROM t
"""

API_CREDIT_SHARE_SQL = _API_TRIPS + """
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE payment_type = 'Credit') / count(*) END
       AS credit_card_pct FROM t
"""

API_TOTAL_TIPS_SQL = _API_TRIPS + "SELECT CAST(sum(CAST(tip_amt AS DECIMAL(18,3))) AS DOUBLE) AS total_tips FROM t"

API_TRIPS_BY_PAYMENT_SQL = _API_TRIPS + """
SELECT payment_type, count(*) AS trip_count FROM t GROUP BY payment_type
"""

API_AVG_FARE_BY_PASSENGERS_SQL = _API_TRIPS + """
SELECT passenger_count, count(*) AS trips,
       CAST(round(CAST(CAST(sum(CAST(fare_amt AS DECIMAL(18,3))) AS DOUBLE) / count(fare_amt) AS DECIMAL(38,9)), 2)
            AS DOUBLE) AS avg_fare
FROM t GROUP BY passenger_count
"""

_ZONE_DAY_ROWS = """
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, DOLocationID AS dropoff_location_id, trip_distance, total_amount
FROM yellow_trips
"""

UNNEST_TRIPS_SQL = _ZONE_DAY_ROWS

NEST_TRIPS_BY_ZONE_DAY_SQL = f"""
SELECT PULocationID, pickup_date, CAST(count(*) AS INTEGER) AS trip_count,
  list({{'pickup_datetime': pickup_datetime, 'dropoff_datetime': dropoff_datetime,
        'dropoff_location_id': dropoff_location_id, 'trip_distance': trip_distance, 'total_amount': total_amount}}
       ORDER BY pickup_datetime NULLS LAST, dropoff_datetime NULLS LAST, dropoff_location_id NULLS LAST,
                trip_distance NULLS LAST, total_amount NULLS LAST) AS trips
FROM ({_ZONE_DAY_ROWS}) GROUP BY PULocationID, pickup_date
"""
