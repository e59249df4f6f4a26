"""Feature tables for the trip models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
LABEL = "tip_amount"
FEATURE_COLUMNS = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
                   "fare_amount", "tolls_amount", "tip_amount"]


def code_text(col: str) -> Column:
    """A numeric code as whole-number text ('161', never '161.0'); a value
    that is not a whole number gives NULL."""
    c = F.col(col)
    as_long = c.try_cast("bigint")
    return F.when(as_long.cast("double") == c.cast("double"), as_long.cast("string"))


def tip_features(trips: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric features, the three ids as category text and the tip label;
    zero and NULL fares are dropped (negative fares stay).  Columns named in
    ``keep`` are passed on in front."""
    rows = trips.where(F.col("fare_amount") != 0)
    return rows.select(
        *keep, F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        *[code_text(c).alias(c) for c in CATEGORICAL[:2]],
        code_text("payment_type").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
    ).select(*keep, *FEATURE_COLUMNS)


def with_split(df: DataFrame, eval_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each row 'train' or 'eval' at random, independently of its
    values (about ``eval_fraction`` eval rows)."""
    return df.withColumn("split", F.when(F.rand(seed) < eval_fraction, "eval").otherwise("train"))


def with_row_split(scan: DataFrame, eval_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each row of a Parquet scan 'train' or 'eval' by a hash of its file
    and place in it: independent of the values, and the same in every job."""
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 20))
    return scan.withColumn("split", F.when(draw < int(eval_fraction * (1 << 20)), "eval").otherwise("train"))


def split_data(df: DataFrame, method: str = "random", eval_fraction: float = 0.2, order_col: str | None = None,
               custom_col: str | None = None, seed: int = 42) -> DataFrame:
    """Train/eval split: ``random``; ``sequential`` (the last
    ``eval_fraction`` of rows by ``order_col``, cut at an approximate
    quantile so nothing is sorted globally); ``custom`` (a boolean
    ``custom_col`` marks eval rows); ``none`` (all rows train)."""
    if method == "random":
        return with_split(df, eval_fraction, seed)
    if method == "sequential":
        cut = df.agg(F.percentile_approx(order_col, 1 - eval_fraction, 10_000)).first()[0]
        return df.withColumn("split", F.when(F.col(order_col) > F.lit(cut), "eval").otherwise("train"))
    if method == "custom":
        return df.withColumn("split", F.when(F.col(custom_col), "eval").otherwise("train"))
    if method == "none":
        return df.withColumn("split", F.lit("train"))
    raise ValueError(f"unknown split method {method!r}")


CLASSIFIER_NUMERIC = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "passenger_count", "pickup_hour"]


def payment_rows(trips: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips with a payment code, labelled 1 for card payments, after the columns named in ``keep``."""
    return trips.where(F.col("payment_type").isNotNull()).select(
        *keep, (F.col("payment_type") == 1).cast("int").alias("label"),
        "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.hour("tpep_pickup_datetime").cast("double").alias("pickup_hour"),
        F.col("PULocationID"),
        F.col("PULocationID").cast("string").alias("pu_zone"))


ZONE_FEATURES = ["log_trips", "mean_distance", "mean_fare", "card_share", "mean_minutes"]


def zone_profiles(trips: DataFrame) -> DataFrame:
    """One trip-profile row per pickup location with at least one trip."""
    minutes = (F.unix_seconds(F.col("tpep_dropoff_datetime").cast("timestamp"))
               - F.unix_seconds(F.col("tpep_pickup_datetime").cast("timestamp"))) / 60.0
    return (trips.where(F.col("PULocationID").isNotNull())
            .groupBy("PULocationID")
            .agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("log_trips"),
                 F.avg("trip_distance").alias("mean_distance"),
                 F.avg("fare_amount").alias("mean_fare"),
                 F.avg(F.coalesce(F.col("payment_type") == 1, F.lit(False)).cast("double")).alias("card_share"),
                 F.avg(minutes).alias("mean_minutes")))
