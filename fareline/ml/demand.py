"""Forecast of daily pickups per zone.

One regression serves all zones.  A row describes a zone and a day by what was
known before the forecast began: its trips on the last same weekdays, its mean
level and that of the weekday.  Every zone is scaled by its own level, so busy
and quiet zones share the weights.  Training days are forecast as the real ones
will be: from what was known some weeks earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HORIZON = 28
# Weeks before the forecast that a row looks back on, and those that give training rows.
LOOK_BACK = 8
TRAINING_STARTS = 12
FEATURES = ["last", "recent", "usual", "level"]


def daily_counts(trips: DataFrame) -> DataFrame:
    """``(PULocationID, day, trips)`` of ``trips(PULocationID, pickup)``; rows without either are left out."""
    known = trips.where(F.col("PULocationID").isNotNull() & F.col("pickup").isNotNull())
    return known.groupBy(F.col("PULocationID").cast("long").alias("PULocationID"), F.to_date("pickup").alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def zone_days(zones: DataFrame, starts: list[dt.date], days: int = HORIZON) -> DataFrame:
    """One row per zone, ``start`` and each of the ``days`` from it on."""
    begun = zones.select("PULocationID").distinct().withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts])))
    return begun.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("day", F.date_add("start", F.col("ahead")))


def with_features(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Trips per day before ``start``, for the zone and weekday of each row: on the
    ``last`` such day, on average over the last four (``recent``) and over all eight weeks
    (``usual``), and the zone's mean over all days (``level``).  Days without trips count as 0."""
    starts = rows.select("PULocationID", "start").distinct()
    past = (starts.join(counts, "PULocationID")
            .where((F.col("day") < F.col("start")) & (F.col("day") >= F.date_sub("start", 7 * LOOK_BACK)))
            .withColumn("ago", F.datediff("start", "day")))
    week = F.ceil(F.col("ago") / 7)
    # Days 1 to 7 before the start are the last of their weekday.
    slot = F.pmod(-F.col("ago"), F.lit(7))
    weekly = past.groupBy("PULocationID", "start", slot.cast("int").alias("slot")).agg(
        F.sum(F.when(week == 1, F.col("trips")).otherwise(0)).alias("last"),
        (F.sum(F.when(week <= 4, F.col("trips")).otherwise(0)) / 4).alias("recent"), (F.sum("trips") / LOOK_BACK).alias("usual"))
    level = past.groupBy("PULocationID", "start").agg((F.sum("trips") / (7 * LOOK_BACK)).alias("level"))
    found = (rows.withColumn("slot", F.pmod("ahead", F.lit(7)).cast("int"))
             .join(weekly, ["PULocationID", "start", "slot"], "left").join(level, ["PULocationID", "start"], "left"))
    return found.fillna(0, FEATURES)


def _scaled(rows: DataFrame) -> DataFrame:
    """Rows relative to the zone's level, which becomes their weight."""
    scale = F.greatest(F.col("level"), F.lit(1 / 7))
    cols = [(F.col(c) / F.col("scale")).alias(f"{c}_scaled") for c in FEATURES]
    scaled = rows.withColumn("scale", scale).select("*", *cols)
    return VectorAssembler(inputCols=[f"{c}_scaled" for c in FEATURES], outputCol="features").transform(scaled)


def forecast_demand(trips: DataFrame, first_day: dt.date) -> DataFrame:
    """``(PULocationID, forecast_date, actual_trips, baseline_trips, forecast_trips)``
    for each zone with a trip before ``first_day`` and the four weeks from then on.

    The forecast learns from earlier trips alone.  ``baseline_trips`` are those of the last
    same weekday before ``first_day``."""
    counts = daily_counts(trips)
    past = counts.where(F.col("day") < F.lit(first_day))
    starts = [first_day - dt.timedelta(days=HORIZON + 7 * k) for k in range(TRAINING_STARTS)]
    labelled = with_features(zone_days(past, starts), past).join(past.withColumnRenamed("trips", "label"), ["PULocationID", "day"], "left").fillna(0, ["label"])
    train = _scaled(labelled).withColumn("label_scaled", F.col("label") / F.col("scale")).withColumn("weight", F.col("scale") * F.col("scale"))
    rows = with_features(zone_days(past, [first_day]), past)
    if train.isEmpty():
        forecast = rows.withColumn("prediction", F.lit(0.0)).withColumn("scale", F.lit(1.0))
    else:
        model = LinearRegression(featuresCol="features", labelCol="label_scaled", weightCol="weight", regParam=1e-3, solver="normal").fit(train)
        forecast = model.transform(_scaled(rows))
    actual = counts.where((F.col("day") >= F.lit(first_day)) & (F.col("day") < F.lit(first_day + dt.timedelta(days=HORIZON))))
    return forecast.join(actual.withColumnRenamed("trips", "actual"), ["PULocationID", "day"], "left").select(
        "PULocationID", F.col("day").alias("forecast_date"), F.coalesce("actual", F.lit(0)).alias("actual_trips"),
        F.col("last").cast("bigint").alias("baseline_trips"), F.round(F.greatest(F.lit(0.0), F.col("prediction") * F.col("scale")), 6).alias("forecast_trips"))
