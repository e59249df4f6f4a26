"""Drop-off zone recommendations from implicit trip counts (ALS).

Ratings are trip counts per (pickup, drop-off) pair.  A random tenth of
the pairs is held out; the factorization is fitted on the rest and every
pickup zone gets its five best drop-off zones among those it was not seen
with in training.  ALS ranks every item per user with its own blocked
top-k; the item count (zones) bounds that list.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
            .groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).cast("double").alias("trips")))


def split_pairs(pairs: DataFrame, holdout: float = 0.1, seed: int = 5) -> DataFrame:
    """Mark about ``holdout`` of the pairs as held out, by a hash of the two zone
    ids.  The pair with the highest draw of a pickup zone always stays, so every
    zone is trained on and gets recommendations."""
    draw = F.pmod(F.xxhash64("PULocationID", "DOLocationID", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    highest = F.max("_draw").over(Window.partitionBy("PULocationID"))
    return (pairs.withColumn("_draw", draw)
            .withColumn("held_out", (F.col("_draw") < holdout) & (F.col("_draw") < highest)).drop("_draw"))


def recommend(split: DataFrame, k: int = 5, rank: int = 8, reg: float = 1.0, alpha: float = 1.0,
              seed: int = 3) -> DataFrame:
    """Top ``k`` unseen drop-off zones per pickup zone with their scores
    (ties by smaller zone id)."""
    train = split.where(~F.col("held_out")).select(
        F.col("PULocationID").cast("int").alias("u"), F.col("DOLocationID").cast("int").alias("i"),
        F.log1p("trips").alias("r"))
    als = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=rank, regParam=reg,
              alpha=alpha, maxIter=15, seed=seed, coldStartStrategy="drop", nonnegative=False)
    model = als.fit(train)
    # The k best unseen zones are among the k best plus as many as a zone has seen.
    most_seen = train.groupBy("u").count().agg(F.max("count")).first()[0] or 0
    recs = model.recommendForAllUsers(k + most_seen).select("u", F.inline("recommendations"))
    seen = train.select("u", "i")
    unseen = recs.join(seen, ["u", "i"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.desc("rating"), F.asc("i"))
    ranked = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("u").cast("bigint").alias("PULocationID"), F.col("rank").cast("int"),
                         F.col("i").cast("bigint").alias("DOLocationID"), F.col("rating").cast("double").alias("score"))


def recall_at_k(recs: DataFrame, split: DataFrame) -> float:
    """Share of held-out pairs that appear in the recommendations."""
    held = split.where(F.col("held_out")).select("PULocationID", "DOLocationID")
    hit = held.join(recs.select("PULocationID", "DOLocationID"), ["PULocationID", "DOLocationID"], "left_semi")
    n = held.count()
    return hit.count() / n if n else 0.0


def popularity_baseline(split: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent drop-off zones overall that each pickup zone
    was not seen with in training.  The popularity list has one entry per
    zone, so it travels as one ordered array; each user filters it against
    its own set of seen zones."""
    train = split.where(~F.col("held_out"))
    ranked = [r["DOLocationID"] for r in train.groupBy("DOLocationID").agg(F.sum("trips").alias("pop"))
              .orderBy(F.desc("pop"), F.asc("DOLocationID")).collect()]
    popular = F.array(*[F.lit(z) for z in ranked]) if ranked else F.array().cast("array<bigint>")
    seen = train.groupBy("PULocationID").agg(F.collect_set("DOLocationID").alias("seen"))
    picks = seen.select("PULocationID", F.slice(F.filter(popular, lambda z: ~F.array_contains(F.col("seen"), z)),
                                                1, k).alias("picks"))
    return picks.select("PULocationID", F.posexplode("picks").alias("pos", "DOLocationID")).select(
        "PULocationID", (F.col("pos") + 1).alias("rank"), "DOLocationID")
