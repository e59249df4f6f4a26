"""K-means clusters of pickup zones by trip profile.

Zones are aggregated from the trips first (one row per zone, so the data
clustered is bounded by the number of zones).  Spark's k-means gives the
starting centroids; a few Lloyd steps written as DataFrame expressions
then make the laws exact: each zone sits with its nearest centroid and
each centroid is the mean of its zones.  Distances to the k centroids are
computed per row from an array of centroids, so nothing is cross-joined.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.ml.features import ZONE_FEATURES


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column to mean 0 and unit (population) variance; NULL means
    become 0 after scaling, constant columns become 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
        out.append(F.coalesce(z, F.lit(0.0)).alias(c))
    return df.select("PULocationID", *out)


def _assign(df: DataFrame, cols: list[str], centers: list[list[float]]) -> DataFrame:
    """Nearest centroid (first on ties) and squared distance per row.  The
    centroids travel as one array value, so the generated code is the same
    for every Lloyd step and is compiled once."""
    x = F.array(*[F.col(c).cast("double") for c in cols])
    cs = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    d = F.transform(cs, lambda c: F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)),
                                               F.lit(0.0), lambda acc, v: acc + v))
    return (df.withColumn("__d", d)
            .withColumn("sq_dist", F.array_min("__d"))
            .withColumn("cluster", (F.array_position("__d", F.col("sq_dist")) - 1).cast("int"))
            .drop("__d"))


def cluster_zones(profiles: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    cols = ZONE_FEATURES
    z = standardize(profiles, cols).persist()
    distinct_points = z.select(*cols).distinct().count()
    k = max(1, min(k, distinct_points))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(z)
    # Spark's k-means gives the starting centroids; the Lloyd steps below finish them.
    model = KMeans(k=k, seed=seed, maxIter=8, tol=1e-6, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    before = None
    while True:  # each step lowers the total distance, so no assignment returns
        assigned = _assign(z, cols, centers)
        means = {r["cluster"]: [r[c] for c in cols]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
        # A cluster that lost all zones keeps its centroid (it stays empty
        # only if no zone is nearest to it, which the next check rules out).
        centers = [means.get(i, centers[i]) for i in range(len(centers))]
        now = {r["PULocationID"]: r["cluster"] for r in assigned.select("PULocationID", "cluster").collect()}  # one row per zone
        if now == before:
            break
        before = now
    assigned = _assign(z, cols, centers)
    sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    keep = [i for i in range(len(centers)) if sizes.get(i)]
    if len(keep) < len(centers):
        centers = [centers[i] for i in keep]
        assigned = _assign(z, cols, centers)
    mse = assigned.agg(F.avg("sq_dist")).first()[0]
    db = davies_bouldin(assigned, centers)
    out = assigned.select("PULocationID", "cluster", F.lit(mse).alias("mean_squared_distance"),
                          F.lit(db).cast("double").alias("davies_bouldin"))
    z.unpersist()
    return out


def davies_bouldin(assigned: DataFrame, centers: list[list[float]]) -> float | None:
    """Mean over clusters of the worst (s_i + s_j) / d(c_i, c_j), where s is
    the mean distance of a cluster's zones to its centroid."""
    if len(centers) < 2:
        return None
    s = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.avg(F.sqrt("sq_dist")).alias("s")).collect()}
    total = 0.0
    for i, ci in enumerate(centers):
        worst = 0.0
        for j, cj in enumerate(centers):
            if i != j:
                d = math.dist(ci, cj)
                if d > 0:
                    worst = max(worst, (s.get(i, 0.0) + s.get(j, 0.0)) / d)
        total += worst
    return total / len(centers)

