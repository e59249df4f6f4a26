"""Card-payment classifier and its evaluation.

All metrics are computed from the scored rows with aggregates: counts for
the confusion matrix and rates, an exact (unbinned) ROC AUC from Spark's
distributed binary metrics, and a 101-threshold ROC curve from per-bucket
counts (101 rows) and their running sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.ml.features import CLASSIFIER_NUMERIC


def classifier_pipeline() -> Pipeline:
    imputed = [f"{c}__imp" for c in CLASSIFIER_NUMERIC]
    to_double = ", ".join(f"CAST({c} AS DOUBLE) AS {c}__d" for c in CLASSIFIER_NUMERIC)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {to_double} FROM __THIS__"),
        Imputer(strategy="mean", inputCols=[f"{c}__d" for c in CLASSIFIER_NUMERIC], outputCols=imputed),
        StringIndexer(inputCol="pu_zone", outputCol="pu_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pu_idx"], outputCols=["pu_vec"], dropLast=True),
        VectorAssembler(inputCols=[*imputed, "pu_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, tol=1e-6, regParam=1e-4,
                           elasticNetParam=0.0, standardization=True),
    ])


def logistic_pipeline(numeric: list[str], categorical: list[str], label: str = "label",
                      family: str = "auto") -> Pipeline:
    """Logistic regression on imputed numerics and one-hot categories; a
    label with more than two classes gives a multinomial model."""
    imputed = [f"{c}__imp" for c in numeric]
    to_double = ", ".join(f"CAST({c} AS DOUBLE) AS {c}__d" for c in numeric)
    stages = [SQLTransformer(statement=f"SELECT *, {to_double} FROM __THIS__"),
              Imputer(strategy="mean", inputCols=[f"{c}__d" for c in numeric], outputCols=imputed)]
    if categorical:
        stages += [StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical],
                                 handleInvalid="keep"),
                   OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                                 outputCols=[f"{c}__vec" for c in categorical], dropLast=True)]
    stages += [VectorAssembler(inputCols=[*imputed, *[f"{c}__vec" for c in categorical]], outputCol="features",
                               handleInvalid="keep"),
               LogisticRegression(featuresCol="features", labelCol=label, family=family, maxIter=40, tol=1e-6,
                                  regParam=1e-4)]
    return Pipeline(stages=stages)


def boosted_classifier_pipeline(numeric: list[str], label: str = "label", max_iter: int = 20) -> Pipeline:
    """Boosted trees for a binary label on imputed numeric features."""
    imputed = [f"{c}__imp" for c in numeric]
    to_double = ", ".join(f"CAST({c} AS DOUBLE) AS {c}__d" for c in numeric)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {to_double} FROM __THIS__"),
        Imputer(strategy="mean", inputCols=[f"{c}__d" for c in numeric], outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=4,
                      minInstancesPerNode=100, seed=7)])


def scored_rows(model, rows: DataFrame) -> DataFrame:
    """Probability of the card class and the 0/1 prediction at 0.5."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select("split", F.col("label").cast("int").alias("label"), p.alias("probability"),
                      (p >= 0.5).cast("int").alias("prediction"), "PULocationID", "fare_amount", "tip_amount")


def classifier_metrics(scored: DataFrame) -> DataFrame:
    y, yhat, p = F.col("label"), F.col("prediction"), F.col("probability")
    c = scored.agg(F.count_if((y == 1) & (yhat == 1)).alias("tp"), F.count_if((y == 0) & (yhat == 1)).alias("fp"),
                   F.count_if((y == 1) & (yhat == 0)).alias("fn"), F.count_if((y == 0) & (yhat == 0)).alias("tn"),
                   F.avg(-(y * F.log(F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))) + (1 - y) *
                           F.log(1 - F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))))).alias("log_loss")
                   ).first()
    tp, fp, fn, tn = c["tp"], c["fp"], c["fn"], c["tn"]
    n = tp + fp + fn + tn
    precision = tp / (tp + fp) if tp + fp else None
    recall = tp / (tp + fn) if tp + fn else None
    f1 = (2 * precision * recall / (precision + recall)
          if precision is not None and recall is not None and precision + recall else None)
    auc = roc_auc(scored) if tp + fn and fp + tn else None
    return scored.sparkSession.createDataFrame(
        [(precision, recall, (tp + tn) / n if n else None, f1, c["log_loss"], auc)],
        "precision double, recall double, accuracy double, f1 double, log_loss double, roc_auc double")


def roc_auc(scored: DataFrame) -> float:
    """P(random positive scores above random negative), ties counting one
    half: the exact area under the ROC curve (no score binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col("probability").cast("double"),
                                           F.col("label").cast("double"))))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """All four (label, prediction) cells, zero when empty."""
    y, yhat = F.col("label"), F.col("prediction")
    cells = scored.agg(*[F.count_if((y == a) & (yhat == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])
    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("row_count"))
        for a in (0, 1) for b in (0, 1)])))


def roc_curve(scored: DataFrame, steps: int = 100) -> DataFrame:
    """tpr and fpr at thresholds 0, 1/steps, ..., 1 (score >= threshold)."""
    p = F.col("probability")
    b0 = F.floor(p * steps).cast("int")
    # Correct the bucket for rounding so that bucket >= i exactly when p >= i/steps.
    bucket = (F.when(p >= (b0 + 1) / F.lit(float(steps)), b0 + 1)
              .when(p < b0 / F.lit(float(steps)), b0 - 1).otherwise(b0))
    bucket = F.least(F.greatest(bucket, F.lit(-1)), F.lit(steps))
    per = (scored.withColumn("b", bucket).groupBy("b")
           .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    grid = scored.sparkSession.range(0, steps + 1).select(F.col("id").cast("int").alias("i"))
    joined = grid.join(per, grid.i == per.b, "left").fillna(0, ["pos", "neg"])
    # A window over the 101 threshold rows: cumulative counts from the top.
    w = Window.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    P, N = totals["P"] or 0, totals["N"] or 0
    return joined.select(
        (F.col("i") / F.lit(float(steps))).alias("threshold"),
        (F.sum("pos").over(w) / F.lit(P)).alias("tpr") if P else F.lit(None).cast("double").alias("tpr"),
        (F.sum("neg").over(w) / F.lit(N)).alias("fpr") if N else F.lit(None).cast("double").alias("fpr"))
