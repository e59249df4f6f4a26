"""Model jobs on the trip tables: the linear tip model (training, scoring,
explanations, summary, evaluation, tuning, saved-model scoring), a
boosted-tree tip model, the card-payment classifier and its evaluation,
zone clusters and drop-off zone recommendations.

Train/eval splits follow from a row's place in the source files, so every job
that says "the eval rows" sees the same rows, and new trips take part; trained models are saved under
the shared storage folder and loaded by the jobs that score with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import money_mean
from fareline.ml import classification as clf
from fareline.ml import clustering, demand, recommend, regression
from fareline.ml.features import (
    CATEGORICAL, FEATURE_COLUMNS, NUMERIC, payment_rows, tip_features, with_row_split, zone_profiles,
)
from fareline.session import table_path
from fareline.sinks.tables import path_exists
from fareline.sources.files import read_source


def _model_path(spark: SparkSession, sf_dir: str, name: str) -> str:
    return table_path(spark, sf_dir, f"models/{name}")


# ------------------------------------------------------------ tip features

def tip_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tip-model feature table from the yellow trips (zero and NULL fares dropped)."""
    return tip_features(read_source(spark, sf_dir, "yellow_trips"))


def tip_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tip features with a label, split 80/20 by their place in the source files."""
    trips = with_row_split(read_source(spark, sf_dir, "yellow_trips"))
    return tip_features(trips, keep=("split",)).where(F.col("tip_amount").isNotNull())


def train_tip_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    rows = tip_rows(spark, sf_dir)
    model = regression.train_linear(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(_model_path(spark, sf_dir, "tip_linear"))
    return model


def tip_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    """The saved linear tip model, trained first if none is saved."""
    path = _model_path(spark, sf_dir, "tip_linear")
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    return train_tip_model(spark, sf_dir)


def train_tip_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the linear tip model, then score every labelled row (split column included)."""
    model = train_tip_model(spark, sf_dir)
    rows = tip_rows(spark, sf_dir)
    return regression.score(model, rows.select("split", *FEATURE_COLUMNS))


def tip_model_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regression metrics of the linear tip model on its eval rows."""
    rows = tip_rows(spark, sf_dir).where(F.col("split") == "eval").select(*FEATURE_COLUMNS)
    return regression.regression_metrics(regression.score(tip_model(spark, sf_dir), rows))


def predict_tips_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every tip-feature row with the saved linear tip model."""
    return regression.score(tip_model(spark, sf_dir), tip_features_job(spark, sf_dir))


def _formula(spark: SparkSession, sf_dir: str):
    formula = regression.TipFormula.of(tip_model(spark, sf_dir))
    train = tip_rows(spark, sf_dir).where(F.col("split") == "train")
    return formula, train, formula.mean_offsets(train)


def explain_tip_predictions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trip's predicted tip, the baseline and its three largest signed feature attributions."""
    formula, _, mean_offsets = _formula(spark, sf_dir)
    explained = regression.explain(tip_features_job(spark, sf_dir), formula, mean_offsets)
    return explained.select("PULocationID", "fare_amount", regression.PREDICTION, "baseline", "top_attributions")


def tip_model_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights of the linear tip model per feature and category, with importances."""
    formula, train, mean_offsets = _formula(spark, sf_dir)
    return regression.summary(formula, train, mean_offsets, spark)


TRIALS = [(0.0, 0.0), (0.5, 0.1), (2.0, 1.0), (8.0, 10.0), (20.0, 0.0)]


def tune_tip_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five (l1, l2) trials, two fitted at a time; the best model is kept."""
    rows = tip_rows(spark, sf_dir)
    train = rows.where(F.col("split") == "train").select(*FEATURE_COLUMNS)
    evaluation = rows.where(F.col("split") == "eval").select(*FEATURE_COLUMNS)
    results, best = regression.tune(train, evaluation, TRIALS, parallelism=2)
    best.write().overwrite().save(_model_path(spark, sf_dir, "tip_linear_tuned"))
    best_id = min(results, key=lambda r: (r[3], r[0]))[0]
    return spark.createDataFrame([(i, l1, l2, m, i == best_id) for i, l1, l2, m in results],
                                 "trial_id int, l1 double, l2 double, eval_mean_squared_error double, is_best boolean")


def tip_feature_info(features: DataFrame) -> DataFrame:
    """One row per model input: kind, range, mean, sample deviation, NULL
    and category counts, from one aggregate."""
    aggs = []
    for c in NUMERIC:
        aggs += [F.min(c).cast("double").alias(f"{c}_min"), F.max(c).cast("double").alias(f"{c}_max"),
                 money_mean(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    for c in [*NUMERIC, *CATEGORICAL]:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"))
    for c in CATEGORICAL:
        aggs.append(F.count_distinct(c).alias(f"{c}_cats"))
    stats = features.agg(*aggs)
    null_d = F.lit(None).cast("double")
    rows = [F.struct(F.lit(c).alias("feature"), F.lit("numerical").alias("kind"), F.col(f"{c}_min").alias("min"),
                     F.col(f"{c}_max").alias("max"), F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_sd").alias("stddev"),
                     F.col(f"{c}_nulls").alias("null_count"), F.lit(None).cast("bigint").alias("category_count"))
            for c in NUMERIC]
    rows += [F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("kind"), null_d.alias("min"),
                      null_d.alias("max"), null_d.alias("mean"), null_d.alias("stddev"),
                      F.col(f"{c}_nulls").alias("null_count"), F.col(f"{c}_cats").cast("bigint").alias("category_count"))
             for c in CATEGORICAL]
    return stats.select(F.inline(F.array(*rows)))


def tip_feature_info_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kind, range, mean, deviation, NULL and category counts of every tip-model input."""
    return tip_feature_info(tip_features_job(spark, sf_dir))


def score_with_saved_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the tip model, then load it in a separate session and score the
    green trips' features with it."""
    tip_model(spark, sf_dir)
    other = spark.newSession()
    model = PipelineModel.read().session(other).load(_model_path(spark, sf_dir, "tip_linear"))
    green = tip_features(read_source(other, sf_dir, "green_trips"))
    return regression.score(model, green)


def boosted_tip_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit boosted regression trees for the tip on the train rows and score the eval rows."""
    rows = tip_rows(spark, sf_dir)
    model = regression.boosted_pipeline().fit(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(_model_path(spark, sf_dir, "tip_boosted"))
    scored = model.transform(rows.where(F.col("split") == "eval"))
    return scored.select("passenger_count", "trip_distance", "PULocationID", "payment_type", "fare_amount",
                         "tip_amount", regression.PREDICTION)


# ------------------------------------------------------------- classifier

def payment_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payment_rows(with_row_split(read_source(spark, sf_dir, "yellow_trips"), seed=17), keep=("split",))


def payment_model(spark: SparkSession, sf_dir: str, retrain: bool = False) -> PipelineModel:
    path = _model_path(spark, sf_dir, "payment_logistic")
    if not retrain and path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = clf.classifier_pipeline().fit(payment_split(spark, sf_dir).where(F.col("split") == "train"))
    model.write().overwrite().save(path)
    return model


def payment_classifier_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the card-payment classifier and score every row (split column included)."""
    return clf.scored_rows(payment_model(spark, sf_dir, retrain=True), payment_split(spark, sf_dir))


def _eval_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = payment_split(spark, sf_dir).where(F.col("split") == "eval")
    return clf.scored_rows(payment_model(spark, sf_dir), rows)


def classifier_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC AUC of the payment classifier on eval rows."""
    return clf.classifier_metrics(_eval_scores(spark, sf_dir))


def confusion_matrix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of actual against predicted card payments on eval rows (all four cells)."""
    return clf.confusion_matrix(_eval_scores(spark, sf_dir))


def roc_curve_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True and false positive rates of the payment classifier at 101 thresholds."""
    return clf.roc_curve(_eval_scores(spark, sf_dir))


# ------------------------------------------------------ clusters and pairs

def zone_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means clusters of pickup zones by trip profile, with cluster quality."""
    return clustering.cluster_zones(zone_profiles(read_source(spark, sf_dir, "yellow_trips")))


def zone_pair_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return recommend.split_pairs(recommend.pair_counts(read_source(spark, sf_dir, "yellow_trips")))


def zone_pair_recommender_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five recommended unseen drop-off zones per pickup zone from factorized trip counts."""
    return recommend.recommend(zone_pair_split(spark, sf_dir))


def zone_demand_forecast_job(spark: SparkSession, sf_dir: str, first_day: str = "2024-12-04") -> DataFrame:
    """Forecast and actual daily pickups of every zone for the four weeks from ``first_day`` on."""
    yellow = read_source(spark, sf_dir, "yellow_trips").select("PULocationID", F.col("tpep_pickup_datetime").alias("pickup"))
    green = read_source(spark, sf_dir, "green_trips").select("PULocationID", F.col("lpep_pickup_datetime").alias("pickup"))
    return demand.forecast_demand(yellow.unionByName(green), dt.date.fromisoformat(first_day))


# ------------------------------------------------------- oracle SQL (DuckDB)

TIP_FEATURES_SQL = """
SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount != 0
"""

TIP_FEATURE_INFO_SQL = f"""
WITH f AS ({TIP_FEATURES_SQL})
SELECT 'passenger_count' AS feature, 'numerical' AS kind, CAST(min(passenger_count) AS DOUBLE) AS min,
       CAST(max(passenger_count) AS DOUBLE) AS max,
       CAST(sum(CAST(passenger_count AS DECIMAL(18,3))) AS DOUBLE) / count(passenger_count) AS mean, stddev_samp(passenger_count) AS stddev,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_count, CAST(NULL AS BIGINT) AS category_count FROM f
UNION ALL SELECT 'trip_distance', 'numerical', min(trip_distance), max(trip_distance),
       CAST(sum(CAST(trip_distance AS DECIMAL(18,3))) AS DOUBLE) / count(trip_distance),
       stddev_samp(trip_distance), count(*) FILTER (WHERE trip_distance IS NULL), NULL FROM f
UNION ALL SELECT 'fare_amount', 'numerical', min(fare_amount), max(fare_amount),
       CAST(sum(CAST(fare_amount AS DECIMAL(18,3))) AS DOUBLE) / count(fare_amount),
       stddev_samp(fare_amount), count(*) FILTER (WHERE fare_amount IS NULL), NULL FROM f
UNION ALL SELECT 'tolls_amount', 'numerical', min(tolls_amount), max(tolls_amount),
       CAST(sum(CAST(tolls_amount AS DECIMAL(18,3))) AS DOUBLE) / count(tolls_amount),
       stddev_samp(tolls_amount), count(*) FILTER (WHERE tolls_amount IS NULL), NULL FROM f
UNION ALL SELECT 'PULocationID', 'categorical', NULL, NULL, NULL, NULL,
       count(*) FILTER (WHERE PULocationID IS NULL), count(DISTINCT PULocationID) FROM f
UNION ALL SELECT 'DOLocationID', 'categorical', NULL, NULL, NULL, NULL,
       count(*) FILTER (WHERE DOLocationID IS NULL), count(DISTINCT DOLocationID) FROM f
UNION ALL SELECT 'payment_type', 'categorical', NULL, NULL, NULL, NULL,
       count(*) FILTER (WHERE payment_type IS NULL), count(DISTINCT payment_type) FROM f
"""
