"""Linear tip model: training, scoring, explanations, summary, metrics and
penalty tuning, plus a boosted-tree model.

The linear pipeline imputes numeric NULLs with the training mean, indexes
each id column (NULL and unseen values go to an extra bucket that the
one-hot encoding drops, so they get offset 0), assembles the features and
fits least squares.  A tiny ridge term keeps the normal equations solvable
although every id column's one-hot columns add up to the intercept.

``TipFormula`` reads the fitted model back as plain numbers (intercept,
numeric weights and means, one offset per category), which is what the
explanations and the summary are computed from, with built-in column
expressions only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer, ImputerModel, OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.ml.features import CATEGORICAL, LABEL, NUMERIC

PREDICTION = "predicted_tip_amount"
RIDGE = 1e-6


def linear_pipeline(reg_param: float = RIDGE, elastic_net: float = 0.0, numeric=NUMERIC,
                    categorical=CATEGORICAL, label: str = LABEL) -> Pipeline:
    imputed = [f"{c}__imp" for c in numeric]
    # Imputer keeps an integer column's type (the mean would be truncated),
    # so numeric inputs are cast to double first.
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}__d" for c in numeric)
    stages = [SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
              Imputer(strategy="mean", inputCols=[f"{c}__d" for c in numeric], outputCols=imputed)]
    # One indexer for all id columns: a single pass over the training rows.
    stages.append(StringIndexer(inputCols=list(categorical), outputCols=[f"{c}__idx" for c in categorical],
                                handleInvalid="keep", stringOrderType="alphabetAsc"))
    stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                                outputCols=[f"{c}__vec" for c in categorical], dropLast=True))
    stages.append(VectorAssembler(inputCols=[*imputed, *[f"{c}__vec" for c in categorical]],
                                  outputCol="features", handleInvalid="keep"))
    solver = "normal" if elastic_net == 0 else "l-bfgs"
    stages.append(LinearRegression(featuresCol="features", labelCol=label, predictionCol=PREDICTION,
                                   regParam=reg_param, elasticNetParam=elastic_net, solver=solver,
                                   maxIter=200, tol=1e-9))
    return Pipeline(stages=stages)


def penalties(l1: float, l2: float) -> tuple[float, float]:
    """Spark's (regParam, elasticNetParam) for separate L1 and L2 weights."""
    total = l1 + l2
    if total == 0:
        return RIDGE, 0.0
    return total, l1 / total


def train_linear(train: DataFrame, l1: float = 0.0, l2: float = 0.0) -> PipelineModel:
    reg, mix = penalties(l1, l2)
    return linear_pipeline(reg, mix).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``predicted_tip_amount``."""
    return model.transform(df).select(*df.columns, PREDICTION)


@dataclass
class TipFormula:
    intercept: float
    numeric: list[str]
    weights: dict[str, float]
    means: dict[str, float]
    categorical: list[str]
    offsets: dict[str, dict[str, float]] = field(default_factory=dict)

    @classmethod
    def of(cls, model: PipelineModel, numeric=NUMERIC, categorical=CATEGORICAL) -> "TipFormula":
        imputer = next(s for s in model.stages if isinstance(s, ImputerModel))
        indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
        lr = model.stages[-1]
        coef = lr.coefficients.toArray().tolist()
        means_row = imputer.surrogateDF.first()
        means = {c: float(means_row[f"{c}__d"]) for c in numeric}
        weights = {c: coef[i] for i, c in enumerate(numeric)}
        pos = len(numeric)
        offsets = {}
        for c, labels in zip(categorical, indexer.labelsArray):
            offsets[c] = {lab: coef[pos + i] for i, lab in enumerate(labels)}
            pos += len(labels)
        if pos != len(coef):
            raise ValueError(f"unexpected feature layout: {pos} named weights, {len(coef)} coefficients")
        return cls(float(lr.intercept), list(numeric), weights, means, list(categorical), offsets)

    def _offset_map(self, c: str) -> Column:
        pairs = []
        for k, v in self.offsets[c].items():
            pairs += [F.lit(k), F.lit(float(v))]
        return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")

    def numeric_value(self, c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(self.means[c]))

    def offset(self, c: str) -> Column:
        return F.coalesce(F.element_at(self._offset_map(c), F.col(c)), F.lit(0.0))

    def prediction(self) -> Column:
        total = F.lit(self.intercept)
        for c in self.numeric:
            total = total + F.lit(self.weights[c]) * self.numeric_value(c)
        for c in self.categorical:
            total = total + self.offset(c)
        return total

    def mean_offsets(self, train: DataFrame) -> dict[str, float]:
        """Training mean of each id column's offset (one small aggregate)."""
        row = train.agg(*[F.avg(self.offset(c)).alias(c) for c in self.categorical]).first()
        return {c: float(row[c] or 0.0) for c in self.categorical}

    def attributions(self, mean_offsets: dict[str, float]) -> list[tuple[str, Column]]:
        out = [(c, F.lit(self.weights[c]) * (self.numeric_value(c) - F.lit(self.means[c]))) for c in self.numeric]
        out += [(c, self.offset(c) - F.lit(mean_offsets[c])) for c in self.categorical]
        return out

    def baseline(self, mean_offsets: dict[str, float]) -> float:
        return (self.intercept + sum(self.weights[c] * self.means[c] for c in self.numeric)
                + sum(mean_offsets.values()))


def explain(df: DataFrame, formula: TipFormula, mean_offsets: dict[str, float], k: int = 3) -> DataFrame:
    """Prediction, baseline and the ``k`` largest signed attributions
    (largest absolute value first, ties by feature name)."""
    attrs = F.array(*[F.struct(F.lit(n).alias("feature"), a.alias("attribution"))
                      for n, a in formula.attributions(mean_offsets)])
    ranked = F.array_sort(attrs, lambda a, b: F.when(F.abs(a.attribution) > F.abs(b.attribution), -1)
                          .when(F.abs(a.attribution) < F.abs(b.attribution), 1)
                          .when(a.feature < b.feature, -1).when(a.feature > b.feature, 1).otherwise(0))
    return df.select("*", formula.prediction().alias(PREDICTION),
                     F.lit(formula.baseline(mean_offsets)).alias("baseline"),
                     F.slice(ranked, 1, k).alias("top_attributions"))


def summary(formula: TipFormula, train: DataFrame, mean_offsets: dict[str, float], spark) -> DataFrame:
    """Weights per numeric feature, per (id feature, category) and the
    intercept, with each feature's mean absolute attribution over the
    training rows."""
    imp_row = train.agg(*[F.avg(F.abs(a)).alias(n) for n, a in formula.attributions(mean_offsets)]).first()
    importance = {n: float(imp_row[n] or 0.0) for n in [*formula.numeric, *formula.categorical]}
    rows = [("intercept", None, formula.intercept, None)]
    rows += [(c, None, formula.weights[c], importance[c]) for c in formula.numeric]
    rows += [(c, cat, w, importance[c]) for c in formula.categorical for cat, w in formula.offsets[c].items()]
    return spark.createDataFrame(rows, "feature string, category string, weight double, importance double")


# ---------------------------------------------------------------- metrics

def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """MAE, MSE, exact median absolute error, R² and explained variance."""
    from fareline.operators.aggregates import exact_median

    e = F.col(label) - F.col(prediction)
    stats = scored.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                       F.sum(e * e).alias("sse"), F.var_pop(e).alias("var_e"),
                       F.var_pop(label).alias("var_y"), F.count(F.lit(1)).alias("n")).first()
    medae = exact_median(scored.select(F.abs(e).alias("ae")), "ae")
    sst = (stats["var_y"] or 0.0) * stats["n"]
    r2 = 1 - stats["sse"] / sst if sst else None
    ev = 1 - stats["var_e"] / stats["var_y"] if stats["var_y"] else None
    spark = scored.sparkSession
    return spark.createDataFrame([(stats["mae"], stats["mse"], medae, r2, ev)],
                                 "mean_absolute_error double, mean_squared_error double, "
                                 "median_absolute_error double, r2_score double, explained_variance double")


def mse(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> float:
    e = F.col(label) - F.col(prediction)
    return float(scored.agg(F.avg(e * e)).first()[0])


# ----------------------------------------------------------------- tuning

def tune(train: DataFrame, evaluation: DataFrame, trials: list[tuple[float, float]],
         parallelism: int = 2) -> tuple[list[tuple[int, float, float, float]], PipelineModel]:
    """Fit one model per (l1, l2) trial, at most ``parallelism`` at once,
    and score each on the eval rows.  Returns (trial_id, l1, l2, mse) rows
    and the best model (smallest error, then smallest trial id)."""
    def run(i_trial):
        i, (l1, l2) = i_trial
        model = train_linear(train, l1, l2)
        return i, l1, l2, mse(score(model, evaluation)), model

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(trials, start=1)))
    best = min(results, key=lambda r: (r[3], r[0]))
    return [r[:4] for r in results], best[4]


# -------------------------------------------------------- boosted trees

def boosted_pipeline(max_iter: int = 20, max_depth: int = 4, min_leaf: int = 200) -> Pipeline:
    """Boosted regression trees on the imputed numerics and the indexed ids
    (used as ordered codes, so splits stay cheap).  Every leaf averages at
    least ``min_leaf`` trips, so a few huge tips cannot get a leaf of their
    own."""
    numeric = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
    to_double = ", ".join(f"CAST({c} AS DOUBLE) AS {c}__d" for c in numeric)
    stages = [SQLTransformer(statement=f"SELECT *, {to_double} FROM __THIS__"),
              Imputer(strategy="mean", inputCols=[f"{c}__d" for c in numeric], outputCols=[f"{c}__imp" for c in numeric])]
    stages.append(StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__idx" for c in CATEGORICAL],
                                handleInvalid="keep"))
    # A plain cast drops the nominal metadata, so the trees split the codes
    # by order instead of enumerating category subsets.
    casts = ", ".join(f"CAST({c}__idx AS DOUBLE) AS {c}__ord" for c in CATEGORICAL)
    stages.append(SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=[*[f"{c}__imp" for c in numeric], *[f"{c}__ord" for c in CATEGORICAL]],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION,
                               maxIter=max_iter, maxDepth=max_depth, maxBins=64, seed=7, stepSize=0.2,
                               minInstancesPerNode=min_leaf, subsamplingRate=1.0))
    return Pipeline(stages=stages)
