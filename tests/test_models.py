"""Model jobs checked against brute-force computations on the scored rows:
a NumPy least-squares fit, exact metric formulas, attribution and summary
laws, k-means laws, and the approximate aggregates' error bounds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.ml import regression
from fareline.ml.features import CATEGORICAL, FEATURE_COLUMNS, NUMERIC, ZONE_FEATURES, zone_profiles
from fareline.plans import models, reports


@pytest.fixture(scope="module")
def tip_rows(spark, sf_dir):
    return models.tip_rows(spark, sf_dir).toPandas()


def _design(frame, means, vocab):
    cols = [frame[c].astype(float).fillna(means[c]).to_numpy() for c in NUMERIC]
    for c in CATEGORICAL:
        for v in vocab[c]:
            cols.append((frame[c] == v).to_numpy().astype(float))
    cols.append(np.ones(len(frame)))
    return np.column_stack(cols)


def _ols_eval_mse(tip_rows):
    train, ev = tip_rows[tip_rows.split == "train"], tip_rows[tip_rows.split == "eval"]
    means = {c: train[c].astype(float).mean() for c in NUMERIC}
    vocab = {c: sorted(train[c].dropna().unique()) for c in CATEGORICAL}
    beta, *_ = np.linalg.lstsq(_design(train, means, vocab), train.tip_amount.to_numpy(), rcond=None)
    pred = _design(ev, means, vocab) @ beta
    return float(np.mean((ev.tip_amount.to_numpy() - pred) ** 2))


def test_split_is_about_80_20(tip_rows):
    share = (tip_rows.split == "eval").mean()
    assert 0.15 <= share <= 0.25


def test_linear_model_matches_least_squares(spark, sf_dir, tip_rows):
    scored = models.train_tip_model_job(spark, sf_dir).where(F.col("split") == "eval")
    assert regression.mse(scored) <= 1.05 * _ols_eval_mse(tip_rows)


def test_predictions_follow_the_formula_and_attributions_add_up(spark, sf_dir):
    formula, train, mean_offsets = models._formula(spark, sf_dir)
    scored = models.predict_tips_job(spark, sf_dir)
    attrs = formula.attributions(mean_offsets)
    total = F.lit(formula.baseline(mean_offsets))
    for _, a in attrs:
        total = total + a
    check = scored.select(regression.PREDICTION, formula.prediction().alias("f"), total.alias("sum")).toPandas()
    assert np.allclose(check.f, check[regression.PREDICTION], rtol=1e-9, atol=1e-9)
    assert np.allclose(check["sum"], check[regression.PREDICTION], rtol=1e-9, atol=1e-9)
    top = models.explain_tip_predictions_job(spark, sf_dir).limit(200).collect()
    for r in top:
        mags = [abs(a.attribution) for a in r.top_attributions]
        assert len(mags) == 3 and mags == sorted(mags, reverse=True)


def test_summary_rebuilds_predictions(spark, sf_dir):
    rows = models.tip_model_summary_job(spark, sf_dir).collect()
    w = {(r.feature, r.category): r.weight for r in rows}
    formula, train, _ = models._formula(spark, sf_dir)
    sample = models.train_tip_model_job(spark, sf_dir).limit(300).toPandas()
    for _, s in sample.iterrows():
        p = w[("intercept", None)]
        for c in NUMERIC:
            v = formula.means[c] if s[c] is None or (isinstance(s[c], float) and math.isnan(s[c])) else float(s[c])
            p += w[(c, None)] * v
        for c in CATEGORICAL:
            p += w.get((c, s[c]), 0.0) if s[c] is not None else 0.0
        assert p == pytest.approx(s[regression.PREDICTION], rel=1e-9, abs=1e-9)


def test_regression_metrics_are_exact(spark, sf_dir, tip_rows):
    got = models.tip_model_evaluation_job(spark, sf_dir).first()
    ev = models.tip_rows(spark, sf_dir).where(F.col("split") == "eval").select(*FEATURE_COLUMNS)
    scored = regression.score(models.tip_model(spark, sf_dir), ev).toPandas()
    e = scored.tip_amount - scored[regression.PREDICTION]
    y = scored.tip_amount
    assert got.mean_absolute_error == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
    assert got.mean_squared_error == pytest.approx(np.mean(e ** 2), rel=1e-9)
    assert got.median_absolute_error == pytest.approx(np.median(np.abs(e)), rel=1e-12)
    assert got.r2_score == pytest.approx(1 - np.sum(e ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)
    assert got.explained_variance == pytest.approx(1 - np.var(e) / np.var(y), rel=1e-9)


def test_tuning_trials(spark, sf_dir, tip_rows):
    rows = sorted(models.tune_tip_model_job(spark, sf_dir).collect(), key=lambda r: r.trial_id)
    assert [r.trial_id for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r.is_best for r in rows) == 1
    best = min(rows, key=lambda r: (r.eval_mean_squared_error, r.trial_id))
    assert best.is_best
    assert all(0 <= r.l1 <= 20 and r.l2 in (0, 0.1, 1, 10) for r in rows)
    zero = [r for r in rows if r.l1 == 0 and r.l2 == 0][0]
    assert zero.eval_mean_squared_error == pytest.approx(_ols_eval_mse(tip_rows), rel=0.01)


def test_boosted_trees_close_to_linear(spark, sf_dir):
    boosted = models.boosted_tip_model_job(spark, sf_dir)
    ev = models.tip_rows(spark, sf_dir).where(F.col("split") == "eval").select(*FEATURE_COLUMNS)
    linear = regression.mse(regression.score(models.tip_model(spark, sf_dir), ev))
    assert boosted.count() == ev.count()
    assert regression.mse(boosted) <= 1.1 * linear


def test_saved_model_scores_green_trips(spark, sf_dir):
    scored = models.score_with_saved_model_job(spark, sf_dir)
    formula, _, _ = models._formula(spark, sf_dir)
    check = scored.select(regression.PREDICTION, formula.prediction().alias("f")).toPandas()
    assert len(check) > 0 and np.allclose(check.f, check[regression.PREDICTION], rtol=1e-9, atol=1e-9)
    assert scored.where(F.col("payment_type").contains(".")).count() == 0


def _auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    order = np.argsort(np.concatenate([pos, neg]), kind="mergesort")
    allv = np.concatenate([pos, neg])[order]
    ranks = np.empty(len(allv))
    i = 0
    while i < len(allv):
        j = i
        while j + 1 < len(allv) and allv[j + 1] == allv[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    r = np.empty(len(allv))
    r[order] = ranks
    return (r[:len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_classifier_metrics_are_exact(spark, sf_dir):
    models.payment_classifier_job(spark, sf_dir).count()
    ev = models._eval_scores(spark, sf_dir).toPandas()
    y, p, yhat = ev.label.to_numpy(), ev.probability.to_numpy(), ev.prediction.to_numpy()
    got = models.classifier_evaluation_job(spark, sf_dir).first()
    tp, fp = np.sum((y == 1) & (yhat == 1)), np.sum((y == 0) & (yhat == 1))
    fn, tn = np.sum((y == 1) & (yhat == 0)), np.sum((y == 0) & (yhat == 0))
    pc = np.clip(p, 1e-15, 1 - 1e-15)
    assert got.precision == pytest.approx(tp / (tp + fp))
    assert got.recall == pytest.approx(tp / (tp + fn))
    assert got.accuracy == pytest.approx((tp + tn) / len(y))
    assert got.log_loss == pytest.approx(np.mean(-(y * np.log(pc) + (1 - y) * np.log(1 - pc))), rel=1e-9)
    assert got.roc_auc == pytest.approx(_auc(y, p), rel=1e-9)
    assert got.roc_auc >= 0.85
    cm = {(r.label, r.prediction): r.row_count for r in models.confusion_matrix_job(spark, sf_dir).collect()}
    assert cm == {(0, 0): tn, (0, 1): fp, (1, 0): fn, (1, 1): tp}
    roc = {round(r.threshold, 2): (r.tpr, r.fpr) for r in models.roc_curve_job(spark, sf_dir).collect()}
    assert len(roc) == 101
    for i in range(101):
        t = i / 100
        assert roc[round(t, 2)][0] == pytest.approx(np.mean(p[y == 1] >= t))
        assert roc[round(t, 2)][1] == pytest.approx(np.mean(p[y == 0] >= t))


def test_zone_clusters_laws(spark, sf_dir):
    out = models.zone_clusters_job(spark, sf_dir).toPandas()
    from fareline.ml.clustering import standardize
    from fareline.sources.files import read_source

    z = standardize(zone_profiles(read_source(spark, sf_dir, "yellow_trips")), ZONE_FEATURES).toPandas()
    data = z.merge(out, on="PULocationID")
    x = data[ZONE_FEATURES].to_numpy()
    k = data.cluster.nunique()
    assert 1 <= k <= 8 and sorted(data.cluster.unique()) == list(range(k))
    cents = np.array([x[data.cluster == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), data.cluster] <= d.min(axis=1) + 1e-9)
    assert data.mean_squared_distance.iloc[0] == pytest.approx(d.min(axis=1).mean(), rel=1e-9)


def test_recommender_beats_popularity(spark, sf_dir):
    from fareline.ml import recommend

    split = models.zone_pair_split(spark, sf_dir)
    recs = models.zone_pair_recommender_job(spark, sf_dir)
    per_user = recs.groupBy("PULocationID").count().agg(F.max("count")).first()[0]
    assert per_user <= 5
    seen = split.where(~F.col("held_out")).select("PULocationID", "DOLocationID")
    assert recs.join(seen, ["PULocationID", "DOLocationID"]).count() == 0
    ours = recommend.recall_at_k(recs, split)
    base = recommend.recall_at_k(recommend.popularity_baseline(split), split)
    assert ours >= 0.9 * base


def test_approximate_aggregates_within_bounds(spark, sf_dir):
    y = spark.read.parquet(f"{sf_dir}/yellow_trips.parquet")
    exact = y.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()) \
        .select("PULocationID", "DOLocationID").distinct().count()
    approx = reports.approx_distinct_zone_pairs_job(spark, sf_dir).first().approx_pairs
    assert abs(approx - exact) <= 0.05 * exact
    fares = np.sort(y.where(F.col("fare_amount").isNotNull()).select("fare_amount").toPandas().fare_amount.to_numpy())
    n = len(fares)
    for r in reports.approx_fare_quantiles_job(spark, sf_dir).collect():
        target = math.ceil(r.quantile * n)
        lo = np.searchsorted(fares, r.fare_amount, side="left") + 1
        hi = np.searchsorted(fares, r.fare_amount, side="right")
        assert r.fare_amount in fares
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_every_pickup_zone_gets_five_recommendations(spark, sf_dir):
    split = models.zone_pair_split(spark, sf_dir)
    per_zone = {r["PULocationID"]: r["count"] for r in models.zone_pair_recommender_job(spark, sf_dir).groupBy("PULocationID").count().collect()}
    assert set(per_zone) == {r[0] for r in split.select("PULocationID").distinct().collect()}
    assert set(per_zone.values()) == {5}


def test_demand_forecast_learns_from_earlier_trips_only(spark, sf_dir):
    from fareline.ml.demand import HORIZON, forecast_demand

    first = dt.date(2024, 12, 4)
    trips = spark.read.parquet(f"{sf_dir}/yellow_trips.parquet").select("PULocationID", F.col("tpep_pickup_datetime").alias("pickup"))
    rows = forecast_demand(trips, first).collect()
    zones = trips.where((F.col("pickup") < F.lit(first)) & F.col("PULocationID").isNotNull()).select("PULocationID").distinct().count()
    assert len(rows) == len({(r.PULocationID, r.forecast_date) for r in rows}) == HORIZON * zones
    within = trips.where((F.to_date("pickup") >= F.lit(first)) & (F.to_date("pickup") <= F.lit(dt.date(2024, 12, 31))))
    known = within.join(trips.where(F.col("pickup") < F.lit(first)).select("PULocationID").distinct(), "PULocationID").count()
    assert sum(r.actual_trips for r in rows) == known
    error = [sum((getattr(r, c) - r.actual_trips) ** 2 for r in rows) for c in ("forecast_trips", "baseline_trips")]
    assert error[0] <= error[1]
    without = forecast_demand(trips.where(F.col("pickup") < F.lit(first)), first)
    assert {(r.PULocationID, r.forecast_date): r.forecast_trips for r in without.collect()} == {
        (r.PULocationID, r.forecast_date): r.forecast_trips for r in rows}


def test_demand_forecast_of_few_trips(spark):
    from fareline.ml.demand import forecast_demand

    # Made-up trips: one zone with a trip long ago, one without any before the first day.
    trips = spark.createDataFrame([(7, dt.datetime(2020, 1, 1)), (8, dt.datetime(2024, 1, 3)), (None, dt.datetime(2023, 1, 1)), (7, None)],
                                  "PULocationID long, pickup timestamp_ntz")
    rows = forecast_demand(trips, dt.date(2024, 1, 2)).collect()
    assert len(rows) == 28 and {(r.PULocationID, r.baseline_trips, r.forecast_trips) for r in rows} == {(7, 0, 0.0)}
    assert forecast_demand(trips.limit(0), dt.date(2024, 1, 2)).count() == 0
