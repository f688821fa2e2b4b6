"""Properties of the model jobs on training rows the tests build (values made up)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emoscope.operators import cluster, explain, models


def training(spark, n=240, seed=7, noise=0.05, nonlinear=False):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vs = float(rng.uniform(-1, 1))
        a_s = float(rng.uniform(0, 1))
        if nonlinear:
            v = math.sin(3 * vs) * 0.6 + rng.normal(0, noise)
        else:
            v = 0.1 + 0.6 * vs - 0.2 * a_s + rng.normal(0, noise)
        a = 0.3 + 0.4 * a_s + rng.normal(0, noise)
        rows.append((f"s{i % 17}", i % 12 + 1, 1000 + i % 3, i, float(v), float(a), vs, a_s))
    return spark.createDataFrame(
        rows, "subject string, stimulus int, survey_upload_id long, survey_row int, "
              "valence double, arousal double, valence_survey double, arousal_survey double")


def test_holdout_split_exact_and_stable(spark):
    rows = training(spark, n=101)
    a = {(r.survey_upload_id, r.survey_row): r.side for r in models.holdout_split(rows).collect()}
    b = {(r.survey_upload_id, r.survey_row): r.side
         for r in models.holdout_split(rows.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "test") == math.ceil(0.2 * 101)


def test_folds_balanced_and_stable(spark):
    rows = training(spark, n=103)
    a = {(r.survey_upload_id, r.survey_row): r.fold for r in models.assign_folds(rows).collect()}
    b = {(r.survey_upload_id, r.survey_row): r.fold
         for r in models.assign_folds(rows.repartition(3)).collect()}
    assert a == b
    sizes = np.bincount(list(a.values()), minlength=10)
    assert sizes.max() - sizes.min() <= 1 and sizes.sum() == 103


def _lstsq(x, y, alpha=0.0):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(2), xc.T @ yc)
    return ym - xm @ beta, beta


def test_linear_and_ridge_match_numpy(spark):
    rows = training(spark)
    pdf = rows.toPandas()
    x = pdf[["valence_survey", "arousal_survey"]].to_numpy()
    for alpha, fit in ((0.0, models.fit_linear), (1.0, models.fit_ridge)):
        got = {r.target: r for r in fit(rows).collect()}
        for target in ("valence", "arousal"):
            b0, beta = _lstsq(x, pdf[target].to_numpy(), alpha)
            r = got[target]
            assert r.n == len(pdf)
            assert math.isclose(r.intercept, b0, abs_tol=1e-9)
            assert np.allclose([r.coef_valence_survey, r.coef_arousal_survey], beta, atol=1e-9)


def test_linear_not_unique_gives_null(spark):
    rows = training(spark, n=20).withColumn("arousal_survey", F.col("valence_survey") * 2)
    assert all(r.intercept is None for r in models.fit_linear(rows).collect())


def test_baseline_and_linear_cross_validation_match_brute_force(spark):
    rows = training(spark, n=150)
    folded = models.assign_folds(rows)
    pdf = folded.toPandas()
    base = {(r.target, r.fold): r for r in models.baseline_mae(folded).collect()}
    report = {r.target: r for r in models.cross_validation_report(folded, "linear").collect()}
    for target in ("valence", "arousal"):
        maes, base_maes = [], []
        for f in range(10):
            tr, te = pdf[pdf.fold != f], pdf[pdf.fold == f]
            mean = tr[target].mean()
            base_maes.append(np.abs(te[target] - mean).mean())
            assert math.isclose(base[(target, f)].mae, base_maes[-1], abs_tol=1e-9)
            b0, beta = _lstsq(tr[["valence_survey", "arousal_survey"]].to_numpy(),
                              tr[target].to_numpy())
            pred = b0 + te[["valence_survey", "arousal_survey"]].to_numpy() @ beta
            maes.append(np.abs(te[target].to_numpy() - pred).mean())
        r = report[target]
        assert math.isclose(r.mae_mean, np.mean(maes), abs_tol=1e-9)
        assert math.isclose(r.mae_std, np.std(maes), abs_tol=1e-9)
        assert math.isclose(r.baseline, np.mean(base_maes), abs_tol=1e-9)
        assert math.isclose(r.improvement_pct, (r.baseline - r.mae_mean) / r.baseline * 100)


def test_shapley_values_add_up(spark):
    rows = training(spark, n=120)
    out = explain.shapley_values(rows, "forest", targets=["valence"], background_size=20)
    got = out.collect()
    assert len(got) == math.ceil(0.2 * 120)
    for r in got:
        assert math.isclose(r.base + r.phi_valence_survey + r.phi_arousal_survey, r.prediction,
                            abs_tol=1e-9)


@pytest.mark.parametrize("estimator", ["kernel", "neural"])
def test_learned_regressors_beat_the_mean(spark, estimator):
    rows = training(spark, n=300, nonlinear=True)
    preds = models.holdout_predictions(rows, estimator, targets=["valence"])
    train_mean = models.holdout_split(rows).filter("side = 'train'").select(F.avg("valence")).first()[0]
    got = preds.select(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("m"),
                       F.avg(F.abs(F.col("actual") - F.lit(train_mean))).alias("b")).first()
    assert got.m < got.b


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(1)
    centres = [(-0.5, 0.2), (0.0, 0.8), (0.6, 0.3)]
    rows = [(f"p{c}_{i}", float(cx + rng.normal(0, 0.03)), float(cy + rng.normal(0, 0.03)))
            for c, (cx, cy) in enumerate(centres) for i in range(30)]
    pts = spark.createDataFrame(rows, "subject string, valence double, arousal double")
    got = cluster.cluster_subjects(pts, k=3).collect()
    for r in got:
        assert r.cluster == int(r.subject[1]) + 1 and r.label == f"Cluster {r.cluster}"


def test_silhouette_example_and_estimate(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0, "x"), ("b", 0.125, 0.0, "x"),
                                 ("c", 0.5, 0.0, "y"), ("d", 0.625, 0.0, "y")],
                                "subject string, valence double, arousal double, cluster string")
    r = cluster.silhouette_score(pts, tile_size=3).first()
    assert math.isclose(r.silhouette, 0.746032, abs_tol=1e-6) and r.n_clusters == 2
    rng = np.random.default_rng(5)
    rows = [(f"q{i}", float(rng.normal(i % 3, 0.4)), float(rng.normal(0, 0.4)), str(i % 3))
            for i in range(1500)]
    big = spark.createDataFrame(rows, "subject string, valence double, arousal double, cluster string")
    exact = cluster.silhouette_score(big, tile_size=400).first().silhouette
    est = cluster.silhouette_estimate(big).first()
    assert abs(est.silhouette - exact) <= 0.05 * abs(exact)
    assert est.n_subjects == est.sampled == 1500


def test_silhouette_estimate_of_thousands_of_overlapping_points(spark):
    rng = np.random.default_rng(9)
    xy = rng.normal(0, 0.3, (4000, 2))
    side = np.where(xy[:, 0] + rng.normal(0, 0.25, 4000) > 0, "a", "b")
    points = spark.createDataFrame(
        [(str(i), float(v), float(a), str(c)) for i, ((v, a), c) in enumerate(zip(xy, side))],
        "subject string, valence double, arousal double, cluster string")
    exact = cluster.silhouette_score(points).first().silhouette
    found = cluster.silhouette_estimate(points).first()
    assert 0 < exact < 0.3 and abs(found.silhouette - exact) <= 0.05 * exact
    assert (found.n_subjects, found.n_clusters, found.sampled) == (4000, 2, 4000)
