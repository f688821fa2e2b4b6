import numpy as np
import pytest
from pyspark.sql import functions as F
from emoscope.operators.models import FEATURES, fit_linear, fit_ridge, holdout_predictions, fold_predictions


def study_rows(spark, rows):
    return spark.createDataFrame(
        rows, "subject string, stimulus int, survey_upload_id long, survey_row int, valence double, arousal double, "
              "valence_survey double, arousal_survey double")


def test_held_out_rows_come_close_to_a_step(spark):
    rng = np.random.default_rng(7)
    x = rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0], (400, 2))
    y = np.where(x[:, 0] > 0.2, 0.8, -0.4) + rng.normal(0, 0.01, 400)
    rows = study_rows(spark, [("s", 1, i, 2, float(b), -float(b), *map(float, a)) for i, (a, b) in enumerate(zip(x, y))])
    for estimator in ("boosted", "deep_boosted"):
        found = holdout_predictions(rows, estimator).toPandas()
        assert len(found) == 160
        assert (found.actual - found.predicted).abs().max() < 0.06


def test_constant_feature_has_no_unique_line(spark):
    rows = study_rows(spark, [("s", i, i, 2, i / 7, i / 5, 1 / 3, i / 9) for i in range(30)])
    fitted = fit_linear(rows).toPandas()
    assert fitted.n.tolist() == [30, 30] and fitted.coef_arousal_survey.isna().all()


def test_no_training_rows(spark):
    none = study_rows(spark, [])
    for fit in (fit_linear, fit_ridge):
        found = fit(none).orderBy("target").collect()
        assert [(r.target, r.n, r.intercept) for r in found] == [("arousal", 0, None), ("valence", 0, None)]
    folded = none.withColumn("fold", F.lit(0))
    for estimator in ("forest", "boosted", "deep_boosted"):
        assert holdout_predictions(none, estimator).count() == 0
        assert fold_predictions(folded, estimator).count() == 0
    assert FEATURES == ["valence_survey", "arousal_survey"]


def plain_tree(bins, g, h, depth, penalty):
    """Leaf values by trying every split of every node."""
    value = np.full(len(g), g.sum() / (h.sum() + penalty))
    best = (1e-12, None)
    for column in range(bins.shape[1]) if depth else ():
        for at in np.unique(bins[:, column])[:-1]:
            left = bins[:, column] <= at
            if h[left].any() and h[~left].any():
                gain = sum(g[s].sum() ** 2 / (h[s].sum() + penalty) for s in (left, ~left)) - g.sum() ** 2 / (h.sum() + penalty)
                if gain > best[0] + 1e-9:
                    best = gain, left
    if best[1] is not None:
        for side in (best[1], ~best[1]):
            value[side] = plain_tree(bins[side], g[side], h[side], depth - 1, penalty)
    return value


def test_forest_follows_many_distinct_ratings(spark):
    """Made-up ratings with 400 distinct values; the target jumps between neighbours."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 400, 4000)
    y = np.where(x % 2, 0.5, -0.5)
    rows = study_rows(spark, [("s", 1, i, 2, float(b), 0.1, a / 400, 0.5) for i, (a, b) in enumerate(zip(x.tolist(), y))])
    found = holdout_predictions(rows, "forest", ["valence"]).toPandas()
    assert found.predicted.between(-0.5, 0.5).all()
    assert (found.actual - found.predicted).abs().mean() < 0.05


@pytest.mark.parametrize("estimator", ["neural", "kernel", "forest", "deep_boosted"])
def test_models_do_not_depend_on_partitions(spark, estimator):
    rng = np.random.default_rng(5)
    rows = study_rows(spark, [("s", 1, i, 2, float(np.sin(3 * a)), float(b), float(a), float(b))
                              for i, (a, b) in enumerate(rng.integers(-3, 4, (300, 2)) / 3)])
    two, seven = (holdout_predictions(rows.repartition(k), estimator).orderBy("target", "survey_upload_id").toPandas()
                  for k in (2, 7))
    assert two.predicted.to_numpy() == pytest.approx(seven.predicted.to_numpy(), abs=1e-9)
    spread = (two.actual - two.groupby("target").actual.transform("mean")).abs().mean()
    assert (two.actual - two.predicted).abs().mean() < 0.4 * spread
