"""Contributions of the self-report values to a model's predictions."""

import itertools

import numpy as np
import pandas as pd
import pytest

from emoscope.operators import explain, models


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up ratings on a scale of seven; valence follows the first one, arousal mostly the second."""
    rng = np.random.default_rng(2)
    rows = [(f"s{i % 9}", i % 12 + 1, 5, i, float(0.5 * v + rng.normal(0, 0.05)), float(-0.7 * a + 0.1 * v * a), float(v), float(a))
            for i, (v, a) in enumerate(zip(rng.integers(-3, 4, 300) / 3, rng.integers(0, 7, 300) / 6))]
    return spark.createDataFrame(rows, "subject string, stimulus int, survey_upload_id long, survey_row int, "
                                       "valence double, arousal double, valence_survey double, arousal_survey double")


@pytest.mark.parametrize("estimator", ["forest", "boosted", "deep_boosted"])
def test_equal_to_every_coalition(ratings, estimator):
    found = explain.shapley_values(ratings, estimator, ["valence"], background_size=None).toPandas()
    split = models.holdout_split(ratings).toPandas()
    train = split[split.side == "train"]
    values = [np.unique(split[c]) for c in models.FEATURES]
    grid = pd.DataFrame(list(itertools.product(*map(range, map(len, values)))), columns=["b0", "b1"])
    at = [np.searchsorted(v, train[c]) for v, c in zip(values, models.FEATURES)]
    own = train.groupby(at)["valence"].agg(["count", "mean"]).reindex(pd.MultiIndex.from_frame(grid)).fillna(0)
    grid["n"], grid["mean"] = own["count"].to_numpy(), own["mean"].to_numpy()
    table = models.learner(estimator)(grid).reshape(*map(len, values))

    def v(*point):
        """Mean prediction over the background, with None for features that it gives."""
        return np.mean([table[tuple(b if p is None else p for p, b in zip(point, row))] for row in zip(*at)])

    assert len(found) == 60
    for r in found.itertuples():
        i, j = (np.searchsorted(x, getattr(r, c)) for x, c in zip(values, models.FEATURES))
        base, first, second, both = v(None, None), v(i, None), v(None, j), v(i, j)
        assert (r.base, r.prediction) == pytest.approx((base, both), abs=1e-8)
        assert r.phi_valence_survey == pytest.approx((first - base + both - second) / 2, abs=1e-8)
        assert r.phi_arousal_survey == pytest.approx((second - base + both - first) / 2, abs=1e-8)


def test_predictions_are_those_of_the_regressor(ratings):
    explained = explain.shapley_values(ratings, "deep_boosted").toPandas().set_index(["target", "survey_row"]).prediction
    predicted = models.holdout_predictions(ratings, "deep_boosted").toPandas().set_index(["target", "survey_row"]).predicted
    assert explained.sort_index().to_numpy() == pytest.approx(predicted.sort_index().to_numpy())


def test_influence_tells_size_and_direction(ratings):
    found = {(r.target, r.feature): r for r in explain.influence(
        explain.shapley_values(ratings, "deep_boosted", background_size=None)).collect()}
    assert len(found) == 4 and {r.n_test for r in found.values()} == {60}
    assert found["valence", "valence_survey"].mean_impact > 5 * found["valence", "arousal_survey"].mean_impact
    assert found["valence", "valence_survey"].direction > 0.9 and found["arousal", "arousal_survey"].direction < -0.9
    nothing = explain.influence(explain.shapley_values(ratings.limit(0), "boosted")).collect()
    assert [(r.n_test, r.mean_impact, r.direction) for r in nothing] == [(0, None, None)] * 4
    single = explain.shapley_values(ratings.limit(1), "boosted").collect()
    assert [(r.base, r.prediction) for r in single] == [(None, None)] * 2
