"""The study's classifiers judged on their own test rows."""

import numpy as np

from emoscope.operators import classify, evaluate
from emoscope.plans import queries as q


def test_summary_counts_outcomes(spark):
    scored = spark.createDataFrame(
        [(1, 1, 0.9), (0, 1, 0.8), (0, 0, 0.1), (1, 0, 0.2), (1, 1, 0.7)], "label int, prediction int, score double")
    row = evaluate.classifier_summary("m", 25, scored).first()
    assert tuple(row)[:7] == ("m", 20, 5, 2, 1, 1, 1)
    assert row.accuracy == 0.6 and abs(row.auc - 4 / 6) < 1e-12
    empty = evaluate.classifier_summary("m", 0, scored.limit(0)).first()
    assert tuple(empty) == ("m", 0, 0, 0, 0, 0, 0, None, None)


def test_every_part_of_the_analysis(spark, data_dir):
    parts = q.classifier_analysis(spark, f"{data_dir}/sf0.001")
    rows = {r.model: r for r in parts.pop("summary").collect()}
    assert set(rows) == {"error_valence", "error_arousal", "agreement"}
    for r in rows.values():
        assert r.tp + r.fp + r.fn + r.tn == r.n_test == -(-(r.n_train + r.n_test) // 5) > 0
    wrong = rows["agreement"].fp + rows["agreement"].fn
    assert parts["agreement_wrong"].count() == wrong
    for name in ("error_valence_predicted", "error_arousal_predicted"):
        row = rows[name.removesuffix("_predicted")]
        assert parts.pop(name).count() == row.tp + row.fp
    assert all(part.columns and part.count() >= 0 for part in parts.values())


def test_classifiers_learn_a_planted_rule(spark):
    """Made-up ratings; one in five has the label, in the middle of the scale, with one label in twenty wrong."""
    rng = np.random.default_rng(6)
    x = rng.integers(-3, 4, (1500, 2)) / 3
    truth = (np.abs(x) < 0.5).all(axis=1)
    label = np.where(rng.random(1500) < 0.05, ~truth, truth).astype(int)
    rows = spark.createDataFrame([("s", 1, 7, i, *map(float, p), 0.1, int(b)) for i, (p, b) in enumerate(zip(x, label))],
                                 "subject string, stimulus int, survey_upload_id long, survey_row int, "
                                 "valence_survey double, arousal_survey double, error double, label int")
    truth = dict(enumerate(truth.astype(int).tolist()))
    scored = classify.fit_error_classifier(rows).toPandas()
    assert (scored.prediction == scored.survey_row.map(truth)).mean() > 0.98
    p, share = scored.score.clip(1e-9, 1 - 1e-9), label.mean()
    loss = -np.where(scored.label == 1, np.log(p), np.log(1 - p)).mean()
    assert loss < 0.6 * -(share * np.log(share) + (1 - share) * np.log(1 - share))
    agreed = classify.fit_agreement_classifier(rows.drop("error")).toPandas()
    for value in (0, 1):
        of_class = agreed[agreed.survey_row.map(truth) == value]
        assert (of_class.prediction == value).mean() > 0.8
