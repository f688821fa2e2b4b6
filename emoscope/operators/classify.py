"""Classifiers on the self-report values and their holdout scoring.

* Quadrant agreement: a Gaussian-kernel support-vector classifier, as random
  Fourier features (JVM column expressions) fed to MLlib's ``LinearSVC`` with
  balanced class weights ``n / (2 n_class)``.
* Large error: gradient-boosted trees with log loss, grown from the label counts
  of cells of feature values; the score is the predicted probability of class 1.

Both split their rows with the seeded holdout rule of the regressors, and
their outputs have the scored-table shape the evaluation jobs read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.operators.cells import held_out_predictions
from emoscope.operators.kernel import fourier_features, fourier_weights, pooled_gamma
from emoscope.operators.models import FEATURES, ROW_KEY, holdout_split
from emoscope.operators.trees import boost_labels
from emoscope.session import materialize


def agreement_rows(paired: DataFrame, agreement: DataFrame) -> DataFrame:
    """Paired rows with their agreement label and both survey values present."""
    rows = paired.join(agreement.select(*ROW_KEY, "agree_label"), ROW_KEY)
    return rows.filter(F.col(FEATURES[0]).isNotNull() & F.col(FEATURES[1]).isNotNull()).select(
        *ROW_KEY, "subject", "stimulus", *FEATURES, F.col("agree_label").alias("label"))


def fit_agreement_classifier(rows: DataFrame, n_features: int = 100, c: float = 1.0,
                             test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit on the train side, score the test side: label, prediction, correct."""
    from pyspark.ml.classification import LinearSVC

    split = materialize(holdout_split(rows, test_share, seed))
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    n = train.count()
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for label, cnt in counts.items():
        weight = F.when(F.col("label") == label, F.lit(n / (2.0 * cnt))).otherwise(weight)
    w, b = fourier_weights(pooled_gamma(train), n_features, seed)
    train_f = materialize(fourier_features(train, w, b).withColumn("_w", weight))
    svc = LinearSVC(labelCol="label", weightCol="_w", regParam=1.0 / (c * max(n, 1)),
                    maxIter=100, standardization=False, fitIntercept=True)
    if len(counts) < 2:
        only = float(next(iter(counts))) if counts else 0.0
        scored = test.withColumn("prediction", F.lit(only))
    else:
        scored = svc.fit(train_f).transform(fourier_features(test, w, b))
    pred = F.col("prediction").cast("int")
    return scored.select(*ROW_KEY, "subject", "stimulus", "label", pred.alias("prediction"),
                         (F.col("label") == pred).alias("correct"))


def error_rows(paired: DataFrame, labels: DataFrame, dimension: str = "valence") -> DataFrame:
    """Paired rows with their large-error label for one dimension."""
    lab = labels.filter(F.col("dimension") == dimension).select(*ROW_KEY, "error", "label")
    rows = paired.join(lab, ROW_KEY)
    return rows.filter(F.col(FEATURES[0]).isNotNull() & F.col(FEATURES[1]).isNotNull()).select(
        *ROW_KEY, "subject", "stimulus", *FEATURES, "error", "label")


def fit_error_classifier(rows: DataFrame, test_share: float = 0.2, seed: int = 42,
                         cutoff: float = 0.5) -> DataFrame:
    """Boosted trees on the train side; test rows with score and prediction."""
    split = materialize(holdout_split(rows, test_share, seed))
    labelled = split.withColumns({"target": F.lit("error"), "y": F.col("label").cast("double")})
    scored = held_out_predictions(labelled, _error_learner, FEATURES, "side", ["test"])
    return scored.select(
        *ROW_KEY, "subject", "stimulus", *FEATURES, "error", "label", F.col("predicted").alias("score"),
        F.when(F.col("predicted") > cutoff, 1).otherwise(0).alias("prediction"))


def _error_learner(cells: pd.DataFrame) -> np.ndarray:
    n = cells["n"].to_numpy(float)
    return boost_labels(cells[["b0", "b1"]].to_numpy(), n, (n * cells["mean"].to_numpy()).round())
