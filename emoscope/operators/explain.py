"""How much each self-report value moves a model's predictions (Shapley values).

With two features the contributions have a closed form in the value function
``v(S)``, the mean prediction when the features in ``S`` come from the row and
the others from a background row (Lundberg and Lee, 2017):
``phi_1 = (v({1}) - v({}) + v({1,2}) - v({2})) / 2``.

A model is a table of predictions for every combination of feature ranges
(:mod:`emoscope.operators.cells`), and the background is a table of row counts
over the same cells. Every ``v(S)`` is a weighted sum over a row, a column or
all of the first table, so the background can be the whole training side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.functions import safe_corr
from emoscope.operators.cells import in_order, training_cells, with_ranges
from emoscope.operators.models import FEATURES, ROW_KEY, TARGETS, holdout_split, learner, long_targets
from emoscope.operators.ranking import hash_rank
from emoscope.session import materialize

VALUES = ["base", "phi_valence_survey", "phi_arousal_survey", "prediction"]


def coalition_values(predicted: np.ndarray, background: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """v({}), v({1}) by row and v({2}) by column of a table of predictions, for a table of row counts."""
    weight = background / background.sum()
    return float((weight * predicted).sum()), predicted @ weight.sum(axis=0), weight.sum(axis=1) @ predicted


def shapley_values(rows: DataFrame, estimator: str = "forest", targets=TARGETS, background_size: int | None = 100,
                   test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Per (target, test row): the feature values, base, both contributions and the prediction.

    ``estimator`` is ``forest``, ``boosted``, ``deep_boosted`` or ``neural``, fitted on the
    train side. The background is the first ``background_size`` train rows in a
    seeded order, or all of them if it is None. Without train rows all values are NULL.
    """
    split = holdout_split(rows, test_share, seed)
    train = split.where("side = 'train'")
    if background_size is None:
        train = train.withColumn("background", F.lit(True))
    else:
        train = hash_rank(train, ROW_KEY, seed).withColumn(
            "background", F.col("rank") < background_size).drop("rank", "n_rows")
    marked = materialize(train.unionByName(split.where("side = 'test'").withColumn("background", F.lit(False))))
    ranged = with_ranges(long_targets(marked, targets, ("side", "background")), {c: f"b{i}" for i, c in enumerate(FEATURES)})
    cells = training_cells(ranged, FEATURES, ["target"], F.col("side") == "train",
                           F.count_if("background").alias("background"), F.count_if(F.col("side") == "test").alias("n_test"))
    learn = learner(estimator, seed)

    def explain(group: pd.DataFrame) -> pd.DataFrame:
        group = in_order(group)
        (first, i), (second, j) = (np.unique(group[b], return_inverse=True) for b in ("b0", "b1"))
        shape = len(first), len(second)
        grid = pd.DataFrame({"b0": np.repeat(first, shape[1]), "b1": np.tile(second, shape[0]), "n": 0, "mean": 0.0,
                             "x0": np.repeat(group.groupby("b0")["x0"].mean().to_numpy(), shape[1]),
                             "x1": np.tile(group.groupby("b1")["x1"].mean().to_numpy(), shape[0])})
        place, background = i * shape[1] + j, np.zeros(shape)
        grid.loc[place, ["n", "mean"]] = group[["n", "mean"]].to_numpy()
        background[i, j] = group["background"]
        predicted = np.asarray(learn(grid)).reshape(shape)
        base, of_first, of_second = coalition_values(predicted, background) if background.any() else (
            np.nan, *(np.full(k, np.nan) for k in shape))
        both, v1, v2 = predicted[i, j], of_first[i], of_second[j]
        out = group[["target", "b0", "b1"]].assign(
            base=base, phi_valence_survey=(v1 - base + both - v2) / 2, phi_arousal_survey=(v2 - base + both - v1) / 2,
            prediction=both)
        return out[group["n_test"] > 0]

    explained = cells.groupBy("target").applyInPandas(
        explain, "target string, b0 int, b1 int, " + ", ".join(f"{v} double" for v in VALUES))
    return ranged.where("side = 'test'").join(explained, ["target", "b0", "b1"]).select(
        "target", *ROW_KEY, "subject", "stimulus", *FEATURES, *VALUES)


def influence(contributions: DataFrame, targets=TARGETS) -> DataFrame:
    """Per target and feature: the mean size of its contributions and whether they rise with its value.

    ``direction`` is the correlation between value and contribution, NULL if
    either is constant. A target without contributions keeps its rows.
    """
    by_feature = contributions.select("target", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.round(f"phi_{c}", 12).alias("phi"))
        for c in FEATURES]))).select("target", "col.*")
    found = by_feature.groupBy("target", "feature").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs("phi")).alias("mean_impact"),
        safe_corr("value", "phi").alias("direction"))
    every = contributions.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, targets))).alias("target")).withColumn(
        "feature", F.explode(F.array(*map(F.lit, FEATURES))))
    return every.join(found, ["target", "feature"], "left").withColumn("n_test", F.coalesce("n_test", F.lit(0)))
