"""Regression models of measured valence and arousal from the self-reports.

Training rows are paired rows with all four values present; the features are
``valence_survey`` and ``arousal_survey`` (unscaled) and the target is the
measured ``valence`` or ``arousal``. Both targets are handled in one pass by
stacking the rows into a long table keyed by ``target``.

Scale notes
-----------
* Splits and folds come from a seeded hash of the row key, ranked with
  balanced hash buckets (:mod:`emoscope.operators.ranking`), so they do not
  depend on partitioning and never pass through one task.
* Least squares and ridge with two features have closed forms. One grouped
  aggregate per (target, fold) yields the sufficient statistics; the model of
  fold f uses the totals minus fold f, so all ten cross-validation fits cost a
  single pass over the rows.
* All other regressors learn from cells of feature values
  (:mod:`emoscope.operators.cells`): one aggregate over the rows serves every
  target and fold, and the models are fitted side by side, one per task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emoscope.operators import trees
from emoscope.operators.cells import Learner, held_out_predictions
from emoscope.operators.kernel import kernel_learner
from emoscope.operators.neural import neural_learner
from emoscope.operators.ranking import hash_rank
from emoscope.session import materialize

FEATURES = ["valence_survey", "arousal_survey"]
TARGETS = ["valence", "arousal"]
ROW_KEY = ["survey_upload_id", "survey_row"]
#: Trees, their depth and learning rate.
BOOSTING = {"boosted": (100, 3, 0.1), "deep_boosted": (100, 6, 0.3)}
ESTIMATORS = ["linear", "ridge", "forest", "boosted", "deep_boosted", "neural", "kernel"]


def training_rows(paired: DataFrame) -> DataFrame:
    """Paired rows with measured and self-reported values all present."""
    cols = ["valence", "arousal", *FEATURES]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return paired.filter(cond).select("subject", "stimulus", *ROW_KEY, *cols)


def long_targets(rows: DataFrame, targets=TARGETS, keep: tuple = ()) -> DataFrame:
    """One row per (target, training row) with the target value in ``y`` and the columns ``keep``."""
    t = F.explode(F.array(*[
        F.struct(F.lit(name).alias("target"), F.col(name).alias("y")) for name in targets
    ])).alias("t")
    return rows.select("subject", "stimulus", *ROW_KEY, *FEATURES, *keep, t).select(
        "t.target", "subject", "stimulus", *ROW_KEY, *FEATURES, *keep, "t.y")


def holdout_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark exactly ceil(test_share * n) rows 'test', the rest 'train'.

    The rows taken are those first in a seeded hash order of the row key.
    """
    ranked = hash_rank(rows, ROW_KEY, seed)
    n_test = F.ceil(F.col("n_rows") * F.lit(test_share) - F.lit(1e-9))
    side = F.when(F.col("rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("side", side).drop("rank", "n_rows")


def assign_folds(rows: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Fold number 0..k-1 per row: the seeded hash rank modulo k (sizes differ by <= 1)."""
    ranked = hash_rank(rows, ROW_KEY, seed)
    return ranked.withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank", "n_rows")


# ---------------------------------------------------------------------------
# Closed-form least squares and ridge from sufficient statistics.

_STAT_COLS = ["n", "s1", "s2", "sy", "s11", "s22", "s12", "s1y", "s2y", "syy"]


COEFFICIENTS = ["intercept", "coef_valence_survey", "coef_arousal_survey"]


def _stats(df: DataFrame, keys: list[str]) -> DataFrame:
    x1, x2, y = F.col(FEATURES[0]), F.col(FEATURES[1]), F.col("y")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x1).alias("s1"), F.sum(x2).alias("s2"),
        F.sum(y).alias("sy"), F.sum(x1 * x1).alias("s11"), F.sum(x2 * x2).alias("s22"),
        F.sum(x1 * x2).alias("s12"), F.sum(x1 * y).alias("s1y"), F.sum(x2 * y).alias("s2y"),
        F.sum(y * y).alias("syy"),
    )


def _solve(alpha: float, unique_only: bool) -> list:
    """Intercept and coefficients from the sufficient statistics columns."""
    n = F.col("n").cast("double")
    m1, m2, my = F.col("s1") / n, F.col("s2") / n, F.col("sy") / n
    c11 = F.col("s11") - n * m1 * m1 + F.lit(alpha)
    c22 = F.col("s22") - n * m2 * m2 + F.lit(alpha)
    c12 = F.col("s12") - n * m1 * m2
    c1y = F.col("s1y") - n * m1 * my
    c2y = F.col("s2y") - n * m2 * my
    det = c11 * c22 - c12 * c12
    scale = F.greatest(F.abs(c11 * c22), F.lit(1e-300))
    ok = F.col("n") > 0
    if unique_only:
        ok = ok & (F.col("n") >= 3) & (F.abs(det) > scale * 1e-12)
    b1 = F.when(ok, (c22 * c1y - c12 * c2y) / det)
    b2 = F.when(ok, (c11 * c2y - c12 * c1y) / det)
    b0 = F.when(ok, my - b1 * m1 - b2 * m2)
    return [b0.alias("intercept"), b1.alias("coef_valence_survey"),
            b2.alias("coef_arousal_survey")]


def _fit_closed(long_rows: DataFrame, alpha: float) -> DataFrame:
    stats = _stats(long_rows, ["target"])
    coefficients = _solve(alpha, unique_only=alpha == 0.0)
    if alpha == 0.0:
        # Rounding can hide that a feature is constant from the determinant.
        ranges = long_rows.groupBy("target").agg(*[
            f(c).alias(f"_{f.__name__}{i}") for i, c in enumerate(FEATURES) for f in (F.min, F.max)])
        varied = (F.col("_min0") < F.col("_max0")) & (F.col("_min1") < F.col("_max1"))
        fitted = stats.select("target", "n", *coefficients).join(ranges, "target").select(
            "target", "n", *[F.when(varied, F.col(c)).alias(c) for c in COEFFICIENTS])
    else:
        fitted = stats.select("target", "n", *coefficients)
    both = long_rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TARGETS))).alias("target"))
    return both.join(fitted, "target", "left").withColumn("n", F.coalesce("n", F.lit(0)))


def fit_linear(rows: DataFrame) -> DataFrame:
    """Least squares with an intercept, per target; NULL coefficients when not unique."""
    return _fit_closed(long_targets(rows), 0.0)


def fit_ridge(rows: DataFrame, alpha: float = 1.0) -> DataFrame:
    """L2-penalised least squares (intercept unpenalised, features unscaled)."""
    return _fit_closed(long_targets(rows), alpha)


def _predict_linear(df: DataFrame) -> F.Column:
    return (F.col("intercept") + F.col("coef_valence_survey") * F.col(FEATURES[0])
            + F.col("coef_arousal_survey") * F.col(FEATURES[1]))


def _fold_stats(folded_long: DataFrame) -> DataFrame:
    """Per (target, fold) statistics, plus the totals of all other folds."""
    per_fold = _stats(folded_long, ["target", "fold"])
    everything = Window.partitionBy("target")
    return per_fold.select(
        "target", "fold",
        *[(F.sum(c).over(everything) - F.col(c)).alias(c) for c in _STAT_COLS],
        F.col("n").alias("fold_n"), F.col("sy").alias("fold_sy"),
    )


def baseline_mae(folded: DataFrame, targets=TARGETS) -> DataFrame:
    """Per (target, fold): the mean target of the other folds and its MAE on the fold."""
    long_rows = long_targets(folded, targets, ("fold",))
    others = _fold_stats(long_rows).select(
        "target", "fold", F.col("fold_n").alias("n"),
        F.try_divide(F.col("sy"), F.col("n").cast("double")).alias("baseline"))
    # One row per (target, fold): bounded by targets x folds, so broadcast.
    j = long_rows.join(F.broadcast(others), ["target", "fold"])
    mae = j.groupBy("target", "fold").agg(F.avg(F.abs(F.col("y") - F.col("baseline"))).alias("mae"))
    return others.join(mae, ["target", "fold"]).select("target", "fold", "n", "baseline", "mae")


def _closed_predictions(long_rows: DataFrame, part: str, alpha: float) -> DataFrame:
    """Each part predicted by the closed-form fit to all other parts."""
    folded = long_rows.withColumnRenamed(part, "fold")
    models = _fold_stats(folded).select("target", "fold", *_solve(alpha, unique_only=alpha == 0.0))
    # One row per (target, part), so broadcast.
    return folded.join(F.broadcast(models), ["target", "fold"]).withColumn(
        "predicted", _predict_linear(folded)).withColumnRenamed("fold", part)


def _boosted_learner(name: str, cells) -> list:
    n = cells["n"].to_numpy(float)
    return trees.boost(cells[["b0", "b1"]].to_numpy(), n, n * cells["mean"].to_numpy(), *BOOSTING[name])


def _forest_learner(seed: int, cells) -> list:
    n = cells["n"].to_numpy(float)
    return trees.forest(cells[["b0", "b1"]].to_numpy(), n, n * cells["mean"].to_numpy(), seed=seed)


def learner(name: str, seed: int = 42) -> Learner:
    """The estimator named ``name`` as a function of a table of cells."""
    if name in BOOSTING:
        return partial(_boosted_learner, name)
    if name == "forest":
        return partial(_forest_learner, seed)
    if name == "neural":
        return partial(neural_learner, seed=seed)
    if name == "kernel":
        return partial(kernel_learner, seed=seed)
    raise ValueError(f"unknown estimator {name!r}")


def part_predictions(long_rows: DataFrame, estimator: str, part: str, held_out: list, seed: int = 42) -> DataFrame:
    """The rows of the parts in ``held_out``, each predicted by a model that learned from all other parts."""
    if estimator in ("linear", "ridge"):
        return _closed_predictions(long_rows, part, float(estimator == "ridge")).where(F.col(part).isin(held_out))
    return held_out_predictions(long_rows, learner(estimator, seed), FEATURES, part, held_out, estimator == "kernel")


def holdout_predictions(rows: DataFrame, estimator: str, targets=TARGETS,
                        test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit on the train side, predict the test side; one row per (target, test row)."""
    split = materialize(holdout_split(rows, test_share, seed))
    out = part_predictions(long_targets(split, targets, ("side",)), estimator, "side", ["test"], seed)
    return out.select("target", *ROW_KEY, "subject", "stimulus",
                      F.col("y").alias("actual"), "predicted")


def regression_holdout_report(rows: DataFrame, predictions: DataFrame, estimator: str,
                              test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Holdout MAE and R squared from the test predictions, with side sizes and range."""
    split = holdout_split(rows, test_share, seed)
    n_train = split.select(F.count_if(F.col("side") == "train")).scalar()
    n_test = split.select(F.count_if(F.col("side") == "test")).scalar()
    ranges = long_targets(rows).groupBy("target").agg(
        F.min("y").alias("target_min"), F.max("y").alias("target_max"))
    quality = predictions.groupBy("target").agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.sum(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("_sse"),
        (F.var_pop("actual") * F.count("actual")).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return (ranges.join(quality, "target", "left")
            .select("target", F.lit(estimator).alias("estimator"),
                    n_train.alias("n_train"), n_test.alias("n_test"),
                    "mae", r2.alias("r2"), "target_min", "target_max"))


def quality_by_subject(predictions: DataFrame, ids: DataFrame) -> DataFrame:
    """Mean absolute error of test predictions per target and subject."""
    quality = predictions.groupBy("target", "subject").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"))
    return quality.join(ids.select("subject", "subject_id"), "subject", "left").select(
        "target", "subject", "subject_id", "n_test", "mae")


def fold_predictions(folded: DataFrame, estimator: str, targets=TARGETS, seed: int = 42) -> DataFrame:
    """Out-of-fold predictions: each fold predicted by a model fit on the others."""
    folds = [r.fold for r in folded.select("fold").distinct().collect()] or [0]
    return part_predictions(long_targets(folded, targets, ("fold",)), estimator, "fold", folds, seed).select(
        "target", "fold", *ROW_KEY, "y", "predicted")


def cross_validation_report(folded: DataFrame, estimator: str, targets=TARGETS,
                            seed: int = 42) -> DataFrame:
    """Mean and population deviation of the fold MAEs against the baseline MAE."""
    preds = fold_predictions(folded, estimator, targets, seed)
    per_fold = preds.groupBy("target", "fold").agg(
        F.avg(F.abs(F.col("y") - F.col("predicted"))).alias("mae"))
    model = per_fold.groupBy("target").agg(F.avg("mae").alias("mae_mean"),
                                           F.stddev_pop("mae").alias("mae_std"))
    base = baseline_mae(folded, targets).groupBy("target").agg(F.avg("mae").alias("baseline"))
    improvement = F.try_divide(F.col("baseline") - F.col("mae_mean"), F.col("baseline")) * 100
    return model.join(base, "target").select(
        "target", F.lit(estimator).alias("estimator"), "mae_mean", "mae_std", "baseline",
        F.when(F.col("baseline") != 0, improvement).alias("improvement_pct"))


def regression_model_comparison(folded: DataFrame, estimators=ESTIMATORS,
                                seed: int = 42) -> DataFrame:
    """Cross-validation reports of every estimator for both targets, same folds."""
    folded = materialize(folded)
    reports = [cross_validation_report(folded, e, TARGETS, seed) for e in estimators]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the closed-form fits.

def _fit_sql(alpha: float) -> str:
    from emoscope.operators.compare import study_sql

    unique = "n >= 3 AND varied AND abs(c11 * c22 - c12 * c12) > 1e-12 * abs(c11 * c22)" if alpha == 0 \
        else "n > 0"
    return study_sql(f"""
SELECT target, coalesce(n, 0) AS n,
       CASE WHEN {unique} THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN {unique} THEN b1 END AS coef_valence_survey,
       CASE WHEN {unique} THEN b2 END AS coef_arousal_survey
FROM (VALUES ('valence'), ('arousal')) both_targets(target) LEFT JOIN
     (SELECT *, (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
             (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2
      FROM (SELECT t.target, count(*) AS n, any_value(m.m1) AS m1, any_value(m.m2) AS m2,
                   any_value(m.my) AS my, min(x1) < max(x1) AND min(x2) < max(x2) AS varied,
                   sum((x1 - m.m1) * (x1 - m.m1)) + {alpha} AS c11,
                   sum((x2 - m.m2) * (x2 - m.m2)) + {alpha} AS c22,
                   sum((x1 - m.m1) * (x2 - m.m2)) AS c12,
                   sum((x1 - m.m1) * (y - m.my)) AS c1y,
                   sum((x2 - m.m2) * (y - m.my)) AS c2y
            FROM long_rows t JOIN (SELECT target, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
                                   FROM long_rows GROUP BY target) m USING (target)
            GROUP BY t.target) s) f USING (target)""", """
train_rows AS (
  SELECT * FROM paired WHERE valence IS NOT NULL AND arousal IS NOT NULL
    AND valence_survey IS NOT NULL AND arousal_survey IS NOT NULL
),
long_rows AS (
  SELECT 'valence' AS target, valence_survey AS x1, arousal_survey AS x2, valence AS y
  FROM train_rows
  UNION ALL
  SELECT 'arousal', valence_survey, arousal_survey, arousal FROM train_rows
)""")


LINEAR_REGRESSION_FIT_SQL = _fit_sql(0.0)
RIDGE_REGRESSION_FIT_SQL = _fit_sql(1.0)
