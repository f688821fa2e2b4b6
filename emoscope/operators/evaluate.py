"""Evaluation of binary classifiers on a scored table.

A scored table has one row per scored item with ``subject``, ``stimulus``,
``survey_upload_id``, ``survey_row``, ``label`` (0/1), ``prediction`` (0/1)
and, for ranking metrics, ``score`` (probability of class 1). Any model's
output in that shape can be evaluated; :func:`classification_scores` builds a
rule-based stand-in from paired rows so the jobs can be checked exactly.

Scale notes
-----------
* Counts, rates and reports are single grouped aggregates; totals enter as
  scalar subqueries, which Spark evaluates once and inlines.
* ROC points need running sums over scores in descending order. The
  per-score counts (one row per distinct score) are written to the checkpoint
  folder first, so the quantile pre-pass and the main job read them instead
  of recomputing the scored table. A window
  over all scores would run in one task, so the distinct scores are cut into
  ranges at approximate quantiles (a bounded list of bounds), running sums are
  taken inside each range in parallel, and the totals of earlier ranges are
  added from a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emoscope.functions.expressions import quadrant_label
from emoscope.session import materialize

KEYS = ["subject", "stimulus", "survey_upload_id", "survey_row"]


def classification_scores(paired: DataFrame, threshold: float = 0.3,
                          cutoff: float = 0.55) -> DataFrame:
    """Rule-based scored rows against the valence error label.

    ``label`` is 1 when |valence - valence_survey| > ``threshold``; ``score``
    is (|valence_survey| + arousal_survey) / 2; ``prediction`` is 1 when the
    score exceeds ``cutoff``. Missing inputs give label or prediction 0.
    """
    error = F.abs(F.col("valence") - F.col("valence_survey"))
    score = (F.abs(F.col("valence_survey")) + F.col("arousal_survey")) / 2
    return paired.select(
        *KEYS, "valence_survey", "arousal_survey",
        error.alias("error"),
        F.when(error > threshold, 1).otherwise(0).alias("label"),
        score.alias("score"),
        F.when(score > cutoff, 1).otherwise(0).alias("prediction"),
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Rows, correct predictions and their share."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    ).select("n", "correct", F.try_divide(F.col("correct"), F.col("n")).alias("accuracy"))


def classifier_summary(model: str, n_rows: int, scored: DataFrame) -> DataFrame:
    """One row on a classifier: side sizes, outcomes on its test rows, accuracy and AUC.

    ``n_rows`` counts the rows of both sides. A classifier without scores has no AUC.
    """
    def outcome(label: int, prediction: int) -> F.Column:
        return F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))

    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), outcome(1, 1).alias("tp"), outcome(0, 1).alias("fp"),
                        outcome(1, 0).alias("fn"), outcome(0, 0).alias("tn"))
    area = roc_auc(scored).first().auc if "score" in scored.columns else None
    return counts.select(
        F.lit(model).alias("model"), (F.lit(n_rows) - F.col("n_test")).cast("long").alias("n_train"), "n_test",
        "tp", "fp", "fn", "tn", F.try_divide(F.col("tp") + F.col("tn"), F.col("n_test")).alias("accuracy"),
        F.lit(area).cast("double").alias("auc"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts by actual label (rows) and predicted class (columns)."""
    return scored.groupBy("label").agg(
        F.count_if(F.col("prediction") == 0).alias("pred_0"),
        F.count_if(F.col("prediction") == 1).alias("pred_1"),
    )


def _ratio(num, den) -> F.Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages.

    A zero denominator gives 0. Classes are those seen as label or prediction.
    """
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        *[F.count_if((F.col("label") == c) & (F.col("prediction") == c)).alias(f"tp{c}")
          for c in (0, 1)],
        *[F.count_if(F.col("label") == c).alias(f"act{c}") for c in (0, 1)],
        *[F.count_if(F.col("prediction") == c).alias(f"pred{c}") for c in (0, 1)],
    )
    p = {c: _ratio(F.col(f"tp{c}"), F.col(f"pred{c}")) for c in (0, 1)}
    r = {c: _ratio(F.col(f"tp{c}"), F.col(f"act{c}")) for c in (0, 1)}
    f = {c: _ratio(2 * p[c] * r[c], p[c] + r[c]) for c in (0, 1)}
    seen = {c: (F.col(f"act{c}") + F.col(f"pred{c}")) > 0 for c in (0, 1)}
    n_seen = seen[0].cast("int") + seen[1].cast("int")

    def macro(m):
        return F.try_divide(F.when(seen[0], m[0]).otherwise(0.0)
                            + F.when(seen[1], m[1]).otherwise(0.0), n_seen)

    def weighted(m):
        return F.try_divide(m[0] * F.col("act0") + m[1] * F.col("act1"),
                            F.col("act0") + F.col("act1"))

    def row(name, precision, recall, f1, support, keep):
        return F.struct(F.lit(name).alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"), keep.alias("keep"))

    rows = F.explode(F.array(
        *[row(str(c), p[c], r[c], f[c], F.col(f"act{c}"), seen[c]) for c in (0, 1)],
        row("accuracy", F.lit(None), F.lit(None), F.try_divide(F.col("correct"), F.col("n")),
            F.col("n"), F.lit(True)),
        row("macro avg", macro(p), macro(r), macro(f), F.col("n"), F.lit(True)),
        row("weighted avg", weighted(p), weighted(r), weighted(f), F.col("n"), F.lit(True)),
    )).alias("x")
    return (counts.select(rows).filter(F.col("x.keep"))
            .select("x.class", "x.precision", "x.recall", "x.f1", "x.support"))


def _quantile_bucket(df: DataFrame, col: str, n_buckets: int) -> F.Column:
    """Bucket number of ``col`` against approximate quantile bounds of its values."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.select(F.percentile_approx(col, probs, 10000).alias("q")).first()
    bounds = sorted({float(b) for b in ((row["q"] if row else None) or []) if b is not None})
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col)))


def running_sums(df: DataFrame, order_col: str, sum_cols: list[str],
                 n_buckets: int = 64) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ascending ``order_col`` order.

    ``df`` holds one row per distinct ``order_col`` value. Adds ``order_pos``,
    the 0-based position in that order, and ``cum_<c>`` per summed column.
    """
    b = df.withColumn("_b", _quantile_bucket(df, order_col, n_buckets).cast("int"))
    totals = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_t_rows"),
                                 *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select("_b", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
        for c in ["rows", *sum_cols]])
    inner = Window.partitionBy("_b").orderBy(order_col)
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(F.broadcast(offs), "_b").withColumn(
        "order_pos", F.col("_o_rows") + F.row_number().over(inner) - 1)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(upto))
    return out.drop("_b", *[f"_o_{c}" for c in ["rows", *sum_cols]])


def _score_counts(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("score").isNotNull())
            .groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                  F.count_if(F.col("label") != 1).alias("neg"))
            .withColumn("_key", -F.col("score")))


def roc_curve(scored: DataFrame) -> DataFrame:
    """False- and true-positive rates at each distinct score, from (0, 0).

    An inner point is dropped when its steps in both counts from the previous
    point equal the steps to the next point; first and last points stay. The
    point (0, 0) is put in front after that.
    """
    counts = materialize(_score_counts(scored))
    last, n_pos, n_neg = counts.agg(F.count(F.lit(1)), F.sum("pos"), F.sum("neg")).first()
    points = materialize(running_sums(counts, "_key", ["pos", "neg"]).select(
        (F.col("order_pos") + 1).alias("idx"), F.col("score").alias("threshold"),
        F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp"), "pos", "neg"))
    # A point's steps are its own counts, so only the next point's counts are needed.
    following = points.select((F.col("idx") - 1).alias("idx"), F.col("pos").alias("npos"), F.col("neg").alias("nneg"))
    straight = (F.col("pos") == F.col("npos")) & (F.col("neg") == F.col("nneg"))
    kept = points.join(following, "idx", "left").where((F.col("idx") == 1) | (F.col("idx") == last) | ~straight)
    origin = scored.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"))
    return kept.select("threshold", "fp", "tp").unionByName(origin).select(
        "threshold",
        F.try_divide(F.col("fp").cast("double"), F.lit(n_neg or 0)).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.lit(n_pos or 0)).alias("tpr"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve: share of (positive, negative) pairs ranked right.

    Ties count one half. For each distinct score, its positives beat every
    negative with a lower score; running sums supply that count.
    """
    counts = materialize(_score_counts(scored))
    cum = running_sums(counts, "_key", ["pos", "neg"])
    # Negatives strictly below s = all negatives - negatives at or above s.
    agg = cum.agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * F.col("cum_neg")).alias("_at_or_above"),
        F.sum(F.col("pos") * F.col("neg")).alias("_ties"),
    )
    below = F.col("n_pos") * F.col("n_neg") - F.col("_at_or_above")
    auc = F.try_divide(below + 0.5 * F.col("_ties"), F.col("n_pos") * F.col("n_neg"))
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), auc).alias("auc"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
    )


def misclassified_rows(scored: DataFrame) -> DataFrame:
    """Rows whose prediction differs from the label, with their keys."""
    return scored.filter(F.col("label") != F.col("prediction")).select(
        *KEYS, "label", "prediction")


def error_counts(misclassified: DataFrame) -> DataFrame:
    """Misclassified rows per subject and per stimulus (groups with errors only)."""
    by_subject = misclassified.groupBy("subject").agg(F.count(F.lit(1)).alias("n_errors"))
    by_stimulus = misclassified.groupBy("stimulus").agg(F.count(F.lit(1)).alias("n_errors"))
    return by_subject.select(F.lit("subject").alias("by"), F.col("subject").alias("value"),
                             "n_errors").unionByName(
        by_stimulus.select(F.lit("stimulus").alias("by"),
                           F.col("stimulus").cast("string").alias("value"), "n_errors"))


def predicted_high_errors(scored: DataFrame) -> DataFrame:
    """Rows predicted as class 1, by descending score (missing scores last)."""
    return scored.filter(F.col("prediction") == 1).orderBy(F.desc_nulls_last("score"))


def export_predicted_high_errors(scored: DataFrame, path: str) -> str:
    from emoscope.sources.csv_sink import write_csv

    return write_csv(predicted_high_errors(scored), path)


def _miss() -> F.Column:
    return F.abs(F.col("label") - F.col("prediction"))


def error_rate(scored: DataFrame) -> DataFrame:
    """Misclassification rate and row count per subject and per stimulus."""
    by_subject = scored.groupBy("subject").agg(F.avg(_miss()).alias("rate"),
                                               F.count(F.lit(1)).alias("n"))
    by_stimulus = scored.groupBy("stimulus").agg(F.avg(_miss()).alias("rate"),
                                                 F.count(F.lit(1)).alias("n"))
    return by_subject.select(F.lit("subject").alias("by"), F.col("subject").alias("value"),
                             "rate", "n").unionByName(
        by_stimulus.select(F.lit("stimulus").alias("by"),
                           F.col("stimulus").cast("string").alias("value"), "rate", "n"))


def _norm_quadrants(scored: DataFrame, norms: DataFrame) -> DataFrame:
    from emoscope.operators.compare import attach_norms

    return attach_norms(scored, norms).withColumn(
        "quadrant", quadrant_label("valence_norm", "arousal_norm"))


def error_rate_by_quadrant(scored: DataFrame, norms: DataFrame) -> DataFrame:
    """Misclassification rate by the normative quadrant of the image shown."""
    return _norm_quadrants(scored, norms).groupBy("quadrant").agg(
        F.avg(_miss()).alias("rate"), F.count(F.lit(1)).alias("n"))


QUADRANT_COLUMNS = {
    "q1": "Q1 (positivo-alto)",
    "q2": "Q2 (negativo-alto)",
    "q3": "Q3 (negativo-baixo)",
    "q4": "Q4 (positivo-baixo)",
}


def error_matrix(scored: DataFrame, norms: DataFrame) -> DataFrame:
    """Subject by norm quadrant misclassification rates; empty cells are 0.

    Ordered by the row sum, descending.
    """
    rows = _norm_quadrants(scored, norms)
    out = rows.groupBy("subject").agg(*[
        F.coalesce(F.avg(F.when(F.col("quadrant") == label, _miss())), F.lit(0.0)).alias(col)
        for col, label in QUADRANT_COLUMNS.items()])
    total = sum((F.col(c) for c in QUADRANT_COLUMNS), F.lit(0.0))
    return out.orderBy(total.desc(), "subject")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the rule-based scored rows of the study.

def _sql(final: str, extra: str = "") -> str:
    from emoscope.operators.compare import study_sql

    scored = """
scored AS (
  SELECT subject, stimulus, survey_upload_id, survey_row, valence_survey, arousal_survey,
         abs(valence - valence_survey) AS error,
         CASE WHEN abs(valence - valence_survey) > 0.3 THEN 1 ELSE 0 END AS label,
         (abs(valence_survey) + arousal_survey) / 2 AS score,
         CASE WHEN (abs(valence_survey) + arousal_survey) / 2 > 0.55 THEN 1 ELSE 0 END
           AS prediction
  FROM paired
),
scored_norms AS (
  SELECT s.*, CASE WHEN n.valence_norm >= 0 AND n.arousal_norm >= 0.5 THEN 'Q1 (positivo-alto)'
                   WHEN n.valence_norm < 0 AND n.arousal_norm >= 0.5 THEN 'Q2 (negativo-alto)'
                   WHEN n.valence_norm < 0 AND n.arousal_norm < 0.5 THEN 'Q3 (negativo-baixo)'
                   ELSE 'Q4 (positivo-baixo)' END AS quadrant
  FROM scored s LEFT JOIN norms n ON CAST(s.stimulus AS VARCHAR) = n.stimulus_key
)"""
    return study_sql(final, scored + (f",{extra}" if extra else ""))


CLASSIFICATION_SCORES_SQL = _sql("SELECT * FROM scored")
ACCURACY_SQL = _sql("""
SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE label = prediction)) / count(*) END AS accuracy
FROM scored""")
CONFUSION_MATRIX_SQL = _sql("""
SELECT label, count(*) FILTER (WHERE prediction = 0) AS pred_0,
       count(*) FILTER (WHERE prediction = 1) AS pred_1
FROM scored GROUP BY label""")
CLASSIFICATION_REPORT_SQL = _sql("""
SELECT class, precision, recall, f1, support FROM (
  SELECT class, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
              ELSE 0.0 END AS f1, support, 0 AS o
  FROM classes
  UNION ALL
  SELECT 'accuracy', NULL, NULL,
         (SELECT count(*) FILTER (WHERE label = prediction) / count(*) FROM scored),
         (SELECT count(*) FROM scored), 1
  UNION ALL
  SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT count(*) FROM scored), 2
  FROM (SELECT precision, recall, CASE WHEN precision + recall > 0
               THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM classes) m
  UNION ALL
  SELECT 'weighted avg', sum(precision * support) / sum(support),
         sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
         (SELECT count(*) FROM scored), 3
  FROM (SELECT precision, recall, support, CASE WHEN precision + recall > 0
               THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
        FROM classes) w
) r""", """
classes AS (
  SELECT CAST(c AS VARCHAR) AS class,
         coalesce((SELECT count(*) FILTER (WHERE label = c AND prediction = c)
                   / nullif(count(*) FILTER (WHERE prediction = c), 0) FROM scored), 0.0)
           AS precision,
         coalesce((SELECT count(*) FILTER (WHERE label = c AND prediction = c)
                   / nullif(count(*) FILTER (WHERE label = c), 0) FROM scored), 0.0) AS recall,
         (SELECT count(*) FILTER (WHERE label = c) FROM scored) AS support
  FROM (SELECT 0 AS c UNION ALL SELECT 1) k
  WHERE EXISTS (SELECT 1 FROM scored WHERE label = c OR prediction = c)
)""")
ROC_AUC_SQL = _sql("""
SELECT CASE WHEN p.n > 0 AND q.n > 0 THEN
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5
                          ELSE 0.0 END)
          FROM scored a, scored b
          WHERE a.label = 1 AND b.label <> 1 AND a.score IS NOT NULL AND b.score IS NOT NULL)
         / (p.n * q.n) END AS auc,
       p.n AS n_pos, q.n AS n_neg
FROM (SELECT count(*) AS n FROM scored WHERE label = 1 AND score IS NOT NULL) p,
     (SELECT count(*) AS n FROM scored WHERE label <> 1 AND score IS NOT NULL) q""")
ROC_CURVE_SQL = _sql("""
SELECT threshold, fp / (SELECT count(*) FILTER (WHERE label <> 1) FROM scored
                        WHERE score IS NOT NULL) AS fpr,
       tp / (SELECT count(*) FILTER (WHERE label = 1) FROM scored
             WHERE score IS NOT NULL) AS tpr
FROM (
  SELECT threshold, fp, tp
  FROM (
    SELECT *, lag(fp) OVER w AS pfp, lead(fp) OVER w AS nfp,
           lag(tp) OVER w AS ptp, lead(tp) OVER w AS ntp,
           row_number() OVER w AS rn, count(*) OVER () AS cnt
    FROM (
      SELECT score AS threshold, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER (ORDER BY score DESC) AS tp
      FROM (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
                   count(*) FILTER (WHERE label <> 1) AS neg
            FROM scored WHERE score IS NOT NULL GROUP BY score) g
    ) pts
    WINDOW w AS (ORDER BY threshold DESC)
  ) t
  WHERE rn = 1 OR rn = cnt OR NOT (fp - pfp = nfp - fp AND tp - ptp = ntp - tp)
  UNION ALL
  SELECT 'infinity'::DOUBLE, 0, 0
) kept""")
MISCLASSIFIED_ROWS_SQL = _sql("""
SELECT subject, stimulus, survey_upload_id, survey_row, label, prediction
FROM scored WHERE label <> prediction""")
ERROR_COUNTS_SQL = _sql("""
SELECT 'subject' AS by, subject AS value, count(*) AS n_errors
FROM scored WHERE label <> prediction GROUP BY subject
UNION ALL
SELECT 'stimulus', CAST(stimulus AS VARCHAR), count(*)
FROM scored WHERE label <> prediction GROUP BY stimulus""")
PREDICTED_HIGH_ERRORS_SQL = _sql("SELECT * FROM scored WHERE prediction = 1")
ERROR_RATE_SQL = _sql("""
SELECT 'subject' AS by, subject AS value, avg(abs(label - prediction)) AS rate, count(*) AS n
FROM scored GROUP BY subject
UNION ALL
SELECT 'stimulus', CAST(stimulus AS VARCHAR), avg(abs(label - prediction)), count(*)
FROM scored GROUP BY stimulus""")
ERROR_RATE_BY_QUADRANT_SQL = _sql("""
SELECT quadrant, avg(abs(label - prediction)) AS rate, count(*) AS n
FROM scored_norms GROUP BY quadrant""")
ERROR_MATRIX_SQL = _sql("""
SELECT subject,
       coalesce(avg(abs(label - prediction)) FILTER (WHERE quadrant = 'Q1 (positivo-alto)'), 0.0) AS q1,
       coalesce(avg(abs(label - prediction)) FILTER (WHERE quadrant = 'Q2 (negativo-alto)'), 0.0) AS q2,
       coalesce(avg(abs(label - prediction)) FILTER (WHERE quadrant = 'Q3 (negativo-baixo)'), 0.0) AS q3,
       coalesce(avg(abs(label - prediction)) FILTER (WHERE quadrant = 'Q4 (positivo-baixo)'), 0.0) AS q4
FROM scored_norms GROUP BY subject""")
