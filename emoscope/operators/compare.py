"""Three-source comparison: measured cells, self-reports and normative ratings.

Scale notes
-----------
* Cells and survey rows are both keyed by (subject, stimulus); their join is
  a plain equi-join on that pair. A very frequent athlete spreads over twelve
  stimulus keys, and adaptive execution splits any partition that is still
  skewed.
* The norm table has one row per distinct rating, so it stays tiny however
  many workbooks repeat it. It is joined on the stimulus, a key with only a
  dozen values; a shuffle join on it would crowd every row into a few tasks,
  so the plan relies on the adaptive planner broadcasting the measured,
  de-duplicated norm side (and splitting skewed partitions if it ever could
  not).
* Every per-subject or per-stimulus summary is a grouped aggregate with a
  map-side partial step; correlations use the decomposable ``regr_*``
  aggregates, never a collected group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.functions.expressions import (
    euclid,
    image_label,
    mean_abs_diff,
    quadrant,
    quadrant_label,
    regulation_profile,
    safe_corr,
    short_image_label,
)

PAIRED_COLUMNS = [
    "subject", "stimulus", "survey_upload_id", "survey_row", "valence", "arousal",
    "valence_survey", "arousal_survey", "dist_valence", "dist_arousal", "distance",
]
COMPARED_COLUMNS = [
    "subject", "subject_id", "stimulus", "survey_upload_id", "survey_row",
    "valence", "arousal", "valence_survey", "arousal_survey", "valence_norm",
    "arousal_norm", "dist_measured_norm", "dist_survey_norm",
]
# (dimension, source, column) of the six values a compared row carries.
SOURCE_COLUMNS = [
    ("valence", "measured", "valence"),
    ("valence", "survey", "valence_survey"),
    ("valence", "norm", "valence_norm"),
    ("arousal", "measured", "arousal"),
    ("arousal", "survey", "arousal_survey"),
    ("arousal", "norm", "arousal_norm"),
]


def pair_survey(cells: DataFrame, survey: DataFrame) -> DataFrame:
    """Cells joined to the subject's own ratings of the same image.

    Exact equality on (subject, stimulus); an image answered twice gives two
    rows. Adds squared gaps per dimension and the Euclidean distance.
    """
    s = survey.select(
        "subject", "stimulus",
        F.col("upload_id").alias("survey_upload_id"),
        F.col("sheet_row").alias("survey_row"),
        "valence_survey", "arousal_survey",
    )
    j = cells.join(s, ["subject", "stimulus"], "inner")
    dv = F.pow(F.col("valence") - F.col("valence_survey"), 2)
    da = F.pow(F.col("arousal") - F.col("arousal_survey"), 2)
    return j.select(
        "subject", "stimulus", "survey_upload_id", "survey_row", "valence", "arousal",
        "valence_survey", "arousal_survey",
        dv.alias("dist_valence"), da.alias("dist_arousal"),
        F.sqrt(dv + da).alias("distance"),
    )


def attach_norms(df: DataFrame, norms: DataFrame) -> DataFrame:
    """Left-join norm ratings where the stimulus as decimal text equals the key."""
    n = norms.select("stimulus_key", "valence_norm", "arousal_norm")
    j = df.join(n, df["stimulus"].cast("string") == n["stimulus_key"], "left")
    return j.drop("stimulus_key")


def norm_comparison(paired: DataFrame, norms: DataFrame) -> DataFrame:
    """Paired rows with their image's norm and the distances of both points to it."""
    j = attach_norms(paired, norms)
    return j.select(
        "subject", "stimulus", "survey_upload_id", "survey_row",
        "valence", "arousal", "valence_survey", "arousal_survey",
        "valence_norm", "arousal_norm",
        euclid("valence", "arousal", "valence_norm", "arousal_norm").alias("dist_measured_norm"),
        euclid("valence_survey", "arousal_survey", "valence_norm", "arousal_norm")
        .alias("dist_survey_norm"),
    )


def compare_sources(paired: DataFrame, norms: DataFrame, ids: DataFrame) -> DataFrame:
    """Paired rows with their image's norm, distances to it and the subject id."""
    j = norm_comparison(paired, norms).join(ids.select("subject", "subject_id"), "subject", "left")
    return j.select(*COMPARED_COLUMNS)


def norm_distance_by_subject(compared: DataFrame, ids: DataFrame) -> DataFrame:
    """Per subject, mean distances of the face and of the self-report to the norm."""
    agg = compared.groupBy("subject").agg(
        F.avg("dist_measured_norm").alias("mean_dist_measured_norm"),
        F.avg("dist_survey_norm").alias("mean_dist_survey_norm"),
    )
    return agg.join(ids.select("subject", "subject_id"), "subject", "left").select(
        "subject", "subject_id", "mean_dist_measured_norm", "mean_dist_survey_norm")


def norm_distance_by_stimulus(compared: DataFrame) -> DataFrame:
    """Per image, mean distances of face and self-report to its norm."""
    agg = compared.groupBy("stimulus").agg(
        F.avg("dist_measured_norm").alias("mean_dist_measured_norm"),
        F.avg("dist_survey_norm").alias("mean_dist_survey_norm"),
    )
    return agg.select("stimulus", image_label("stimulus").alias("label"),
                      "mean_dist_measured_norm", "mean_dist_survey_norm")


def quadrant_agreement(paired: DataFrame) -> DataFrame:
    """Measured and self-reported quadrant of each paired row, and whether they agree."""
    qm = quadrant("valence", "arousal")
    qs = quadrant("valence_survey", "arousal_survey")
    return paired.select(
        "subject", "stimulus", "survey_upload_id", "survey_row",
        qm.alias("quadrant_measured"), qs.alias("quadrant_survey"),
        (qm == qs).alias("agrees"), (qm == qs).cast("int").alias("agree_label"),
    )


def agreement_rate(agreement: DataFrame, ids: DataFrame) -> DataFrame:
    """Per subject, the share of paired rows whose quadrants agree."""
    agg = agreement.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("agree_label").cast("long").alias("n_agree"),
    )
    rate = F.col("n_agree") / F.col("n_rows")
    return agg.join(ids.select("subject", "subject_id"), "subject", "left").select(
        "subject", "subject_id", "n_rows", "n_agree", rate.alias("rate"),
        (rate * 100).alias("percent"))


def quadrant_crosstab(agreement: DataFrame) -> DataFrame:
    """Counts of measured quadrant (rows) against survey quadrant (columns)."""
    return agreement.groupBy("quadrant_measured").agg(
        *[F.count(F.when(F.col("quadrant_survey") == q, 1)).alias(q.lower())
          for q in ("Q1", "Q2", "Q3", "Q4")]
    )


def source_quadrants(compared: DataFrame) -> DataFrame:
    """Long quadrant labels of the measured, survey and norm point of each row."""
    return compared.select(
        "subject", "stimulus", "survey_upload_id", "survey_row",
        "valence_norm", "arousal_norm",
        quadrant_label("valence", "arousal").alias("label_measured"),
        quadrant_label("valence_survey", "arousal_survey").alias("label_survey"),
        quadrant_label("valence_norm", "arousal_norm").alias("label_norm"),
    )


def error_labels(paired: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per paired row and dimension, the absolute gap and whether it exceeds ``threshold``."""
    if not 0.1 <= threshold <= 1.0:
        raise ValueError("threshold must lie in 0.1..1.0")
    dims = F.explode(F.array(
        F.struct(F.lit("valence").alias("dimension"),
                 F.abs(F.col("valence") - F.col("valence_survey")).alias("error")),
        F.struct(F.lit("arousal").alias("dimension"),
                 F.abs(F.col("arousal") - F.col("arousal_survey")).alias("error")),
    )).alias("d")
    rows = paired.select("subject", "stimulus", "survey_upload_id", "survey_row", dims)
    err = F.col("d.error")
    return rows.select(
        "subject", "stimulus", "survey_upload_id", "survey_row",
        F.col("d.dimension").alias("dimension"), err.alias("error"),
        F.when(err > threshold, 1).otherwise(0).alias("label"),
    )


def discrepancies(paired: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Paired rows whose valence or arousal gap is strictly above ``threshold``."""
    gv = F.abs(F.col("valence") - F.col("valence_survey"))
    ga = F.abs(F.col("arousal") - F.col("arousal_survey"))
    return paired.select(
        "subject", "stimulus", "survey_upload_id", "survey_row",
        gv.alias("gap_valence"), ga.alias("gap_arousal"),
    ).filter(F.coalesce(F.col("gap_valence") > threshold, F.lit(False))
             | F.coalesce(F.col("gap_arousal") > threshold, F.lit(False)))


_VALUE_COLUMNS = [c for _, _, c in SOURCE_COLUMNS]


def stimulus_consensus(compared: DataFrame) -> DataFrame:
    """Per image, mean, maximum and minimum of the six source values across rows."""
    stats = {"mean": F.avg, "max": F.max, "min": F.min}
    agg = compared.groupBy("stimulus").agg(
        *[fn(c).alias(f"{how}__{c}") for how, fn in stats.items() for c in _VALUE_COLUMNS]
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(how).alias("how"),
                 *[F.col(f"{how}__{c}").alias(c) for c in _VALUE_COLUMNS])
        for how in stats
    ])).alias("r")
    return agg.select("stimulus", rows).select(
        "stimulus", F.col("r.how").alias("how"), short_image_label("stimulus").alias("label"),
        *[F.col(f"r.{c}").alias(c) for c in _VALUE_COLUMNS],
    )


def _long(df: DataFrame, keep: list) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.lit(s).alias("source"),
                 F.col(c).cast("double").alias("value"))
        for d, s, c in SOURCE_COLUMNS
    ])).alias("u")
    return df.select(*keep, rows).select(
        *keep, F.col("u.dimension").alias("dimension"), F.col("u.source").alias("source"),
        F.col("u.value").alias("value"))


def consensus_long(consensus: DataFrame) -> DataFrame:
    """One row per image, statistic, dimension and source; NULL values kept."""
    return _long(consensus, ["stimulus", "how", "label"])


def sources_long(compared: DataFrame) -> DataFrame:
    """Six rows per compared row: each dimension from each source; NULLs kept."""
    labelled = compared.withColumn("label", image_label("stimulus"))
    return _long(labelled, ["subject", "subject_id", "stimulus", "label",
                            "survey_upload_id", "survey_row"])


def regulation_index(paired: DataFrame) -> DataFrame:
    """Per subject, mean peak self-reported arousal minus mean peak measured arousal.

    Peaks are taken per (subject, stimulus) first, then averaged per subject,
    so the index is a difference of means, not a mean of differences.
    """
    peaks = paired.groupBy("subject", "stimulus").agg(
        F.max("arousal_survey").alias("survey_peak"),
        F.max("arousal").alias("measured_peak"),
    )
    means = peaks.groupBy("subject").agg(
        F.avg("survey_peak").alias("survey_mean"),
        F.avg("measured_peak").alias("measured_mean"),
    )
    index = F.col("survey_mean") - F.col("measured_mean")
    return means.select("subject", "survey_mean", "measured_mean", index.alias("index"),
                        regulation_profile(index).alias("profile"))


_METHODS = [
    # (method, dimension statistic columns: measured, survey, norm)
    ("Valence (Mean)", "mean_valence", "mean_valence_survey", "mean_valence_norm"),
    ("Valence (Peak: Min)", "min_valence", "min_valence_survey", "min_valence_norm"),
    ("Arousal (Mean)", "mean_arousal", "mean_arousal_survey", "mean_arousal_norm"),
    ("Arousal (Peak: Max)", "max_arousal", "max_arousal_survey", "max_arousal_norm"),
]


def aggregation_validation(compared: DataFrame) -> DataFrame:
    """How per-image means and peaks of measured and survey values track the norms.

    Per stimulus: means of all six values, minima of the valence columns and
    maxima of the arousal columns. Per method, across stimuli: Pearson r
    (NULL if undefined) and mean absolute error against the norm.
    """
    per_stim = compared.groupBy("stimulus").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in _VALUE_COLUMNS],
        *[F.min(c).alias(f"min_{c}") for c in ("valence", "valence_survey", "valence_norm")],
        *[F.max(c).alias(f"max_{c}") for c in ("arousal", "arousal_survey", "arousal_norm")],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(a).alias("m"), F.col(b).alias("s"),
                 F.col(c).alias("n"))
        for m, a, b, c in _METHODS
    ])).alias("r")
    long = per_stim.select(rows).select("r.method", "r.m", "r.s", "r.n")
    return long.groupBy("method").agg(
        safe_corr("m", "n").alias("r_measured_norm"),
        mean_abs_diff("m", "n").alias("mae_measured_norm"),
        safe_corr("s", "n").alias("r_survey_norm"),
        mean_abs_diff("s", "n").alias("mae_survey_norm"),
    )


_PAIRS = [
    ("measured-survey", "", "_survey"),
    ("measured-norm", "", "_norm"),
    ("survey-norm", "_survey", "_norm"),
]


def source_agreement(compared: DataFrame) -> DataFrame:
    """Per subject and pair of sources, r (0.0 when undefined) and MAE per dimension."""
    aggs = []
    for name, a, b in _PAIRS:
        for dim in ("valence", "arousal"):
            x, y = f"{dim}{a}", f"{dim}{b}"
            aggs.append(F.coalesce(safe_corr(x, y), F.lit(0.0)).alias(f"r_{dim}__{name}"))
            aggs.append(mean_abs_diff(x, y).alias(f"mae_{dim}__{name}"))
    per_subject = compared.groupBy("subject").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("pair"),
                 F.col(f"r_valence__{name}").alias("r_valence"),
                 F.col(f"r_arousal__{name}").alias("r_arousal"),
                 F.col(f"mae_valence__{name}").alias("mae_valence"),
                 F.col(f"mae_arousal__{name}").alias("mae_arousal"))
        for name, _, _ in _PAIRS
    ])).alias("p")
    return per_subject.select("subject", rows).select(
        "subject", "p.pair", "p.r_valence", "p.r_arousal", "p.mae_valence", "p.mae_arousal")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``COMPARE_CTES_SQL`` follows the ingest and align
# CTEs; each query's statement appends its own final SELECT.

def _quadrant_sql(v: str, a: str) -> str:
    return (f"CASE WHEN {v} >= 0 AND {a} >= 0.5 THEN 'Q1' "
            f"WHEN {v} < 0 AND {a} >= 0.5 THEN 'Q2' "
            f"WHEN {v} < 0 AND {a} < 0.5 THEN 'Q3' ELSE 'Q4' END")


def _label_sql(v: str, a: str) -> str:
    return (f"CASE WHEN {v} >= 0 AND {a} >= 0.5 THEN 'Q1 (positivo-alto)' "
            f"WHEN {v} < 0 AND {a} >= 0.5 THEN 'Q2 (negativo-alto)' "
            f"WHEN {v} < 0 AND {a} < 0.5 THEN 'Q3 (negativo-baixo)' "
            f"ELSE 'Q4 (positivo-baixo)' END")


def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(CASE WHEN {both} THEN 1 END) >= 2"
            f" AND min(CASE WHEN {both} THEN {x} END) < max(CASE WHEN {both} THEN {x} END)"
            f" AND min(CASE WHEN {both} THEN {y} END) < max(CASE WHEN {both} THEN {y} END)"
            f" THEN corr({y}, {x}) END")


COMPARE_CTES_SQL = """
paired AS (
  SELECT c.subject, c.stimulus, s.upload_id AS survey_upload_id, s.sheet_row AS survey_row,
         c.valence, c.arousal, s.valence_survey, s.arousal_survey,
         (c.valence - s.valence_survey) ** 2 AS dist_valence,
         (c.arousal - s.arousal_survey) ** 2 AS dist_arousal,
         sqrt((c.valence - s.valence_survey) ** 2 + (c.arousal - s.arousal_survey) ** 2) AS distance
  FROM cells c JOIN survey s ON c.subject = s.subject AND c.stimulus = s.stimulus
),
compared AS (
  SELECT p.subject, i.subject_id, p.stimulus, p.survey_upload_id, p.survey_row,
         p.valence, p.arousal, p.valence_survey, p.arousal_survey,
         n.valence_norm, n.arousal_norm,
         sqrt((p.valence - n.valence_norm) ** 2 + (p.arousal - n.arousal_norm) ** 2)
           AS dist_measured_norm,
         sqrt((p.valence_survey - n.valence_norm) ** 2 + (p.arousal_survey - n.arousal_norm) ** 2)
           AS dist_survey_norm
  FROM paired p
  LEFT JOIN norms n ON CAST(p.stimulus AS VARCHAR) = n.stimulus_key
  LEFT JOIN ids i ON p.subject = i.subject
),
agreement AS (
  SELECT subject, stimulus, survey_upload_id, survey_row,
         """ + _quadrant_sql("valence", "arousal") + """ AS quadrant_measured,
         """ + _quadrant_sql("valence_survey", "arousal_survey") + """ AS quadrant_survey
  FROM paired
)"""


def study_sql(final: str, extra: str = "") -> str:
    """The ingest, align and comparison CTEs, ``extra`` CTEs, then ``final``."""
    from emoscope.operators.align import ALIGN_CTES_SQL
    from emoscope.operators.ingest import INGEST_CTES_SQL

    more = f",{extra}" if extra else ""
    return f"WITH {INGEST_CTES_SQL},{ALIGN_CTES_SQL},{COMPARE_CTES_SQL}{more}\n{final}"


PAIR_SURVEY_SQL = study_sql("SELECT * FROM paired")
COMPARE_SOURCES_SQL = study_sql("SELECT * FROM compared")
NORM_DISTANCE_BY_SUBJECT_SQL = study_sql("""
SELECT c.subject, i.subject_id, avg(dist_measured_norm) AS mean_dist_measured_norm,
       avg(dist_survey_norm) AS mean_dist_survey_norm
FROM compared c LEFT JOIN ids i USING (subject) GROUP BY c.subject, i.subject_id""")
NORM_DISTANCE_BY_STIMULUS_SQL = study_sql("""
SELECT stimulus, 'Image ' || stimulus AS label, avg(dist_measured_norm) AS mean_dist_measured_norm,
       avg(dist_survey_norm) AS mean_dist_survey_norm
FROM compared GROUP BY stimulus""")
QUADRANT_AGREEMENT_SQL = study_sql("""
SELECT *, quadrant_measured = quadrant_survey AS agrees,
       CAST(quadrant_measured = quadrant_survey AS INTEGER) AS agree_label
FROM agreement""")
AGREEMENT_RATE_SQL = study_sql("""
SELECT a.subject, i.subject_id, count(*) AS n_rows,
       CAST(sum(CASE WHEN quadrant_measured = quadrant_survey THEN 1 ELSE 0 END) AS BIGINT) AS n_agree,
       avg(CASE WHEN quadrant_measured = quadrant_survey THEN 1.0 ELSE 0.0 END) AS rate,
       100 * avg(CASE WHEN quadrant_measured = quadrant_survey THEN 1.0 ELSE 0.0 END) AS percent
FROM agreement a LEFT JOIN ids i USING (subject) GROUP BY a.subject, i.subject_id""")
QUADRANT_CROSSTAB_SQL = study_sql("""
SELECT quadrant_measured,
       count(*) FILTER (WHERE quadrant_survey = 'Q1') AS q1,
       count(*) FILTER (WHERE quadrant_survey = 'Q2') AS q2,
       count(*) FILTER (WHERE quadrant_survey = 'Q3') AS q3,
       count(*) FILTER (WHERE quadrant_survey = 'Q4') AS q4
FROM agreement GROUP BY quadrant_measured""")
SOURCE_QUADRANTS_SQL = study_sql(f"""
SELECT subject, stimulus, survey_upload_id, survey_row, valence_norm, arousal_norm,
       {_label_sql("valence", "arousal")} AS label_measured,
       {_label_sql("valence_survey", "arousal_survey")} AS label_survey,
       {_label_sql("valence_norm", "arousal_norm")} AS label_norm
FROM compared""")
ERROR_LABELS_SQL = study_sql("""
SELECT subject, stimulus, survey_upload_id, survey_row, dimension, error,
       CASE WHEN error > 0.3 THEN 1 ELSE 0 END AS label
FROM (
  SELECT subject, stimulus, survey_upload_id, survey_row, 'valence' AS dimension,
         abs(valence - valence_survey) AS error FROM paired
  UNION ALL
  SELECT subject, stimulus, survey_upload_id, survey_row, 'arousal',
         abs(arousal - arousal_survey) FROM paired) e""")
DISCREPANCIES_SQL = study_sql("""
SELECT subject, stimulus, survey_upload_id, survey_row,
       abs(valence - valence_survey) AS gap_valence, abs(arousal - arousal_survey) AS gap_arousal
FROM paired
WHERE coalesce(abs(valence - valence_survey) > 0.4, false)
   OR coalesce(abs(arousal - arousal_survey) > 0.4, false)""")
_STATS_SQL = " UNION ALL ".join(
    f"""SELECT stimulus, '{how}' AS how, 'Img ' || stimulus AS label,
       {", ".join(f"{fn}({c}) AS {c}" for c in _VALUE_COLUMNS)}
FROM compared GROUP BY stimulus"""
    for how, fn in (("mean", "avg"), ("max", "max"), ("min", "min")))
STIMULUS_CONSENSUS_SQL = study_sql(_STATS_SQL)
CONSENSUS_LONG_SQL = study_sql(
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT stimulus, how, label, '{d}' AS dimension, '{s}' AS source, {c} AS value "
        f"FROM ({_STATS_SQL}) t" for d, s, c in SOURCE_COLUMNS) + ") u")
SOURCES_LONG_SQL = study_sql(" UNION ALL ".join(
    f"SELECT subject, subject_id, stimulus, 'Image ' || stimulus AS label, survey_upload_id, "
    f"survey_row, '{d}' AS dimension, '{s}' AS source, {c} AS value FROM compared"
    for d, s, c in SOURCE_COLUMNS))
REGULATION_INDEX_SQL = study_sql("""
SELECT subject, survey_mean, measured_mean, survey_mean - measured_mean AS index,
       CASE WHEN survey_mean - measured_mean > 0.4 THEN 'High Suppression (Stoic)'
            WHEN survey_mean - measured_mean > 0.2 THEN 'Moderate Regulation'
            ELSE 'Low Suppression (Expressive)' END AS profile
FROM (SELECT subject, avg(survey_peak) AS survey_mean, avg(measured_peak) AS measured_mean
      FROM (SELECT subject, stimulus, max(arousal_survey) AS survey_peak,
                   max(arousal) AS measured_peak
            FROM paired GROUP BY subject, stimulus) p
      GROUP BY subject) m""")
AGGREGATION_VALIDATION_SQL = study_sql("""
SELECT method, """ + _corr_sql("m", "n") + """ AS r_measured_norm,
       avg(abs(m - n)) AS mae_measured_norm,
       """ + _corr_sql("s", "n") + """ AS r_survey_norm,
       avg(abs(s - n)) AS mae_survey_norm
FROM per_method GROUP BY method""", extra="""
per_stim AS (
  SELECT stimulus,
         avg(valence) AS mv, avg(valence_survey) AS mvs, avg(valence_norm) AS mvn,
         avg(arousal) AS ma, avg(arousal_survey) AS mas, avg(arousal_norm) AS man,
         min(valence) AS nv, min(valence_survey) AS nvs, min(valence_norm) AS nvn,
         max(arousal) AS xa, max(arousal_survey) AS xas, max(arousal_norm) AS xan
  FROM compared GROUP BY stimulus
),
per_method AS (
  SELECT 'Valence (Mean)' AS method, mv AS m, mvs AS s, mvn AS n FROM per_stim
  UNION ALL SELECT 'Valence (Peak: Min)', nv, nvs, nvn FROM per_stim
  UNION ALL SELECT 'Arousal (Mean)', ma, mas, man FROM per_stim
  UNION ALL SELECT 'Arousal (Peak: Max)', xa, xas, xan FROM per_stim
)""")
SOURCE_AGREEMENT_SQL = study_sql(" UNION ALL ".join(
    f"""SELECT subject, '{name}' AS pair,
       coalesce({_corr_sql(f"valence{a}", f"valence{b}")}, 0.0) AS r_valence,
       coalesce({_corr_sql(f"arousal{a}", f"arousal{b}")}, 0.0) AS r_arousal,
       avg(abs(valence{a} - valence{b})) AS mae_valence,
       avg(abs(arousal{a} - arousal{b})) AS mae_arousal
FROM compared GROUP BY subject""" for name, a, b in _PAIRS))
