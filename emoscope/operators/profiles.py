"""Per-subject and per-stimulus emotion profiles and summary tables.

All summaries are grouped aggregates with map-side partial steps. Where one
frame feeds several scopes (a stimulus and 'all'), frames are aggregated once
per (subject, stimulus) and the coarser scope is rebuilt from those partial
sums, so the frame table is scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.functions.expressions import EXPRESSIVE, MEASURES, image_label, regulation_profile
from emoscope.sources.csv_sink import scope_file_name, write_csv

ALL_SCOPE = "all"
OUTSIDE_SCOPE = "outside"


def emotion_range(tagged: DataFrame) -> DataFrame:
    """Maximum minus minimum of each measure per (subject, stimulus)."""
    inside = tagged.filter(F.col("subject").isNotNull() & F.col("stimulus").isNotNull())
    return inside.groupBy("subject", "stimulus").agg(
        *[(F.max(m) - F.min(m)).alias(f"{m}_range") for m in MEASURES])


def _cell_partials(tagged: DataFrame) -> DataFrame:
    """Sums, counts and maxima of valence and arousal per (subject, stimulus or NULL)."""
    return tagged.filter(F.col("subject").isNotNull()).groupBy("subject", "stimulus").agg(
        F.sum("valence").alias("sv"), F.count("valence").alias("nv"),
        F.sum("arousal").alias("sa"), F.count("arousal").alias("na"),
        F.max("valence").alias("xv"), F.max("arousal").alias("xa"),
        F.count(F.lit(1)).alias("n"),
    )


def subject_scope_stats(tagged: DataFrame, ids: DataFrame) -> DataFrame:
    """Frame-weighted mean and peak valence and arousal per subject and scope.

    Scopes: ``all`` (frames inside any stimulus), ``1``..``12`` and ``outside``.
    """
    parts = _cell_partials(tagged)
    per_scope = parts.select(
        "subject",
        F.when(F.col("stimulus").isNull(), F.lit(OUTSIDE_SCOPE))
        .otherwise(F.col("stimulus").cast("string")).alias("scope"),
        F.when(F.col("stimulus").isNull(), F.lit(OUTSIDE_SCOPE))
        .otherwise(image_label("stimulus")).alias("label"),
        "sv", "nv", "sa", "na", "xv", "xa",
    )
    all_scope = parts.filter(F.col("stimulus").isNotNull()).groupBy("subject").agg(
        F.lit(ALL_SCOPE).alias("scope"), F.lit(ALL_SCOPE).alias("label"),
        F.sum("sv").alias("sv"), F.sum("nv").alias("nv"),
        F.sum("sa").alias("sa"), F.sum("na").alias("na"),
        F.max("xv").alias("xv"), F.max("xa").alias("xa"),
    )
    scopes = per_scope.unionByName(all_scope)
    return scopes.join(ids.select("subject", "subject_id"), "subject", "left").select(
        "subject", "subject_id", "scope", "label",
        F.try_divide("sv", "nv").alias("valence"),
        F.try_divide("sa", "na").alias("arousal"),
        F.col("xv").alias("peak_valence"), F.col("xa").alias("peak_arousal"),
    )


def export_scope_stats(stats: DataFrame, folder: str) -> list[str]:
    """Write a CSV folder of subject means and one of subject peaks for every scope.

    The scope is in the folder's name, as in ``means_all``. There are as
    many scopes as images and two more, whatever the number of subjects.
    """
    scopes = [r.scope for r in stats.select("scope").distinct().orderBy("scope").collect()]
    tables = {"means": ["valence", "arousal"], "peaks": ["peak_valence", "peak_arousal"]}
    return [
        write_csv(stats.where(F.col("scope") == scope).select("subject", "subject_id", "label", *columns),
                  f"{folder}/{scope_file_name(table, scope)}")
        for scope in scopes for table, columns in tables.items()]


def _expressive_means(frames: DataFrame) -> DataFrame:
    return frames.filter(F.col("subject").isNotNull()).groupBy("subject").agg(
        F.avg("neutral").alias("neutral"), *[F.avg(e).alias(e) for e in EXPRESSIVE])


def _total(cols) -> F.Column:
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))


def emotion_profile(frames: DataFrame) -> DataFrame:
    """Mean neutral score and expressive means as shares of their sum, all frames.

    When the six means sum to 0 they stay as they are (all zeros).
    """
    means = _expressive_means(frames).withColumn("_total", _total(EXPRESSIVE))
    share = {e: F.when(F.col("_total") != 0, F.col(e) / F.col("_total")).otherwise(F.col(e))
             for e in EXPRESSIVE}
    return means.select("subject", "neutral", *[share[e].alias(e) for e in EXPRESSIVE])


def expressive_share(frames: DataFrame, min_total: float = 0.001) -> DataFrame:
    """Expressive means as shares of their sum; neutral when the sum is tiny."""
    means = _expressive_means(frames).withColumn("total", _total(EXPRESSIVE))
    shown = F.col("total") > min_total
    return means.select(
        "subject", "total", (~shown).alias("is_neutral"),
        *[F.when(shown, F.col(e) / F.col("total")).alias(e) for e in EXPRESSIVE])


def subject_timeline(tagged: DataFrame) -> DataFrame:
    """Valence and arousal of every named clean frame, unsmoothed."""
    return tagged.filter(F.col("subject").isNotNull()).select(
        "subject", "upload_id", "sheet_row", "t_us", "stimulus", "valence", "arousal")


def subject_profile(paired: DataFrame) -> DataFrame:
    """Mean of the paired cell means per subject: each paired row weighs the same."""
    return paired.groupBy("subject").agg(
        F.avg("valence").alias("valence"), F.avg("arousal").alias("arousal"),
        F.count(F.lit(1)).alias("n_rows"))


def athlete_report(tagged: DataFrame, ids: DataFrame, subject: str | None = None,
                   subject_id: int | None = None) -> DataFrame:
    """Per image (and outside the images): mean, peak and spread for one athlete.

    The athlete is chosen by exact name or by id; an unknown one gives no rows.
    """
    if (subject is None) == (subject_id is None):
        raise ValueError("give exactly one of subject or subject_id")
    chosen = ids.filter(F.col("subject") == subject) if subject is not None else \
        ids.filter(F.col("subject_id") == subject_id)
    chosen = chosen.select("subject", "subject_id")
    rows = tagged.join(chosen, "subject")
    agg = rows.groupBy("subject", "subject_id", "stimulus").agg(
        F.avg("valence").alias("valence_mean"), F.avg("arousal").alias("arousal_mean"),
        F.max("valence").alias("valence_max"), F.max("arousal").alias("arousal_max"),
        (F.max("valence") - F.min("valence")).alias("valence_range"),
        (F.max("arousal") - F.min("arousal")).alias("arousal_range"),
    )
    outside = F.col("stimulus").isNull()
    return agg.select(
        "subject", "subject_id",
        F.when(outside, F.lit(OUTSIDE_SCOPE)).otherwise(F.col("stimulus").cast("string"))
        .alias("scope"),
        F.when(outside, F.lit(OUTSIDE_SCOPE)).otherwise(image_label("stimulus")).alias("label"),
        "valence_mean", "arousal_mean", "valence_max", "arousal_max",
        "valence_range", "arousal_range",
    )


def order_by_stimulus(report: DataFrame) -> DataFrame:
    """Numeric stimulus order with the 'outside' scope last."""
    return report.orderBy(F.asc_nulls_last(F.col("scope").try_cast("int")))


def subject_overview(ids: DataFrame, scope_stats: DataFrame, rates: DataFrame,
                     regulation: DataFrame, distances: DataFrame) -> DataFrame:
    """One row per subject joining frame means, agreement, regulation and distances."""
    allscope = scope_stats.filter(F.col("scope") == ALL_SCOPE).select(
        "subject", F.col("valence").alias("valence_all"), F.col("arousal").alias("arousal_all"))
    out = (
        ids.select("subject", "subject_id", "n_frames")
        .join(allscope, "subject", "left")
        .join(rates.select("subject", F.col("rate").alias("agreement")), "subject", "left")
        .join(regulation.select("subject", F.col("index").alias("regulation")), "subject", "left")
        .join(distances.select("subject", "mean_dist_measured_norm", "mean_dist_survey_norm"),
              "subject", "left")
    )
    return out.select(
        "subject", "subject_id", "n_frames", "valence_all", "arousal_all", "agreement",
        "regulation", regulation_profile("regulation").alias("profile"),
        "mean_dist_measured_norm", "mean_dist_survey_norm")


def stimulus_overview(windows: DataFrame, cells: DataFrame, paired: DataFrame,
                      compared: DataFrame, agreement: DataFrame) -> DataFrame:
    """One row per scheduled stimulus: reach, mean values, agreement and distances."""
    reach = cells.groupBy("stimulus").agg(F.count(F.lit(1)).alias("n_subjects"))
    pairs = agreement.groupBy("stimulus").agg(
        F.count(F.lit(1)).alias("n_paired"), F.avg("agree_label").alias("agreement"))
    means = compared.groupBy("stimulus").agg(
        F.avg("valence").alias("valence"), F.avg("arousal").alias("arousal"),
        F.avg("valence_survey").alias("valence_survey"),
        F.avg("arousal_survey").alias("arousal_survey"),
        F.avg("valence_norm").alias("valence_norm"), F.avg("arousal_norm").alias("arousal_norm"),
        F.avg("dist_measured_norm").alias("mean_dist_measured_norm"),
        F.avg("dist_survey_norm").alias("mean_dist_survey_norm"),
    )
    out = (windows.select(F.col("stimulus").cast("int").alias("stimulus"))
           .join(reach, "stimulus", "left").join(pairs, "stimulus", "left")
           .join(means, "stimulus", "left"))
    return out.select(
        "stimulus",
        F.coalesce("n_subjects", F.lit(0)).cast("long").alias("n_subjects"),
        F.coalesce("n_paired", F.lit(0)).cast("long").alias("n_paired"),
        "valence", "arousal", "valence_survey", "arousal_survey", "valence_norm",
        "arousal_norm", "agreement", "mean_dist_measured_norm", "mean_dist_survey_norm")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), on top of the study CTEs.

def _sql(final: str, extra: str = "") -> str:
    from emoscope.operators.compare import study_sql

    return study_sql(final, extra)


EMOTION_RANGE_SQL = _sql(
    "SELECT subject, stimulus, "
    + ", ".join(f"max({m}) - min({m}) AS {m}_range" for m in MEASURES)
    + " FROM tagged WHERE subject IS NOT NULL AND stimulus IS NOT NULL GROUP BY subject, stimulus")

_SCOPE_STATS = """
scoped AS (
  SELECT subject, CAST(stimulus AS VARCHAR) AS scope, 'Image ' || stimulus AS label,
         valence, arousal FROM tagged WHERE subject IS NOT NULL AND stimulus IS NOT NULL
  UNION ALL
  SELECT subject, 'all', 'all', valence, arousal
  FROM tagged WHERE subject IS NOT NULL AND stimulus IS NOT NULL
  UNION ALL
  SELECT subject, 'outside', 'outside', valence, arousal
  FROM tagged WHERE subject IS NOT NULL AND stimulus IS NULL
),
scope_stats AS (
  SELECT s.subject, i.subject_id, scope, label, avg(valence) AS valence, avg(arousal) AS arousal,
         max(valence) AS peak_valence, max(arousal) AS peak_arousal
  FROM scoped s LEFT JOIN ids i USING (subject)
  GROUP BY s.subject, i.subject_id, scope, label
)"""
SUBJECT_SCOPE_STATS_SQL = _sql("SELECT * FROM scope_stats", _SCOPE_STATS)

_MEANS = ("SELECT subject, avg(neutral) AS neutral, "
          + ", ".join(f"avg({e}) AS {e}" for e in EXPRESSIVE)
          + " FROM frames WHERE subject IS NOT NULL GROUP BY subject")
_TOTAL = " + ".join(f"coalesce({e}, 0)" for e in EXPRESSIVE)
EMOTION_PROFILE_SQL = _sql(
    "SELECT subject, neutral, "
    + ", ".join(f"CASE WHEN total <> 0 THEN {e} / total ELSE {e} END AS {e}" for e in EXPRESSIVE)
    + f" FROM (SELECT *, {_TOTAL} AS total FROM ({_MEANS}) m) t")
EXPRESSIVE_SHARE_SQL = _sql(
    "SELECT subject, total, NOT (total > 0.001) AS is_neutral, "
    + ", ".join(f"CASE WHEN total > 0.001 THEN {e} / total END AS {e}" for e in EXPRESSIVE)
    + f" FROM (SELECT *, {_TOTAL} AS total FROM ({_MEANS}) m) t")
SUBJECT_TIMELINE_SQL = _sql(
    "SELECT subject, upload_id, sheet_row, t_us, stimulus, valence, arousal "
    "FROM tagged WHERE subject IS NOT NULL")
SUBJECT_PROFILE_SQL = _sql(
    "SELECT subject, avg(valence) AS valence, avg(arousal) AS arousal, count(*) AS n_rows "
    "FROM paired GROUP BY subject")
ATHLETE_REPORT_SQL = _sql("""
SELECT t.subject, i.subject_id,
       coalesce(CAST(stimulus AS VARCHAR), 'outside') AS scope,
       coalesce('Image ' || stimulus, 'outside') AS label,
       avg(valence) AS valence_mean, avg(arousal) AS arousal_mean,
       max(valence) AS valence_max, max(arousal) AS arousal_max,
       max(valence) - min(valence) AS valence_range, max(arousal) - min(arousal) AS arousal_range
FROM tagged t JOIN ids i ON t.subject = i.subject AND i.subject_id = 1
GROUP BY t.subject, i.subject_id, stimulus""")
SUBJECT_OVERVIEW_SQL = _sql("""
SELECT i.subject, i.subject_id, i.n_frames, s.valence AS valence_all, s.arousal AS arousal_all,
       r.rate AS agreement, g.idx AS regulation,
       CASE WHEN g.idx > 0.4 THEN 'High Suppression (Stoic)'
            WHEN g.idx > 0.2 THEN 'Moderate Regulation'
            ELSE 'Low Suppression (Expressive)' END AS profile,
       d.mean_dist_measured_norm, d.mean_dist_survey_norm
FROM ids i
LEFT JOIN scope_stats s ON s.subject = i.subject AND s.scope = 'all'
LEFT JOIN (SELECT subject, avg(CASE WHEN quadrant_measured = quadrant_survey THEN 1.0 ELSE 0.0 END)
             AS rate FROM agreement GROUP BY subject) r ON r.subject = i.subject
LEFT JOIN (SELECT subject, avg(sp) - avg(mp) AS idx
           FROM (SELECT subject, stimulus, max(arousal_survey) AS sp, max(arousal) AS mp
                 FROM paired GROUP BY subject, stimulus) p GROUP BY subject) g
  ON g.subject = i.subject
LEFT JOIN (SELECT subject, avg(dist_measured_norm) AS mean_dist_measured_norm,
                  avg(dist_survey_norm) AS mean_dist_survey_norm
           FROM compared GROUP BY subject) d ON d.subject = i.subject""", _SCOPE_STATS)
STIMULUS_OVERVIEW_SQL = _sql("""
SELECT w.stimulus, coalesce(c.n, 0) AS n_subjects, coalesce(a.n, 0) AS n_paired,
       m.valence, m.arousal, m.valence_survey, m.arousal_survey, m.valence_norm, m.arousal_norm,
       a.agreement, m.mean_dist_measured_norm, m.mean_dist_survey_norm
FROM stimulus_windows w
LEFT JOIN (SELECT stimulus, count(*) AS n FROM cells GROUP BY stimulus) c USING (stimulus)
LEFT JOIN (SELECT stimulus, count(*) AS n,
                  avg(CASE WHEN quadrant_measured = quadrant_survey THEN 1.0 ELSE 0.0 END)
                    AS agreement
           FROM agreement GROUP BY stimulus) a USING (stimulus)
LEFT JOIN (SELECT stimulus, avg(valence) AS valence, avg(arousal) AS arousal,
                  avg(valence_survey) AS valence_survey, avg(arousal_survey) AS arousal_survey,
                  avg(valence_norm) AS valence_norm, avg(arousal_norm) AS arousal_norm,
                  avg(dist_measured_norm) AS mean_dist_measured_norm,
                  avg(dist_survey_norm) AS mean_dist_survey_norm
           FROM compared GROUP BY stimulus) m USING (stimulus)""")
