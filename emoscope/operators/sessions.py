"""Athletes over the season, and self-reports that find no frames to be compared with."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emoscope.functions.expressions import strip_ws
from emoscope.operators.compare import study_sql


def subject_sessions(tagged: DataFrame, uploads: DataFrame, ids: DataFrame) -> DataFrame:
    """Mean valence and arousal per athlete and session day, and the change since the last one.

    Frames are summed per upload and athlete before they meet the dates, so an
    athlete with very many frames costs no more than others after that.
    """
    values = ("valence", "arousal")
    sums = tagged.where("subject IS NOT NULL AND stimulus IS NOT NULL").groupBy("upload_id", "subject").agg(
        F.count(F.lit(1)).alias("n_frames"),
        *[f(v).alias(f"{n}_{v}") for v in values for n, f in (("sum", F.sum), ("n", F.count))])
    dates = uploads.where("session_date IS NOT NULL").groupBy("upload_id").agg(
        F.max("session_date").alias("session_date"))
    days = sums.join(dates, "upload_id").groupBy("subject", "session_date").agg(
        F.sum("n_frames").alias("n_frames"),
        *[F.try_divide(F.sum(f"sum_{v}"), F.sum(f"n_{v}")).alias(v) for v in values])
    season = Window.partitionBy("subject").orderBy("session_date")
    return days.select(
        "*", F.lag("session_date").over(season).alias("previous_date"),
        *[(F.col(v) - F.lag(v).over(season)).alias(f"{v}_change") for v in values],
    ).join(ids.select("subject", "subject_id"), "subject", "left").select(
        "subject", "subject_id", "session_date", "n_frames", *values, "previous_date",
        *[f"{v}_change" for v in values])


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    """Names in composed form and lower case; Spark has no function for the former."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower(), na_action="ignore")


def unpaired_self_reports(survey: DataFrame, cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Survey rows that pair with no cell, the reason, and the athlete probably meant.

    A name is suggested when exactly one known name is equal to it but for case,
    outer white space and the form of its accents.
    """
    known = ids.select("subject", F.lit(True).alias("known"))
    seen = cells.select("subject", "stimulus", F.lit(True).alias("seen"))
    lost = survey.select(F.col("upload_id").alias("survey_upload_id"), F.col("sheet_row").alias("survey_row"),
                         "subject", "stimulus").join(seen, ["subject", "stimulus"], "left").where(
        "seen IS NULL").join(known, "subject", "left")
    reason = (F.when(F.col("subject").isNull() | F.col("stimulus").isNull(), "blank")
              .when(F.col("known").isNull(), "unknown_subject").otherwise("no_frames"))
    lost = lost.withColumn("reason", reason)
    meant = ids.select("subject", strip_ws(_folded("subject")).alias("folded")).groupBy("folded").agg(
        F.min("subject").alias("suggested_subject"), F.count(F.lit(1)).alias("n")).where("n = 1")
    unknown = lost.where("reason = 'unknown_subject'").select("subject").distinct()
    suggestions = unknown.select("subject", strip_ws(_folded("subject")).alias("folded")).join(
        meant, "folded").select("subject", "suggested_subject", F.lit("unknown_subject").alias("reason"))
    return lost.join(suggestions, ["subject", "reason"], "left").select(
        "survey_upload_id", "survey_row", "subject", "stimulus", "reason", "suggested_subject")


def team_members(frames: DataFrame, uploads: DataFrame) -> DataFrame:
    """(team, subject) for every team whose uploads hold a clean frame of the athlete."""
    seen = frames.where("subject IS NOT NULL").select("upload_id", "subject").distinct()
    return seen.join(uploads.select("upload_id", "team").distinct(), "upload_id").select(
        "team", "subject").distinct()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SUBJECT_SESSIONS_SQL = study_sql("""
SELECT d.subject, i.subject_id, session_date, d.n_frames, valence, arousal,
       lag(session_date) OVER season AS previous_date,
       valence - lag(valence) OVER season AS valence_change,
       arousal - lag(arousal) OVER season AS arousal_change
FROM days d LEFT JOIN ids i USING (subject)
WINDOW season AS (PARTITION BY d.subject ORDER BY session_date)""", """
days AS (
  SELECT t.subject, u.session_date, count(*) AS n_frames, avg(t.valence) AS valence,
         avg(t.arousal) AS arousal
  FROM tagged t JOIN (SELECT DISTINCT upload_id, session_date FROM uploads) u USING (upload_id)
  WHERE t.subject IS NOT NULL AND t.stimulus IS NOT NULL AND u.session_date IS NOT NULL
  GROUP BY t.subject, u.session_date
)""")

UNPAIRED_SELF_REPORTS_SQL = study_sql(r"""
SELECT s.upload_id AS survey_upload_id, s.sheet_row AS survey_row, s.subject, s.stimulus,
       CASE WHEN s.subject IS NULL OR s.stimulus IS NULL THEN 'blank'
            WHEN s.subject NOT IN (SELECT subject FROM ids) THEN 'unknown_subject'
            ELSE 'no_frames' END AS reason,
       CASE WHEN s.subject NOT IN (SELECT subject FROM ids) AND s.stimulus IS NOT NULL
            THEN m.meant END AS suggested_subject
FROM survey s LEFT JOIN meant m
  ON m.folded = regexp_replace(lower(nfc_normalize(s.subject)), '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')
WHERE NOT EXISTS (SELECT 1 FROM paired p
                  WHERE p.survey_upload_id = s.upload_id AND p.survey_row = s.sheet_row)""", r"""
meant AS (
  SELECT regexp_replace(lower(nfc_normalize(subject)), '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS folded,
         min(subject) AS meant
  FROM ids GROUP BY 1 HAVING count(*) = 1
)""")
