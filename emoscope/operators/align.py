"""Aligning frames with the image schedule and numbering subjects.

Scale notes
-----------
* Tagging is a point-in-interval join. Each window is exploded into the
  one-second buckets it covers (about ten rows per window), frames get their
  bucket, and the join is an equi-join on the bucket plus the exact
  ``start <= t <= end`` test. The exploded schedule is tiny, so the planner
  broadcasts it and frames never shuffle; a schedule with more windows only
  adds rows to that small side.
* Cells are a grouped mean with a map-side partial aggregate: a subject that
  holds a large share of all frames is summed inside each task before the
  shuffle, which then carries one partial row per (task, subject, stimulus).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.operators.ranking import row_rank

SECOND_US = 1_000_000


def window_of(df: DataFrame, windows: DataFrame, time_col: str = "t_us",
              bucket_us: int = SECOND_US) -> DataFrame:
    """Add ``stimulus``: the window with ``start_us <= t <= end_us``, else NULL.

    Windows must not overlap; every input row is kept exactly once.
    """
    sched = windows.select(
        F.col("stimulus").cast("int").alias("_stimulus"),
        F.col("start_us").alias("_start"),
        F.col("end_us").alias("_end"),
        F.explode(F.sequence(F.floor(F.col("start_us") / bucket_us),
                             F.floor(F.col("end_us") / bucket_us))).alias("_wbucket"),
    )
    rows = df.withColumn("_fbucket", F.floor(F.col(time_col) / bucket_us))
    cond = (rows["_fbucket"] == sched["_wbucket"]) & rows[time_col].between(
        sched["_start"], sched["_end"])
    joined = rows.join(sched, cond, "left")
    return joined.drop("_fbucket", "_wbucket", "_start", "_end").withColumnRenamed(
        "_stimulus", "stimulus")


def tag_frames(frames: DataFrame, windows: DataFrame) -> DataFrame:
    """Clean frames with the stimulus shown at their video time (NULL outside)."""
    tagged = window_of(frames, windows)
    return tagged.select(
        "upload_id", "sheet_row", "subject", "t_us", "stimulus",
        "neutral", "happy", "sad", "angry", "surprised", "scared", "disgusted",
        "valence", "arousal",
    )


def subject_ids(frames: DataFrame) -> DataFrame:
    """A 1-based id per distinct non-NULL name in code-point order, with frame counts.

    Names are compared exactly. The names are first reduced to one row each
    (with a partial aggregate), then ranked with a distributed global rank.
    """
    names = (
        frames.filter(F.col("subject").isNotNull())
        .groupBy("subject").agg(F.count(F.lit(1)).alias("n_frames"))
    )
    ranked = row_rank(names, "subject", "subject_id")
    return ranked.select("subject", F.col("subject_id").cast("int"), "n_frames")


def stimulus_cells(tagged: DataFrame) -> DataFrame:
    """Mean valence and arousal per (subject, stimulus) over in-window frames."""
    return (
        tagged.filter(F.col("subject").isNotNull() & F.col("stimulus").isNotNull())
        .groupBy("subject", "stimulus")
        .agg(F.avg("valence").alias("valence"), F.avg("arousal").alias("arousal"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): CTEs appended after the ingest CTEs.

ALIGN_CTES_SQL = """
tagged AS (
  SELECT f.upload_id, f.sheet_row, f.subject, f.t_us, w.stimulus,
         f.neutral, f.happy, f.sad, f.angry, f.surprised, f.scared, f.disgusted,
         f.valence, f.arousal
  FROM frames f LEFT JOIN stimulus_windows w ON f.t_us BETWEEN w.start_us AND w.end_us
),
ids AS (
  SELECT subject, CAST(dense_rank() OVER (ORDER BY subject) AS INTEGER) AS subject_id,
         n_frames
  FROM (SELECT subject, count(*) AS n_frames FROM frames
        WHERE subject IS NOT NULL GROUP BY subject) s
),
cells AS (
  SELECT subject, stimulus, avg(valence) AS valence, avg(arousal) AS arousal
  FROM tagged WHERE subject IS NOT NULL AND stimulus IS NOT NULL
  GROUP BY subject, stimulus
)"""


def _align_sql(final: str) -> str:
    from emoscope.operators.ingest import INGEST_CTES_SQL

    return f"WITH {INGEST_CTES_SQL},{ALIGN_CTES_SQL}\n{final}"


TAG_FRAMES_SQL = _align_sql("SELECT * FROM tagged")
SUBJECT_IDS_SQL = _align_sql("SELECT * FROM ids")
STIMULUS_CELLS_SQL = _align_sql("SELECT * FROM cells")
