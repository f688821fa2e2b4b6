"""Ingest of uploaded workbooks: which uploads count, which are refused, and
the typed clean tables built from the rows of the accepted ones.

Scale notes
-----------
* ``uploads`` has one row per file. Choosing the current upload of a workbook
  is a hash aggregate (``max_by`` over ``(uploaded_at, upload_id)``) with a
  map-side partial step, so a workbook uploaded many times costs nothing extra.
* Rejection needs one pass over the frame rows, but only the rare bad rows
  survive the filter before the per-upload aggregate; its result has one row
  per refused upload.
* The accepted-upload list is joined to the frame rows with a semi join; the
  adaptive planner broadcasts it when its measured size allows and falls back
  to a shuffle join otherwise, so no size is assumed.
* Repeated deliveries of a sheet row (exact copies, rare) are removed with
  one shuffle on
  ``(upload_id, sheet_row)`` and the first row per key. No map-side partial
  de-duplication is attempted, because copies almost never meet in one task;
  keys are near-unique, so the shuffle is balanced however large an upload.
  Cells are parsed after that shuffle, in every reduce task. The number of
  these tasks grows with the frame rows, so what one of them sorts does not.
  The number is given whatever the session's own is: adaptive execution would
  join smaller ones by their compressed size, which says little about the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emoscope.functions.expressions import (
    FIT_FAILED,
    MEASURES,
    NUMBER_PATTERN,
    TIME_PATTERN,
    VALID_TIME_PATTERN,
    WHITESPACE_CHARS,
    contains_fit_failed,
    is_plain_number,
    is_valid_video_time,
    measure_value,
    strip_ws,
    video_time_us,
)

SURVEY_SHEET = "inqueritos"
NORMS_SHEET = "OASIS_ref"

# Frame rows that one task sorts to find copies, about 150 MB of text.
ROWS_PER_TASK = 500_000


def current_uploads(uploads: DataFrame) -> DataFrame:
    """One row per workbook name: the upload that counts and what it carries.

    The latest ``uploaded_at`` wins, a tie goes to the larger ``upload_id``;
    ``replaced`` counts the workbook's other uploads.
    """
    order = F.struct("uploaded_at", "upload_id")
    chosen = uploads.groupBy("workbook").agg(
        F.max_by(F.struct("upload_id", "uploaded_at", "sheets"), order).alias("c"),
        (F.count(F.lit(1)) - 1).cast("int").alias("replaced"),
    )
    return chosen.select(
        "workbook",
        F.col("c.upload_id").alias("upload_id"),
        F.col("c.uploaded_at").alias("uploaded_at"),
        "replaced",
        F.coalesce(F.array_contains("c.sheets", SURVEY_SHEET), F.lit(False)).alias("has_survey"),
        F.coalesce(F.array_contains("c.sheets", NORMS_SHEET), F.lit(False)).alias("has_norms"),
    )


def _bad_time() -> F.Column:
    return ~is_valid_video_time("video_time")


def _bad_measure() -> F.Column:
    terms = [F.col(m).isNotNull() & ~is_plain_number(m) for m in MEASURES]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def upload_rejections(current: DataFrame, face_frames: DataFrame) -> DataFrame:
    """Current uploads whose frame sheet is refused as a whole.

    Looks at data rows (sheet row 3 on) without a failed fit. A row is bad in
    time when its video time is missing or not ``H:M:S.F``; bad in measure when
    a present measure is not a plain decimal number. ``reason`` is ``time`` if
    any row is bad in time, else ``measure``; ``bad_rows`` counts distinct rows.
    """
    bad = (
        face_frames.filter((F.col("sheet_row") >= 3) & ~contains_fit_failed())
        .select("upload_id", "sheet_row",
                _bad_time().alias("bad_time"), _bad_measure().alias("bad_measure"))
        .filter(F.col("bad_time") | F.col("bad_measure"))
        .join(current.select("upload_id"), "upload_id", "left_semi")
    )
    per_upload = bad.groupBy("upload_id").agg(
        F.count_distinct("sheet_row").alias("bad_rows"),
        F.bool_or("bad_time").alias("any_time"),
    )
    return per_upload.join(current.select("upload_id", "workbook"), "upload_id").select(
        "upload_id",
        "workbook",
        F.when(F.col("any_time"), F.lit("time")).otherwise(F.lit("measure")).alias("reason"),
        "bad_rows",
    )


def accepted_uploads(current: DataFrame, rejections: DataFrame) -> DataFrame:
    """Current uploads not refused: the only uploads whose rows count."""
    return current.join(rejections.select("upload_id"), "upload_id", "left_anti")


def raw_frame_rows(face_frames: DataFrame, accepted: DataFrame) -> DataFrame:
    """Frame rows of accepted uploads that survive the loader's row filters.

    Sheet row 2 is always discarded; rows with a failed fit in any measure go.
    """
    return (
        face_frames.filter((F.col("sheet_row") > 2) & ~contains_fit_failed())
        .join(accepted.select("upload_id"), "upload_id", "left_semi")
    )


def clean_frames(face_frames: DataFrame, accepted: DataFrame) -> DataFrame:
    """Typed clean frames, one row per kept sheet row of an accepted upload.

    ``subject`` is the athlete name unchanged (NULL kept); ``t_us`` is the video
    time in microseconds; the nine measures are doubles, NULL where blank.
    """
    # De-duplicate the text rows first, then parse: the shuffle moves the same
    # bytes either way, and parsing then runs in every post-shuffle task.
    rows = raw_frame_rows(face_frames, accepted).select(
        "upload_id", "sheet_row", "athlete", "video_time", *MEASURES)
    keys = ["upload_id", "sheet_row"]
    tasks = max(math.ceil(face_frames.count() / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return first_per_key(rows.repartition(tasks, *keys), keys).select(
        F.col("upload_id").cast("long").alias("upload_id"),
        F.col("sheet_row").cast("int").alias("sheet_row"),
        F.col("athlete").alias("subject"),
        video_time_us("video_time").alias("t_us"),
        *[measure_value(m).alias(m) for m in MEASURES],
    )


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies."""
    w = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def clean_survey(self_reports: DataFrame, accepted: DataFrame) -> DataFrame:
    """Survey rows of accepted uploads, renamed, with extra columns kept."""
    rows = self_reports.join(accepted.select("upload_id"), "upload_id", "left_semi")
    return rows.dropDuplicates(["upload_id", "sheet_row"]).select(
        F.col("upload_id").cast("long").alias("upload_id"),
        F.col("sheet_row").cast("int").alias("sheet_row"),
        F.col("athlete").alias("subject"),
        F.col("image").cast("int").alias("stimulus"),
        F.col("valence_normalized").cast("double").alias("valence_survey"),
        F.col("arousal_normalized").cast("double").alias("arousal_survey"),
        F.col("valence_raw").cast("int").alias("valence_raw"),
        F.col("arousal_raw").cast("int").alias("arousal_raw"),
        F.col("comment"),
    )


def normalize_norms(norms: DataFrame) -> DataFrame:
    """Rescale 1..7 normative ratings: valence to -1..1, arousal to 0..1 (unclamped)."""
    return norms.withColumns({
        "valence_norm": (F.col("valence_norm") - 4) / 3,
        "arousal_norm": (F.col("arousal_norm") - 1) / 6,
    })


def clean_norms(image_norms: DataFrame, accepted: DataFrame) -> DataFrame:
    """Distinct rescaled norm ratings keyed by the stripped image key.

    Every workbook repeats the ratings, so distinct rows collapse the copies;
    the result has one row per distinct (key, valence, arousal).
    """
    rows = (
        image_norms.filter(F.col("image_key").isNotNull())
        .join(accepted.select("upload_id"), "upload_id", "left_semi")
        .select(
            strip_ws("image_key").alias("stimulus_key"),
            F.col("valence_norm").cast("double").alias("valence_norm"),
            F.col("arousal_norm").cast("double").alias("arousal_norm"),
        )
    )
    return normalize_norms(rows).distinct()


def image_numbers(image_norms: DataFrame, accepted: DataFrame) -> DataFrame:
    """Distinct raw image keys of accepted uploads with the number they carry."""
    from emoscope.functions.expressions import first_number

    keys = (
        image_norms.filter(F.col("image_key").isNotNull())
        .join(accepted.select("upload_id"), "upload_id", "left_semi")
        .select("image_key").distinct()
    )
    return keys.select("image_key", first_number("image_key").alias("image_number"))


def frame_quality(current: DataFrame, face_frames: DataFrame, rejections: DataFrame,
                  windows: DataFrame) -> DataFrame:
    """Per current upload, what ingest does to its frame rows.

    One aggregate per upload over the distinct sheet rows; the in-window test
    joins the parsed time to the schedule with the same bucketed range join as
    frame tagging.
    """
    from emoscope.operators.align import window_of

    rows = face_frames.join(current.select("upload_id"), "upload_id", "left_semi")
    failed = contains_fit_failed()
    data = F.col("sheet_row") >= 3
    remaining = data & ~failed
    blanks = sum(F.col(m).isNull().cast("long") for m in MEASURES)
    # Copies of a row are equal, so any of them gives its flags; only numbers are shuffled.
    flags = {
        "is_failed": data & failed,
        "is_remaining": remaining,
        "blank_cells": F.when(remaining, blanks).otherwise(F.lit(0)),
        "is_unnamed": remaining & F.col("athlete").isNull(),
        "t_us": F.when(remaining, video_time_us("video_time")),
    }
    marked = rows.select("upload_id", "sheet_row", *[c.alias(n) for n, c in flags.items()]).groupBy(
        "upload_id", "sheet_row").agg(F.count(F.lit(1)).alias("copies"), *[F.max(n).alias(n) for n in flags])
    tagged = window_of(marked, windows)
    per_upload = tagged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.max((F.col("sheet_row") == 2).cast("int")).alias("dropped_first"),
        F.sum(F.col("is_failed").cast("long")).alias("failed_fit"),
        F.sum("blank_cells").cast("long").alias("blank_cells"),
        F.sum(F.col("is_unnamed").cast("long")).alias("unnamed"),
        F.sum((F.col("is_remaining") & F.col("stimulus").isNotNull()).cast("long")).alias("in_window"),
    )
    rej = rejections.select("upload_id", F.lit(True).alias("rejected"))
    return (
        per_upload.join(current.select("upload_id", "workbook"), "upload_id")
        .join(rej, "upload_id", "left")
        .select(
            "upload_id", "workbook", "sheet_rows", "repeated_rows",
            F.coalesce("dropped_first", F.lit(0)).alias("dropped_first"),
            "failed_fit", "blank_cells", "unnamed",
            F.when(F.col("rejected").isNotNull(), F.lit(0).cast("long"))
            .otherwise(F.col("in_window")).alias("in_window"),
            F.coalesce("rejected", F.lit(False)).alias("rejected"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the ingest tables. The CTEs are shared by the
# reference SQL of every derived query, which appends its own final SELECT.

def _fit_failed_sql() -> str:
    return " OR ".join(f"coalesce(contains({m}, '{FIT_FAILED}'), false)" for m in MEASURES)


def _ws_sql() -> str:
    return " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE_CHARS)


def _strip_sql(col: str) -> str:
    return f"trim({col}, {_ws_sql()})"


_TIME_OK_SQL = (
    f"coalesce(regexp_matches(video_time, '{TIME_PATTERN}')"
    f" AND TRY_CAST(regexp_extract(video_time, '{TIME_PATTERN}', 1) AS INTEGER) <= 23"
    f" AND TRY_CAST(regexp_extract(video_time, '{TIME_PATTERN}', 2) AS INTEGER) <= 59"
    f" AND TRY_CAST(regexp_extract(video_time, '{TIME_PATTERN}', 3) AS INTEGER) <= 59, false)"
)

_TIME_US_SQL = (
    f"CAST(regexp_extract(video_time, '{TIME_PATTERN}', 1) AS BIGINT) * 3600000000"
    f" + CAST(regexp_extract(video_time, '{TIME_PATTERN}', 2) AS BIGINT) * 60000000"
    f" + CAST(regexp_extract(video_time, '{TIME_PATTERN}', 3) AS BIGINT) * 1000000"
    f" + CAST(rpad(substr(regexp_extract(video_time, '{TIME_PATTERN}', 4), 1, 6), 6, '0') AS BIGINT)"
)

_BAD_MEASURE_SQL = " OR ".join(
    f"({m} IS NOT NULL AND NOT regexp_matches({_strip_sql(m)}, '{NUMBER_PATTERN}'))"
    for m in MEASURES
)

# CTEs: cur (current uploads), rej (rejections), acc (accepted uploads),
# frames (clean frames), survey (clean survey), norms (clean norms).
INGEST_CTES_SQL = f"""
cur AS (
  SELECT workbook, upload_id, uploaded_at, replaced, has_survey, has_norms FROM (
    SELECT workbook, upload_id, uploaded_at,
           CAST(count(*) OVER (PARTITION BY workbook) - 1 AS INTEGER) AS replaced,
           coalesce(list_contains(sheets, '{SURVEY_SHEET}'), false) AS has_survey,
           coalesce(list_contains(sheets, '{NORMS_SHEET}'), false) AS has_norms,
           row_number() OVER (PARTITION BY workbook
                              ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM uploads) t WHERE rn = 1
),
ff AS (
  SELECT DISTINCT * FROM face_frames WHERE upload_id IN (SELECT upload_id FROM cur)
),
bad AS (
  SELECT upload_id, sheet_row, NOT {_TIME_OK_SQL} AS bad_time,
         ({_BAD_MEASURE_SQL}) AS bad_measure
  FROM ff WHERE sheet_row >= 3 AND NOT ({_fit_failed_sql()})
),
rej AS (
  SELECT b.upload_id, c.workbook,
         CASE WHEN bool_or(bad_time) THEN 'time' ELSE 'measure' END AS reason,
         count(DISTINCT sheet_row) AS bad_rows
  FROM bad b JOIN cur c USING (upload_id)
  WHERE bad_time OR bad_measure
  GROUP BY b.upload_id, c.workbook
),
acc AS (
  SELECT * FROM cur WHERE upload_id NOT IN (SELECT upload_id FROM rej)
),
frames AS (
  SELECT upload_id, sheet_row, athlete AS subject, {_TIME_US_SQL} AS t_us,
         {", ".join(f"TRY_CAST({_strip_sql(m)} AS DOUBLE) AS {m}" for m in MEASURES)}
  FROM ff
  WHERE upload_id IN (SELECT upload_id FROM acc) AND sheet_row > 2
    AND NOT ({_fit_failed_sql()})
),
survey AS (
  SELECT upload_id, sheet_row, athlete AS subject, CAST(image AS INTEGER) AS stimulus,
         valence_normalized AS valence_survey, arousal_normalized AS arousal_survey,
         valence_raw, arousal_raw, comment
  FROM (SELECT DISTINCT * FROM self_reports
        WHERE upload_id IN (SELECT upload_id FROM acc)) s
),
norms AS (
  SELECT DISTINCT {_strip_sql("image_key")} AS stimulus_key,
         (valence_norm - 4) / 3 AS valence_norm, (arousal_norm - 1) / 6 AS arousal_norm
  FROM image_norms
  WHERE image_key IS NOT NULL AND upload_id IN (SELECT upload_id FROM acc)
)"""

CURRENT_UPLOADS_SQL = f"WITH {INGEST_CTES_SQL}\nSELECT * FROM cur"
UPLOAD_REJECTIONS_SQL = f"WITH {INGEST_CTES_SQL}\nSELECT * FROM rej"
CLEAN_FRAMES_SQL = f"WITH {INGEST_CTES_SQL}\nSELECT * FROM frames"
CLEAN_SURVEY_SQL = f"WITH {INGEST_CTES_SQL}\nSELECT * FROM survey"
CLEAN_NORMS_SQL = f"WITH {INGEST_CTES_SQL}\nSELECT * FROM norms"
IMAGE_NUMBERS_SQL = f"""WITH {INGEST_CTES_SQL}
SELECT image_key,
       CASE WHEN regexp_matches(image_key, '[0-9]')
            THEN CAST(regexp_extract(image_key, '([0-9]+)', 1) AS BIGINT) ELSE 0 END
         AS image_number
FROM (SELECT DISTINCT image_key FROM image_norms
      WHERE image_key IS NOT NULL AND upload_id IN (SELECT upload_id FROM acc)) k"""
FRAME_QUALITY_SQL = f"""WITH {INGEST_CTES_SQL},
keyed AS (
  SELECT upload_id, sheet_row, count(*) AS copies, any_value(athlete) AS athlete,
         any_value(video_time) AS video_time,
         {", ".join(f"any_value({m}) AS {m}" for m in MEASURES)}
  FROM face_frames WHERE upload_id IN (SELECT upload_id FROM cur)
  GROUP BY upload_id, sheet_row
),
marked AS (
  SELECT upload_id, sheet_row, copies,
         sheet_row >= 3 AND ({_fit_failed_sql()}) AS is_failed,
         sheet_row >= 3 AND NOT ({_fit_failed_sql()}) AS is_remaining,
         {" + ".join(f"CAST({m} IS NULL AS BIGINT)" for m in MEASURES)} AS blanks,
         athlete IS NULL AS no_name,
         CASE WHEN {_TIME_OK_SQL} THEN {_TIME_US_SQL} END AS t_us
  FROM keyed
)
SELECT m.upload_id, c.workbook, count(*) AS sheet_rows, sum(copies - 1) AS repeated_rows,
       CAST(max(CASE WHEN sheet_row = 2 THEN 1 ELSE 0 END) AS INTEGER) AS dropped_first,
       count(*) FILTER (WHERE is_failed) AS failed_fit,
       CAST(coalesce(sum(blanks) FILTER (WHERE is_remaining), 0) AS BIGINT) AS blank_cells,
       count(*) FILTER (WHERE is_remaining AND no_name) AS unnamed,
       CASE WHEN m.upload_id IN (SELECT upload_id FROM rej) THEN 0
            ELSE count(*) FILTER (WHERE is_remaining AND EXISTS (
                   SELECT 1 FROM stimulus_windows w WHERE m.t_us BETWEEN w.start_us AND w.end_us))
       END AS in_window,
       m.upload_id IN (SELECT upload_id FROM rej) AS rejected
FROM marked m JOIN cur c USING (upload_id)
GROUP BY m.upload_id, c.workbook"""
