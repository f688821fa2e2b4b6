"""Small raw study tables built by the tests. All names and values are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from emoscope.sources.tables import RawTables

UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("workbook", T.StringType()),
    T.StructField("team", T.StringType()), T.StructField("session_date", T.DateType()),
    T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("n_bytes", T.LongType()),
    T.StructField("sheets", T.ArrayType(T.StringType())),
])
FRAMES = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("sheet_row", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in (
        "index_cell", "video_time", "athlete", "neutral", "happy", "sad", "angry",
        "surprised", "scared", "disgusted", "valence", "arousal")])
SURVEY = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("sheet_row", T.IntegerType()),
    T.StructField("athlete", T.StringType()), T.StructField("image", T.IntegerType()),
    T.StructField("valence_normalized", T.DoubleType()),
    T.StructField("arousal_normalized", T.DoubleType()),
    T.StructField("valence_raw", T.IntegerType()), T.StructField("arousal_raw", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])
NORMS = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("sheet_row", T.IntegerType()),
    T.StructField("image_key", T.StringType()), T.StructField("valence_norm", T.DoubleType()),
    T.StructField("arousal_norm", T.DoubleType()),
])
WINDOWS = T.StructType([
    T.StructField("stimulus", T.IntegerType()), T.StructField("start_us", T.LongType()),
    T.StructField("end_us", T.LongType()), T.StructField("label", T.StringType()),
])

# The study's image schedule: starts in seconds; windows last 8.8 s, except
# images 5 and 11, which last 7.8 s.
STARTS = [6, 29, 52, 75, 98, 121, 144, 167, 190, 213, 237, 260]
SHORT = {5, 11}


def schedule_rows():
    rows = []
    for i, s in enumerate(STARTS, start=1):
        length = 7_800_000 if i in SHORT else 8_800_000
        rows.append((i, s * 1_000_000, s * 1_000_000 + length, f"Image {i}"))
    return rows


def _time(seconds: float) -> str:
    ms = round(seconds * 1000)
    return f"{ms // 3_600_000:02d}:{ms // 60_000 % 60:02d}:{ms // 1000 % 60:02d}.{ms % 1000:03d}"


def frame_row(upload, row, seconds, subject, valence, arousal, time_text=None, **measures):
    cells = {m: "0.0" for m in ("neutral", "happy", "sad", "angry", "surprised", "scared",
                                 "disgusted")}
    cells.update(measures)
    return (upload, row, str(row - 2), time_text or _time(seconds), subject,
            cells["neutral"], cells["happy"], cells["sad"], cells["angry"], cells["surprised"],
            cells["scared"], cells["disgusted"],
            None if valence is None else str(valence), None if arousal is None else str(arousal))


GOLDEN_FRAMES = [
    # subject, seconds, valence, arousal
    ("A", 5.999, 0.875, 0.875), ("A", 6.000, 0.25, 0.25), ("A", 14.800, 0.75, 0.75),
    ("A", 14.801, -0.875, 0.125), ("A", 29.000, -0.25, 0.125),
    ("B", 10.000, 0, 0.25), ("B", 37.800, -0.5, 0.5), ("B", 52.000, 0.25, 0),
    ("C", 7.000, 0.5, 0.5),
]
GOLDEN_SURVEY = [("A", 1, 1, 0.5), ("A", 2, -0.25, 0.25), ("A", 3, 0, 0.5),
                 ("B", 1, 0, 1), ("B", 2, -1, 1), ("B", 3, 0.25, 0.25)]
GOLDEN_NORMS = [(" 1 ", 7.0, 4.0), ("2", 1.0, 7.0)]


def golden_tables(spark, extra_frames=(), extra_uploads=(), replaced_copy=True) -> RawTables:
    """The golden study in raw sheet-row form, with odd rows around it.

    Upload 10 is a truncated earlier copy of workbook ``w1`` that upload 11
    replaces; sheet row 2 holds a real frame the loader drops; the last frame
    row is delivered twice; one row has a failed fit; one row is unnamed.
    """
    t0 = datetime.datetime(2025, 1, 1, 12, 0)
    uploads = [
        (11, "w1.xlsx", "T1", datetime.date(2025, 1, 1), t0 + datetime.timedelta(days=3), 100,
         ["Folha1", "inqueritos", "OASIS_ref"]),
    ]
    if replaced_copy:
        uploads.append((10, "w1.xlsx", "T1", datetime.date(2025, 1, 1), t0, 50,
                        ["Folha1", "inqueritos", "OASIS_ref"]))
    uploads.extend(extra_uploads)
    frames = [frame_row(11, 2, 6.5, "A", 0.99, 0.99)]
    row = 3
    for subject, sec, v, a in GOLDEN_FRAMES:
        frames.append(frame_row(11, row, sec, subject, v, a))
        row += 1
    frames.append(frame_row(11, row, 7.5, "A", 0.9, 0.9, happy="x FIT_FAILED"))
    row += 1
    frames.append(frame_row(11, row, 8.0, None, 0.9, 0.9))
    frames.append(frames[-1])
    if replaced_copy:
        frames.append(frame_row(10, 3, 6.0, "A", -0.99, -0.99))
    frames.extend(extra_frames)
    survey = [(11, i + 2, s, img, float(v), float(a), None, None, None)
              for i, (s, img, v, a) in enumerate(GOLDEN_SURVEY)]
    norms = [(11, i + 2, k, v, a) for i, (k, v, a) in enumerate(GOLDEN_NORMS)]
    if replaced_copy:
        survey.append((10, 2, "A", 1, -1.0, 0.0, None, None, None))
        norms.append((10, 2, "3", 4.0, 4.0))
    return RawTables(
        spark.createDataFrame(uploads, UPLOADS),
        spark.createDataFrame(frames, FRAMES),
        spark.createDataFrame(survey, SURVEY),
        spark.createDataFrame(norms, NORMS),
        spark.createDataFrame(schedule_rows(), WINDOWS),
    )
