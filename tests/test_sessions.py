"""Athletes over the season and self-reports without frames (names and values made up)."""

import datetime
import unicodedata

from emoscope.operators import sessions

DAY = [datetime.date(2025, 1, d) for d in range(1, 5)]


def test_change_since_the_previous_session_day(spark):
    tagged = spark.createDataFrame(
        [(1, "Ana", 1, 0.5, 0.25), (2, "Ana", 2, 1.0, None), (3, "Ana", 1, 0.0, 0.5), (3, "Ana", None, 9.0, 9.0),
         (4, "Ana", 1, 9.0, 9.0), (1, None, 1, 9.0, 9.0)],
        "upload_id long, subject string, stimulus int, valence double, arousal double")
    uploads = spark.createDataFrame([(1, DAY[0]), (2, DAY[0]), (3, DAY[3]), (4, None)], "upload_id long, session_date date")
    ids = spark.createDataFrame([("Ana", 1)], "subject string, subject_id int")
    rows = sessions.subject_sessions(tagged, uploads, ids).orderBy("session_date").collect()
    assert [tuple(r) for r in rows] == [
        ("Ana", 1, DAY[0], 2, 0.75, 0.25, None, None, None),
        ("Ana", 1, DAY[3], 1, 0.0, 0.5, DAY[0], -0.75, 0.25)]


def test_reasons_and_suggestions(spark):
    known = ["Ana", "Zoé", "BEA", "bea"]
    ids = spark.createDataFrame([(n, i) for i, n in enumerate(known)], "subject string, subject_id int")
    cells = spark.createDataFrame([("Ana", 1)], "subject string, stimulus int")
    asked = [("Ana", 1), ("Ana", 2), (None, 1), ("ANA ", None), ("\tANA ", 1),
             (unicodedata.normalize("NFD", "zoé"), 1), ("Bea", 1), ("Eva", 1)]
    survey = spark.createDataFrame([(7, i, *a) for i, a in enumerate(asked)],
                                   "upload_id long, sheet_row int, subject string, stimulus int")
    rows = sessions.unpaired_self_reports(survey, cells, ids).collect()
    assert {r.survey_row: (r.reason, r.suggested_subject) for r in rows} == {
        1: ("no_frames", None), 2: ("blank", None), 3: ("blank", None), 4: ("unknown_subject", "Ana"),
        5: ("unknown_subject", "Zoé"), 6: ("unknown_subject", None), 7: ("unknown_subject", None)}
