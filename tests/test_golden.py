"""The study dataflow on a small hand-built study with known results."""

import math
import re

import pytest
from pyspark.sql import functions as F

from emoscope.operators import align, compare, evaluate, ingest, profiles
from emoscope.plans.study import Study
from study_tables import frame_row, golden_tables


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, raw=golden_tables(spark))


def close(a, b, tol=1e-6):
    return a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_current_upload_replaces_earlier(study):
    cur = study.current.collect()
    assert [(r.workbook, r.upload_id, r.replaced) for r in cur] == [("w1.xlsx", 11, 1)]
    assert cur[0].has_survey and cur[0].has_norms


def test_more_frames_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100, raising=False)
    many = [frame_row(11, row, 7.0, "A", 0.1, 0.1) for row in range(100, 2100)]
    frames = Study(spark, raw=golden_tables(spark, extra_frames=many)).frames
    by_task = frames.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in by_task) == 2010 and max(r["count"] for r in by_task) < 200


def test_tagging_keeps_the_size_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    many = [frame_row(11, row, 7.0, "A", 0.1, 0.1) for row in range(100, 2100)]
    tagged = Study(spark, raw=golden_tables(spark, extra_frames=many)).tagged
    by_task = tagged.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in by_task) == 2010 and max(r["count"] for r in by_task) < 200


@pytest.mark.parametrize("job", [
    lambda frames, windows: frames,
    align.tag_frames,
    lambda frames, windows: profiles.emotion_range(align.tag_frames(frames, windows)),
])
def test_frame_rows_set_the_number_of_tasks_in_any_session(spark, study, monkeypatch, capsys, job):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 1)
    rows = study.raw.face_frames.count()
    accepted = study.accepted
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * rows))
    try:
        job(ingest.clean_frames(study.raw.face_frames, accepted), study.raw.stimulus_windows).explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert re.search(rf"hashpartitioning\(upload_id#\w+, sheet_row#\w+, {rows}\)", capsys.readouterr().out)


def test_clean_frames_drop_row_two_failed_fits_and_copies(study):
    frames = study.frames
    rows = frames.collect()
    assert all(r.upload_id == 11 and r.sheet_row > 2 for r in rows)
    # nine golden frames and one unnamed frame delivered twice
    assert len(rows) == 10
    assert frames.filter(F.col("subject").isNull()).count() == 1


def test_tagging_boundaries(study):
    got = {(r.subject, r.t_us): r.stimulus for r in study.tagged.collect() if r.subject}
    assert got[("A", 5_999_000)] is None
    assert got[("A", 6_000_000)] == 1
    assert got[("A", 14_800_000)] == 1
    assert got[("A", 14_801_000)] is None
    assert got[("B", 37_800_000)] == 2


def test_compared_rows(study):
    rows = {(r.subject, r.stimulus): r for r in study.compared.collect()}
    assert set(rows) == {("A", 1), ("A", 2), ("B", 1), ("B", 2), ("B", 3)}
    assert close(rows[("A", 2)].dist_measured_norm, 1.152443)
    assert close(rows[("B", 1)].dist_survey_norm, 1.118034)
    assert rows[("B", 3)].valence_norm is None and rows[("B", 3)].dist_measured_norm is None
    paired = {(r.subject, r.stimulus): r.distance for r in study.paired.collect()}
    assert close(paired[("B", 2)], 0.707107)


def test_per_subject_results(study):
    scope = {r.subject: r for r in profiles.subject_scope_stats(study.tagged, study.ids)
             .filter("scope = 'all'").collect()}
    assert close(scope["A"].valence, 0.25) and close(scope["A"].arousal, 0.375)
    assert close(scope["B"].valence, -0.083333) and close(scope["C"].valence, 0.5)
    prof = {r.subject: r for r in profiles.subject_profile(study.paired).collect()}
    assert close(prof["A"].valence, 0.125) and close(prof["A"].arousal, 0.3125)
    assert "C" not in prof
    reg = {r.subject: r for r in compare.regulation_index(study.paired).collect()}
    assert close(reg["A"]["index"], 0.0625) and reg["A"].profile.startswith("Low")
    assert close(reg["B"]["index"], 0.5) and reg["B"].profile.startswith("High")
    dist = {r.subject: r for r in compare.norm_distance_by_subject(study.compared, study.ids)
            .collect()}
    assert close(dist["A"].mean_dist_measured_norm, 0.826222)
    assert close(dist["B"].mean_dist_survey_norm, 0.559017)
    rate = {r.subject: r.rate for r in compare.agreement_rate(study.agreement, study.ids)
            .collect()}
    assert rate["A"] == 1.0 and close(rate["B"], 2 / 3)


def test_subject_ids_code_point_order(spark):
    names = ["b", "Á", "Z", "a10", "a2"]
    extra = [frame_row(11, 100 + i, 200.0, n, 0.1, 0.1) for i, n in enumerate(names)]
    s = Study(spark, raw=golden_tables(spark, extra_frames=extra))
    ids = {r.subject: r.subject_id for r in s.ids.collect()}
    ordered = sorted(ids, key=lambda n: ids[n])
    assert ordered == ["A", "B", "C", "Z", "a10", "a2", "b", "Á"]
    assert sorted(ids.values()) == list(range(1, 9))


def test_rejected_upload_is_kept_out(spark):
    import datetime

    bad_upload = (20, "w2.xlsx", "T1", datetime.date(2025, 1, 2),
                  datetime.datetime(2025, 1, 3), 10, ["Folha1"])
    extra = [frame_row(20, 3, 7.0, "D", 0.1, 0.1),
             frame_row(20, 4, 8.0, "D", 0.1, 0.1, time_text="00:00:08"),
             frame_row(20, 5, 9.0, "D", 0.1, 0.1, neutral="0,5")]
    s = Study(spark, raw=golden_tables(spark, extra_frames=extra, extra_uploads=[bad_upload]))
    rej = {r.upload_id: r for r in s.rejections.collect()}
    assert set(rej) == {20} and rej[20].reason == "time" and rej[20].bad_rows == 2
    assert s.frames.filter(F.col("subject") == "D").count() == 0


def test_emotion_profile_all_zero_stays_zero(spark):
    extra = [frame_row(11, 100, 200.0, "Z0", 0.1, 0.1, neutral="0.7")]
    s = Study(spark, raw=golden_tables(spark, extra_frames=extra))
    prof = {r.subject: r for r in profiles.emotion_profile(s.frames).collect()}
    assert prof["Z0"].happy == 0.0 and close(prof["Z0"].neutral, 0.7)
    share = {r.subject: r for r in profiles.expressive_share(s.frames).collect()}
    assert share["Z0"].is_neutral and share["Z0"].happy is None


def test_classification_report_and_auc(spark):
    rows = [(1, 0.9, 1), (0, 0.7, 1), (1, 0.7, 0), (1, 0.4, 0), (0, 0.1, 0)]
    scored = spark.createDataFrame(
        [("s", i, 1, i, lab, sc, pred) for i, (lab, sc, pred) in enumerate(rows)],
        "subject string, stimulus int, survey_upload_id long, survey_row int, label int, "
        "score double, prediction int")
    assert close(evaluate.roc_auc(scored).first().auc, 0.75)
    report = {r["class"]: r for r in evaluate.classification_report(scored).collect()}
    assert close(report["1"].precision, 0.5) and close(report["1"].recall, 1 / 3)
    assert close(report["accuracy"].f1, 0.4) and report["accuracy"].support == 5
    curve = evaluate.roc_curve(scored).orderBy("threshold", ascending=False).collect()
    assert curve[0].threshold == float("inf") and (curve[0].fpr, curve[0].tpr) == (0.0, 0.0)
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
