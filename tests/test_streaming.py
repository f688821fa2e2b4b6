"""Streaming ingest equals batch ingest, however the uploads arrive (contents made up)."""

import datetime

from emoscope.operators.compare import norm_distance_by_subject
from emoscope.plans.study import Study
from emoscope.streaming.ingest import StudyStream, run_to_end
from oracle import assert_same_rows
from study_tables import frame_row, golden_tables

SHEETS = ("face_frames", "self_reports", "image_norms")


def assert_caught_up(job, raw, spark):
    batch = Study(spark, raw=raw)
    assert_same_rows(job.frames().select(*batch.frames.columns), batch.frames.toPandas())
    assert_same_rows(job.cells(), batch.cells.toPandas())
    assert_same_rows(job.norm_distance(), norm_distance_by_subject(batch.compared, batch.ids).toPandas())


def test_late_rows_a_replaced_upload_and_a_replay(spark, tmp_path):
    refused = (20, "w2.xlsx", "T1", datetime.date(2025, 1, 2), datetime.datetime(2025, 1, 2), 10, ["Folha1"])
    # Only the truncated upload 10 knows D, who is gone once upload 11 replaces it.
    raw = golden_tables(spark, extra_uploads=[refused], extra_frames=[
        frame_row(20, 3, 7.0, "D", 0.1, 0.1, time_text="7"), frame_row(10, 4, 7.0, "D", 0.1, 0.1)])
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    raw.stimulus_windows.write.parquet(f"{folder}/stimulus_windows.parquet")
    raw.uploads.write.parquet(f"{folder}/uploads.parquet")

    def arrive(upload_id):
        for name in SHEETS:
            getattr(raw, name).where(f"upload_id = {upload_id}").write.mode("append").parquet(f"{folder}/{name}.parquet")
        raw.uploads.where(f"upload_id = {upload_id}").coalesce(1).write.parquet(f"{folder}/arrived/{upload_id}")

    arrive(10)
    job = StudyStream(spark, folder, state)
    job.start(f"{folder}/arrived/*").awaitTermination()
    assert "D" in {r.subject for r in job.cells().collect()}

    # The same object goes on with sheet rows that were not there when it was made.
    arrive(20)
    arrive(11)
    job.start(f"{folder}/arrived/*").awaitTermination()
    assert_caught_up(job, raw, spark)
    assert [r.upload_id for r in job.table("quarantine").collect()] == [20]

    # Without its progress folder the stream starts over, in other batches.
    again = StudyStream(spark, folder, state)
    query = again.start(f"{folder}/arrived/*", max_files_per_trigger=2, progress=str(tmp_path / "other"))
    query.awaitTermination()
    assert query.lastProgress is not None and again._history("upload_log").count() == 6
    assert_caught_up(again, raw, spark)


def test_files_that_wait_are_one_batch(spark, tmp_path):
    raw = golden_tables(spark)
    folder = str(tmp_path / "in")
    for name in (*SHEETS, "stimulus_windows"):
        getattr(raw, name).write.parquet(f"{folder}/{name}.parquet")
    raw.uploads.repartitionByRange(2, "upload_id").write.parquet(f"{folder}/uploads.parquet")
    job = run_to_end(spark, folder, str(tmp_path / "state"))
    log = job._history("upload_log")
    assert (log.count(), log.select("version").distinct().count()) == (2, 1)
    assert_caught_up(job, raw, spark)


def test_frames_are_cleaned_once_for_the_table_and_the_sums(spark, tmp_path):
    raw = golden_tables(spark)
    for name in ("uploads", *SHEETS, "stimulus_windows"):
        getattr(raw, name).write.parquet(f"{tmp_path}/{name}.parquet")
    from_stored_rows = {}

    def keep(name, rows):
        plan = rows._jdf.queryExecution().withCachedData().toString()
        from_stored_rows[name] = "InMemoryRelation" in plan
        return rows

    job = StudyStream(spark, str(tmp_path), str(tmp_path / "state"))
    job.contributions(raw.uploads, 10, 11, keep)
    assert from_stored_rows["frames"] and from_stored_rows["cell_parts"]
