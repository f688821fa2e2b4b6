"""Queries over refreshed tables equal those over the raw ones, without reading frames' text again."""

import pytest
from pyspark.sql import functions as F

from emoscope.operators import ingest
from emoscope.plans import queries as q
from emoscope.plans.refresh import refresh_tables
from emoscope.sources.tables import read_study_tables
from oracle import assert_same_rows
from study_tables import frame_row, golden_tables


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    out = f"{tmp_path_factory.mktemp('refreshed')}/study"
    refresh_tables(read_study_tables(spark, f"{data_dir}/sf0.001"), out)
    return out


@pytest.mark.parametrize("job", [
    q.current_uploads, q.upload_rejections, q.image_numbers, q.subject_overview, q.stimulus_overview, q.subject_sessions])
def test_same_rows_as_from_raw_tables(spark, data_dir, refreshed, job):
    want = job(spark, f"{data_dir}/sf0.001")
    assert_same_rows(job(spark, refreshed).select(*want.columns), want.toPandas())


def test_only_the_table_that_is_asked_for_is_read(spark, refreshed):
    files = q.compare_sources(spark, refreshed).inputFiles()
    assert files and all("/compared/" in f for f in files)


def test_uploaded_rows_are_not_kept(spark, refreshed):
    with pytest.raises(ValueError, match="raw tables"):
        q.frame_quality(spark, refreshed)


def test_an_unfinished_refresh_does_not_count(spark, data_dir, tmp_path):
    raw = read_study_tables(spark, f"{data_dir}/sf0.001")
    raw.uploads.write.parquet(f"{tmp_path}/uploads")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        q.compare_sources(spark, str(tmp_path))


def test_more_frames_are_written_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    many = [frame_row(11, row, 7.0, "A", 0.1, 0.1) for row in range(100, 2100)]
    frames = refresh_tables(golden_tables(spark, extra_frames=many), str(tmp_path / "out"))["frames"]
    by_file = frames.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in by_file) == 2010 and max(r["count"] for r in by_file) < 200
