"""Plan shape of the relational jobs: native expressions only, pushed-down
filters and pruned columns on the frame scan, no single-task window over frames."""

import contextlib
import io

import pytest

from emoscope.operators import profiles
from emoscope.plans import queries as q
from emoscope.plans.study import Study


def scope_stats(spark, folder):
    """What the scope statistics job computes before it writes its files."""
    s = Study(spark, folder)
    return profiles.subject_scope_stats(s.tagged, s.ids)


RELATIONAL = [q.ingest_frames, q.compare_sources, scope_stats, q.emotion_range, q.source_agreement, q.stimulus_overview]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL)
def test_no_python_and_pruned_scan(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    formatted = buffer.getvalue()
    scans = [block for block in formatted.split("\n\n") if "face_frames" in block and "Scan" in block]
    assert scans
    for block in scans:
        assert "index_cell" not in block
        assert "PushedFilters" in block


def test_frames_never_in_one_partition_window(spark, data_dir):
    ids = q.subject_ids(spark, f"{data_dir}/sf0.001")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        ids.explain("formatted")
    windows = [block for block in buffer.getvalue().split("\n\n") if ") Window" in block]
    assert windows
    # Names are ranked within their range of the alphabet; only the sizes of the ranges meet in one task.
    for block in windows:
        arguments = block[block.index("Arguments"):]
        assert "row_number()" not in arguments or "], [_part#" in arguments
