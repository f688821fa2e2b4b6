"""Jobs that hand their result on as CSV, read back."""

import csv
import glob

import pytest

from emoscope.plans import queries as q


def read_back(folder):
    """Header and rows of a CSV folder."""
    rows = []
    for path in sorted(glob.glob(f"{folder}/*.csv")):
        with open(path, encoding="utf-8", newline="") as f:
            header, *more = csv.reader(f)
            rows += more
    return header, rows


@pytest.mark.parametrize("job", [q.norm_distance_by_subject, q.norm_distance_by_stimulus, q.predicted_high_errors])
def test_result_and_file_agree(spark, data_dir, tmp_path, job):
    result = job(spark, f"{data_dir}/sf0.001", out=f"{tmp_path}/out")
    header, rows = read_back(f"{tmp_path}/out")
    assert header == result.columns
    assert sorted(r[0] for r in rows) == sorted("" if r[0] is None else str(r[0]) for r in result.collect())
    assert rows


def test_scope_files(spark, data_dir, tmp_path):
    result = q.subject_scope_stats(spark, f"{data_dir}/sf0.001", out=f"{tmp_path}/out").collect()
    for scope in {r.scope for r in result}:
        header, rows = read_back(f"{tmp_path}/out/means_{scope}")
        assert header == ["subject", "subject_id", "label", "valence", "arousal"]
        assert sorted(r[0] for r in rows) == sorted(r.subject for r in result if r.scope == scope)
        assert read_back(f"{tmp_path}/out/peaks_{scope}")[0][-2:] == ["peak_valence", "peak_arousal"]


def test_influence_follows_from_the_file(spark, data_dir, tmp_path):
    result = q.self_report_influence(spark, f"{data_dir}/sf0.001", out=f"{tmp_path}/out").collect()
    header, rows = read_back(f"{tmp_path}/out")
    for r in result:
        phi = [abs(float(row[header.index(f"phi_{r.feature}")])) for row in rows if row[0] == r.target]
        assert r.n_test == len(phi) and r.mean_impact == pytest.approx(sum(phi) / len(phi))
