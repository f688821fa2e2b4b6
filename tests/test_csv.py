import csv
import glob

from emoscope.functions.expressions import VALID_TIME_PATTERN
from emoscope.operators.profiles import export_scope_stats
from emoscope.plans import queries
from emoscope.sources.csv_sink import write_csv


def read(folder):
    rows = []
    for part in glob.glob(f"{folder}/part-*.csv"):
        with open(part, encoding="utf-8", newline="") as f:
            rows += list(csv.DictReader(f))
    return rows


def test_names_come_back_unchanged(spark, tmp_path):
    names = ["Ana", "Ana ", " Ana", 'Zoé "Zo", B.', "a\\b"]
    write_csv(spark.createDataFrame([(n,) for n in names], "subject string"), str(tmp_path / "out"))
    assert sorted(r["subject"] for r in read(tmp_path / "out")) == sorted(names)


def test_one_export_per_scope(spark, tmp_path):
    stats = spark.createDataFrame(
        [("Ana ", 1, "all", "All", 0.5, 0.25, 0.75, 1.0), ("Ana ", 1, "image 1", "Image 1", 0.1, 0.2, 0.3, 0.4)],
        "subject string, subject_id int, scope string, label string, valence double, arousal double, "
        "peak_valence double, peak_arousal double")
    folders = export_scope_stats(stats, str(tmp_path))
    assert {f.rsplit("/", 1)[1] for f in folders} == {"means_all", "peaks_all", "means_image_1", "peaks_image_1"}
    assert read(tmp_path / "peaks_image_1") == [
        {"subject": "Ana ", "subject_id": "1", "label": "Image 1", "peak_valence": "0.3", "peak_arousal": "0.4"}]


def test_time_that_ends_in_a_line_break_is_refused(spark):
    times = spark.createDataFrame([("00:00:01.5",), ("00:00:01.5\n",)], "t string")
    assert [r[0] for r in times.select(times.t.rlike(VALID_TIME_PATTERN)).collect()] == [True, False]


def test_teams_get_one_file_each(spark, data_dir, tmp_path):
    rows = queries.subject_overview_export(spark, f"{data_dir}/sf0.001", str(tmp_path / "out")).collect()
    found = [(f.parent.name.removeprefix("team="), r["subject"]) for f in (tmp_path / "out").glob("team=*/*.csv")
             for r in csv.DictReader(f.open(encoding="utf-8", newline=""))]
    assert rows and sorted(found) == sorted((r.team, r.subject) for r in rows)
    assert len(list((tmp_path / "out").glob("team=*/*.csv"))) == len({r.team for r in rows})
