"""Output order where a job promises one (the SQL comparisons ignore order)."""

from emoscope.plans import queries as q


def test_intended_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    scopes = [r.scope for r in q.athlete_report(spark, folder).collect()]
    numeric = [int(s) for s in scopes if s != "outside"]
    assert numeric == sorted(numeric)
    assert "outside" not in scopes or scopes[-1] == "outside"
    counts = [r.n_errors for r in q.error_counts(spark, folder).collect()]
    assert counts == sorted(counts, reverse=True)
    stimuli = [r.stimulus for r in q.norm_distance_by_stimulus(spark, folder).collect()]
    assert stimuli == sorted(stimuli)
    line = [(r.subject, r.upload_id, r.sheet_row) for r in q.subject_timeline(spark, folder).collect()]
    assert line == sorted(line)
    scores = [r.score for r in q.predicted_high_errors(spark, folder).collect()]
    present = [s for s in scores if s is not None]
    assert present == sorted(present, reverse=True) and scores[:len(present)] == present
