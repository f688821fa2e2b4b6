"""Every query with reference SQL matches it on the smallest tables and the odd ones."""

import pytest

from emoscope.operators import align, cluster, compare, evaluate, ingest, models, profiles, sessions
from emoscope.plans import queries as q
from oracle import assert_same_rows, duck_result

CASES = {
    "current_uploads": ingest.CURRENT_UPLOADS_SQL,
    "upload_rejections": ingest.UPLOAD_REJECTIONS_SQL,
    "ingest_frames": ingest.CLEAN_FRAMES_SQL,
    "ingest_self_reports": ingest.CLEAN_SURVEY_SQL,
    "ingest_norms": ingest.CLEAN_NORMS_SQL,
    "image_numbers": ingest.IMAGE_NUMBERS_SQL,
    "frame_quality": ingest.FRAME_QUALITY_SQL,
    "tag_frames": align.TAG_FRAMES_SQL,
    "subject_ids": align.SUBJECT_IDS_SQL,
    "stimulus_cells": align.STIMULUS_CELLS_SQL,
    "linear_regression_fit": models.LINEAR_REGRESSION_FIT_SQL,
    "ridge_regression_fit": models.RIDGE_REGRESSION_FIT_SQL,
    "cluster_centroids": cluster.CLUSTER_CENTROIDS_SQL,
    "silhouette_score": cluster.SILHOUETTE_SCORE_SQL,
}
for module in (compare, profiles, evaluate, sessions):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_") and name != "COMPARE_CTES_SQL":
            CASES[name[:-4].lower()] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    assert_same_rows(getattr(q, name)(spark, path), duck_result(path, CASES[name]))
