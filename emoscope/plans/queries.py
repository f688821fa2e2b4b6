"""Named queries of the study. Each takes ``(spark, folder)`` where ``folder``
holds the raw tables, or those of a finished refresh, and returns a lazy ``DataFrame``."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emoscope.operators import (
    classify,
    cluster,
    compare,
    evaluate,
    explain,
    ingest,
    models,
    profiles,
    sessions,
)
from emoscope.plans import refresh
from emoscope.plans.study import Study
from emoscope.session import checkpoint_dir, materialize
from emoscope.sources import workbooks
from emoscope.sources.csv_sink import write_csv
from emoscope.sources.tables import read_table
from emoscope.streaming import ingest as stream


def _export_folder(spark: SparkSession) -> str:
    """A new folder beside the checkpoints, for exports that name no other place."""
    return f"{checkpoint_dir(spark).rstrip('/')}/exports/{uuid.uuid4().hex}"


def _exported(rows: DataFrame, out: str | None) -> DataFrame:
    """``rows``, computed once and also written as CSV to ``out``."""
    rows = materialize(rows)
    write_csv(rows, out or _export_folder(rows.sparkSession))
    return rows


def current_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook name: the upload that counts (latest arrival, then larger id), how
    many uploads it replaced, and whether it carries survey and norm sheets.
    """
    return Study(spark, folder).current


def upload_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Current uploads whose frame sheet is refused as a whole (a malformed time or number
    cell), with the reason and the number of offending rows.
    """
    return Study(spark, folder).rejections


def ingest_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean frames of current, accepted uploads: sheet row 2 and failed fits dropped,
    repeated rows once, time in microseconds.
    """
    return Study(spark, folder).frames


def ingest_self_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows of current, accepted uploads, renamed, extra columns kept."""
    return Study(spark, folder).survey


def ingest_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Normative ratings of current, accepted uploads: stripped key, rescaled to the valence
    and arousal ranges, each distinct rating once.
    """
    return Study(spark, folder).norms


def image_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw image key with the first number it contains (0 if none)."""
    s = Study(spark, folder)
    return ingest.image_numbers(s.raw.image_norms, s.accepted)


def tag_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Clean frames tagged with the image on screen at their video time (NULL between images)."""
    return Study(spark, folder).tagged


def subject_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A stable 1-based id per athlete name in code-point order, with the name's frame count."""
    return Study(spark, folder).ids


def stimulus_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Mean measured valence and arousal per athlete and image, pooled across workbooks."""
    return Study(spark, folder).cells


def pair_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Cells joined to the athlete's own ratings of the same image, with squared gaps and
    distance.
    """
    return Study(spark, folder).paired


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Paired rows with the image's normative rating, distances of face and self-report to it,
    and the subject id.
    """
    return Study(spark, folder).compared


def norm_distance_by_subject(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per athlete: is the face or the self-report closer to the normative rating? Mean
    distances of both, also written as CSV to ``out``.
    """
    s = Study(spark, folder)
    return _exported(compare.norm_distance_by_subject(s.norm_compared, s.ids), out)


def norm_distance_by_stimulus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per image: mean distance of face and self-report to its normative rating, also written
    as CSV to ``out``.
    """
    distances = compare.norm_distance_by_stimulus(Study(spark, folder).norm_compared)
    return _exported(distances, out).orderBy("stimulus")


def quadrant_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measured and self-reported valence-arousal quadrant of each paired row and whether they
    agree.
    """
    return Study(spark, folder).agreement


def agreement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete: share of paired rows whose quadrants agree."""
    s = Study(spark, folder)
    return compare.agreement_rate(s.agreement, s.ids)


def quadrant_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of paired rows by measured quadrant against self-reported quadrant."""
    return compare.quadrant_crosstab(Study(spark, folder).agreement)


def source_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Long quadrant labels of the measured, survey and norm point of every compared row."""
    return compare.source_quadrants(Study(spark, folder).norm_compared)


def error_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per paired row and dimension: the measured-survey gap and whether it exceeds 0.3."""
    return compare.error_labels(Study(spark, folder).paired)


def discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Paired rows where face and self-report differ by more than 0.4 in valence or arousal."""
    return compare.discrepancies(Study(spark, folder).paired)


def stimulus_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Per image: mean, maximum and minimum of measured, survey and norm values."""
    return compare.stimulus_consensus(Study(spark, folder).norm_compared)


def consensus_long(spark: SparkSession, folder: str) -> DataFrame:
    """The per-image consensus in long form (image, statistic, dimension, source, value) for
    charts.
    """
    return compare.consensus_long(compare.stimulus_consensus(Study(spark, folder).norm_compared))


def sources_long(spark: SparkSession, folder: str) -> DataFrame:
    """Compared rows in long form: one value per row, dimension and source."""
    return compare.sources_long(Study(spark, folder).compared)


def regulation_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete: mean peak self-reported arousal minus mean peak measured arousal, with its
    profile.
    """
    return compare.regulation_index(Study(spark, folder).paired)


def aggregation_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well per-image means and peaks of face and survey track the norms: correlation and
    MAE per method.
    """
    return compare.aggregation_validation(Study(spark, folder).norm_compared)


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete and pair of sources: correlation (0 when undefined) and MAE for valence and
    arousal.
    """
    return compare.source_agreement(Study(spark, folder).norm_compared)


def emotion_range(spark: SparkSession, folder: str) -> DataFrame:
    """Spread (maximum minus minimum) of the nine measures per athlete and image."""
    return profiles.emotion_range(Study(spark, folder).tagged)


def subject_scope_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Frame-weighted mean and peak valence and arousal per athlete in every scope: all images,
    each image, outside.

    ``out`` gets a CSV of means and one of peaks for every scope.
    """
    s = Study(spark, folder)
    stats = materialize(profiles.subject_scope_stats(s.tagged, s.ids))
    profiles.export_scope_stats(stats, out or _export_folder(spark))
    return stats


def emotion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete over all frames: mean neutral score and the expressive emotions as shares of
    their sum.
    """
    return profiles.emotion_profile(Study(spark, folder).frames)


def expressive_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete: expressive emotion shares, flagged neutral when their sum is tiny."""
    return profiles.expressive_share(Study(spark, folder).frames)


def subject_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Valence and arousal of every named clean frame over video time, unsmoothed."""
    return profiles.subject_timeline(Study(spark, folder).tagged).orderBy(
        "subject", "upload_id", "sheet_row")


def subject_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete: mean of the paired cell means, the point clustering uses."""
    return profiles.subject_profile(Study(spark, folder).paired)


def athlete_report(spark: SparkSession, folder: str, subject: str | None = None,
                   subject_id: int | None = None) -> DataFrame:
    """Report of one athlete; without a choice, the athlete with id 1."""
    s = Study(spark, folder)
    if subject is None and subject_id is None:
        subject_id = 1
    return profiles.order_by_stimulus(
        profiles.athlete_report(s.tagged, s.ids, subject=subject, subject_id=subject_id))


def subject_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per athlete: frame means, agreement, regulation index and distances to the
    norms.
    """
    return _overview(Study(spark, folder))


def _overview(s: Study) -> DataFrame:
    return profiles.subject_overview(
        s.ids, profiles.subject_scope_stats(s.tagged, s.ids),
        compare.agreement_rate(s.agreement, s.ids), compare.regulation_index(s.paired),
        compare.norm_distance_by_subject(s.norm_compared, s.ids))


def stimulus_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scheduled image: athletes reached, mean values, agreement and distances to
    the norm.
    """
    s = Study(spark, folder)
    return profiles.stimulus_overview(s.raw.stimulus_windows, s.cells, s.paired, s.norm_compared,
                                      s.agreement)


def frame_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per current upload: what ingest does to its frame rows (copies, first row, failed fits,
    blanks, unnamed, refusal, in-window frames).
    """
    s = Study(spark, folder)
    if s.raw.face_frames is None:
        raise ValueError("frame quality is about the uploaded rows; name the folder of the raw tables")
    return ingest.frame_quality(s.current, s.raw.face_frames, s.rejections,
                                s.raw.stimulus_windows)


def classification_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based scored rows against the valence error label, a stand-in for a classifier's
    output.
    """
    return evaluate.classification_scores(Study(spark, folder).paired)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.classification_scores(Study(spark, folder).paired)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions of the scored rows."""
    return evaluate.accuracy(_scored(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows counted by actual class and predicted class."""
    return evaluate.confusion_matrix(_scored(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy, macro and weighted averages."""
    return evaluate.classification_report(_scored(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points (false- and true-positive rates) at each distinct score threshold."""
    return evaluate.roc_curve(_scored(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the scored rows."""
    return evaluate.roc_auc(_scored(spark, folder))


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows whose prediction is wrong, with their keys."""
    return evaluate.misclassified_rows(_scored(spark, folder))


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Misclassified rows counted per athlete and per image."""
    counts = evaluate.error_counts(evaluate.misclassified_rows(_scored(spark, folder)))
    return counts.orderBy(F.desc("n_errors"), "by", "value")


def predicted_high_errors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows predicted as large-error cases, by descending score, also written as CSV to ``out``."""
    scored = materialize(_scored(spark, folder))
    evaluate.export_predicted_high_errors(scored, out or _export_folder(spark))
    return evaluate.predicted_high_errors(scored)


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Misclassification rate per athlete and per image."""
    return evaluate.error_rate(_scored(spark, folder))


def error_rate_by_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    """Misclassification rate by the normative quadrant of the image shown."""
    s = Study(spark, folder)
    return evaluate.error_rate_by_quadrant(evaluate.classification_scores(s.paired), s.norms)


def error_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete: misclassification rate in each normative quadrant."""
    s = Study(spark, folder)
    return evaluate.error_matrix(evaluate.classification_scores(s.paired), s.norms)


def _training(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows, written once to the checkpoint folder.

    Model jobs read these rows many times (splits, folds, every fit); the
    checkpoint runs the ingest pipeline once and cuts the lineage, so a lost
    executor re-reads files instead of re-running ingest.
    """
    return materialize(models.training_rows(Study(spark, folder).paired))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows split 80/20 into train and test, from a seed and the row key only."""
    return models.holdout_split(_training(spark, folder)).select(
        "survey_upload_id", "survey_row", "side")


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows assigned to ten folds, from a seed and the row key only."""
    return models.assign_folds(_training(spark, folder)).select(
        "survey_upload_id", "survey_row", "fold")


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of measured valence and arousal from the two self-report values."""
    return models.fit_linear(_training(spark, folder))


def ridge_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge fit (alpha 1) of measured valence and arousal from the two self-report values."""
    return models.fit_ridge(_training(spark, folder))


def baseline_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and fold: the mean of the other folds as prediction and its MAE."""
    return models.baseline_mae(models.assign_folds(_training(spark, folder)))


def _holdout(spark: SparkSession, folder: str, estimator: str) -> DataFrame:
    return models.holdout_predictions(_training(spark, folder), estimator)


def forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (100 trees) on the train side, predictions on the test side."""
    return _holdout(spark, folder, "forest")


def boosted_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient boosting (100 trees, depth 3, rate 0.1) on the train side, predictions on the
    test side.
    """
    return _holdout(spark, folder, "boosted")


def deep_boosted_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Deeper gradient boosting (100 trees, depth 6, rate 0.3), the study's default regressor."""
    return _holdout(spark, folder, "deep_boosted")


def neural_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Neural network (64 and 32 ReLU units) trained data-parallel, predictions on the test
    side.
    """
    return _holdout(spark, folder, "neural")


def kernel_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel support-vector regression (RBF, C 1, epsilon 0.1), predictions on the test side."""
    return _holdout(spark, folder, "kernel")


def regression_holdout_report(spark: SparkSession, folder: str,
                              estimator: str = "deep_boosted") -> DataFrame:
    """Holdout MAE and R squared of a regressor, with side sizes and the target range."""
    rows = _training(spark, folder)
    preds = models.holdout_predictions(rows, estimator)
    return models.regression_holdout_report(rows, preds, estimator)


def cross_validation_report(spark: SparkSession, folder: str,
                            estimator: str = "deep_boosted") -> DataFrame:
    """Ten-fold cross-validated MAE of a regressor against the mean-of-other-folds baseline."""
    return models.cross_validation_report(models.assign_folds(_training(spark, folder)),
                                          estimator)


def regression_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validation of every regressor for both targets on the same folds."""
    return models.regression_model_comparison(models.assign_folds(_training(spark, folder)))


def shapley_values(spark: SparkSession, folder: str, estimator: str = "forest") -> DataFrame:
    """Per test row: each self-report feature's contribution to a tree model's prediction."""
    return explain.shapley_values(_training(spark, folder), estimator).drop("subject", "stimulus", *models.FEATURES)


def self_report_influence(spark: SparkSession, folder: str, estimator: str = "deep_boosted",
                          out: str | None = None) -> DataFrame:
    """Which self-report value moves a regressor's predictions most, and in which direction.

    The contributions behind it, one row per target and test row with all train
    rows as background, are written as CSV to ``out``.
    """
    return explain.influence(_exported(
        explain.shapley_values(_training(spark, folder), estimator, background_size=None), out))


def agreement_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel classifier predicting quadrant agreement from the self-reports, scored on the
    test side.
    """
    s = Study(spark, folder)
    rows = materialize(classify.agreement_rows(s.paired, s.agreement))
    return classify.fit_agreement_classifier(rows)


def error_classifier(spark: SparkSession, folder: str, dimension: str = "valence",
                     threshold: float = 0.3) -> DataFrame:
    """Boosted-tree classifier predicting a large error in a dimension, test rows with
    probabilities.
    """
    s = Study(spark, folder)
    rows = materialize(classify.error_rows(s.paired, compare.error_labels(s.paired, threshold), dimension))
    return classify.fit_error_classifier(rows)


def classifier_reports(spark: SparkSession, folder: str, threshold: float = 0.3, out: str | None = None) -> DataFrame:
    """How well the study's three classifiers do on held-out rows.

    Every part of the error analysis behind it is written as CSV to a folder of its own in ``out``.
    """
    out, parts = out or _export_folder(spark), classifier_analysis(spark, folder, threshold)
    summary = materialize(parts.pop("summary"))
    for name, part in parts.items():
        write_csv(part, f"{out}/{name}")
    return summary


def classifier_analysis(spark: SparkSession, folder: str, threshold: float = 0.3) -> dict[str, DataFrame]:
    """The summary of the classifiers and the error analysis behind it, by name.

    For each model ``<model>_report``; for the error models also the ROC curve,
    the error rates and the rows predicted to have a large error, ready for
    ``write_csv``; for the agreement model its wrong rows and where they fall.
    """
    s = Study(spark, folder)
    paired, norms = materialize(s.paired), materialize(s.norms)
    labels = compare.error_labels(paired, threshold)
    out, summaries = {}, []
    for dimension in ("valence", "arousal"):
        rows = materialize(classify.error_rows(paired, labels, dimension))
        scored, model = materialize(classify.fit_error_classifier(rows)), f"error_{dimension}"
        summaries.append(evaluate.classifier_summary(model, rows.count(), scored))
        out |= {f"{model}_report": evaluate.classification_report(scored),
                f"{model}_roc": evaluate.roc_curve(scored),
                f"{model}_rates": evaluate.error_rate(scored),
                f"{model}_rates_by_quadrant": evaluate.error_rate_by_quadrant(scored, norms),
                f"{model}_matrix": evaluate.error_matrix(scored, norms),
                f"{model}_predicted": evaluate.predicted_high_errors(scored)}
    rows = materialize(classify.agreement_rows(paired, compare.quadrant_agreement(paired)))
    scored = materialize(classify.fit_agreement_classifier(rows))
    wrong = scored.where("NOT correct")
    summaries.append(evaluate.classifier_summary("agreement", rows.count(), scored))
    return out | {"agreement_report": evaluate.classification_report(scored), "agreement_wrong": wrong,
                  "agreement_wrong_counts": evaluate.error_counts(wrong),
                  "summary": reduce(DataFrame.unionByName, summaries)}


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.profile_points(profiles.subject_profile(Study(spark, folder).paired))


def cluster_subjects(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """k-means clusters of athletes in the valence-arousal plane, numbered by centre."""
    return cluster.cluster_subjects(materialize(_points(spark, folder)), k)


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and size of each cluster (quadrant clusters as the stand-in clustering)."""
    return cluster.cluster_centroids(cluster.quadrant_clusters(_points(spark, folder)))


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of the athlete clustering with Euclidean distances."""
    return cluster.silhouette_score(cluster.quadrant_clusters(_points(spark, folder)))


def silhouette_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette estimated from a seeded sample of athletes, for very large clusterings."""
    return cluster.silhouette_estimate(cluster.quadrant_clusters(_points(spark, folder)))


def refresh_study_tables(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end batch refresh of every study table; returns the compared rows."""
    return refresh.refresh_study_tables(spark, folder)


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean frames after a stream of uploads has been processed, re-uploads retracted."""
    return stream.streaming_ingest(spark, folder)


def streaming_stimulus_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintained cells after the upload stream has caught up."""
    return stream.streaming_stimulus_cells(spark, folder)


def streaming_norm_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintained per-athlete norm distances after the upload stream has caught
    up.
    """
    return stream.streaming_norm_distance(spark, folder)


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files").withColumnRenamed("file_id", "upload_id")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Frame-sheet rows of every workbook file that can be read, cells as text."""
    return workbooks.face_frames(workbooks.sheet_rows(_workbook_files(spark, folder), workbooks.FRAMES_SHEET))


def workbook_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """From workbook files straight to the comparison of face, self-report and norm."""
    raw = workbooks.study_tables(_workbook_files(spark, folder), read_table(spark, folder, "stimulus_windows"))
    return Study(spark, raw=raw).compared


def subject_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each athlete over the season: means per session day and the change since the last one."""
    s = Study(spark, folder)
    return sessions.subject_sessions(s.tagged, s.raw.uploads, s.ids)


def unpaired_self_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Self-reports that no comparison uses, why, and the athlete probably meant."""
    s = Study(spark, folder)
    return sessions.unpaired_self_reports(s.survey, s.cells, s.ids)


def subject_overview_export(spark: SparkSession, folder: str, out: str | None = None,
                            mode: str = "error") -> DataFrame:
    """The athletes' overview by team, also written as one CSV file per team.

    The files go to ``out``, in a folder ``team=<code>`` each; by default to a new
    folder beside the checkpoints. With ``mode="overwrite"`` they replace an
    earlier export.
    """
    s = Study(spark, folder)
    members = sessions.team_members(s.frames, s.raw.uploads)
    overview = _overview(s)
    rows = materialize(members.join(overview, "subject").select(
        "team", *overview.columns))
    write_csv(rows.repartition("team"), out or _export_folder(spark), mode, partition_by="team")
    return rows


def model_quality_by_subject(spark: SparkSession, folder: str, estimator: str = "deep_boosted") -> DataFrame:
    """Holdout error of a regressor per athlete: whose self-reports predict their face worst."""
    s = Study(spark, folder)
    rows = materialize(models.training_rows(s.paired))
    return models.quality_by_subject(models.holdout_predictions(rows, estimator), s.ids).orderBy(
        "target", F.desc("mae"))
