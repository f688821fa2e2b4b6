"""Continuous ingest of uploaded workbooks with Structured Streaming.

Uploads arrive as files of upload rows; an upload's sheet rows are in the sheet
tables by the time its own row arrives. All files that wait go into one micro-batch, so
catching up costs one pass over the sheet tables however many files there are. Each
micro-batch (``foreachBatch``):

1. opens the sheet tables and ingests only the batch's uploads (the range of their
   ids is pushed into the scans, so Parquet skips other row groups);
2. appends what each upload contributes: the upload row, its refusal (if any), its
   clean frames, partial sums per athlete and image, and its survey and norm rows
   (refusals and frame counts are taken from the written tables, not computed again);
3. appends the new cells of the athletes it touched: those in the new uploads, and
   in uploads of the same workbooks, which may count no longer.

Nothing is ever replaced in place. Rows carry the ``version`` that their batch
wrote, and a log, written last, names the version that counts for each upload or
athlete. A batch that is stopped leaves rows that no log names, and one that is
repeated, in whatever grouping, supersedes its own earlier rows: no upload is lost
or counted twice, and readers always find a complete table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emoscope.functions.expressions import strip_ws
from emoscope.operators import align, compare, ingest
from emoscope.operators.ranking import row_rank
from emoscope.session import checkpoint_dir, materialize
from emoscope.sources.tables import read_table, table_path


def stream_path(folder: str, name: str) -> str:
    """Streaming source path of table ``name``: its folder, or a glob naming only its file."""
    path = table_path(folder, name)
    if os.path.isfile(path) and path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


class StudyStream:
    """Incrementally maintained study tables under ``state``."""

    def __init__(self, spark: SparkSession, folder: str, state: str):
        self.spark = spark
        self.folder = folder
        self.state = state
        uploads = read_table(spark, folder, "uploads")
        self.upload_schema = uploads.schema
        parts = self.contributions(uploads.limit(0), 0, 0)
        self.schemas = {name: df.schema for name, df in parts.items()} | {
            "upload_log": parts["uploads"].select("upload_id").schema,
            "cells": self._cells(parts["cell_parts"]).schema,
            "cells_log": parts["cell_parts"].select("subject").schema,
            "norm_distance_log": T.StructType([T.StructField("batch", T.LongType())])}

    # -- per-batch contributions ------------------------------------------------
    def contributions(self, new: DataFrame, first_id: int, last_id: int,
                      keep: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows) -> dict[str, DataFrame]:
        """What the uploads ``new``, with ids from ``first_id`` to ``last_id``, add to the study.

        Each table goes through ``keep``, which may write it and give back the written rows.
        """
        def rows(table: str) -> DataFrame:
            near = read_table(self.spark, self.folder, table).where(F.col("upload_id").between(first_id, last_id))
            return near.join(new.select("upload_id"), "upload_id", "left_semi")

        new = keep("uploads", new)
        frames_raw = rows("face_frames")
        rejected = keep("quarantine", ingest.upload_rejections(new, frames_raw))
        accepted = ingest.accepted_uploads(new, rejected)
        # Both the written frames and the sums need these rows. The sums depend on the order of rows,
        # which written files don't keep, so the rows stay on the executors' disks until both are done.
        computed = ingest.clean_frames(frames_raw, accepted).persist(StorageLevel.DISK_ONLY)
        frames = keep("frames", computed)
        tagged = align.tag_frames(computed, read_table(self.spark, self.folder, "stimulus_windows"))
        cell_parts = keep("cell_parts", (
            tagged.filter(F.col("subject").isNotNull() & F.col("stimulus").isNotNull())
            .groupBy("upload_id", "subject", "stimulus")
            .agg(F.sum("valence").alias("sum_v"), F.count("valence").alias("n_v"),
                 F.sum("arousal").alias("sum_a"), F.count("arousal").alias("n_a"))))
        computed.unpersist()
        subject_parts = (frames.filter(F.col("subject").isNotNull())
                         .groupBy("upload_id", "subject").agg(F.count(F.lit(1)).alias("n_frames")))
        norm_rows = ingest.normalize_norms(
            rows("image_norms").filter(F.col("image_key").isNotNull())
            .join(accepted.select("upload_id"), "upload_id", "left_semi")
            .select("upload_id", strip_ws("image_key").alias("stimulus_key"),
                    F.col("valence_norm").cast("double").alias("valence_norm"),
                    F.col("arousal_norm").cast("double").alias("arousal_norm"))).distinct()
        survey = ingest.clean_survey(rows("self_reports"), accepted)
        return {"uploads": new, "quarantine": rejected, "frames": frames,
                "cell_parts": cell_parts, "subject_parts": keep("subject_parts", subject_parts),
                "survey": keep("survey", survey), "norm_rows": keep("norm_rows", norm_rows)}

    def process_batch(self, uploads: DataFrame, batch_id: int) -> None:
        new = materialize(uploads.dropDuplicates(["upload_id"]))
        first_id, last_id = new.agg(F.min("upload_id"), F.max("upload_id")).first()
        if first_id is None:
            return
        # An upload's row is the first thing written, so even a stopped batch shows its version there.
        version = (self._history("uploads").agg(F.max("version")).first()[0] or 0) + 1

        def keep(name: str, rows: DataFrame) -> DataFrame:
            self._append(rows, name, version)
            return self._history(name).where(F.col("version") == version).drop("version")

        self.contributions(new, first_id, last_id, keep)
        self._append(new.select("upload_id"), "upload_log", version)
        self._publish(new, version, batch_id)

    # -- versioned tables --------------------------------------------------------
    def _append(self, df: DataFrame, name: str, version: int) -> None:
        df.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{self.state}/{name}")

    def _history(self, name: str) -> DataFrame:
        """All rows ever written to a table, with their version."""
        schema = T.StructType([*self.schemas[name].fields, T.StructField("version", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.state}/{name}")
        except AnalysisException:
            # Nothing written yet: the stream has not processed a batch.
            return self.spark.createDataFrame([], schema)

    def _latest(self, name: str, log: str, key: str) -> DataFrame:
        """The rows of the version that counts for their ``key``."""
        counts = self._history(log).groupBy(key).agg(F.max("version").alias("version"))
        return self._history(name).join(counts, [key, "version"], "left_semi").drop("version")

    def table(self, name: str) -> DataFrame:
        """What all processed uploads contributed to a table, replaced ones included."""
        return self._latest(name, "upload_log", "upload_id")

    def accepted(self) -> DataFrame:
        """Current uploads (latest per workbook) not refused."""
        current = ingest.current_uploads(self.table("uploads"))
        return ingest.accepted_uploads(current, self.table("quarantine"))

    def _counted(self, name: str) -> DataFrame:
        return self.table(name).join(self.accepted().select("upload_id"), "upload_id", "left_semi")

    def frames(self) -> DataFrame:
        return self._counted("frames")

    # -- published tables ------------------------------------------------------------
    @staticmethod
    def _cells(parts: DataFrame) -> DataFrame:
        sums = parts.groupBy("subject", "stimulus").agg(
            F.sum("sum_v").alias("sv"), F.sum("n_v").alias("nv"),
            F.sum("sum_a").alias("sa"), F.sum("n_a").alias("na"))
        return sums.select("subject", "stimulus", F.try_divide("sv", "nv").alias("valence"),
                           F.try_divide("sa", "na").alias("arousal"))

    def _publish(self, new: DataFrame, version: int, batch_id: int) -> None:
        """Write the cells of the athletes that ``new`` touches, and the distances."""
        books = new.select(F.col("workbook").alias("book")).distinct()
        uploads = self._history("uploads").join(books, F.col("workbook").eqNullSafe(F.col("book")), "left_semi")
        touched = materialize(self._history("cell_parts").join(
            uploads.select("upload_id"), "upload_id", "left_semi").select("subject").distinct())
        parts = self._counted("cell_parts").join(touched, "subject", "left_semi")
        self._append(self._cells(parts), "cells", version)
        self._append(touched, "cells_log", version)
        self._norm_distance().write.parquet(f"{self.state}/norm_distance/{version}")
        self._append(self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")), "norm_distance_log", version)

    def _norm_distance(self) -> DataFrame:
        names = self._counted("subject_parts").groupBy("subject").agg(
            F.sum("n_frames").alias("n_frames"))
        ids = row_rank(names, "subject", "subject_id").select(
            "subject", F.col("subject_id").cast("int"), "n_frames")
        norms = self._counted("norm_rows").select(
            "stimulus_key", "valence_norm", "arousal_norm").distinct()
        paired = compare.pair_survey(self.cells(), self._counted("survey"))
        return compare.norm_distance_by_subject(compare.norm_comparison(paired, norms), ids)

    def cells(self) -> DataFrame:
        """Mean valence and arousal per athlete and image over all uploads that count."""
        return self._latest("cells", "cells_log", "subject")

    def norm_distance(self) -> DataFrame:
        """Mean distances of face and self-report to the norm per athlete."""
        version = self._history("norm_distance_log").agg(F.max("version")).first()[0]
        if version is None:
            return self._norm_distance()
        return self.spark.read.parquet(f"{self.state}/norm_distance/{version}")

    # -- running -----------------------------------------------------------------------
    def start(self, uploads_path: str | None = None, max_files_per_trigger: int | None = None,
              available_now: bool = True, progress: str | None = None):
        """Start the stream over the upload files; returns the ``StreamingQuery``.

        A batch takes every file that waits, or at most ``max_files_per_trigger``.
        ``progress`` is the folder that remembers which files were processed. If
        it is lost, the stream starts over and ends with the same tables.
        """
        src = uploads_path or stream_path(self.folder, "uploads")
        reader = self.spark.readStream.schema(self.upload_schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(src).writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", progress or f"{self.state}/_stream_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="30 seconds")
        return writer.start()


def run_to_end(spark: SparkSession, folder: str, state: str | None = None,
               uploads_path: str | None = None) -> StudyStream:
    """Process every upload available now and return the stream's tables."""
    state = state or os.path.join(checkpoint_dir(spark), f"study-stream-{uuid.uuid4().hex}")
    job = StudyStream(spark, folder, state)
    query = job.start(uploads_path)
    query.awaitTermination()
    return job


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean frames of current, accepted uploads after the stream has caught up."""
    return run_to_end(spark, folder).frames().select(
        "upload_id", "sheet_row", "subject", "t_us", "neutral", "happy", "sad", "angry",
        "surprised", "scared", "disgusted", "valence", "arousal")


def streaming_stimulus_cells(spark: SparkSession, folder: str) -> DataFrame:
    return run_to_end(spark, folder).cells()


def streaming_norm_distance(spark: SparkSession, folder: str) -> DataFrame:
    return run_to_end(spark, folder).norm_distance()
