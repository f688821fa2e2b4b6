"""End-to-end batch refresh of the study tables.

Each derived table is written, in dependency order, as its own Parquet table
under the output folder, and the next stage reads the written table instead
of recomputing its input. That cuts the lineage at every stage (a lost
executor re-reads files, it does not re-run ingest). A run writes to a new
folder; only with ``mode="overwrite"`` does it replace the tables of an earlier
or stopped run.

The folder can then stand for the raw tables in every named query: ``Study``
finds the written tables there and ingests nothing again. The small raw tables
that some queries read beside them are copied along.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from emoscope.operators import align, compare, ingest
from emoscope.session import checkpoint_dir
from emoscope.sources.tables import RawTables, read_study_tables

# Raw tables that are kept beside the derived ones; frames and survey rows are not.
KEPT = ["uploads", "image_norms", "stimulus_windows"]
# Written tables in dependency order.
STAGES = ["current_uploads", "upload_rejections", "frames", "survey", "norms", "tagged",
          "subject_ids", "cells", "paired", "compared"]


def _write(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_tables(raw: RawTables, out: str, mode: str = "error") -> dict[str, DataFrame]:
    """Rebuild every derived table under ``out``; returns them read back."""
    for name in KEPT:
        _write(getattr(raw, name), f"{out}/{name}", mode)
    t: dict[str, DataFrame] = {}
    t["current_uploads"] = _write(ingest.current_uploads(raw.uploads), f"{out}/current_uploads", mode)
    t["upload_rejections"] = _write(
        ingest.upload_rejections(t["current_uploads"], raw.face_frames),
        f"{out}/upload_rejections", mode)
    accepted = ingest.accepted_uploads(t["current_uploads"], t["upload_rejections"])
    t["frames"] = _write(ingest.clean_frames(raw.face_frames, accepted), f"{out}/frames", mode)
    t["survey"] = _write(ingest.clean_survey(raw.self_reports, accepted), f"{out}/survey", mode)
    t["norms"] = _write(ingest.clean_norms(raw.image_norms, accepted), f"{out}/norms", mode)
    t["tagged"] = _write(align.tag_frames(t["frames"], raw.stimulus_windows), f"{out}/tagged", mode)
    t["subject_ids"] = _write(align.subject_ids(t["frames"]), f"{out}/subject_ids", mode)
    t["cells"] = _write(align.stimulus_cells(t["tagged"]), f"{out}/cells", mode)
    t["paired"] = _write(compare.pair_survey(t["cells"], t["survey"]), f"{out}/paired", mode)
    t["compared"] = _write(
        compare.compare_sources(t["paired"], t["norms"], t["subject_ids"]), f"{out}/compared", mode)
    return t


def refreshed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The derived tables in ``folder``, or None if no refresh has been completed there."""
    last = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{STAGES[-1]}/_SUCCESS")
    if not last.getFileSystem(spark._jsc.hadoopConfiguration()).exists(last):
        return None
    return {name: spark.read.parquet(f"{folder}/{name}") for name in STAGES}


def default_output(spark: SparkSession, folder: str) -> str:
    """A new folder for the refreshed tables of ``folder`` inside the shared checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), f"study-tables-{tag}-{uuid.uuid4().hex}")


def refresh_study_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refresh all study tables of ``folder`` and return the compared rows."""
    tables = refresh_tables(read_study_tables(spark, folder), out or default_output(spark, folder))
    return tables["compared"]
