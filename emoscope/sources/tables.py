"""Readers for the study's raw sheet-row tables.

Each uploaded workbook arrives as rows of three sheets, stored as Parquet
tables: ``uploads`` (one row per uploaded file), ``face_frames`` (frame sheet),
``self_reports`` (survey sheet), ``image_norms`` (normative ratings) and the
image schedule ``stimulus_windows``. Readers only declare scans; Catalyst
prunes columns and pushes filters into them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("uploads", "face_frames", "self_reports", "image_norms", "stimulus_windows")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``; accepts ``name.parquet`` or ``name/``."""
    single = os.path.join(folder, f"{name}.parquet")
    if os.path.exists(single) or "://" in folder:
        return single
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of the study; the two large ones are None if only their clean rows were kept."""

    uploads: DataFrame
    face_frames: DataFrame | None
    self_reports: DataFrame | None
    image_norms: DataFrame
    stimulus_windows: DataFrame


def read_study_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(*(read_table(spark, folder, t) for t in TABLES))
