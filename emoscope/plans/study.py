"""The study's dataflow, built lazily from one folder of raw tables.

::

    uploads ─► current ─► rejections ─► accepted
    face_frames ─► frames ─► tagged ─┬► cells ─► paired ─► compared
                                     └► ids ──────────────┘
    self_reports ─► survey ─► paired          image_norms ─► norms ─► compared

Each attribute is a ``DataFrame`` built on first use. Only the quarantine
list of refused uploads is materialised eagerly (it is small and everything
depends on it); the rest runs when an action asks for it, and Spark reuses
identical exchanges inside one query.

A folder that a refresh has written (:mod:`emoscope.plans.refresh`) serves as
well. Its tables take the place of the attributes, so no job ingests the frames
again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emoscope.operators import align, compare, ingest
from emoscope.plans.refresh import KEPT, refreshed_tables
from emoscope.session import materialize
from emoscope.sources.tables import RawTables, read_study_tables

#: Attributes that go by another name than their written table.
ATTRIBUTES = {"current_uploads": "current", "upload_rejections": "rejections", "subject_ids": "ids"}


class Study:
    """Derived tables of one study input."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 raw: RawTables | None = None):
        self.spark = spark
        written = refreshed_tables(spark, folder) if raw is None else None
        if written:
            for name, table in written.items():
                setattr(self, ATTRIBUTES.get(name, name), table)
            kept = {name: spark.read.parquet(f"{folder}/{name}") for name in KEPT}
            raw = RawTables(**kept, face_frames=None, self_reports=None)
        self.raw = raw if raw is not None else read_study_tables(spark, folder)

    @cached_property
    def current(self) -> DataFrame:
        return ingest.current_uploads(self.raw.uploads)

    @cached_property
    def rejections(self) -> DataFrame:
        """The quarantine list, written once to the checkpoint folder.

        It has at most one row per upload, and every other table depends on
        it; materialising it keeps the refusal scan out of every later plan.
        """
        return materialize(ingest.upload_rejections(self.current, self.raw.face_frames))

    @cached_property
    def accepted(self) -> DataFrame:
        return ingest.accepted_uploads(self.current, self.rejections)

    @cached_property
    def frames(self) -> DataFrame:
        return ingest.clean_frames(self.raw.face_frames, self.accepted)

    @cached_property
    def survey(self) -> DataFrame:
        return ingest.clean_survey(self.raw.self_reports, self.accepted)

    @cached_property
    def norms(self) -> DataFrame:
        return ingest.clean_norms(self.raw.image_norms, self.accepted)

    @cached_property
    def tagged(self) -> DataFrame:
        return align.tag_frames(self.frames, self.raw.stimulus_windows)

    @cached_property
    def ids(self) -> DataFrame:
        return align.subject_ids(self.frames)

    @cached_property
    def cells(self) -> DataFrame:
        return align.stimulus_cells(self.tagged)

    @cached_property
    def paired(self) -> DataFrame:
        return compare.pair_survey(self.cells, self.survey)

    @cached_property
    def norm_compared(self) -> DataFrame:
        """Compared rows without the subject id, for jobs that do not show it."""
        return compare.norm_comparison(self.paired, self.norms)

    @cached_property
    def compared(self) -> DataFrame:
        return compare.compare_sources(self.paired, self.norms, self.ids)

    @cached_property
    def agreement(self) -> DataFrame:
        return compare.quadrant_agreement(self.paired)
