"""Spark session defaults and reliable lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "emoscope", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Adaptive query execution picks broadcast joins from measured sizes at run
    time, coalesces small shuffle partitions and splits skewed ones; the study's
    tables are joined on few-valued keys (stimulus), so this matters.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session configuration. Only a local-mode session, whose executors
    share the driver's file system, falls back to a fresh temporary folder; on
    a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="emoscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: For every open ``temporary_tables``, the tables written since.
_MADE: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``materialize`` writes inside the block when it ends.

    Gives the list of their paths, the latest last; a path taken out of it stays.
    """
    made: list[str] = []
    _MADE.append(made)
    try:
        yield made
    finally:
        _MADE.remove(made)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read files, so a lost executor does not
    recompute the plan, and two branches of a later plan see the very same
    rows (for example a range partitioning whose sampled bounds must not
    change between them). The plan runs once, in the write job; the table is
    read back with column pruning and filter pushdown like any other.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    if _MADE:
        _MADE[-1].append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
