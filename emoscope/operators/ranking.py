"""Global ranks computed without moving all rows into one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in a single task.
Both helpers here instead cut the ordered domain into buckets, rank rows
inside each bucket in parallel, and add the number of rows of all earlier
buckets. The per-bucket count table is the only global state; its size is
bounded by the bucket count, so it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emoscope.session import materialize

_SIGN_BIT = -9223372036854775808


def _offsets(bucketed: DataFrame, bucket_col: str) -> DataFrame:
    counts = bucketed.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return counts.select(
        bucket_col,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )


def row_rank(df: DataFrame, order_col: str, rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order_col`` ascending to rows with distinct values.

    The rows are range-partitioned on ``order_col`` and checkpointed to the
    shared checkpoint folder, so the sampled partition bounds are fixed before
    the per-partition counts and the in-partition ranks are read from the same
    files. For distinct values the result equals a dense rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
    )
    offsets = _offsets(ranged, "_part")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset", "_total")
    )


def seeded_hash(seed: int, *cols) -> F.Column:
    """64-bit hash of the key columns under ``seed``: a stable pseudo-random order."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def hash_rank(df: DataFrame, key_cols: list[str], seed: int, rank_col: str = "rank",
              bits: int = 10) -> DataFrame:
    """Add a 0-based rank in pseudo-random order and the total row count.

    The order is by a seeded hash of ``key_cols`` (ties by the keys), so it is
    a function of the seed and the keys only. Buckets are the hash's top
    ``bits`` bits: the hash is uniform, so buckets are balanced and their
    bounds need no sampling. Adds ``rank_col`` and ``n_rows``.
    """
    h = seeded_hash(seed, *key_cols)
    bucket = F.shiftrightunsigned(h.bitwiseXOR(F.lit(_SIGN_BIT)), 64 - bits)
    hashed = df.withColumn("_h", h).withColumn("_bucket", bucket.cast("int"))
    offsets = _offsets(hashed, "_bucket")
    local = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_h", *key_cols)
    )
    return (
        hashed.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local") - 1).cast("long"))
        .withColumnRenamed("_total", "n_rows")
        .drop("_h", "_bucket", "_local", "_offset")
    )
