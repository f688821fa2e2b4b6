"""Clustering subjects in the valence-arousal plane, and cluster quality.

Scale notes
-----------
* k-means runs on MLlib; only the k centres reach the driver.
* The silhouette needs the mean distance from every point to every cluster,
  which is all pairs of points. Pairs are never emitted as rows: points are
  hashed into T tiles, every (tile i, tile j) group receives tile i's points as
  the left side and tile j's as the right side, and a vectorised NumPy task
  returns, per left point and right cluster, the distance sum and count. Each
  group holds at most two tiles, so memory per task is bounded by the tile
  size, and the total work is spread over T^2 tasks.
* The estimate scores a seeded sample of points against all members, so its
  cost grows linearly with the number of points.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.functions.expressions import quadrant
from emoscope.operators.ranking import seeded_hash

POINT = ["valence", "arousal"]
#: Grid steps in each direction for the silhouette estimate.
GRID = 100
#: Mean distance of two points of a round cloud, in units of the root of its summed variances.
SPREAD_TO_DISTANCE = math.sqrt(math.pi / 2)


def profile_points(profile: DataFrame) -> DataFrame:
    """Subject points with both coordinates present."""
    return profile.filter(F.col("valence").isNotNull() & F.col("arousal").isNotNull()).select(
        "subject", "valence", "arousal")


def quadrant_clusters(points: DataFrame) -> DataFrame:
    """Stand-in clustering: each subject's cluster is the quadrant of its point."""
    return points.withColumn("cluster", quadrant("valence", "arousal"))


def _nearest(centres: list[tuple[float, float]]) -> F.Column:
    """Index of the nearest centre (first on ties) as a column expression."""
    dists = [F.pow(F.col("valence") - F.lit(cv), 2) + F.pow(F.col("arousal") - F.lit(ca), 2)
             for cv, ca in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def cluster_subjects(points: DataFrame, k: int = 3, seed: int = 42,
                     max_refine: int = 50) -> DataFrame:
    """k-means clusters numbered 1..k by ascending centre valence, then arousal.

    MLlib finds the clustering; a few Lloyd steps then make sure every point
    sits with its nearest cluster mean (each step is one aggregate returning k
    centres). Returns subject, cluster, label ``Cluster n`` and the point.
    """
    if not 2 <= k <= 5:
        raise ValueError("k must lie in 2..5")
    if points.isEmpty():
        return points.select("subject", F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("string").alias("label"), *POINT)
    data = VectorAssembler(inputCols=POINT, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(data)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    pts = points.select("subject", *POINT).persist()
    for _ in range(max_refine):
        assigned = pts.withColumn("_c", _nearest(centres))
        means = assigned.groupBy("_c").agg(F.avg("valence").alias("v"),
                                           F.avg("arousal").alias("a")).collect()
        new = list(centres)
        for row in means:
            new[row["_c"]] = (row["v"], row["a"])
        if new == centres:
            break
        centres = new
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    number = F.lit(None).cast("int")
    for new_number, old in enumerate(order, start=1):
        number = F.when(F.col("_c") == old, F.lit(new_number)).otherwise(number)
    return pts.withColumn("_c", _nearest(centres)).select(
        "subject", number.alias("cluster"),
        F.concat(F.lit("Cluster "), number.cast("string")).alias("label"), *POINT)


def cluster_centroids(assigned: DataFrame) -> DataFrame:
    """Centre and size of each cluster."""
    return assigned.groupBy("cluster").agg(
        F.avg("valence").alias("valence"), F.avg("arousal").alias("arousal"),
        F.count(F.lit(1)).alias("n"))


_SUMS_SCHEMA = "subject string, cluster string, other string, dist_sum double, n long"


def _tile_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    left = pdf[pdf["_side"] == "L"]
    right = pdf[pdf["_side"] == "R"]
    if left.empty or right.empty:
        return pd.DataFrame(columns=["subject", "cluster", "other", "dist_sum", "n"])
    lx = left[["valence", "arousal"]].to_numpy(dtype=float)
    rx = right[["valence", "arousal"]].to_numpy(dtype=float)
    dist = np.sqrt(((lx[:, None, :] - rx[None, :, :]) ** 2).sum(axis=2))
    out = []
    rc = right["cluster"].to_numpy()
    for c in np.unique(rc):
        mask = rc == c
        out.append(pd.DataFrame({
            "subject": left["subject"].to_numpy(), "cluster": left["cluster"].to_numpy(),
            "other": c, "dist_sum": dist[:, mask].sum(axis=1), "n": int(mask.sum())}))
    return pd.concat(out, ignore_index=True)


def _distance_sums(left: DataFrame, right: DataFrame, tiles: int, seed: int) -> DataFrame:
    """Per left point and right cluster: sum of distances and member count."""
    def tiled(df, side):
        t = F.pmod(seeded_hash(seed, "subject"), F.lit(tiles)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("_o")
        base = df.select("subject", F.col("cluster").cast("string").alias("cluster"),
                         *POINT, t.alias("_t"), other)
        if side == "L":
            return base.select("subject", "cluster", *POINT, F.col("_t").alias("_i"),
                               F.col("_o").alias("_j"), F.lit("L").alias("_side"))
        return base.select("subject", "cluster", *POINT, F.col("_o").alias("_i"),
                           F.col("_t").alias("_j"), F.lit("R").alias("_side"))

    groups = tiled(left, "L").unionByName(tiled(right, "R"))
    sums = groups.groupBy("_i", "_j").applyInPandas(_tile_sums, _SUMS_SCHEMA)
    return sums.groupBy("subject", "cluster", "other").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))


def _scores(sums: DataFrame) -> DataFrame:
    """Silhouette s per left point from its per-cluster distance sums."""
    own = sums.filter(F.col("cluster") == F.col("other")).select(
        "subject", F.try_divide(F.col("dist_sum"), (F.col("n") - 1).cast("double")).alias("a"),
        F.col("n").alias("own_n"))
    near = sums.filter(F.col("cluster") != F.col("other")).groupBy("subject").agg(
        F.min(F.col("dist_sum") / F.col("n")).alias("b"))
    j = own.join(near, "subject", "left")
    s = F.when((F.col("own_n") <= 1) | (F.greatest("a", "b") == 0), F.lit(0.0)).otherwise(
        (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return j.select("subject", s.alias("s"))


def _tiles(n: int, tile_size: int) -> int:
    return max(1, math.ceil(n / tile_size))


def silhouette_score(assigned: DataFrame, tile_size: int = 2000, seed: int = 42) -> DataFrame:
    """Mean silhouette over all points with plain Euclidean distances.

    NULL with fewer than two clusters; a point alone in its cluster scores 0.
    """
    pts = assigned.select("subject", "cluster", *POINT).persist()
    n = pts.count()
    n_clusters = pts.select(F.count_distinct("cluster")).scalar()
    sums = _distance_sums(pts, pts, _tiles(n, tile_size), seed)
    scores = _scores(sums)
    return scores.agg(F.avg("s").alias("_s"), F.count(F.lit(1)).alias("_m")).select(
        F.when(n_clusters >= 2, F.col("_s")).alias("silhouette"),
        F.lit(n).cast("long").alias("n_subjects"), n_clusters.cast("long").alias("n_clusters"))


def silhouette_estimate(assigned: DataFrame) -> DataFrame:
    """Silhouette from a fine grid of the plane, for clusterings of any size.

    Each cluster's points are summed up by grid cell: how many, their mean and
    their spread. Every cell is then scored against all cells, with each cell's
    points at its mean, and within a cell at the mean distance that the spread
    implies. All subjects enter; the work beyond one aggregate depends on the
    number of occupied cells only, of which there are at most GRID x GRID for
    each cluster. Points that lie alone in their cells are scored exactly.
    """
    v, a = map(F.col, POINT)
    low_v, high_v, low_a, high_a, n, n_clusters = assigned.agg(
        F.min(v), F.max(v), F.min(a), F.max(a), F.count(F.lit(1)), F.count_distinct("cluster")).first()

    def step(value: F.Column, low: float, high: float) -> F.Column:
        return F.least(F.floor((value - low) / max((high - low) / GRID, 1e-12)), F.lit(GRID - 1))

    spread = F.coalesce(F.var_samp(v), F.lit(0.0)) + F.coalesce(F.var_samp(a), F.lit(0.0))
    cells = assigned.groupBy("cluster", step(v, low_v or 0.0, high_v or 0.0).alias("i"),
                             step(a, low_a or 0.0, high_a or 0.0).alias("j")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg(v).alias("v"), F.avg(a).alias("a"),
        F.sqrt(spread).alias("spread")).select("cluster", "n", "v", "a", "spread")
    table = cells.toPandas()
    number = {c: i for i, c in enumerate(table["cluster"].unique())}
    of_cluster = table["cluster"].map(number).to_numpy(int)
    members = np.zeros((len(table), len(number)))
    members[np.arange(len(table)), of_cluster] = table["n"]
    points, sizes = table[["v", "a"]].to_numpy(float), members.sum(axis=0)

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at:at + 256]
                own = some["cluster"].map(number).to_numpy(int)
                near = np.hypot(*(some[["v", "a"]].to_numpy(float)[:, None] - points).transpose(2, 0, 1)) @ members
                rows = np.arange(len(some))
                near[rows, own] += (some["n"] - 1) * some["spread"] * SPREAD_TO_DISTANCE
                inner = near[rows, own] / np.maximum(sizes[own] - 1, 1)
                near = near / sizes
                near[rows, own] = np.inf
                outer = near.min(axis=1)
                most = np.maximum(inner, outer)
                s = np.where((sizes[own] > 1) & (most > 0) & np.isfinite(most), (outer - inner) / np.where(most > 0, most, 1), 0)
                yield pd.DataFrame({"weighted": s * some["n"].to_numpy()})

    scores = cells.repartition(max(1, len(table) // 1024)).mapInPandas(score, "weighted double")
    return scores.agg(F.sum("weighted").alias("total")).select(
        F.when(F.lit(n_clusters >= 2), F.col("total") / max(n, 1)).alias("silhouette"),
        F.lit(n).cast("long").alias("n_subjects"), F.lit(n_clusters).cast("long").alias("n_clusters"),
        F.lit(n).cast("long").alias("sampled"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with quadrant stand-in clusters.

def _sql(final: str) -> str:
    from emoscope.operators.compare import study_sql

    return study_sql(final, """
points AS (
  SELECT subject, valence, arousal,
         CASE WHEN valence >= 0 AND arousal >= 0.5 THEN 'Q1'
              WHEN valence < 0 AND arousal >= 0.5 THEN 'Q2'
              WHEN valence < 0 AND arousal < 0.5 THEN 'Q3' ELSE 'Q4' END AS cluster
  FROM (SELECT subject, avg(valence) AS valence, avg(arousal) AS arousal
        FROM paired GROUP BY subject) p
  WHERE valence IS NOT NULL AND arousal IS NOT NULL
)""")


CLUSTER_CENTROIDS_SQL = _sql("""
SELECT cluster, avg(valence) AS valence, avg(arousal) AS arousal, count(*) AS n
FROM points GROUP BY cluster""")
SILHOUETTE_SCORE_SQL = _sql("""
SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM points) >= 2 THEN avg(s) END AS silhouette,
       count(*) AS n_subjects, (SELECT count(DISTINCT cluster) FROM points) AS n_clusters
FROM (
  SELECT p.subject,
         CASE WHEN o.a IS NULL OR greatest(o.a, nb.b) = 0 THEN 0.0
              ELSE (nb.b - o.a) / greatest(o.a, nb.b) END AS s
  FROM points p
  LEFT JOIN (SELECT a.subject, avg(sqrt((a.valence - b.valence) ** 2
                                       + (a.arousal - b.arousal) ** 2)) AS a
             FROM points a JOIN points b ON a.cluster = b.cluster AND a.subject <> b.subject
             GROUP BY a.subject) o ON o.subject = p.subject
  LEFT JOIN (SELECT subject, min(d) AS b FROM (
               SELECT a.subject, b.cluster, avg(sqrt((a.valence - b.valence) ** 2
                                                    + (a.arousal - b.arousal) ** 2)) AS d
               FROM points a JOIN points b ON a.cluster <> b.cluster
               GROUP BY a.subject, b.cluster) x GROUP BY subject) nb ON nb.subject = p.subject
) per_point""")
