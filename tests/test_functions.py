"""Edge cases of the scalar expressions."""

import math

import pytest
from pyspark.sql import functions as F

from emoscope.functions import (
    first_number,
    is_plain_number,
    is_valid_video_time,
    quadrant,
    quadrant_label,
    regulation_profile,
    safe_corr,
    strip_ws,
    video_time_us,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_video_time_parsing(spark):
    values = ["0:0:6.04", "00:00:14.800000999", "00:00:06.200", "0:00:00.2030000", "00:00:06",
              "24:00:00.0", None, "", "00:60:00.1"]
    us = one_col(spark, values, video_time_us)
    ok = one_col(spark, values, is_valid_video_time)
    assert us[:4] == [6_040_000, 14_800_000, 6_200_000, 203_000]
    assert ok == [True, True, True, True, False, False, False, False, False]


def test_plain_number(spark):
    values = ["0.5", " 0.25 ", "-1", "1e-3", "0,5", "fit_failed", "NaN", "1.", "\t2.0\t"]
    assert one_col(spark, values, is_plain_number) == [
        True, True, True, True, False, False, False, False, True]
    assert one_col(spark, ["\u00a03\u2003", "4\n", "5\n\n", "6 7", "", None], is_plain_number) == [
        True, True, True, False, False, False]


def test_quadrant_boundaries(spark):
    df = spark.createDataFrame(
        [(0.0, 0.5), (0.0, 0.25), (None, 0.9), (-0.5, None), (-0.1, 0.5), (-0.1, 0.49)],
        "v double, a double")
    got = [r[0] for r in df.select(quadrant("v", "a")).collect()]
    assert got == ["Q1", "Q4", "Q4", "Q4", "Q2", "Q3"]
    labels = [r[0] for r in df.select(quadrant_label("v", "a")).collect()]
    assert labels[0] == "Q1 (positivo-alto)" and labels[2] == "Q4 (positivo-baixo)"


def test_first_number_and_strip(spark):
    keys = ["Imagem_1", "Img 10", "12.jpg", " 7 ", "abc", "07"]
    assert one_col(spark, keys, first_number) == [1, 10, 12, 7, 0, 7]
    padded = [" 1 ", "2\t", " 3 ", "07", "a b"]
    assert one_col(spark, padded, strip_ws) == ["1", "2", "3", "07", "a b"]


def test_regulation_profile(spark):
    got = one_col(spark, [0.41, 0.4, 0.2, 0.21, None], regulation_profile, "double")
    assert got == ["High Suppression (Stoic)", "Moderate Regulation",
                   "Low Suppression (Expressive)", "Moderate Regulation",
                   "Low Suppression (Expressive)"]


def test_safe_corr_constant_over_partitions(spark):
    rows = [(g, float(i), 1.0 / 6.0) for g in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, x double, y double").repartition(7)
    got = {r["g"]: r["r"] for r in df.groupBy("g").agg(safe_corr("x", "y").alias("r")).collect()}
    assert all(v is None for v in got.values())
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (None, 1.0)], "x double, y double")
    r = df2.agg(safe_corr("x", "y")).first()[0]
    import numpy as np

    assert math.isclose(r, np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1], rel_tol=1e-12)
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(safe_corr("x", "y")).first()[0] is None


@pytest.mark.parametrize("text,expected", [("00:01:00.5", 60_500_000), ("1:2:3.4", 3_723_400_000)])
def test_video_time_fields(spark, text, expected):
    assert one_col(spark, [text], video_time_us) == [expected]
