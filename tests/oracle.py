"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from emoscope.sources.tables import TABLES, table_path


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con.sql(sql).df()


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_plain(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((0, ""))
        elif isinstance(x, float):
            key.append((1, f"{x:.5e}" if x else "0"))
        elif isinstance(x, (int, datetime.datetime, datetime.date)):
            key.append((2, str(x).zfill(30)))
        else:
            key.append((3, str(x)))
    return key


def _close(x, y, rel):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel)
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns (by name, in order) and the same multiset of rows.

    Floats are compared with a relative tolerance, since summation order
    differs between engines.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)

    def rows(df):
        out = [tuple(_plain(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]
        return sorted(out, key=_sort_key)

    a, b = rows(got), rows(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b)
             if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
