"""CSV export of result tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


#: White space around names is kept, and quotes are doubled, as spreadsheets read them.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "error", partition_by: str | None = None) -> str:
    """Write ``df`` as UTF-8 CSV with a header row; returns ``path``.

    Each task writes its own part file, so exporting a large table never funnels
    through one task. Readers take the folder as one table. ``partition_by``
    gives each value of a column a folder of its own. What is at ``path``
    already is only replaced with ``mode="overwrite"``.
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)
    return path


def scope_file_name(prefix: str, scope: str) -> str:
    """File name for a scope's export: lower case, white space as ``_``."""
    return f"{prefix}_{re.sub(r'\s+', '_', str(scope).strip().lower())}"
