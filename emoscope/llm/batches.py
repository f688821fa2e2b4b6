"""Small helpers for jobs that read text columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The white space that separates words here: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bytes of text that a task works on at a time.
CHARS_TOGETHER = 1 << 21


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns a text job reads, as ``doc_id`` and ``text``; a null text is empty.

    Taking them by name first keeps every other column, whatever it is called,
    out of the job and out of the scan.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def rows_and_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows of all batches with their ``text`` column as Python strings, some at a time.

    Each piece holds little more than CHARS_TOGETHER characters, whatever the
    size of the batches, so a task's memory doesn't depend on them.
    """
    for batch in batches:
        at = batch.schema.get_field_index("text")
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHARS_TOGETHER, side="right")))
            piece = batch.slice(start, stop - start)
            yield piece, piece.column(at).to_pylist()
            start = stop


def words(text: str) -> list[bytes]:
    """Words between white space, with A-Z in lower case and other letters as they are.

    ``bytes`` methods treat ASCII only, so accented capitals stay untouched.
    """
    return text.encode("utf-8", "surrogatepass").lower().split()
