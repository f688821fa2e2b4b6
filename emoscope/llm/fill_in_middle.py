"""Documents rearranged so that a model learns to fill in the middle.

A text is cut at two places between units, where a unit is a word with the white
space before it, or the white space at the end. To find the places, the text is
seen as blocks of fixed size. A Fenwick tree over the blocks holds how many units
end and how many characters start in them; descending it by halving steps finds
the block of a cut, and only that block is looked through for the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import WHITE_SPACE, id_and_text, rows_and_texts

BLOCK_BYTES = 1024
#: Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


class BlockTree:
    """Units and characters of a UTF-8 text, counted by block in a Fenwick tree."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        space = IS_SPACE[data]
        self._ends = ~space & np.r_[space[1:], True]
        if len(data):
            self._ends[-1] = True
        self._starts = data & 0xC0 != 0x80
        blocks = np.arange(0, len(data), BLOCK_BYTES)
        counts = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(data):
            counts[1:, 0] = np.add.reduceat(self._ends, blocks, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self._starts, blocks, dtype=np.int64)
        before, node = counts.cumsum(axis=0), np.arange(len(blocks) + 1)
        self.units, self.chars = before[-1].tolist()
        self._tree = (before - before[node & (node - 1)]).tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first ``units`` units."""
        if not units:
            return 0, 0
        block, rest, chars = 0, units, 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step:
            if block + step < len(self._tree) and self._tree[block + step][0] < rest:
                block += step
                rest -= self._tree[block][0]
                chars += self._tree[block][1]
            step >>= 1
        start = block * BLOCK_BYTES
        end = start + int(np.flatnonzero(self._ends[start:start + BLOCK_BYTES])[rest - 1]) + 1
        return end, chars + int(np.count_nonzero(self._starts[start:end]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, draws: list[int], percent: int, suffix_first_percent: int) -> tuple:
    """(units, form, characters of the prefix and of the middle, output) of one text."""
    data = text.encode("utf-8")
    tree = BlockTree(data)
    if not data or any(m in text for m in MARKS) or draws[2] % 100 >= percent:
        return tree.units, "plain", None, None, data
    first, last = sorted(d % (tree.units + 1) for d in draws[:2])
    (a, a_chars), (b, b_chars) = tree.cut(first), tree.cut(last)
    p, s, m = (mark.encode("utf-8") for mark in MARKS)
    if draws[3] % 100 < suffix_first_percent:
        form, output = "spm", b"".join([s, data[b:], p, data[:a], m, data[a:b]])
    else:
        form, output = "psm", b"".join([p, data[:a], s, data[b:], m, data[a:b]])
    return tree.units, form, a_chars, b_chars - a_chars, output


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    ``percent`` of the documents are cut into prefix, middle and suffix; of these,
    ``suffix_first_percent`` come out in the order suffix, prefix, middle (form
    ``spm``) and the others as prefix, suffix, middle (``psm``), each part behind
    its mark. Other texts, empty ones and those that hold a mark stay as they are
    (``plain``, no counts). A null text is empty. What happens to a row depends
    on the seed, its id and its text alone, so rows that repeat an id and a text
    come out alike, and so do rows without an id.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in rows_and_texts(batches):
            n, forms, prefixes, middles, outputs = zip(*[
                rearrange(text, _draws(seed, doc_id), percent, suffix_first_percent)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), texts)])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(n, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        each, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> F.Column:
    """The text that a row of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in MARKS))
    whole = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return F.when(F.col(form) == "psm", F.concat(*[parts[i] for i in whole["psm"]])).when(
        F.col(form) == "spm", F.concat(*[parts[i] for i in whole["spm"]])).otherwise(F.col(output))
