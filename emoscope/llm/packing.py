"""Packing documents into training sequences by sum of squares.

Sequences hold ``capacity`` tokens. A document goes, whole, to the open
sequence where the placement leaves the smallest sum, over all residual gaps,
of the squared number of open sequences with that gap. This keeps many
different gaps at hand, so that later documents find one that fits exactly.
Ties go to the tightest fit. Only documents longer than a sequence are cut.

The rule places documents one after another, so a task packs its share of the
corpus while it encodes it, with only the open sequences in memory. Sequences
that are still loosely filled when a task ends are given up, and their
documents, a small share, are packed again in a second pass over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts
from emoscope.llm.tokens import read_definition, word_tokenizer
from emoscope.session import materialize

#: A sequence with at most this share of free tokens is final when its task ends.
LOOSE_SHARE = 0.01
#: Sequences that a task of the second pass fills.
SEQUENCES_PER_TASK = 4096
ROWS_PER_BATCH = 2048

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
NAMES = [c.split()[0] for c in PIECES.split(", ")]


class SumOfSquares:
    """Open sequences by gap, and the rule that chooses among them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._count = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and the gap it had there."""
        gap = self._choose(length)
        if gap == self.capacity:
            sequence, self._made = self._made, self._made + 1
        else:
            sequence = self._open[gap].pop()
            self._count[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence)
            self._count[gap - length] += 1
        return sequence, gap

    def _choose(self, length: int) -> int:
        count, full = self._count, self.capacity
        gaps = np.flatnonzero(count[length:full]) + length
        new = 2 * count[full - length] + 1 if length < full else 0
        if not len(gaps):
            return full
        change = 2 * (count[gaps - length] - count[gaps]) + 2
        if gaps[0] == length:
            change[0] = 1 - 2 * count[length]
        best = int(change.argmin())
        return int(gaps[best]) if change[best] <= new else full

    def left_open(self) -> Iterator[tuple[int, int]]:
        """(sequence, gap) of the sequences that have room."""
        return ((s, gap) for gap, sequences in enumerate(self._open) for s in sequences)


def _pack(pieces: Iterable[tuple], capacity: int, first_id: int, loosest: int) -> Iterator[tuple]:
    """Pieces (doc_id, piece, start, length, ids) with sequence_id and offset.

    A sequence's pieces come out when it is full or at the end. Those of
    sequences with more than ``loosest`` tokens of room have neither.
    """
    packer, held = SumOfSquares(capacity), {}
    for piece in pieces:
        sequence, gap = packer.place(piece[3])
        placed = held.setdefault(sequence, [])
        placed.append((*piece, first_id + sequence, capacity - gap))
        if gap == piece[3]:
            yield from held.pop(sequence)
    for sequence, gap in packer.left_open():
        for row in held.pop(sequence):
            yield row if gap <= loosest else (*row[:5], None, None)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    batch: list[tuple] = []
    for row in rows:
        batch.append(row)
        if len(batch) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*batch), kinds)], NAMES)
            batch = []
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*batch), kinds)], NAMES)


def _first_id(second_pass: bool) -> int:
    """Sequence ids of a task start here; no two tasks share one."""
    return (2 * TaskContext.get().partitionId() + second_pass) << 32


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    ``tokenizer`` is a tokenizers JSON file whose tokens don't span white space;
    every document ends with ``end_id``, so a null or empty text is one token.
    A document longer than ``capacity`` is cut into pieces of that length and a
    rest. ``ids`` are little-endian unsigned 32-bit integers; the pieces of a
    sequence, in order of ``offset``, follow each other without gaps. Rows that
    repeat an id, or have none, are documents of their own.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, end = word_tokenizer(definition.value), end_id.to_bytes(4, "little")
        for batch, texts in rows_and_texts(batches):
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids = tokens + end
                for number, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    yield doc_id, number, start, len(part) // 4, part

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_pack(pieces(batches), capacity, _first_id(False), int(capacity * LOOSE_SHARE)))

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(r.values()) for b in batches for r in b.to_pylist())
        yield from _batches(_pack(rows, capacity, _first_id(True), capacity))

    packed = materialize(id_and_text(docs, id_col, text_col).mapInArrow(encode_and_pack, PIECES), "zstd")
    loose = packed.where("sequence_id IS NULL").select(*NAMES[:5])
    tokens = loose.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // (capacity * SEQUENCES_PER_TASK)
    # In a fixed order, so that a task that runs again packs its rows as before.
    again = loose.repartition(tasks, "doc_id", "piece").sortWithinPartitions(*NAMES[:5]).mapInArrow(pack_again, PIECES)
    return packed.where("sequence_id IS NOT NULL").unionByName(again)
