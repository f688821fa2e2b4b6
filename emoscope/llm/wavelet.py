"""A token corpus on disk as wavelet matrices.

Texts are encoded in ascending order of their ids and stored in shards of about
``SHARD_TOKENS`` tokens. A shard is one row of a Parquet file: the documents it
holds, where each one ends, and the tokens as a wavelet matrix. That structure
keeps one bit plane for each bit of an id, most significant first; each plane
is ordered by the bits of the planes before it. With counts of ones before
every block, the same compressed bytes answer which token stands at a place,
how often a token occurs before it, and where its n-th occurrence is, without
unpacking the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts
from emoscope.llm.tokens import read_definition, word_tokenizer

SHARD_TOKENS = 1 << 18
#: Bits between two stored counts.
RANK_BITS = 512

SHARD_SCHEMA = ("part int, first long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                "planes array<binary>, zeros array<long>, ranks array<binary>")


class WaveletMatrix:
    """Rank and select over a sequence of small non-negative integers."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.zeros = list(zeros)
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        n = len(values)
        kind = np.uint16 if values.max(initial=0) < 1 << 16 else np.uint32
        values = values.astype(kind)
        planes, zeros, ranks = [], [], []
        for level in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            bits = values & kind(1 << level) != 0
            packed = np.packbits(bits)
            packed = np.r_[packed, np.zeros(-len(packed) % (RANK_BITS // 8), np.uint8)]
            ones = np.bitwise_count(packed).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
            planes.append(packed.tobytes())
            zeros.append(n - int(np.count_nonzero(bits)))
            ranks.append(np.r_[0, np.cumsum(ones)].astype("<u4").tobytes())
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(n, planes, zeros, ranks)

    def _ones_before(self, level: int, i: int) -> int:
        block, rest = divmod(i, RANK_BITS)
        start = block * RANK_BITS // 8
        part = np.unpackbits(self.planes[level][start:start + (rest + 7) // 8])[:rest]
        return int(self.ranks[level][block]) + int(part.sum())

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1

    def _find(self, level: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) ``bit`` of a plane."""
        ones = self.ranks[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * RANK_BITS - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        start = block * RANK_BITS // 8
        bits = np.unpackbits(self.planes[level][start:start + RANK_BITS // 8])
        return block * RANK_BITS + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def access(self, i: int) -> int:
        """The token at place ``i``."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._ones_before(level, i)
            value = value << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, token: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among the first ``i`` places lie after the last plane."""
        low, high, top = 0, i, len(self.planes) - 1
        if token >> (top + 1):
            return 0, 0
        for level in range(top + 1):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            if token >> (top - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, i: int) -> int:
        """How often ``token`` stands before place ``i``."""
        low, high = self._range(token, i)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Place of the k-th (from 0) occurrence of ``token``."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i, top = low + k, len(self.planes) - 1
        for level in range(top, -1, -1):
            bit = token >> (top - level) & 1
            i = self._find(level, bit, i - self.zeros[level] * bit)
        return i

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.n, kind)
        for shift, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            bits = np.unpackbits(plane, count=self.n).view(bool)
            before = np.empty_like(values)
            before[~bits] = values[:zeros]
            before[bits] = values[zeros:] | kind(1 << shift)
            values = before
        return values


def _shard(part: int, first: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    tokens = WaveletMatrix.build(np.frombuffer(b"".join(encoded), "<u4"))
    row = {
        "part": part, "first": first, "n_tokens": tokens.n, "doc_ids": doc_ids,
        "doc_ends": np.cumsum([len(e) // 4 for e in encoded]).tolist(),
        "planes": [p.tobytes() for p in tokens.planes], "zeros": tokens.zeros,
        "ranks": [r.tobytes() for r in tokens.ranks],
    }
    longs, blobs = pa.list_(pa.int64()), pa.list_(pa.binary())
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs),
        ("doc_ends", longs), ("planes", blobs), ("zeros", longs), ("ranks", blobs)]))


def write_corpus(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their shards to ``path``, a new folder that Spark can write.

    ``tokenizer`` is a tokenizers JSON file whose tokens don't span white space.
    Every document ends with ``end_id``, so a null or empty text is that one
    token. Documents are dealt out by ranges of their id; null ids come first
    and rows that repeat an id stand next to each other. Spark's writer commits
    the shards, so a lost executor leaves no half-written file behind.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(definition.value), end_id.to_bytes(4, "little")
        part, first, size, ids, encoded = TaskContext.get().partitionId(), 0, 0, [], []
        for batch, texts in rows_and_texts(batches):
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids.append(doc_id)
                encoded.append(tokens + end)
                size += len(encoded[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield _shard(part, first, ids, encoded)
                    first, size, ids, encoded = first + size, 0, [], []
        if ids:
            yield _shard(part, first, ids, encoded)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(each, SHARD_SCHEMA).write.parquet(path)


def _starts(shards: DataFrame) -> DataFrame:
    """Tokens before each part: one row for each task that wrote shards."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"], row["ranks"])


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the tokens of all documents before it; ``ids`` holds the
    document's token ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data, ends = _matrix(row).decode().astype("<u4").tobytes(), np.array(row["doc_ends"])
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(starts + row["first"]), pa.array(ends - starts),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], ["doc_id", "part", "within", "n_tokens", "ids"])

    found = shards.mapInArrow(each, "doc_id long, part int, within long, n_tokens long, ids binary")
    return found.join(F.broadcast(_starts(shards)), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, place) of every occurrence of ``token``; ``place`` counts from the document's start.

    Each shard answers from its bit planes; no text or token list is unpacked.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                matrix, ends = _matrix(row), np.array(row["doc_ends"])
                at = np.array([matrix.select(token, k) for k in range(matrix.rank(token, matrix.n))], np.int64)
                doc = np.searchsorted(ends, at, side="right")
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_ids"][d] for d in doc.tolist()], pa.int64()),
                    pa.array(at - np.r_[0, ends][doc])], ["doc_id", "place"])

    return shards.mapInArrow(each, "doc_id long, place long")
