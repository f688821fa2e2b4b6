"""Draw the documents that look most like a target collection.

Words and pairs of words fall into hashed buckets. A bucket's gain is how much
more often the target uses it than the whole corpus does, and a document's
weight is the mean gain of its features, looked up as arrays. Random noise on
top makes the choice of the highest scores a draw without replacement.

The cutoff is found without sorting the corpus. Every partition names the median
of its rows that are still open; the median of these, weighted by how many rows
each stands for, has at least a quarter of all open rows on either side, so one
count settles at least that share. Only the rows drawn are sorted in the end.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts
from emoscope.session import materialize

N_BUCKETS = 10_000
#: Words up to this length have tables for the checksum of a pair.
TABLE_BYTES = 64
WORDS_KEPT = 400_000
NO_ID = (1 << 63) - 1

#: Letters, digits and all bytes beyond ASCII make words; capitals A-Z become small.
WORD_BYTES = bytes(c if chr(c).isdigit() or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


@lru_cache(maxsize=1)
def _shift_tables() -> np.ndarray:
    """tables[n, i, b]: what byte i of a CRC-32, of value b, becomes when n more bytes follow."""
    ones = 0xFFFFFFFF
    bits = np.array([[zlib.crc32(bytes(n), 1 << bit ^ ones) ^ zlib.crc32(bytes(n), ones) for bit in range(32)]
                     for n in range(TABLE_BYTES + 1)], np.uint32)
    tables = np.zeros((TABLE_BYTES + 1, 4, 256), np.uint32)
    for bit in range(32):
        has = np.arange(256) >> bit % 8 & 1 == 1
        tables[:, bit // 8, has] ^= bits[:, bit, None]
    return tables


def _followed(checksum: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    tables = _shift_tables()
    return (tables[n, 0, checksum & 255] ^ tables[n, 1, checksum >> 8 & 255]
            ^ tables[n, 2, checksum >> 16 & 255] ^ tables[n, 3, checksum >> 24])


class Words(dict):
    """The checksum of each word, with its length in the upper half; long ones count as TABLE_BYTES + 1."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = zlib.crc32(word) | min(len(word), TABLE_BYTES + 1) << 32
        return value


def buckets(texts: list[str], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, buckets of the pairs that each word but the last starts, and words per text.

    The pair of a text's last word with the next text's first is -1.
    """
    split = [t.encode("utf-8").translate(WORD_BYTES).split() for t in texts]
    n = np.array([len(s) for s in split])
    found = [w for s in split for w in s]
    packed = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
    checksum, length = (packed & 0xFFFFFFFF).astype(np.uint32), packed >> 32
    single = (checksum % N_BUCKETS).astype(np.int64)
    if len(found) < 2:
        return single, np.zeros(0, np.int64), n
    spaced = _followed(checksum[:-1], 1) ^ np.uint32(zlib.crc32(b" "))
    pair = _followed(spaced, np.minimum(length[1:], TABLE_BYTES)) ^ checksum[1:]
    for i in np.flatnonzero(length[1:] > TABLE_BYTES).tolist():
        pair[i] = zlib.crc32(found[i + 1], int(spaced[i]))
    pair = (pair % N_BUCKETS).astype(np.int64)
    ends = np.cumsum(n)[n > 0]
    pair[ends[:-1] - 1] = -1
    return single, pair, n


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (doc_id, text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(N_BUCKETS, np.int64), Words()
        for _, found in rows_and_texts(batches):
            single, pair, _ = buckets(found, words)
            total += np.bincount(single, minlength=N_BUCKETS) + np.bincount(pair + 1, minlength=N_BUCKETS + 1)[1:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(N_BUCKETS)), pa.array(total)], ["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(N_BUCKETS, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down."""
    s_all, t_all = int(corpus.sum()) + N_BUCKETS, int(target.sum()) + N_BUCKETS
    return np.array([math.floor(1000 * math.log(float((t + 1) * s_all) / float((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """A Gumbel variate in thousandths that depends on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h = int.from_bytes(digest[:4], "big")
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of ``docs`` (doc_id, text)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, with_none = Words(), np.r_[gain, 0]
        for batch, texts in rows_and_texts(batches):
            single, pair, n = buckets(texts, words)
            total = np.r_[0, np.cumsum(with_none[single] + np.r_[with_none[pair], np.zeros(len(single) - len(pair), np.int64)])]
            ends = np.cumsum(n)
            features = np.maximum(2 * n - 1, 0)
            weight = (total[ends] - total[ends - n]) // np.maximum(features, 1)
            noise = np.array([_noise(seed, i) for i in batch["doc_id"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n, features, weight, weight + noise))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.mapInArrow(each, "doc_id long, n_words long, n_features long, weight long, score long")


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of rows of a partition and its median by falling score, then rising id."""
    rows = list(batches)
    scores, ids = (np.concatenate([b[c].to_numpy() for b in rows] or [np.zeros(0, np.int64)]) for c in ("score", "id"))
    if len(scores):
        middle = np.lexsort([ids, -scores])[len(scores) // 2]
        yield pa.RecordBatch.from_pylist([{"n": len(scores), "score": int(scores[middle]), "id": int(ids[middle])}])


def _ahead(score: int, doc_id: int) -> F.Column:
    return (F.col("score") > score) | (F.col("score") == score) & (F.col("id") < doc_id)


def cutoff(rows: DataFrame, place: int) -> tuple[int, int]:
    """Score and id of the row at ``place``, from 1, by falling score, then rising id.

    ``rows`` (score, id) is a written table with at least that many rows.
    """
    while True:
        medians = sorted(rows.mapInArrow(_medians, "n long, score long, id long").collect(),
                         key=lambda r: (-r["score"], r["id"]))
        weights = np.cumsum([r["n"] for r in medians])
        middle = medians[int(np.searchsorted(weights, weights[-1] / 2))]
        key = middle["score"], middle["id"]
        same = (F.col("score") == key[0]) & (F.col("id") == key[1])
        ahead, equal = rows.agg(F.count_if(_ahead(*key)), F.count_if(same)).first()
        if place <= ahead:
            rows = rows.where(_ahead(*key))
        elif place <= ahead + equal:
            return key
        else:
            place -= ahead + equal
            rows = rows.where(~_ahead(*key) & ~same)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by falling score, then rising id, sorted in ranges."""
    order = [F.col("score").desc(), F.col("id")]
    parts = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    before = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    local = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("local", local).join(F.broadcast(before), "part").withColumn(
        "rank", F.col("before") + F.col("local"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its weight, its score and its rank among those drawn.

    Columns: doc_id, n_features, weight, score, rank (null for documents that
    aren't drawn). Of the documents with at least ``least_words`` words,
    ``percent`` are drawn, rounded down. ``target`` has a column ``text``. A null
    text is empty and has weight 0. Equal scores go by the smaller id; rows
    without an id come last. Rows that repeat an id are drawn one by one. If
    ``docs`` is empty, so is the result; without any target all gains are alike.
    """
    texts = id_and_text(docs, id_col, text_col)
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    gain = gains(bucket_counts(texts), bucket_counts(wanted))
    scored = materialize(score(texts, gain, seed).withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))))
    able = F.col("n_words") >= least_words
    n_drawn = scored.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return scored.select(*columns, undrawn)
    last = cutoff(scored.where(able).select("score", "id"), n_drawn)
    drawn = able & (_ahead(*last) | (F.col("score") == last[0]) & (F.col("id") == last[1]))
    # Several rows can have the last key; those beyond the number wanted aren't drawn.
    winners = _ranked(scored.where(drawn)).select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
    return winners.unionByName(scored.where(~drawn).select(*columns, undrawn))
