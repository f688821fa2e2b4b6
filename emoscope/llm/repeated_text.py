"""Long passages that occur more than once, by refining the interleave of Burrows-Wheeler transforms.

Every window of ``length`` bytes has an anchor: the place inside it where a
seeded hash of the next quarter of a window is smallest. Equal windows have
equal anchors at equal offsets, so a window needs comparing only with windows
around the same anchor bytes. The job counts those over the whole corpus and
goes on with the text around anchors that occur more than once.

The pieces of text around one anchor are strings with trivial transforms, lined
up at the anchor. Their merged transform grows a column at a time: a refinement
step looks up the next byte of every string and stably splits the blocks of
strings that were equal so far. The step at which two neighbours part is the
length of their common prefix, and a block that no longer splits is not touched
again. Steps to the right of the anchor order the strings; steps to its left
split that order by what stands before, and the common prefixes carry over as
minima. A window repeats exactly if a neighbour in its block shares all of it.

No group has to fit a task: an anchor with too many pieces is split by the bytes
that all windows of a range of offsets share, then by halves of that range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts
from emoscope.session import materialize

#: Windows whose anchors are found at a time.
WINDOWS_TOGETHER = 1 << 20
#: Bytes of text around anchors that are merged at a time.
MERGED_TOGETHER = 1 << 23
#: An anchor with more pieces of text than this is split.
MOST_PIECES = 40_000

NOWHERE = np.int32(-(1 << 30))
ALWAYS = np.int32(1 << 30)
LOW = np.uint64(0xFFFFFFFF)

PIECES = "text_id binary, key long, low int, high int, start long, anchor int, n_windows int, piece binary"


@lru_cache(maxsize=1)
def _hash_tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and powers of an odd number and of its inverse modulo 2**64."""
    values = np.random.default_rng(42).integers(1, 1 << 63, 256, np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = [np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (base, pow(base, -1, 1 << 64))]
    return values, *powers


def _hashes(data: np.ndarray, width: int, most: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every place on; ``data`` has ``most`` bytes at most."""
    values, powers, inverse = _hash_tables(most)
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values[data] * powers[:len(data)], out=total[1:])
    h = (total[width:] - total[:-width]) * inverse[:len(total) - width]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    before = np.minimum.accumulate(padded.reshape(rows, width), axis=1).ravel()
    after = np.minimum.accumulate(padded.reshape(rows, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows with the same anchor: columns first window, windows, anchor, key.

    ``data`` holds texts in a row that end at ``ends``; no window crosses an end.
    """
    gram, found = max(1, length // 4), []
    starts = np.r_[0, ends[:-1]]
    for chunk in range(0, max(0, len(data) - length + 1), WINDOWS_TOGETHER):
        part = data[chunk:chunk + WINDOWS_TOGETHER + length - 1]
        h = _hashes(part, gram, WINDOWS_TOGETHER + length)
        # The place in the lower bits makes the leftmost of equal hashes the smallest.
        smallest = _sliding_minimum((h & ~LOW) | np.arange(len(h), dtype=np.uint64), length - gram + 1)
        inside = np.zeros(len(smallest) + 1, np.int32)
        a, b = np.clip(starts - chunk, 0, len(smallest)), np.clip(ends - length + 1 - chunk, 0, len(smallest))
        np.add.at(inside, a[a < b], 1)
        np.add.at(inside, b[a < b], -1)
        window = np.flatnonzero(np.cumsum(inside[:-1]))
        if len(window):
            at = (smallest[window] & LOW).astype(np.int64)
            first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(window) != 1)])
            found.append(np.column_stack([window[first] + chunk, np.diff(np.r_[first, len(window)]),
                                          at[first] + chunk, h[at[first]].view(np.int64)]))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def _anchors_by_text(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The start of every text in the row of all texts, and its runs."""
    ends = np.cumsum([len(t) for t in texts])
    runs = anchors(np.frombuffer(b"".join(texts), np.uint8), ends, length)
    cuts = np.searchsorted(runs[:, 0], ends)
    return zip((ends - [len(t) for t in texts]).tolist(), np.split(runs, cuts[:-1]))


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """min(values[a..b]) for every a in ``first`` and b in ``last``."""
    return np.minimum.reduceat(np.r_[values, ALWAYS], np.column_stack([first, last + 1]).ravel())[::2]


class Interleave:
    """The merged order of strings that are lined up at their anchors."""

    def __init__(self, data: np.ndarray, at: np.ndarray, left: np.ndarray, size: np.ndarray, key: np.ndarray):
        """String i is ``size[i]`` bytes of ``data`` with its anchor at ``at[i]``, ``left[i]`` bytes in; keys are sorted."""
        self.data, self.at, self.left, self.right = data, at, left, size - left
        self.order = np.arange(len(at))
        #: Up to which column each string agrees with the one before it in the order.
        self.shared = np.where(np.r_[True, key[1:] != key[:-1]], NOWHERE, ALWAYS)

    def _column(self, strings: np.ndarray, column: int) -> np.ndarray:
        """The next byte plus 1 of each string, 0 where it has none."""
        there = (column < self.right[strings]) if column >= 0 else (-column <= self.left[strings])
        return np.where(there, self.data[np.where(there, self.at[strings] + column, 0)].astype(np.int64) + 1, 0)

    def refine_right(self) -> None:
        """Order the strings of each key by what follows the anchor."""
        place = np.arange(len(self.order))
        block = np.cumsum(self.shared == NOWHERE)
        for column in range(int(self.right.max(initial=0))):
            strings = self.order[place]
            byte = self._column(strings, column)
            if ((byte[1:] != byte[:-1]) & (block[1:] == block[:-1])).any():
                new = np.argsort(block * 257 + byte, kind="stable")
                self.order[place], byte = strings[new], byte[new]
                parts = np.r_[False, (byte[1:] != byte[:-1]) & (block[1:] == block[:-1])]
                self.shared[place[parts]] = column
                first = np.r_[True, block[1:] != block[:-1]] | parts
                alone = first & np.r_[first[1:], True]
                place, block = place[~alone], np.cumsum(first)[~alone]
                if not len(place):
                    return

    def repeats(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(strings, first, last): columns where windows start that another string of the key has too."""
        strings, shared = self.order, self.shared
        reach = np.maximum(shared, np.r_[shared[1:], NOWHERE])
        since = np.zeros(len(strings), np.int32)

        def ended(which: np.ndarray, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            last = np.minimum(since[which], reach[which] - length)
            some = last > column
            return strings[which][some], np.full(some.sum(), column + 1), last[some]

        for column in range(-1, -int(self.left.max(initial=0)) - 1, -1):
            byte = self._column(strings, column)
            inner = shared != NOWHERE
            parts = inner & np.r_[False, byte[1:] != byte[:-1]]
            if not parts.any():
                continue
            block = np.cumsum(~inner)
            splits = np.zeros(block[-1] + 1, bool)
            splits[block[parts]] = True
            at = np.flatnonzero(splits[block])
            kind = block[at] * 257 + byte[at]
            new = np.argsort(kind, kind="stable")
            kind, before = kind[new], shared[at]
            common = np.full(len(at), NOWHERE)
            same = np.flatnonzero(kind[1:] == kind[:-1]) + 1
            if len(same):
                common[same] = _range_minima(before, new[same - 1] + 1, new[same])
            strings, shared, reach, since = strings.copy(), shared.copy(), reach.copy(), since.copy()
            strings[at], reach[at], since[at] = strings[at][new], reach[at][new], since[at][new]
            shared[at] = common
            now = np.maximum(shared, np.r_[shared[1:], NOWHERE])
            changed = np.flatnonzero(now != reach)
            yield ended(changed, column)
            reach, since[changed] = now, column
            going = now != NOWHERE
            strings, shared, reach, since = strings[going], shared[going], reach[going], since[going]
            if not len(strings):
                return
        yield ended(np.arange(len(strings)), -int(self.left.max(initial=0)) - 1)


def _merge(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Windows (text_id, first, last) of the pieces in ``rows`` that occur in another piece too."""
    rows = rows.combine_chunks()
    pieces = rows["piece"].to_pylist()
    left, n, start = (rows[c].to_numpy() for c in ("anchor", "n_windows", "start"))
    size = np.array([len(p) for p in pieces])
    merged = Interleave(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size + left, left, size,
                        rows["key"].to_numpy())
    merged.refine_right()
    found = [np.concatenate(c) for c in zip(*merged.repeats(length))]
    string, first, last = found if found else [np.zeros(0, np.int64)] * 3
    first, last = np.maximum(first + left[string], 0), np.minimum(last + left[string], n[string] - 1)
    some = first <= last
    string, first, last = string[some], first[some], last[some]
    return pa.RecordBatch.from_arrays(
        [rows["text_id"].combine_chunks().take(pa.array(string)), pa.array(start[string] + first), pa.array(start[string] + last)],
        ["text_id", "first", "last"])


def _pieces(passages: DataFrame, length: int) -> DataFrame:
    """The text around every anchor of ``passages`` (text_id, text, keys) that is among the keys.

    Pieces that a text holds twice come out once; the windows of all its copies are rows without a piece.
    """
    kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    names = [c.split()[0] for c in PIECES.split(", ")]

    def cut(text_id: bytes, text: bytes, start: int, runs: np.ndarray, keys: list[int]) -> Iterator[tuple]:
        seen: dict[tuple, int] = {}
        for first, n, anchor, key in runs[np.isin(runs[:, 3], keys)].tolist():
            if len(seen) == MOST_PIECES:
                # Copies found after this meet the earlier ones when they are merged.
                seen.clear()
            piece = text[first - start:first - start + n + length - 1]
            earlier = seen.setdefault((anchor - first, piece), first)
            if earlier == first:
                yield text_id, key, 0, length, first - start, anchor - first, n, piece
            else:
                yield text_id, None, None, None, first - start, None, n, None
                if earlier >= 0:
                    seen[anchor - first, piece] = -1
                    yield text_id, None, None, None, earlier - start, None, n, None

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch, texts in rows_and_texts(batches):
            texts = [t.encode("utf-8") for t in texts]
            for text_id, keys, text, (start, runs) in zip(
                    batch["text_id"].to_pylist(), batch["keys"].to_pylist(), texts, _anchors_by_text(texts, length)):
                for row in cut(text_id, text, start, runs, keys):
                    rows.append(row)
                    size += len(row[-1] or b"") + 64
                    if size > MERGED_TOGETHER:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return passages.mapInArrow(each, PIECES)


def _halves(pieces: DataFrame, length: int) -> DataFrame:
    """Each piece as up to two, for the lower and the upper half of its offsets of the anchor.

    Windows with offsets from ``low`` to below ``high`` all hold the same
    ``length - (high - low) + 1`` bytes around the anchor, which become part of the key.
    """
    middle = "(low + high) div 2"
    sides = pieces.withColumn("side", F.explode(F.expr(
        f"array(named_struct('a', low, 'b', {middle}), named_struct('a', {middle}, 'b', high))"))).where("side.a < side.b")
    # The offset of a window's anchor falls from ``anchor`` at the first window to ``anchor - n_windows + 1``.
    cut = sides.withColumn("skip", F.expr("greatest(0, anchor - side.b + 1)")).withColumn(
        "n", F.expr("least(n_windows, anchor - side.a + 1) - skip")).where("n > 0")
    core = f"substring(piece, anchor - side.a + 1, {length} - (side.b - side.a) + 1)"
    return cut.select(
        "text_id", F.expr(f"xxhash64(key, side.a, side.b, {core})").alias("key"), F.col("side.a").alias("low"),
        F.col("side.b").alias("high"), (F.col("start") + F.col("skip")).alias("start"),
        (F.col("anchor") - F.col("skip")).alias("anchor"), F.col("n").alias("n_windows"),
        F.expr(f"substring(piece, skip + 1, n + {length} - 1)").alias("piece"))


def _repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """(text_id, first, last) of all windows that start more than once, in runs."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > MERGED_TOGETHER:
                rows = pa.Table.from_batches(held)
                # The last key may go on in the next batch.
                keys = rows["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield _merge(rows.slice(0, whole), length)
                    rest = rows.slice(whole).combine_chunks()
                    held, size = rest.to_batches(), rest.nbytes * (len(rest) > 0)
        if held:
            yield _merge(pa.Table.from_batches(held), length)

    found = [pieces.where("piece IS NULL").select("text_id", F.col("start").alias("first"),
                                                  (F.col("start") + F.col("n_windows") - 1).alias("last"))]
    pieces = pieces.where("piece IS NOT NULL")
    while True:
        crowded = materialize(pieces.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_PIECES))
        hot = not crowded.isEmpty()
        calm = pieces.join(crowded, "key", "left_anti") if hot else pieces
        found.append(calm.repartition("key").sortWithinPartitions("key").select(pieces.columns).mapInArrow(
            each, "text_id binary, first long, last long"))
        if not hot:
            break
        pieces = materialize(_halves(pieces.join(crowded.select("key"), "key", "left_semi"), length))
        # With a single offset left, the shared bytes are the whole window.
        same = pieces.where("high - low = 1")
        several = same.groupBy("key", "piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found.append(same.join(several, ["key", "piece"], "left_semi").select("text_id", F.col("start").alias("first"),
                                                                   F.col("start").alias("last")))
        pieces = pieces.where("high - low > 1")
    windows = found[0]
    for more in found[1:]:
        windows = windows.unionByName(more)
    return windows


def _cut_out(passages: DataFrame, length: int) -> DataFrame:
    """(text_id, spans, kept) of texts with runs of repeated windows in ``windows``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in rows_and_texts(batches):
            spans, kept = [], []
            for text, windows in zip(texts, batch["windows"].to_pylist()):
                data, at, rest, merged = text.encode("utf-8"), 0, [], []
                for first, last in sorted((w["first"], w["last"] + length) for w in windows):
                    if merged and first <= merged[-1]["to"]:
                        merged[-1]["to"] = max(merged[-1]["to"], last)
                    else:
                        merged.append({"from": first, "to": last})
                for span in merged:
                    rest.append(data[at:span["from"]])
                    at = span["to"]
                spans.append(merged)
                kept.append(b"".join([*rest, data[at:]]))
            yield pa.RecordBatch.from_arrays([
                batch["text_id"], pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                pa.array(kept, pa.binary())], ["text_id", "spans", "kept"])

    return passages.mapInArrow(each, "text_id binary, spans array<struct<from: long, to: long>>, kept binary")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages of ``length`` bytes or more that occur anywhere else.

    Columns: doc_id, n_bytes, text_sha256 (of the whole text), spans (what is
    removed, as byte ranges from..to, apart from each other) and kept (the bytes
    that remain; null if nothing is removed, so the text stands as it is).
    Texts are UTF-8; a null text is empty. A byte goes if any string of
    ``length`` bytes that covers it also starts at another place, in the same
    text or another one, judged on the texts as they come in. Rows that repeat a
    text are other places, also with the same id or none. No rows give no rows.
    """
    texts = id_and_text(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in rows_and_texts(batches):
            found = [t.encode("utf-8") for t in found]
            keys = []
            for _, runs in _anchors_by_text(found, length):
                key, n = np.unique(runs[:, 3], return_counts=True)
                keys.append(np.repeat(key, np.minimum(n, 2)))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(t) for t in found], pa.int64()),
                pa.array([hashlib.sha256(t).digest() for t in found], pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_bytes", "text_id", "keys"])

    scanned = materialize(texts.mapInArrow(scan, "doc_id long, n_bytes long, text_id binary, keys array<long>"))
    distinct = materialize(scanned.groupBy("text_id").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("n_bytes").alias("n_bytes"), F.any_value("keys").alias("keys")))
    keys = distinct.select("text_id", F.explode("keys").alias("key"))
    several = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    live = materialize(keys.join(several, "key").groupBy("text_id").agg(F.collect_set("key").alias("keys")))

    bodies = texts.select(F.unhex(F.sha2("text", 256)).alias("text_id"), "text").groupBy("text_id").agg(
        F.any_value("text").alias("text"))
    passages = materialize(bodies.join(live, "text_id"), "zstd")
    windows = _repeated_windows(materialize(_pieces(passages, length), "zstd"), length)
    by_text = windows.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    cut = _cut_out(passages.select("text_id", "text").join(by_text, "text_id"), length)

    whole = distinct.where((F.col("copies") > 1) & (F.col("n_bytes") >= length)).select(
        "text_id", F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("n_bytes").alias("to"))).alias("spans"),
        F.lit(b"").alias("kept"))
    verdicts = materialize(whole.unionByName(cut.join(whole, "text_id", "left_anti")))
    return scanned.join(verdicts, "text_id", "left").select(
        "doc_id", "n_bytes", F.lower(F.hex("text_id")).alias("text_sha256"),
        F.coalesce("spans", F.array().cast("array<struct<from: long, to: long>>")).alias("spans"), "kept")
