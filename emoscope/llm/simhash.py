"""Near duplicates by SimHash fingerprints and pigeonhole blocks.

A fingerprint sums up a text's word shingles in 64 bits: a bit is set if more
than half of the shingle hashes have it. Texts whose fingerprints differ in few
bits are linked, and links are followed to whole groups.

To find all pairs within ``max_distance`` bits without comparing everything,
the bits are cut into ``max_distance + SPARE_BLOCKS`` blocks. A close pair
differs in at most ``max_distance`` blocks, so it agrees in at least
``SPARE_BLOCKS`` of them. Every choice of that many blocks is a bucket key, and
only fingerprints in one bucket are compared, by their exact distance.

Equal fingerprints are one node, so copies cost nothing. Buckets report the
links that hold them together (at most one for each fingerprint), never all of
their pairs. A bucket of more than ``TILE`` fingerprints is cut into tiles, and
each pair of tiles is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts, words
from emoscope.llm.components import connected_components
from emoscope.session import materialize

HASH_SEED = 42
SPARE_BLOCKS = 2
TILE = 4096
#: Shingles whose bits are unpacked at a time, which bounds the memory for a long text.
CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; 0 without words."""
    w = words(text)
    if not w:
        return 0
    k = min(shingle_words, len(w))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(w, i, None) for i in range(k)))),
                 repeat(HASH_SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, CHUNK), "<u8")):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits) per row; ``bits`` holds the fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in rows_and_texts(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return id_and_text(docs, id_col, text_col).mapInArrow(each, "doc_id long, bits long")


def block_masks(max_distance: int) -> list[int]:
    """The bit masks, as signed longs, of every choice of SPARE_BLOCKS blocks."""
    n = max_distance + SPARE_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, SPARE_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(run: np.ndarray, bits: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect, within each run of equal ``run``, all that close pairs connect.

    ``bits`` are unsigned. Entry i is compared with entry i + 1, i + 2 and so on, all entries at once.
    Runs that hang together already drop out.
    """
    n, links = len(run), []
    parent = np.arange(n)
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    of_run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step, left = 1, np.arange(n - 1)
    while True:
        left = left[left + step < n]
        left = left[run[left] == run[left + step]]
        if not len(left):
            return links
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= max_distance]
        near = near[parent[near] != parent[near + step]]
        for i in near.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while (parent != (up := parent[parent])).any():
                parent[:] = up
        if step & (step - 1) == 0:
            whole = np.minimum.reduceat(parent, starts) == np.maximum.reduceat(parent, starts)
            left = left[~whole[of_run[left]]]
        step += 1


def _bucket_links(max_distance: int):
    """A function over batches sorted by bucket that yields the links within each bucket."""
    names = ["choice", "shared", "tile_a", "tile_b"]

    def links(keys: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        run = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)])
        found = np.array(spanning_links(run, bits, max_distance), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(node[found[:, 0]]), pa.array(node[found[:, 1]])], ["u", "v"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = (np.stack([batch.column(n).to_numpy().astype(np.int64) for n in names], axis=1),
                   batch.column("bits").to_numpy().view(np.uint64), batch.column("node").to_numpy())
            if rest is not None:
                now = tuple(map(np.concatenate, zip(rest, now)))
            last = np.flatnonzero((now[0] != now[0][-1]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield links(*(x[:cut] for x in now))
            rest = tuple(x[cut:] for x in now)
        if rest is not None:
            yield links(*rest)

    return each


def close_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links (u, v) that connect all of ``nodes`` (node, bits) that close pairs connect."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(block_masks(max_distance))])
    buckets = nodes.select("node", "bits", F.explode(keys).alias("k")).select("node", "bits", "k.*")
    crowded = materialize(buckets.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE))
    tiles = F.coalesce(F.ceil(F.col("n") / TILE), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    dealt = (
        buckets.join(crowded, ["choice", "shared"], "left")
        .withColumn("tiles", tiles).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("choice", "shared", F.least("own", "other").alias("tile_a"),
                F.greatest("own", "other").alias("tile_b"), "bits", "node")
    )
    key = ["choice", "shared", "tile_a", "tile_b"]
    return dealt.repartition(*key).sortWithinPartitions(*key, "bits").mapInArrow(
        _bucket_links(max_distance), "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links, itself
    included. A text with fewer words than a shingle is one shingle; null and
    empty texts have fingerprint 0 and are linked like others. Rows without an
    id are left out; repeated rows give repeated rows.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col).where("doc_id IS NOT NULL"))
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
                        .withColumn("node", F.col("first_id")))
    groups = connected_components(close_fingerprints(nodes, max_distance))
    named = materialize(nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
