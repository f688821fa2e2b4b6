"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a sample of labelled text.
A document is parsed against it greedily: each phrase is the longest match with
the sample, and the next phrase starts after it. Text in the sample's language
needs few, long phrases. A phrase costs the logarithm of the sample's size, or
what it takes to spell it out from the alphabet if that is less; a character
that the sample doesn't have is always spelled out, at the same cost in every
language. So a tiny sample, which is cheap to point into, gains nothing by what
it lacks. The language with the fewest bits per character wins.

Only letters tell languages apart here: whatever stands between words counts as
one gap, so decoration, numbers and markup decide nothing.

The automata are small tables of numbers, so a task parses thousands of blocks
of text side by side, one character at a time. Blocks are ``BLOCK`` characters
long, and phrases end where a block ends: a very long text costs no more per
character than a short one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emoscope.llm.batches import id_and_text, rows_and_texts
from emoscope.llm.suffix_automaton import SuffixAutomaton

#: Characters of labelled text behind each language's automaton, in pieces from as many documents.
SAMPLE_CHARS = 24_000
PIECE_CHARS = 600
#: Letters that are told apart: the sample's most common ones. The rest match nothing.
ALPHABET = 56
BLOCK = 256
#: Blocks that are parsed side by side.
SIDE_BY_SIDE = 16_384
UNDETERMINED = "und"
#: The symbols of a letter outside the alphabet and of all that stands between words.
RARE, GAP = 0, 1


class LanguageModel:
    """Transition tables of one suffix automaton per language over a common alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [samples[x].lower() for x in self.languages]
        common = [c for c, _ in Counter(filter(str.isalpha, "".join(texts))).most_common(ALPHABET)]
        self.symbols = np.array([RARE if chr(i).isalpha() else GAP for i in range(1 << 16)], np.uint8)
        for i, c in enumerate(common, GAP + 1):
            self.symbols[min(ord(c), 0xFFFF)] = i
        self.width = len(common) + 2
        self.charges = [self._charges(math.log2(len(t) + 2)) for t in texts]
        self.tables = [self._table(t) for t in texts]

    def _charges(self, bits: float) -> np.ndarray:
        """What a character adds to the cost, by its place in the phrase from 1; 0 is one without a match."""
        spelled = math.log2(self.width)
        whole = np.minimum(bits, np.arange(math.ceil(bits / spelled) + 2) * spelled)
        return np.r_[spelled, np.diff(whole)]

    def _table(self, text: str) -> np.ndarray:
        """Flat table state * width + symbol -> state; 0 is no match, 1 the start."""
        codes, _ = self._codes([text])
        automaton = SuffixAutomaton([codes.tolist()])
        table = np.zeros((len(automaton.next) + 1, self.width), np.int32)
        for state, following in enumerate(automaton.next, 1):
            for symbol, to in following.items():
                if symbol != RARE:
                    table[state, symbol] = to + 1
        return table.ravel()

    def _codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts in a row, and how many each text has."""
        ends = np.cumsum([len(t) for t in texts])
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.symbols[np.minimum(points, 0xFFFF)]
        told = np.r_[True, (codes[1:] != GAP) | (codes[:-1] != GAP)][:len(codes)]
        told[ends[:-1][ends[:-1] < len(codes)]] = True
        return codes[told], np.diff(np.r_[0, np.r_[0, np.cumsum(told)][ends]])

    def costs(self, texts: list[str]) -> np.ndarray:
        """Estimated bits per character: one row per language, one column per text."""
        codes, sizes = self._codes([t.lower() for t in texts])
        codes = np.r_[codes, np.zeros(BLOCK, np.uint8)]
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        start = np.repeat(np.cumsum(sizes) - sizes, blocks) + within
        length = np.minimum(BLOCK, np.repeat(sizes, blocks) - within)
        windows = np.lib.stride_tricks.sliding_window_view(codes, BLOCK)
        bits = np.zeros((len(self.tables), len(texts)))
        order = np.argsort(-length, kind="stable")
        for i in range(0, len(order), SIDE_BY_SIDE):
            chosen = order[i:i + SIDE_BY_SIDE]
            columns = np.ascontiguousarray(windows[start[chosen]].T)
            live = np.searchsorted(-length[chosen], -np.arange(BLOCK), side="left")
            for k, (table, charges) in enumerate(zip(self.tables, self.charges)):
                bits[k] += np.bincount(owner[chosen], self._parse(table, charges, columns, live), len(texts))
        return bits / np.maximum(sizes, 1)

    def _parse(self, table: np.ndarray, charges: np.ndarray, columns: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Bits of each block; ``live[j]`` blocks have more than j characters."""
        state = np.zeros(columns.shape[1], np.int64)
        place = np.zeros(columns.shape[1], np.int64)
        bits = np.zeros(columns.shape[1])
        start = table[self.width:2 * self.width]
        for column, n in zip(columns, live.tolist()):
            if not n:
                break
            symbol = column[:n]
            following = table.take(state[:n] * self.width + symbol)
            stuck = following == 0
            state[:n] = np.where(stuck, start.take(symbol), following)
            place[:n] = np.where(stuck, state[:n] > 0, np.minimum(place[:n] + 1, len(charges) - 1))
            bits[:n] += charges.take(place[:n])
        return bits


def sample_text(labelled: DataFrame, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """About ``chars`` characters for each language of ``labelled`` (doc_id, text, lang).

    Pieces of at most PIECE_CHARS characters come from documents in the order of
    a hash of their ids. A language's count sets which share of its documents is
    looked at, so no task sorts a whole language.
    """
    pieces = -(-chars // PIECE_CHARS)
    usable = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(float(1 << 63))
    room = F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1
    drawn = (
        usable.join(F.broadcast(counts), "lang").withColumn("draw", draw)
        .where(F.col("draw") * F.col("n") < 4 * pieces)
        .select("lang", "draw", F.substring("text", (F.pmod(F.xxhash64("doc_id", "lang"), room) + 1).cast("int"),
                                            F.lit(PIECE_CHARS)).alias("piece"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece")))
        .where(F.col("rank") <= pieces)
    )
    samples: dict[str, list[str]] = {}
    for row in drawn.select("lang", "piece", "rank").orderBy("lang", "rank").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.piece)
    return {lang: "\n".join(found) for lang, found in samples.items()}


def _predict(known: LanguageModel | None, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and by how much it beats the second."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    written = [i for i, t in enumerate(texts) if known and any(map(str.isalpha, t))]
    if written:
        costs = known.costs([texts[i] for i in written])
        for i, best in zip(written, costs.argmin(axis=0).tolist()):
            names[i] = known.languages[best]
        first, second = np.sort(np.vstack([costs, np.full(len(written), np.inf)]), axis=0)[:2]
        scores[written] = 1 - first / second
    return names, scores


def identify(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs``, from the text alone.

    ``score`` is the share by which the best language beats the second, 0 to 1.
    A text that is null or has no letter, and any text when there are no
    samples, is ``und`` with score 0. Languages that tie: the first by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(samples) if samples else None)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in rows_and_texts(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, _predict(model.value, texts))],
                                             ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(each, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with the language from the text in ``lang_col``.

    All other columns pass through, whatever they are called, so the result needs
    no join and rows with the same id, or without one, keep their own language.
    """
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(samples) if samples else None)
    others = [c for c in docs.columns if c not in (text_col, lang_col)]
    written = docs.where(F.col(text_col).rlike("\\p{L}")).select(
        F.col(text_col).alias("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in rows_and_texts(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_predict(model.value, texts)[0])],
                                             [*batch.schema.names, "found"])

    named = {text_col: "text", lang_col: "found"} | {c: f"c{i}" for i, c in enumerate(others)}
    return written.mapInArrow(each, StructType([*written.schema, StructField("found", StringType())])).select(
        *[F.col(named[c]).alias(c) for c in docs.columns])
