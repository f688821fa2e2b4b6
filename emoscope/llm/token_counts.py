"""Token counts of whole texts without tokenising most of them.

A SentencePiece BPE model merges a text as one string, but if no token has a
space after another character, nothing merges across a word's leading space,
and each word can be counted alone. The same holds for line breaks, which no
longer token contains. Both are checked against the vocabulary.

Before the job starts, every vocabulary string that could be a whole word is
encoded by itself. Those that come back as one token are proven to cost one
token wherever they stand between spaces, and are counted by a table look-up.
Only the remaining words are merged, each distinct one once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts

#: How SentencePiece writes a space.
SPACE = "▁"
#: A word with the spaces before it, spaces before a line break or the end, or a line break and what follows it.
WORD = re.compile(r" +[^ \n]*|\n[^ \n]*")

#: Words that are merged in one call.
WORDS_PER_CALL = 2000


def _load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def whole_tokens(model: bytes) -> tuple[str, ...]:
    """Words that the model encodes as one token, proven by encoding each vocabulary string."""
    processor = _load(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
        raise ValueError("tokens of this model span words; words can't be counted alone")
    if processor.encode("a") != [processor.piece_to_id(SPACE + "a")] or processor.encode(" \n ", out_type=str)[0] != SPACE * 2:
        raise ValueError("this model changes white space; words can't be counted alone")
    words = [p[1:] for p in pieces if p[:1] == SPACE and len(p) > 1 and SPACE not in p[1:]]
    return tuple(w for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1)


class TokenCounter:
    """Counts tokens word by word; the memory is emptied at ``limit`` words."""

    def __init__(self, model: bytes, whole: tuple[str, ...], limit: int = 400_000):
        self._processor = _load(model)
        self._whole = dict.fromkeys([" " + w for w in whole], 1) | {" ": 1}
        self._limit = limit
        self._known = dict(self._whole)
        pieces = map(self._processor.id_to_piece, range(self._processor.get_piece_size()))
        self._starts = np.array([p.startswith(SPACE) for p in pieces])

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; their words are looked up together."""
        parts = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self._known) > self._limit:
            self._known = dict(self._whole)
        known = self._known
        new = list(set().union(*parts).difference(known))
        spaced = [w for w in new if w.startswith("  ")]
        known.update((w, len(self._processor.encode(w[1:]))) for w in spaced)
        new = [w for w in new if not w.startswith("  ")]
        for i in range(0, len(new), WORDS_PER_CALL):
            some = new[i:i + WORDS_PER_CALL]
            # Each word is given one space, and only its first token starts with one. A line break has none in its text.
            ids = self._processor.encode(" ".join([w.removeprefix(" ") for w in some]))
            starts = np.flatnonzero(self._starts[ids])
            found = np.diff(np.r_[starts, len(ids)]) - [w[0] == "\n" for w in some]
            known.update(zip(some, found.tolist(), strict=True))
        return [sum(map(known.__getitem__, p)) for p in parts]


@lru_cache(maxsize=1)
def token_counter(model: bytes, whole: tuple[str, ...]) -> TokenCounter:
    """One counter per Python worker, so that later tasks find the words of earlier ones."""
    return TokenCounter(model, whole)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row, for a SentencePiece BPE model file.

    Tokens of the text alone, without begin and end; ``over_limit`` tells
    whether there are more than ``limit``. A null or empty text has none.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(*shared.value)
        for batch, texts in rows_and_texts(batches):
            counts = np.array(counter.count(texts), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return rows.mapInArrow(each, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
