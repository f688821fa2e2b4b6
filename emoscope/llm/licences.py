"""Licence scans with a suffix automaton of licence notices.

The words of all known notices form one generalised suffix automaton. A text is
streamed through it, which gives at each word the longest stretch that ends
there and occurs in some notice. Long stretches that follow each other in the
text and in a notice are chained, so a notice is found although words were
changed in between. A chain that covers enough of a notice is a span with that
notice's label.

Fixed phrases are words of the same automaton: one occurs wherever the longest
match ends with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts
from emoscope.llm.suffix_automaton import ROOT, SuffixAutomaton

#: Letters and digits, with all characters beyond ASCII, of a text whose A-Z are in lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that are reported wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licence notices, by label.
NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
            "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software."),
    ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
            "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
            "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
            "DEALINGS IN THE SOFTWARE."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd-2-clause", "licensed under the BSD 2-Clause License"),
    ("bsd-3-clause", "licensed under the BSD 3-Clause License"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("isc", "licensed under the ISC License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("epl-2.0", "licensed under the Eclipse Public License 2.0"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
]

#: Words of a stretch that is long enough for a chain, words that may stand between two stretches,
#: and the share of a notice's words that a chain has to cover.
STRETCH_WORDS, GAP_WORDS, COVERED = 3, 4, 0.8

RESULT = ("doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
          "spans array<struct<label: string, first_word: long, last_word: long, covered: double>>")


def longest(spans: list[dict]) -> list[dict]:
    """The spans that don't lie within a longer one, in text order.

    Licences share wording, so a notice of one often covers much of another's.
    """
    kept: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first_word"], -s["last_word"])):
        outer = kept[-1] if kept else None
        same = outer and (span["first_word"], span["last_word"]) == (outer["first_word"], outer["last_word"])
        if not outer or same or span["last_word"] > outer["last_word"]:
            kept.append(span)
    return kept


class LicenceScanner:
    """Finds phrases and notices in the words of a text."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES):
        spoken = [WORD.findall(t.encode().lower()) for t in [*phrases, *(text for _, text in notices)]]
        self._symbols = {w: i for i, w in enumerate(dict.fromkeys(w for t in spoken for w in t))}
        self._automaton = SuffixAutomaton([[self._symbols[w] for w in t] for t in spoken])
        self._notices = {i: (label, len(spoken[i])) for i, (label, _) in enumerate(notices, len(phrases))}
        ends = self._automaton.all_ends()
        self._places = [[e for e in found if e[0] in self._notices] for found in ends]
        self._phrases: list[list[tuple[str, int]]] = [[] for _ in ends]
        for phrase, label in zip(spoken, phrases.values()):
            state = ROOT
            for word in phrase:
                state = self._automaton.next[state][self._symbols[word]]
            for other in range(len(ends)):
                above = other
                while above > state:
                    above = self._automaton.link[above]
                while above not in (state, -1):
                    above = self._automaton.link[above]
                if above == state:
                    self._phrases[other].append((label, len(phrase)))

    def scan(self, text: str) -> tuple[int, list[dict], list[dict]]:
        """The number of words, the phrases found and the spans of notices found."""
        words = WORD.findall(text.encode("utf-8").lower())
        found, chains, spans = [], {}, []
        state, length, before = ROOT, 0, -2
        for i, symbol in enumerate(map(self._symbols.get, words)):
            if symbol is None:
                continue
            if i != before + 1:
                if length >= STRETCH_WORDS:
                    self._chain(chains, spans, before, state, length)
                state, length = ROOT, 0
            following, longer = self._automaton.step(state, length, symbol)
            if longer <= length and length >= STRETCH_WORDS:
                self._chain(chains, spans, before, state, length)
            state, length, before = following, longer, i
            for label, size in self._phrases[state]:
                if size <= length:
                    found.append({"label": label, "word": i - size + 1})
        if length >= STRETCH_WORDS:
            self._chain(chains, spans, before, state, length)
        for notice in chains:
            self._close(chains, spans, notice)
        return len(words), found, longest(spans)

    def _chain(self, chains: dict, spans: list, end: int, state: int, length: int) -> None:
        """Add the stretch of ``length`` words that ends at word ``end`` to the chains of its notices."""
        for notice, at in self._places[state]:
            chain = chains.get(notice)
            if chain and 0 < at - chain["at"] and 0 < end - chain["last"] <= GAP_WORDS + length:
                new = min(length, at - chain["at"], end - chain["last"])
                chain.update(at=at, last=end, words=chain["words"] + new)
            elif not chain or end - chain["last"] > GAP_WORDS or length > chain["words"]:
                if chain:
                    self._close(chains, spans, notice)
                chains[notice] = {"at": at, "first": end - length + 1, "last": end, "words": length}

    def _close(self, chains: dict, spans: list, notice: int) -> None:
        label, size = self._notices[notice]
        chain = chains[notice]
        if chain["words"] >= COVERED * size:
            spans.append({"label": label, "first_word": chain["first"], "last_word": chain["last"],
                          "covered": chain["words"] / size})


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, phrases (label, word) and spans (label, first_word, last_word, covered).

    Words count from 0. ``covered`` is the share of the notice's words that the
    span holds. A null or empty text has no words and finds nothing.
    """
    kind = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                      ("last_word", pa.int64()), ("covered", pa.float64())])))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        for batch, texts in rows_and_texts(batches):
            sizes, phrases, spans = zip(*map(scanner.scan, texts))
            columns = [batch.column(0), *(pa.array(c, f.type) for c, f in zip((sizes, phrases, spans), list(kind)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=kind)

    return id_and_text(docs, id_col, text_col).mapInArrow(each, RESULT)


def licence_summary(scans: DataFrame) -> DataFrame:
    """One line per scanned row: counts, first and last phrase, labels and the best cover.

    ``labels`` adds the notices' labels to those of the phrases. ``score`` is the
    best cover of a notice, or 1 where only phrases were found, else 0.
    """
    base = F.array_sort(F.array_distinct("phrases.label"))
    both = F.array_sort(F.array_union("phrases.label", "spans.label"))
    words = F.col("phrases.word")
    return scans.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.when(F.size("spans") > 0, F.least(F.array_max("spans.covered"), F.lit(1.0)))
        .when(F.size("phrases") > 0, 1.0).otherwise(0.0).alias("score"),
    )
