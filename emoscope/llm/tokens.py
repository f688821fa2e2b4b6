"""Token ids of whole texts, with each distinct word tokenised once per task."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex

#: Marks the last token of a word in the vocabulary.
WORD_END = "</w>"
#: Words with these go through the whole tokenizer: special tokens, characters that libraries
#: count differently as white space, and letters whose small form depends on their place.
DELICATE = regex.compile(r"<\||[\x1c-\x1f\x85\u03a3\u0130]")
#: Where a mark follows a Latin letter. Tokens don't span such a place, and most rare words are
#: common ones with a mark at the end. The letters are a-z and, in UTF-8, those from U+00C0 to U+00FF.
WORD_AND_MARK = re.compile(rb"[!,.:;?](?:(?<=[A-Za-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts word by word for tokenizers that drop white space and case and mark word ends.

    When a tokenizer removes white space before it merges, the ids of a text
    are those of its words in a row. Words repeat, so each distinct one is
    encoded once and its ids are kept as little-endian 32-bit integers. New
    words are split by the tokenizer's own pattern, and all runs that are new
    are merged in one call; the marks on their last tokens tell them apart. The
    memory is halved at ``limit`` words, which bounds it whatever the input.
    """

    def __init__(self, definition: str, limit: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self._tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self._runs = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._merger = Tokenizer.from_str(
            json.dumps(parts | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        self._merger.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._words: dict[bytes, bytes] = {}
        self._limit = limit
        probe = "Some words, it's 12 \u00c9t\u00e9-days!!\nONE <|x|>"
        if self.encode([probe])[0] != self._whole(probe):
            raise ValueError("this tokenizer keeps white space or case; its words can't be encoded alone")

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; their words are looked up together."""
        parts = []
        for text in texts:
            data = text.encode("utf-8")
            # Special tokens are told by their case, so a text that may hold one keeps its own.
            data = data if b"<|" in data else data.lower()
            parts.append(WORD_AND_MARK.sub(rb" \g<0>", data).split())
        words = self._words
        if len(words) > self._limit:
            # Common words come early, so the older half is the one to keep.
            for word in list(words)[self._limit // 2:]:
                del words[word]
        new = list(set().union(*parts).difference(words))
        if new:
            self._learn(new)
        return [b"".join(map(words.__getitem__, p)) for p in parts]

    def _learn(self, new: list[bytes]) -> None:
        words, text = self._words, b" ".join(new).decode("utf-8")
        if DELICATE.search(text):
            delicate = {w for w in new if DELICATE.search(w.decode("utf-8"))}
            words.update((w, self._whole(w.decode("utf-8"))) for w in delicate)
            new = [w for w in new if w not in delicate]
            text = b" ".join(new).decode("utf-8")
        plain = unicodedata.normalize("NFC", text).lower().split(" ") if new else []
        cut = {w: [r.encode("utf-8") for r in self._runs.findall(p)] for w, p in zip(new, plain, strict=True) if not p.isalpha()}
        alone = {w: p for w, p in zip(new, plain) if w not in cut}
        alone.update((r, r.decode("utf-8")) for r in set().union(*cut.values()).difference(words))
        ids = np.array(self._merger.encode_batch_fast([" ".join(alone.values())], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self._last[ids]) + 1) * 4
        data = ids.tobytes()
        words.update(zip(alone, map(data.__getitem__, map(slice, np.r_[0, ends[:-1]].tolist(), ends.tolist())), strict=True))
        words.update((w, b"".join(map(words.__getitem__, runs))) for w, runs in cut.items() if w not in alone)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON text; it travels with the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
