import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from emoscope.llm import repeated_text
from emoscope.llm.repeated_text import anchors, remove_repeats


def expected(texts, length):
    """Spans and remaining bytes of each text, from a count of all its windows."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, np.int8)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = 1
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
        yield len(text), [tuple(e) for e in edges], bytes(b for b, g in zip(text, gone[1:]) if not g)


def made_up_texts():
    """Invented texts: shared passages in varied surroundings, edited copies, runs of one letter, odd rows."""
    rng = random.Random(11)

    def text(n, letters="abcdé "):
        return "".join(rng.choices(letters, k=n))

    passages = [text(rng.randrange(15, 90)) for _ in range(6)]
    texts = ["".join(rng.choice([text(rng.randrange(40)), rng.choice(passages)]) for _ in range(6)) for _ in range(60)]
    texts += [t[:k] + "#" + t[k + 1:] for t in texts[:15] for k in [rng.randrange(60)]]
    return texts + texts[:3] + [None, "", "", "a" * 300, "ab" * 70, "x" * 19, "x" * 19, "y" * 20, "y" * 20]


@pytest.mark.parametrize("most_pieces", [40_000, 3])
def test_equals_a_count_of_all_windows(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeated_text, "MOST_PIECES", most_pieces)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, b"k") for i, t in enumerate(texts)], "doc_id long, text string, kept binary")
    found = {r.doc_id: r for r in remove_repeats(docs, 20).collect()}
    assert len(found) == len(texts)
    for i, (n_bytes, spans, kept) in enumerate(expected(texts, 20)):
        row = found[i]
        assert (row.n_bytes, [tuple(s) for s in row.spans]) == (n_bytes, spans)
        assert row.text_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()
        assert row.kept is None and not spans or bytes(row.kept) == kept


def test_equal_windows_have_equal_anchors(monkeypatch):
    monkeypatch.setattr(repeated_text, "WINDOWS_TOGETHER", 64)
    data = np.frombuffer(" ".join(t or "" for t in made_up_texts()).encode(), np.uint8)
    runs, offsets = anchors(data, np.array([200, 200, len(data)]), 20), {}
    windows = [(w, anchor - w, key) for first, n, anchor, key in runs.tolist() for w in range(first, first + n)]
    assert [w for w, _, _ in windows] == [*range(181), *range(200, len(data) - 19)]
    for w, offset, key in windows:
        assert offsets.setdefault(data[w:w + 20].tobytes(), (offset, key)) == (offset, key)


def test_no_documents(no_documents):
    assert remove_repeats(no_documents).count() == 0
