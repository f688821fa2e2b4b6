import hashlib
import math
import random
import re
import zlib
from collections import Counter

from emoscope.llm.importance_sampling import cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target, percent, least):
    corpus = Counter(b for _, t in rows for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    found = []
    for doc_id, text in rows:
        n, own = features(text)
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in own)
        weight = gain // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n))
    able = sorted((-f[3], f[0]) for f in found if f[4] >= least)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[:len(able) * percent // 100])}
    return {f[0]: (*f[:4], ranks.get(f[0])) for f in found}


def test_equals_a_plain_computation(spark):
    """Made-up texts, among them odd characters, a word too long for any table, null and empty ones."""
    rng = random.Random(6)
    words = ["Über", "it's", "x" * 200, "日本", "a", "b2", "C-D", "\x85", "Z"] + [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)] + [(900, None), (901, ""), (902, "..")]
    target = [" ".join(rng.choices(words[:15], k=30)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, i, "r") for i, t in rows], "doc_id long, text string, score int, rank string")
    found = resample(docs, spark.createDataFrame([(t,) for t in [*target, None]], "text string"))
    assert {r.doc_id: tuple(r) for r in found.collect()} == expected(rows, target, 25, 20)


def test_cutoff_among_ties(spark):
    rng = random.Random(8)
    keys = [(rng.randrange(-3, 4), rng.randrange(30)) for _ in range(500)]
    table = spark.createDataFrame(keys, "score long, id long").repartition(7).cache()
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for place in (1, 2, 250, 499, 500):
        assert cutoff(table, place) == ordered[place - 1]


def test_odd_rows(spark, documents, no_documents):
    """A made-up row that came many times is drawn as often as there is room; no rows give no rows."""
    target = spark.createDataFrame([], "text string")
    assert resample(no_documents, target).count() == 0
    again = spark.createDataFrame([(None, "same words " * 20)] * 40 + [(1, "x")], "doc_id long, text string")
    ranks = sorted(r["rank"] for r in resample(again, target).collect() if r["rank"])
    assert ranks == list(range(1, 11))
    assert resample(documents, target).count() == documents.count()
