import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emoscope.llm.language_id import LanguageModel, identify, sample_text
from emoscope.llm.language_model import score_documents
from emoscope.llm.licences import NOTICES, LicenceScanner, licence_summary, scan_licences
from emoscope.llm.mixing import fit_rates, mix_to_targets
from emoscope.llm.suffix_automaton import ROOT, SuffixAutomaton
from emoscope.llm.vector_search import top_products

#: Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ba", "no", "ti", "re"], "bb": ["schu", "ger", "und", "lo"], "cc": ["que", "ção", "mi", "zu"]}


def invented(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_matching_statistics():
    sources, text = ["abcbc", "cabba"], "abbcabcabba"
    automaton, state, length = SuffixAutomaton(sources), ROOT, 0
    for i, c in enumerate(text):
        state, length = automaton.step(state, length, c)
        best = max(k for k in range(i + 2) if any(text[i + 1 - k:i + 1] in s for s in sources))
        assert length == best


def test_languages_of_held_out_text(spark, documents):
    rng = random.Random(2)
    rows = [(i, invented(lang, rng.randint(3, 300), rng), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = sample_text(docs.where("doc_id < 90"))
    found = {r.doc_id: r.lang_pred for r in identify(docs.where("doc_id >= 90"), samples).collect()}
    assert sum(found[i] == lang for i, _, lang in rows[90:]) >= 0.97 * len(found)
    odd = {r.doc_id: r for r in identify(documents, samples).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {2, 3, 4}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in identify(documents, {}).collect()} == {"und"}


def test_languages_with_hardly_any_text_win_nothing():
    """Made-up languages; three labels have an empty or very short text."""
    rng = random.Random(7)
    samples = {lang: invented(lang, 3000, rng) for lang in SYLLABLES}
    model = LanguageModel(samples | {"a0": "", "a1": "bat", "a2": "no und que"})
    truth = ["aa", "bb", "cc"] * 20
    costs = model.costs([invented(lang, 30, rng) for lang in truth])
    assert [model.languages[i] for i in costs.argmin(axis=0)] == truth


def test_language_model_beats_word_frequencies(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng.choice(["aa", "bb"]), 120, rng)) for i in range(300)] + [(300, None), (301, ""), (302, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [w.encode() for w in (t or "").split()] + [None] for i, t in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    whole = sum(counts.values()) + len(counts) + 1
    for i, ts in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in counts for t in ts), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / whole) for t in ts), rel_tol=1e-9)
    held_out = [r for i, r in got.items() if i % 3 == 0 and i < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_learns_what_follows_what(spark):
    """Made-up texts: each of four words is as frequent as the others, but has its own successor."""
    rows = [(i, " ".join(["left right", "up down"][(i + k) % 2] for k in range(2500))) for i in range(40)]
    rows += [(100, "up down left right up down"), (101, "up down left down up right")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") < 100).collect()}
    assert math.isclose(got[100].base_score, got[101].base_score)
    assert got[100].score > got[101].score + 0.5


def test_language_model_without_training_text(spark, documents, no_documents):
    rows = score_documents(documents, F.lit(False)).collect()
    assert len(rows) == documents.count() and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
    assert score_documents(no_documents, F.lit(True)).count() == 0


def test_licences(spark, documents):
    text = "x all rights reserved. Licensed, under the Apache License (Version 2.0) cc by general public license"
    n, phrases, spans = LicenceScanner().scan(text)
    assert n == 17 and [(p["label"], p["word"]) for p in phrases] == [("reserved", 1), ("cc-by", 12), ("gpl", 14)]
    assert [(s["label"], s["first_word"], s["last_word"]) for s in spans] == [("apache-2.0", 4, 11)]
    changed = ("permission is hereby granted free of charge to any PERSON or body obtaining a copy of this software and "
               "associated documentation files the software to deal in the software without restriction")
    assert [s["label"] for s in LicenceScanner().scan(changed)[2]] == ["mit"]
    rows = {r.doc_id: r for r in licence_summary(scan_licences(documents)).collect()}
    assert (rows[11].n_base, rows[11].first_word, rows[11].last_word, rows[11].labels) == (2, 0, 3, "reserved")
    assert (rows[2].n_words, rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, 0, None, "", 0.0)


@pytest.mark.parametrize("label, text", [
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("bsd-3-clause", "Licensed under the BSD 3-Clause License"),
    ("bsd-2-clause", "Licensed under the BSD 2-Clause License"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
])
def test_each_licence_has_its_own_label(label, text):
    assert {s["label"] for s in LicenceScanner().scan(f"Some words before. {text} And some after.")[2]} == {label}


def test_whole_licence_is_one_or_more_spans_up_to_its_end():
    paragraphs = [text for label, text in NOTICES if label == "mit" and len(text) > 100]
    n, _, spans = LicenceScanner().scan(" ".join(paragraphs))
    assert len(paragraphs) == 3 and {s["label"] for s in spans} == {"mit"}
    assert sum(s["last_word"] - s["first_word"] + 1 for s in spans) == n


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    table = np.round(rng.normal(size=(700, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(800, None), (810, [1.0, None]), (820, [math.nan] * 8), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(table * 256).astype(int)
    want = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_products(vectors, F.col("vec_id") % 20 == 0).collect()} == want
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_rates_meet_the_targets(spark, documents):
    rng = random.Random(8)
    rows = [(i, invented(["aa", "bb", "cc"][i % 10 // 4], rng.randint(20, 200), rng)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, ["aa", "bb", "cc"][i % 10 // 4]) for i in range(300)], "doc_id long, domain string")
    mixed = mix_to_targets(docs, labelled, {"aa": 0.2, "bb": 0.8}).collect()
    whole = sum(r.n_tokens for r in mixed)
    assert whole == sum(len(t.split()) for _, t in rows)
    for domain, share in {"aa": 0.2, "bb": 0.8, "cc": 0.0}.items():
        got = sum(r.rate * r.n_tokens * r.membership[domain] for r in mixed)
        assert abs(got / whole - share) < 0.02
    assert sum(r.domain == ["aa", "bb", "cc"][r.doc_id % 10 // 4] for r in mixed) > 590
    assert mix_to_targets(documents, labelled, {"aa": 1.0}).count() == documents.count()
    assert {r.rate for r in mix_to_targets(documents, labelled.limit(0), {"aa": 1.0}).collect()} == {1.0}


def test_rates_move_the_tokens_of_unseen_labels(spark):
    """Both made-up domains use the same words, each some of them more often."""
    rng = random.Random(9)
    vocabulary = [invented("aa", 1, rng) + str(i) for i in range(60)]
    weights = {"aa": [3] * 30 + [1] * 30, "bb": [1] * 30 + [3] * 30}
    truth = ["aa" if i % 4 else "bb" for i in range(600)]
    rows = [(i, " ".join(rng.choices(vocabulary, weights[d], k=rng.randint(60, 200)))) for i, d in enumerate(truth)]
    labelled = spark.createDataFrame([(i, d) for i, d in enumerate(truth) if i < 400], "doc_id long, domain string")
    mixed = mix_to_targets(spark.createDataFrame(rows, "doc_id long, text string"), labelled, {"aa": 0.5, "bb": 0.5}).collect()
    used = Counter()
    for r in mixed:
        if r.doc_id >= 400:
            used[truth[r.doc_id]] += r.rate * r.n_tokens
    assert abs(used["bb"] / sum(used.values()) - 0.5) < 0.05
    assert all(r.domain == truth[r.doc_id] for r in mixed if r.doc_id < 400)


def test_rates_reach_targets_of_similar_documents(spark):
    members = spark.createDataFrame([(1, [0.55, 0.45]), (1, [0.45, 0.55])], "n_tokens long, membership array<double>")
    first, second = sorted(r.rate for r in members.select(fit_rates(members, [0.95, 1.05]).alias("rate")).collect())
    assert abs((0.55 * first + 0.45 * second) / 2 - 0.475) < 0.001 and abs(first + second - 2) < 0.001
    alike = spark.createDataFrame([(1, [0.5, 0.5]), (3, [0.5, 0.5])], "n_tokens long, membership array<double>")
    assert all(abs(r.rate - 1) < 0.001 for r in alike.select(fit_rates(alike, [1.0, 3.0]).alias("rate")).collect())


def test_rates_equal_those_of_a_plain_solver(spark):
    """Made-up documents. No rates meet the targets of the second case; there the steps end close to the least miss."""
    rng = np.random.default_rng(12)
    tokens = rng.integers(0, 50, 40)
    member = rng.dirichlet([0.4, 0.4, 0.4], 40)
    member[:, 2] = np.maximum(member[:, 2], 0.3)
    member /= member.sum(axis=1, keepdims=True)
    members = spark.createDataFrame([(int(n), m.tolist()) for n, m in zip(tokens, member)],
                                    "n_tokens long, membership array<double>").coalesce(1).cache()
    for shares in ([0.2, 0.3, 0.5], [0.6, 0.4, 0.001]):
        found = np.array([tuple(r) for r in members.select(
            "n_tokens", fit_rates(members, [s * tokens.sum() for s in shares]).alias("rate"), *[
                F.col("membership")[i] for i in range(3)]).collect()])
        totals = (found[:, 0] * found[:, 1]) @ found[:, 2:] / tokens.sum()
        rate, part = np.ones(40), member * tokens[:, None] / tokens.sum()
        for _ in range(200_000):
            rate = np.maximum(0, rate - 5 * part @ (rate @ part - shares))
        assert found[:, 1].min() >= 0
        assert np.linalg.norm(totals - shares) < 1.05 * np.linalg.norm(rate @ part - shares) + 1e-4
