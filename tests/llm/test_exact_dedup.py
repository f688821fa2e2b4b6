import hashlib
import random
import re

from emoscope.llm.exact_dedup import duplicate_groups


def expected(rows):
    keys = [(i, re.sub(r"[\x20\x09-\x0D]", "", t or ""), len(t or "")) for i, t in rows]
    out = set()
    for i, key, _ in keys:
        same = [(-n, j) for j, k, n in keys if k == key]
        keep = min(same)[1]
        out.add((i, keep, len(same), keep == i, hashlib.sha256(key.encode()).hexdigest()))
    return out


def test_groups_equal_brute_force(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert {tuple(r) for r in duplicate_groups(documents).collect()} == expected(rows)


def test_texts_that_differ_late_or_in_length_only(spark):
    rng = random.Random(1)
    base = "".join(rng.choice("ab ") for _ in range(30_000))
    texts = [base, base + " ", base[:-1] + "c", base[:64], base[:64] + "a", base[:1200] + "x", base[:1200] + "y", base]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in duplicate_groups(docs).collect()} == expected(rows)


def test_repeated_ids_and_no_rows(spark, no_documents):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, "y"), (None, "y")], "doc_id long, text string")
    found = sorted((r.doc_id, r.keep_id, r.group_size) for r in duplicate_groups(docs).collect())
    assert found == [(1, 1, 2), (1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert duplicate_groups(no_documents).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    rows = [(7, "a b")] * 5 + [(7, "ab"), (8, "ab"), (9, "c"), (9, "c"), (9, "d")] + [(3, "long " * 50)] * 3
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.where("kept").collect()) == [3, 7, 9, 9]
