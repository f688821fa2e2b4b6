import pathlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from emoscope.session import checkpoint_dir


def test_mix_keeps_labelled_text_of_every_harmless_domain(spark, tmp_path):
    """Made-up documents, a few of them plain and few of all labelled; "vile" stands for toxic words."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    kinds = ["toxic" if i % 10 == 0 else "plain" if i % 10 == 1 else "good" for i in range(1000)]
    extra = {"toxic": ["vile"], "plain": ["|", "|"], "good": []}
    rows = [(i, " ".join(rng.choices(words, k=80) + extra[k] * 5)) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(i, int(k == "good"), int(k == "toxic")) for i, k in enumerate(kinds) if i % 100 < 30]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()}
    assert {i for i, quality, toxic in labels if not toxic} == kept & {i for i, _, _ in labels}
    assert all((k != "toxic") == (i in kept) for i, k in enumerate(kinds))


def test_rows_delivered_again_go(spark):
    """Made-up documents; one came many times, and id 2 names two texts, one of them a copy."""
    rng = random.Random(5)
    first, second, third = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, first)] * 40 + [(2, first), (2, second), (3, third), (3, third + " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, first), (2, second), (3, third + " ")]
    again = corpus_pipeline.drop_near_copies(spark, docs.where("doc_id <> 2"), "")
    assert sorted(map(tuple, again.collect())) == [(1, first), (3, third + " ")]


def test_languages_with_odd_rows(spark, documents, no_documents):
    """Made-up rows: the same id with texts in two languages, none at all, and names that clash with the job's own."""
    rng = random.Random(7)
    words = {"aa": ["bano", "tire", "noba"], "bb": ["schuger", "undlo", "gerund"]}
    rows = [(i if i % 5 else None, " ".join(rng.choices(words[lang], k=40)), lang, lang, 7, i)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(1, "12 ..", "aa", "-", 7, 99), (1, None, "aa", "-", 7, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, found int, `a.b` long")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    kept = found.collect()
    assert len(kept) == 80 and all(r.lang == r.lang_pred for r in kept)
    assert sorted(r["a.b"] for r in kept) == list(range(80))
    none = no_documents.withColumn("lang", F.lit("aa"))
    assert corpus_pipeline.identify_language(spark, none, "").count() == 0


def test_all_stages_leave_one_table(spark, tmp_path):
    """Made-up documents from raw to packed; what the stages wrote on the way is gone."""
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(60)) for _ in range(30)]
    rows = [(i, t, "aa", "web", len(t)) for i, t in enumerate(texts + texts[:10] + ["1 2"])]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(15)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    tables = pathlib.Path(checkpoint_dir(spark).removeprefix("file:")) / "tables"
    before = set(tables.glob("*"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert len({r.doc_id for r in packed.collect()}) == 30
    assert len(set(tables.glob("*")) - before) == 1
