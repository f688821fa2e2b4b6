import random
import re

from pyspark.sql import functions as F

from emoscope.llm.fill_in_middle import BLOCK_BYTES, BlockTree, fill_in_middle, restored_text

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def test_cuts_equal_those_of_a_plain_search():
    """Made-up texts from one block to many, some with a unit that spans blocks."""
    rng = random.Random(4)
    for n in (0, 1, 2, 40, 700, 3000):
        text = "".join(rng.choices("aé日🎉 \n\x85", k=n)) + "x" * rng.choice([0, 3 * BLOCK_BYTES]) + rng.choice(["", "  "])
        ends = [0] + [m.end() for m in UNIT.finditer(text)]
        tree = BlockTree(text.encode())
        assert (tree.units, tree.chars) == (len(ends) - 1, len(text))
        for k in rng.sample(range(len(ends)), min(len(ends), 60)) + [len(ends) - 1]:
            assert tree.cut(k) == (len(text[:ends[k]].encode()), ends[k])


def test_documents(spark, documents, no_documents):
    """All forms occur, each text can be restored, and rows with marks or without text stay."""
    texts = ["<P", "one two", "a <M> b", "S> three  four\n", ">", None]
    more = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(100, 400)] + [(None, "x y")] * 2,
                                 "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(more)
    found = fill_in_middle(docs).select("*", restored_text().alias("restored")).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    given = sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id or -1, r.restored) for r in found) == given
    for r in found:
        if r.form == "plain":
            assert r.prefix_chars is None and r.output == r.restored
        else:
            cuts = r.restored[:r.prefix_chars], r.restored[r.prefix_chars:][:r.middle_chars]
            order = f"<P>{cuts[0]}<S>" if r.form == "psm" else f"<P>{cuts[0]}<M>"
            assert order in r.output and r.output.endswith("<M>" + cuts[1])
            assert "<M>" not in r.restored
    assert fill_in_middle(documents).where(F.col("n") == 0).count() == 2
    assert fill_in_middle(no_documents).count() == 0
