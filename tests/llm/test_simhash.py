import random

import numpy as np

from emoscope.llm.components import connected_components
from emoscope.llm.simhash import close_fingerprints, fingerprint, near_duplicates, spanning_links


def groups(n, links):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(i) for i in range(n)]


def test_fingerprint_of_few_words():
    assert fingerprint("", 4) == fingerprint(" \n", 4) == 0
    assert fingerprint("One  two", 4) == fingerprint("one two", 4) != 0


def test_all_close_pairs_are_connected(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(60)]
    bits = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(8)})
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    found = close_fingerprints(spark.createDataFrame(rows, "node long, bits long"), 4).collect()
    assert all((bits[r.u] ^ bits[r.v]).bit_count() <= 4 for r in found)
    pairs = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    assert groups(len(bits), [(r.u, r.v) for r in found]) == groups(len(bits), pairs)


def test_links_are_no_more_than_rows():
    bits = np.arange(500, dtype=np.uint64) & np.uint64(7)
    assert len(spanning_links(np.zeros(500, np.int64), bits, 4)) == 499


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301)], "u long, v long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {301: 300}


def test_documents(spark, documents, no_documents):
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert len(found) == documents.count()
    assert found[1].component_id == 0 and found[9].component_id == 8
    assert found[2].fingerprint == "0" * 16 and {found[i].component_id for i in (2, 3, 4)} == {2}
    assert near_duplicates(no_documents).count() == 0
