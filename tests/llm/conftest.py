import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A few made-up documents with odd rows: null, empty, repeated, very long, clashing column names."""
    long = "word " * 20_000
    texts = ["The cat sat on the mat.", "The  cat sat\non the mat.", None, "", " \n", "Été déjà 12 œuvres", long, long + "end",
             "a", "a", "İstanbul ΣΑΣ <|endoftext|> it's 日本 🎉", "All rights reserved. All rights reserved."]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digit string, row long")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
