import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from emoscope.llm.packing import SumOfSquares, pack_documents
from emoscope.llm.token_counts import token_counts
from emoscope.llm.tokens import WordTokenizer, read_definition, tokenizer_path
from emoscope.llm.wavelet import WaveletMatrix, find_token, read_corpus, write_corpus


@pytest.fixture(scope="module")
def encoded(documents):
    """The ids of each document as the tokenizer itself gives them, and the end id."""
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in documents.collect()}


def test_word_tokenizer_equals_the_library():
    """Made-up texts of letters, marks and odd characters; the small memory is halved many times."""
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(1)
    parts = [*"aZé×÷ßÀÿ.,;:!?'&% \n\t12", "\u0301", "\u0338", "Σ", "İ", "<|", "|>", "日", "…", "\x85", "\u037e", "'s", "'ll"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(4000)]
    own, library = WordTokenizer(read_definition(path), 500), Tokenizer.from_file(path)
    for i in range(0, len(texts), 200):
        for found, wanted in zip(own.encode(texts[i:i + 200]), library.encode_batch(texts[i:i + 200], add_special_tokens=False)):
            assert np.frombuffer(found, "<u4").tolist() == wanted.ids


def test_wavelet_matrix_answers_like_the_list():
    values = np.random.default_rng(1).integers(0, 37, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(values)
    assert (matrix.decode() == values).all()
    assert [matrix.access(i) for i in range(0, 3000, 41)] == values[::41].tolist()
    assert [matrix.rank(5, i) for i in range(0, 3001, 60)] == [int((values[:i] == 5).sum()) for i in range(0, 3001, 60)]
    assert [matrix.select(5, k) for k in range(matrix.rank(5, 3000))] == np.flatnonzero(values == 5).tolist()
    assert matrix.rank(99, 3000) == 0


def test_corpus_round_trip(spark, documents, no_documents, encoded, tmp_path):
    write_corpus(documents, str(tmp_path / "corpus"), tokenizer_path("word_bpe_49k.json"))
    rows = read_corpus(spark, str(tmp_path / "corpus")).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [encoded[r.doc_id] for r in rows]
    sizes = [len(encoded[i]) for i in sorted(encoded)]
    assert [(r.start, r.n_tokens) for r in rows] == [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]
    places = {(r.doc_id, r.place) for r in find_token(spark, str(tmp_path / "corpus"), 1).collect()}
    assert places == {(d, i) for d, ids in encoded.items() for i, t in enumerate(ids) if t == 1}
    write_corpus(no_documents, str(tmp_path / "empty"), tokenizer_path("word_bpe_49k.json"))
    assert read_corpus(spark, str(tmp_path / "empty")).count() == 0


def test_packed_sequences_hold_every_token_once(spark, documents, no_documents, encoded):
    rows = pack_documents(documents, tokenizer_path("word_bpe_49k.json"), capacity=64).collect()
    whole, sequences = {}, {}
    for r in rows:
        whole.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in whole.items()} == encoded
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert pack_documents(no_documents, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_sum_of_squares_wastes_little():
    rng, packer = np.random.default_rng(5), SumOfSquares(100)
    sizes = rng.integers(1, 60, 5000).tolist()
    used = len({packer.place(s)[0] for s in sizes})
    assert used <= sum(sizes) / 100 * 1.01 + 1


def test_token_counts_equal_the_library(spark, documents, no_documents):
    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["  two  spaces ", "\n", " \n", "a \n b\n\n", "▁x▁▁y", "<s> </s> <unk>", "tab\there\r\n", " x", "é́"]
    more = spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(more)
    want = {r.doc_id: (len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in rows.collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(rows, path).collect()}
    assert got == want
    assert token_counts(no_documents, path).count() == 0
    assert os.path.basename(path) == "piece_bpe_32k.model"
