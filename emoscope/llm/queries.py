"""Named corpus jobs: each takes (spark, folder) and returns a DataFrame over whole tables.

The folder holds Parquet tables ``documents``, ``embeddings`` and ``labels``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emoscope.llm import (exact_dedup, fill_in_middle, importance_sampling, language_id, language_model, licences, mixing,
                          packing, repeated_text, simhash, token_counts, vector_search, wavelet)
from emoscope.llm.tokens import tokenizer_path
from emoscope.session import checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BITS = 4, 4
REPEATED_BYTES = 400
#: Wanted shares of the corpus's tokens by domain of the labels table; toxic text gets none.
DOMAIN_WEIGHTS = {"good": 0.85, "plain": 0.15}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays among texts that are equal but for white space."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    samples = language_id.sample_text(docs.where(_fold(3) != 1))
    return language_id.identify(docs, samples).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards to the shared folder and list its documents from there."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpora/{uuid.uuid4().hex}"
    wavelet.write_corpus(_table(spark, folder, "documents"), path, tokenizer_path(WORD_TOKENIZER))
    return wavelet.read_corpus(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under two language models learned from six sevenths."""
    scores = language_model.score_documents(_table(spark, folder, "documents"), _fold(7) != 2)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products with other vectors for every fiftieth vector."""
    return vector_search.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a model's context."""
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer_path(PIECE_TOKENIZER))


def label_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, good or plain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return _table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the corpus has the wanted share of each domain."""
    return mixing.mix_to_targets(_table(spark, folder, "documents"), label_domains(spark, folder), DOMAIN_WEIGHTS)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.licence_summary(licences.scan_licences(_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of 400 bytes or more that occur elsewhere, and what is left."""
    found = repeated_text.remove_repeats(_table(spark, folder, "documents"), REPEATED_BYTES)
    return found.select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are rearranged for filling in the middle, with checksums of the new and the restored text."""
    found = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they look like the texts of the benchmark."""
    return importance_sampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
