"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage reads what the one before it
wrote, and all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emoscope.llm import exact_dedup, language_id, mixing, packing, queries, simhash
from emoscope.llm.tokens import tokenizer_path
from emoscope.session import materialize, temporary_tables

#: Documents with a lower rate in the mix are left out; the others stay once.
LEAST_RATE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its language; those without any letters go.

    A label that came with a document is what the others are learned from.
    """
    return language_id.with_language(docs, language_id.sample_text(docs))


def _apply(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row for each document that a row of ``verdicts`` (doc_id, kept, maybe text_sha256) keeps.

    Few documents go, so ``docs`` are matched with the ids of those alone. Rows that
    share an id are the same document if their texts are equal but for white
    space; the longest stays. Rows without an id can't be told apart by a verdict
    and stay.
    """
    ids = verdicts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("kept").alias("kept"))
    going = materialize(ids.where("doc_id IS NOT NULL AND (n > 1 OR NOT kept)"))
    rest = docs.join(going, "doc_id", "left_anti").select(docs.columns)
    repeated = going.where("kept")
    if repeated.isEmpty():
        return rest
    text = exact_dedup.normalised(F.coalesce("text", F.lit("")))
    rows = docs.join(repeated, "doc_id", "left_semi").select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), F.struct(*docs.columns).alias("document"))
    if "text_sha256" in verdicts.columns:
        rows = rows.join(verdicts.where("kept"), ["doc_id", "text_sha256"], "left_semi")
    longest = rows.groupBy("doc_id", "text_sha256").agg(
        F.max_by("document", F.coalesce(F.length("document.text"), F.lit(0))).alias("document"))
    return rest.unionByName(longest.select("document.*"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for white space, the longest stays."""
    return _apply(docs, materialize(exact_dedup.duplicate_groups(docs).select("doc_id", "text_sha256", "kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return _apply(docs, groups.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take toxic text out of the mix and keep the tokens of every other domain.

    So a document's rate is about the probability that it isn't toxic, whatever
    else it is.
    """
    rates = mixing.mix_without(docs, queries.label_domains(spark, sf_dir), "toxic")
    going = materialize(rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).where(F.col("rate") < LEAST_RATE))
    return docs.join(going, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, one row per piece."""
    return packing.pack_documents(docs, tokenizer_path(queries.WORD_TOKENIZER), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_domains),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``.

    Each result is a table of its own. Once it is written, the tables that the
    stage worked with and the one that it read are deleted.
    """
    docs, read = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for _, stage in STAGES:
        with temporary_tables(spark) as made:
            docs = materialize(stage(spark, docs, sf_dir))
            written = made.pop()
            made.extend(read)
        read = [written]
    return docs
