"""Exact duplicates by distributed MSD radix partitioning.

Texts are compared without white space. Each is seen as a key string: its
length, then its bytes. The job splits the documents by successive digits of
that string, most significant first, as a radix sort does. A group that is down
to one document is finished, and so is a group whose strings have ended: its
members are equal, byte for byte, without any digest. Digits grow sixteenfold
from level to level, so a text of n bytes takes about log16(n) levels, and only
documents that still share everything with another one reach the next level.

A digit's groups are counted with map-side aggregation and joined back from a
written table, so a text that a third of the documents share is summed inside
each task and its partition can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import WHITE_SPACE, id_and_text
from emoscope.session import materialize

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16


def normalised(text: F.Column) -> F.Column:
    """The UTF-8 bytes of a text without its white space."""
    return F.translate(text, WHITE_SPACE, "").cast("binary")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for it.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text
    without white space, for other systems; it decides nothing here). Of equal
    texts the one with the most characters stays, then the smallest id. A null
    text equals an empty one. Rows without an id can't be named and are left
    out. Rows that repeat an id count as members of their own, and exactly one
    row of each group is ``kept``; no rows give no rows.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL").select(
        "doc_id", F.length("text").alias("n_chars"), normalised(F.col("text")).alias("rest")
    ).select(
        "doc_id", "n_chars", F.length("rest").cast("long").alias("n_bytes"),
        F.substring("rest", 1, FIRST_DIGIT_BYTES).alias("digit"), "rest",
    )
    catalogue = materialize(
        texts.select("doc_id", "n_chars", "n_bytes", "digit", F.sha2("rest", 256).alias("text_sha256"),
                     F.monotonically_increasing_id().alias("row"))
    )
    shared = _shared_digits(catalogue, ["n_bytes", "digit"])
    crowded = materialize(catalogue.join(shared, ["n_bytes", "digit"]))

    ended = [_members(crowded.where(F.col("n_bytes") <= FIRST_DIGIT_BYTES), 0)]
    seen, width, level = FIRST_DIGIT_BYTES, FIRST_DIGIT_BYTES * DIGIT_GROWTH, 1
    key = ["doc_id", "n_bytes", "digit"]
    going = crowded.where(F.col("n_bytes") > seen).select(*key, "group").distinct()
    rows = materialize(texts.join(going, key).select(
        "doc_id", "n_chars", "n_bytes", "group", F.sha2("rest", 256).alias("text_sha256"),
        F.expr(f"substring(rest, {seen + 1})").alias("rest"),
    ))
    while not rows.isEmpty():
        split = rows.withColumn("digit", F.substring("rest", 1, width))
        shared = _shared_digits(split, ["group", "digit"], "next_group")
        rows = materialize(split.join(shared, ["group", "digit"]).select(
            "doc_id", "n_chars", "n_bytes", F.col("next_group").alias("group"), "text_sha256",
            F.expr(f"substring(rest, {width + 1})").alias("rest"),
        ))
        seen, width = seen + width, width * DIGIT_GROWTH
        ended.append(_members(rows.where(F.col("n_bytes") <= seen), level))
        rows = rows.where(F.col("n_bytes") > seen)
        level += 1

    members = reduce(DataFrame.unionByName, ended)
    stays = materialize(members.groupBy("level", "group").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    ))
    # An id can have several rows with the text; the one with the most characters stands for it.
    standing = crowded.groupBy("doc_id", "text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "row"))["row"].alias("keep_row"))
    verdicts = (members.select("level", "group", "doc_id", "text_sha256").distinct()
                .join(stays, ["level", "group"]).drop("level", "group")
                .join(standing, ["doc_id", "text_sha256"]))
    return catalogue.join(verdicts, ["doc_id", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep_id").isNull() | (F.col("keep_id") == F.col("doc_id")) & (F.col("keep_row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def _shared_digits(rows: DataFrame, keys: list[str], name: str = "group") -> DataFrame:
    """The keys that more than one row has, numbered, as a table."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return materialize(counted.select(*keys, F.monotonically_increasing_id().alias(name)))


def _members(rows: DataFrame, level: int) -> DataFrame:
    return rows.select(F.lit(level).alias("level"), "group", "doc_id", "n_chars", "text_sha256")
