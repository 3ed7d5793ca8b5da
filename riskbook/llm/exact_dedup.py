"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Documents are told apart by the cheapest mark that does so. Which marks repeat
is kept in a bitmap of fixed size, so every scan can test it without a shuffle
of texts; a bit that two different marks share only costs a needless hash. Only
ids and hashes of documents whose length and prefix repeat are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.tables import lookup, save, without

#: Characters of the normalised text that the prefix hash covers.
PREFIX_CHARS = 64
#: Bits of the bitmap of repeated marks; it is broadcast as at most BITS / 64 rows.
BITS = 1 << 23


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _slot(marks: list[str]) -> Column:
    return F.pmod(F.xxhash64(*marks), F.lit(BITS))


def _repeated(rows: DataFrame, marks: list[str]) -> DataFrame:
    """Bitmap of the marks that several rows have."""
    slots = rows.groupBy(_slot(marks).alias("slot")).count().where("count > 1")
    return slots.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))


def _marked(rows: DataFrame, marks: list[str], bitmap: DataFrame) -> DataFrame:
    """Add ``repeats``: whether the row's marks are in the bitmap."""
    slot = rows.withColumn("slot", _slot(marks)).withColumn("word", F.expr("slot div 64"))
    hit = F.expr("coalesce(shiftright(bits, cast(slot % 64 as int)) & 1L, 0L) = 1L")
    return slot.join(F.broadcast(bitmap), "word", "left").withColumn("repeats", hit).drop(
        "slot", "word", "bits")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digests: bool = False) -> DataFrame:
    """Group equal texts; returns (id, keep_id, group_size[, text_sha256]) for every row with an id.

    With ``digests`` every text is hashed in full, also where its length or start already tell it apart.

    Texts are equal when they are identical after ``normalised``; of equal texts
    the smallest id stays. Null and empty texts are equal to each other. Rows
    without an id are left out, as no result could name them; a row that repeats
    an id counts in its group's size and stays or goes with that id.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).select(
        "id", "text", F.octet_length("text").alias("length"))
    prefix = F.xxhash64(F.substring("text", 1, PREFIX_CHARS))
    marks = save(texts.select("id", "length", prefix.alias("prefix")))
    same_length = _marked(marks, ["length"], _repeated(marks, ["length"])).where("repeats")
    same_start = save(_repeated(same_length, ["length", "prefix"]))
    full_hash = F.sha2(F.col("text").cast("binary"), 256)
    own_digest = [full_hash.alias("text_sha256")] * digests
    hashed = save(_marked(texts.withColumn("prefix", prefix), ["length", "prefix"], same_start)
                  .select("id", F.when(F.col("repeats"), full_hash).alias("digest"), *own_digest))
    groups = save(hashed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    own = ["text_sha256"] * digests
    alone = hashed.where("digest is null").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *own)
    shared = lookup(hashed.where("digest is not null"), groups, "digest", "group_size")
    return alone.unionByName(shared.select("id", "keep_id", "group_size", *own))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents without later copies of an equal text; rows without an id stay."""
    found = exact_duplicates(docs, id_col, text_col)
    return without(docs, id_col, found.where("id <> keep_id").select("id"))
