"""Benchmark decontamination with a distributed positional inverted index.

Postings (term, document, position) of every benchmark term are stored for the
whole corpus. A benchmark passage is searched by its rarest terms: their
posting lists, shifted by each term's offset in the passage, meet at the
alignments where the passage may occur, and the lists of the remaining terms
are read only for the documents found. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.tables import save, small, without

#: Words of a passage that must follow each other in a document to count as copied.
WINDOW = 13
#: Rarest terms of each window whose shifted posting lists are intersected first.
RAREST = 2
#: A document is contaminated if copied words make up at least this share, one in so many words.
LEAST_SHARE = 20
#: Entry at the position after a document's last word; no word contains a line feed.
END = "\n"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OTHER_CAPITALS = r"[\p{javaUpperCase}\p{Lt}&&[^\x00-\x7F]]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of ASCII letters and digits and any other characters, with A-Z as a-z; null has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster, but it also changes capitals outside A-Z.
    lowered = F.when(text.rlike(OTHER_CAPITALS), F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(lowered.otherwise(F.lower(text)), NOT_WORD), "")


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Store the postings (term, doc, position) of the given (word, term) pairs over all documents.

    The term -1 marks the end of each document, so its position is the document's length in words.
    """
    end = docs.sparkSession.createDataFrame([(END, -1)], "word string, term long")
    listed = small(save(terms.select("word", "term").unionByName(end)))
    tokens = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"),
        F.posexplode(F.concat(words(F.col(text_col)), F.array(F.lit(END)))).alias("position", "word"))
    return save(tokens.join(listed, "word").select("term", "doc", "position"))


def passages(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_id, at, word, length) for every word of every benchmark text.

    ``item`` numbers the texts, so those that repeat or lack an item_id stay apart.
    """
    numbered = save(items.select(F.col(item_col).alias("item_id"), words(F.col(text_col)).alias("words"))
                    .withColumn("item", F.monotonically_increasing_id()))
    return numbered.select("item", "item_id", F.size("words").alias("length"),
                           F.posexplode("words").alias("at", "word"))


def _rarest(placed: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """The places (term, item, at, needed) of the ``count`` rarest terms of every window."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    first = F.greatest(F.lit(0), F.col("at") - (WINDOW - 1))
    last = F.least(F.col("at"), F.greatest(F.lit(0), F.col("length") - WINDOW))
    windows = placed.join(frequency, "term", "left").withColumn("start", F.explode(F.sequence(first, last)))
    order = Window.partitionBy("item", "start").orderBy(F.coalesce("postings", F.lit(0)), "at")
    return windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "term", "item", "at", F.least(F.lit(count), "length").alias("needed")).distinct()


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", slop: int = 0
                  ) -> tuple[DataFrame, DataFrame]:
    """Search all documents for every window of the benchmark texts.

    Returns the hits (doc, item_id, position), one for each document word inside
    an occurrence, and the lengths (doc, n_words) of all documents with an id. A
    window is ``WINDOW`` consecutive words of a text, or the whole text if it has
    fewer. With ``slop`` = 0 occurrences are exact phrases; otherwise each word
    may stand up to ``slop`` places from where the phrase has it, and the hits
    are the places of the phrase. Texts without words are never found. Rows that repeat an id and a
    text count once; different texts under one id are searched as one.
    """
    placed = passages(items, item_col, item_text_col)
    terms = save(placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    placed = save(placed.join(terms, "word").drop("word"))
    index = build_index(docs, terms, id_col, text_col)

    rare = small(save(_rarest(placed, index, 1 if slop else RAREST)))
    # The rarest word may itself stand up to slop places from where the phrase has it.
    shift = F.col("position") - F.col("at")
    shifts = F.explode(F.sequence(shift - slop, shift + slop)) if slop else shift
    aligned = index.join(rare, "term").select("doc", "item", shifts.alias("shift"), "needed")
    aligned = save(aligned.groupBy("doc", "item", "shift").agg(
        F.count(F.lit(1)).alias("met"), F.max("needed").alias("needed")).where("met >= needed")
        .select("doc", "item", "shift"))

    found = small(save(aligned.select("doc").distinct()))
    postings = index.where("term >= 0").join(found, "doc", "left_semi")
    expected = aligned.join(placed, "item").select(
        "doc", "item", "item_id", "shift", "at", "length", "term",
        (F.col("shift") + F.col("at")).alias("place"))
    if slop:
        near = F.explode(F.sequence(F.col("place") - slop, F.col("place") + slop))
        expected = expected.withColumn("position", near)
    else:
        expected = expected.withColumn("position", F.col("place"))
    alignment = ["doc", "item", "shift"]
    met = expected.join(postings, ["doc", "position", "term"]).select(
        *alignment, "item_id", "at", "length", "place").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy(*alignment).orderBy("at"))
    met = met.withColumn("run", run)
    whole = F.count(F.lit(1)).over(Window.partitionBy(*alignment, "run")) >= F.least(F.lit(WINDOW), "length")
    hits = met.withColumn("whole", whole).where("whole").select(
        "doc", "item_id", F.col("place").alias("position"))
    lengths = index.where("term = -1").groupBy("doc").agg(F.max("position").alias("n_words"))
    return hits, lengths


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, contaminated) of every document with an id.

    ``items`` lists the ids of the benchmark texts found, as sorted strings; a
    text without an id counts towards n_hit only. A document is contaminated if
    it has hits and they are at least one word in ``LEAST_SHARE``.
    """
    hits, lengths = find_passages(docs, items, id_col, text_col, item_col, item_text_col)
    hits = save(hits.distinct())
    copied = hits.select("doc", "position").distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    named = hits.select("doc", F.col("item_id").cast("string").alias("item_id")).groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return reduce(lambda a, b: a.join(b, "doc", "left"), [lengths, copied, named]).select(
        F.col("doc").alias("id"), F.col("n_words").cast("long"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * LEAST_SHARE >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated; rows without an id stay."""
    found = contamination(docs, items, id_col, text_col)
    return without(docs, id_col, found.where("contaminated").select("id"))
