"""Turn raw documents into training tokens: filter, remove duplicates, decontaminate, encode.

Each stage takes (spark, docs, root), where ``root`` holds the reference tables
(labels, benchmark) as ``<name>.parquet``, and works on what the stage before it
kept. All but the last return documents with all their columns, extra ones
included. A null text counts as an empty one, and an empty table gives an empty
result. Rows without a ``doc_id`` are never dropped as duplicates; rows that
repeat one stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.llm.bpe import encode_documents
from riskbook.llm.decontamination import drop_contaminated
from riskbook.llm.exact_dedup import drop_exact_duplicates
from riskbook.llm.queries import toxicity_model, word_vocabulary
from riskbook.llm.simhash_dedup import drop_near_duplicates
from riskbook.llm.tables import read_table, save
from riskbook.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; one whose language has no labels is judged by the common threshold."""
    return drop_toxic(docs, toxicity_model(spark, root, docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts keep the row with the smallest id; empty texts are equal to each other."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group with linked fingerprints keep the document with the smallest id."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth of the words or more."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the remaining texts and decode them again: (doc_id, n_tokens, token_ids, decoded)."""
    return encode_documents(docs, word_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, writing each result to the shared folder."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, root))
    return docs
