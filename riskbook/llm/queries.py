"""Corpus reports over the tables of one folder: each runs an operator and derives its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.bpe import encode_documents
from riskbook.llm.decontamination import contamination
from riskbook.llm.exact_dedup import exact_duplicates
from riskbook.llm.fill_middle import fill_in_middle, restored
from riskbook.llm.language_model import score_documents
from riskbook.llm.packing import Limits, pack_sequences, tokenised
from riskbook.llm.quality import graded
from riskbook.llm.quality import train_on as train_grader
from riskbook.llm.simhash_dedup import near_duplicates
from riskbook.llm.tables import fold, read_table
from riskbook.llm.toxicity import Classifier, decided, scorer, train_on

#: Documents of this fold of so many are held out from the language model.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 7, 2
#: One in so many documents is held out from learning the toxicity and quality labels.
LABEL_FOLDS = 5


def word_vocabulary() -> str:
    """Path of the word-ending BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def subword_vocabulary() -> str:
    """Path of the multilingual byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_vocabulary() -> str:
    """Path of the English byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model learned from those that aren't held out."""
    held_out = fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    found = score_documents(read_table(spark, root, "documents"), ~held_out, subword_vocabulary())
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> Classifier:
    """The classifier learned from the labels of the documents that are not held out."""
    return train_on(docs, read_table(spark, root, "labels"), fold(F.col("doc_id"), LABEL_FOLDS) != 0)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and the decision by its language's threshold."""
    docs = read_table(spark, root, "documents")
    model = toxicity_model(spark, root, docs)
    scored = docs.select("doc_id", "lang", scorer(model)(F.col("text")).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), LABEL_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         decided(model, F.col("score"), F.col("lang")).alias("toxic"))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    found = exact_duplicates(read_table(spark, root, "documents"), digests=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document that it is linked to."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, max_distance=2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages copied into each document."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    listed = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"),
                        "contaminated")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    found = encode_documents(read_table(spark, root, "documents"), word_vocabulary())
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected for training.

    Grades are 0 for documents labelled as of low quality, 1 for good but toxic ones and 2 for good ones.
    """
    docs = read_table(spark, root, "documents")
    rated = read_table(spark, root, "labels").where(fold(F.col("doc_id"), LABEL_FOLDS) != 0).select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    model = train_grader(docs, rated, top=2)
    found = docs.select("doc_id", graded(model, F.col("text"), spark).alias("found"))
    return found.select("doc_id", (fold(F.col("doc_id"), LABEL_FOLDS) == 0).alias("held_out"), "found.*",
                        (F.col("found.top_probability") >= 0.5).alias("selected"))


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 2048 tokens.

    Every document ends with the token 1, and all tokens bear loss.
    """
    examples = tokenised(read_table(spark, root, "documents"), byte_vocabulary(), last=1)
    return pack_sequences(examples, Limits(tokens=2048, segments=256, loss_tokens=2048)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def fill_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """Form, cut lengths and digests of every document's fill-in-the-middle text, and of the text restored from it."""
    def digest(text):
        return F.sha2(text.cast("binary"), 256)

    found = fill_in_middle(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                        digest(F.col("output")).alias("output_sha256"),
                        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
