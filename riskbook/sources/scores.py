"""Stored model score runs: reading, choosing a run, and joining to the book.

A run is identified by (model_name, scored_at). Choosing "the latest run of a
model" is a lazy join with a one-row aggregate, so no value is collected to
the driver while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.sources.tables import read_table

RUN_KEYS = ["model_name", "scored_at"]
CHAMPION = "pd_champion"
CHALLENGER = "pd_challenger"


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def run_ids(scores: DataFrame) -> DataFrame:
    return scores.select(*RUN_KEYS).distinct()


def select_run(scores: DataFrame, model_name: str = CHAMPION, scored_at=None,
               offset: int = 0) -> DataFrame:
    """Rows of one run: ``scored_at`` if given, else the latest (offset 0) or an earlier one."""
    mine = scores.filter(F.col("model_name") == F.lit(model_name))
    if scored_at is not None:
        return mine.filter(F.col("scored_at") == F.lit(str(scored_at)).cast("timestamp_ntz"))
    runs = mine.select("scored_at").distinct()
    if offset == 0:
        pick = runs.agg(F.max("scored_at").alias("__pick"))
    else:
        # One row per run of the model: a handful of rows in one task.
        ranked = runs.withColumn("__k", F.dense_rank().over(Window.orderBy(F.col("scored_at").desc())))
        pick = ranked.filter(F.col("__k") == offset + 1).select(F.col("scored_at").alias("__pick"))
    return mine.join(F.broadcast(pick), F.col("scored_at") == F.col("__pick"), "inner").drop("__pick")


def earliest_run(scores: DataFrame, model_name: str = CHAMPION) -> DataFrame:
    mine = scores.filter(F.col("model_name") == F.lit(model_name))
    pick = mine.agg(F.min("scored_at").alias("__pick"))
    return mine.join(F.broadcast(pick), F.col("scored_at") == F.col("__pick"), "inner").drop("__pick")


def scored_book(scores: DataFrame, book: DataFrame, book_cols=("default_flag",),
                require=("pd_score",)) -> DataFrame:
    """Score rows with the required scores present, joined on loan_id to the clean book."""
    kept = scores
    for c in require:
        kept = kept.filter(F.col(c).isNotNull())
    return kept.join(book.select("loan_id", *book_cols), "loan_id", "inner")
