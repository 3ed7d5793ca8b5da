"""Isotonic calibration of scores: realised default rates that never fall as the score rises.

Defaults are first counted per distinct score. The counts are sliced by ranges
of the score; each slice pools neighbours whose default rates are out of order
into blocks, and one more pass pools the blocks of all slices. Pooling gives the
same blocks in any order, so the result is the exact least-squares fit. Its
blocks have distinct rates, each a fraction of whole counts that add up to the
loans, so a fit on n loans has fewer than n ** (2 / 3) blocks: under a million
for a billion loans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "score_from double, score_to double, n long, defaults long"


def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks, given in order of score, until their default rates rise."""
    blocks: list[tuple] = []
    for batch in batches:
        for start, end, n, defaults in batch.itertuples(index=False):
            while blocks and blocks[-1][3] * n >= defaults * blocks[-1][2]:
                start, _, n_before, defaults_before = blocks.pop()
                n, defaults = n + n_before, defaults + defaults_before
            blocks.append((start, end, int(n), int(defaults)))
    yield pd.DataFrame(blocks, columns=["score_from", "score_to", "n", "defaults"])


def fit_calibration(rows: DataFrame, score_col: str = "pd_score", label_col: str = "default_flag") -> DataFrame:
    """The calibration map of scored loans with known outcomes.

    One row per block of scores, in which ``calibrated_pd`` is the default rate:
    (score_from, score_to, n, defaults, calibrated_pd). Rows without a score or a
    0/1 label take no part.
    """
    score = F.col(score_col).cast("double")
    counted = (rows.where(score.isNotNull() & ~F.isnan(score) & F.col(label_col).isin(0, 1))
               .groupBy(score.alias("score_from"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label_col).cast("long")).alias("defaults"))
               .select("score_from", F.col("score_from").alias("score_to"), "n", "defaults"))
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = counted.repartitionByRange(slices, "score_from").sortWithinPartitions("score_from").mapInPandas(
        pool, BLOCK_SCHEMA)
    return (local.repartition(1).sortWithinPartitions("score_from").mapInPandas(pool, BLOCK_SCHEMA)
            .withColumn("calibrated_pd", F.col("defaults") / F.col("n")))


def calibrate(scores: DataFrame, calibration: DataFrame, score_col: str = "pd_score") -> DataFrame:
    """Add ``calibrated_pd`` to scores, whether or not the map was fitted on them.

    A score gets the rate of the last block that starts at or below it; scores
    below all blocks get the first block's. Without a score, or with an empty map, it is NULL.
    """
    blocks = calibration.select("score_from", "calibrated_pd").sort("score_from").collect()
    if not blocks:
        return scores.withColumn("calibrated_pd", F.lit(None).cast("double"))
    place = Bucketizer(splits=[-math.inf, *(b.score_from for b in blocks), math.inf],
                       inputCol="__score", outputCol="__place", handleInvalid="keep")
    rates = scores.sparkSession.createDataFrame(
        [(float(i), b.calibrated_pd) for i, b in enumerate([blocks[0], *blocks])], "__place double, calibrated_pd double")
    placed = place.transform(scores.withColumn("__score", F.col(score_col).cast("double")))
    return placed.join(F.broadcast(rates), "__place", "left").drop("__place", "__score")
