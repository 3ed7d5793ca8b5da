"""Loans behind on payments: how far each late spell has come, and the chance that it ends cured.

The cure model is a logistic regression over past late months. It is unweighted
with a free intercept, so over the months that it learned from its mean
probability equals the share that cured.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import clip
from riskbook.operators import models as M
from riskbook.operators.fitting import fit_logistic
from riskbook.session import join_path

CURE_INPUTS = ["months_late", "bucket", "worst_bucket", "paid_share"]


def late_months(status: DataFrame) -> DataFrame:
    """Each month in which a loan was past due, with what its late spell looked like by then.

    ``start_month`` is the spell's first month, ``months_late`` its length so far,
    ``worst_bucket`` its worst bucket so far and ``paid_share`` the part of the month's instalment that was paid.
    """
    # Per-loan windows: a loan has one row per reported month, so partitions are small.
    loan = Window.partitionBy("loan_id").orderBy("month")
    spell = Window.partitionBy("loan_id", "spell").orderBy("month")
    months = F.year("month") * 12 + F.month("month")
    paid = F.coalesce(F.try_divide(F.col("paid_amount"), F.col("scheduled_payment")), F.lit(0.0))
    return (status.where(F.col("bucket") >= 1).withColumn("spell", months - F.row_number().over(loan))
            .withColumns({"months_late": F.row_number().over(spell), "worst_bucket": F.max("bucket").over(spell),
                          "paid_share": clip(paid, 0.0, 1.0)})
            .withColumn("start_month", F.add_months("month", F.lit(1) - F.col("months_late")))
            .select("loan_id", "month", "start_month", "status", *CURE_INPUTS))


def fit_cure(rows: DataFrame) -> tuple[M.Prep, M.LogitModel]:
    """The cure model of late months with a known outcome ``cured``.

    If all ended alike the probability is that outcome; without rows it is 0.
    """
    n, cures = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("cured").cast("int")), F.lit(0))).first()
    if cures in (0, n):
        prep = M.Prep(CURE_INPUTS, dict.fromkeys(CURE_INPUTS, 0.0))
        return prep, M.LogitModel(CURE_INPUTS, math.inf if cures else -math.inf, np.zeros(len(CURE_INPUTS)))
    prep = M.fit_prep(rows, CURE_INPUTS)
    data = prep.apply(rows).select(*CURE_INPUTS, F.col("cured").cast("double").alias("y"), F.lit(1.0).alias("w"))
    fit = fit_logistic(data, CURE_INPUTS, "y", "w")
    return prep, M.LogitModel(CURE_INPUTS, float(fit.estimates[0]), np.asarray(fit.estimates[1:]), fit.converged)


def save_cure(spark: SparkSession, path: str, prep: M.Prep, model: M.LogitModel) -> None:
    model.save(spark, join_path(path, "model"))
    M.save_state(spark, join_path(path, "state"), prep, {"kind": "cure", "converged": model.converged})


def load_cure(spark: SparkSession, path: str) -> tuple[M.Prep, M.LogitModel]:
    prep, _ = M.load_state(spark, join_path(path, "state"))
    return prep, M.LogitModel.load(spark, join_path(path, "model"), prep.inputs)


def with_cure_probability(rows: DataFrame, prep: M.Prep, model: M.LogitModel) -> DataFrame:
    """Add ``cure_probability`` to late months, whose own columns stay as they are."""
    scaled = prep.apply(rows.select("loan_id", "month", *CURE_INPUTS))
    return rows.join(scaled.select("loan_id", "month", model.probability().alias("cure_probability")), ["loan_id", "month"])
