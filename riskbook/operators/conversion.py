"""Credit conversion factors: how much of its undrawn credit a revolving loan draws before it defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.numeric import clip
from riskbook.operators.derivations import REVOLVING_PURPOSES, with_ccf_exposure
from riskbook.operators.validation import quantile_edges, right_closed_bin

FACTOR_RANGE = (0.1, 1.0)
#: Bounds of an estimated exposure, as multiples of the loan amount.
EXPOSURE_RANGE = (0.9, 1.5)


def revolving_lines(book: DataFrame) -> DataFrame:
    """The revolving loans of a book with their undrawn credit."""
    return with_ccf_exposure(book.where(F.col("purpose").isin(*REVOLVING_PURPOSES))).select(
        "loan_id", "loan_amount", "ead", "default_flag", "credit_utilization", "undrawn_amount")


def fit_conversion_factors(lines: DataFrame, n_bins: int = 10) -> DataFrame:
    """Mean realised factor of defaulted lines with undrawn credit, per quantile bin of their utilisation.

    One row per bin: (ccf_bin, used_from, used_to, n_loans, factor). A bin that
    no loan falls into gets the factor of all loans.
    """
    drawn = (F.col("ead") - F.col("loan_amount")) / F.col("undrawn_amount")
    learned = lines.where((F.col("default_flag") == 1) & (F.col("undrawn_amount") > 0)).select(
        F.lit("all").alias("book"), F.col("credit_utilization").alias("used"), clip(drawn, *FACTOR_RANGE).alias("realised"))
    # One row of at most n_bins + 1 edges.
    edges = quantile_edges(learned, ["book"], "used", n_bins).select("edges")
    bins = edges.select("edges", F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))).alias("ccf_bin"))
    means = learned.join(F.broadcast(edges)).groupBy(right_closed_bin(F.col("used"), F.col("edges")).alias("ccf_bin")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.avg("realised").alias("factor"))
    return bins.join(means, "ccf_bin", "left").join(F.broadcast(learned.agg(F.avg("realised").alias("overall")))).select(
        "ccf_bin", F.get("edges", F.col("ccf_bin")).alias("used_from"),
        F.element_at("edges", F.least(F.col("ccf_bin") + 2, F.size("edges"))).alias("used_to"),
        F.coalesce("n_loans", F.lit(0)).alias("n_loans"), F.coalesce("factor", "overall").alias("factor"))


def apply_conversion_factors(lines: DataFrame, factors: DataFrame) -> DataFrame:
    """Bin, factor and exposure at default of revolving loans, whether or not the factors were learned from them.

    All are NULL without a utilisation or without factors.
    """
    # The bins' edges in one row; utilisation beyond them belongs to the outer bins.
    edges = factors.agg(F.array_sort(F.array_distinct(F.concat(
        F.collect_list("used_from"), F.collect_list("used_to")))).alias("edges"))
    binned = lines.join(F.broadcast(edges)).withColumn(
        "ccf_bin", F.when(F.size("edges") > 0, right_closed_bin(F.col("credit_utilization"), F.col("edges"))))
    exposure = F.col("loan_amount") + F.col("undrawn_amount") * F.col("factor")
    low, high = (F.lit(share) * F.col("loan_amount") for share in EXPOSURE_RANGE)
    return binned.join(F.broadcast(factors.select("ccf_bin", "factor")), "ccf_bin", "left").select(
        "loan_id", "ccf_bin", F.col("factor").alias("estimated_ccf"), clip(exposure, low, high).alias("estimated_ead"))
