"""Fixed ladders: letter grades, standardised weights, risk bands, delinquency buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.functions.numeric import lit

# Letter grade ladder on PD, left-closed upper limits, best to worst.
LETTER_GRADE_LIMITS = [(0.005, "AAA"), (0.01, "AA"), (0.02, "A"), (0.03, "BBB"),
                       (0.05, "BB+"), (0.07, "BB"), (0.10, "BB-"), (0.15, "B"),
                       (0.20, "B-")]
LETTER_GRADE_WORST = "CCC"
LETTER_GRADES = [g for _, g in LETTER_GRADE_LIMITS] + [LETTER_GRADE_WORST]

# Standardised-approach risk weight ladder on PD, left-closed upper limits.
STANDARDIZED_WEIGHT_LIMITS = [(0.01, 0.2), (0.03, 0.5), (0.10, 1.0), (0.20, 1.5)]
STANDARDIZED_WEIGHT_WORST = 2.5

# Right-closed risk bands: (column, edges, labels).
SCORE_BAND = ("score_bin", [0, 580, 620, 660, 700, 740, 780, 850],
              ["Deep_Sub", "Subprime", "Near_Prime", "Prime", "Prime_Plus", "Super_Prime", "Excellent"])
DTI_BAND = ("dti_bin", [0, 0.2, 0.35, 0.5, 1, 5],
            ["Low", "Moderate", "High", "Very_High", "Extreme"])
LTV_BAND = ("ltv_bin", [-0.01, 0, 0.6, 0.8, 0.95, 1, 1.5],
            ["No_Collateral", "Low", "Moderate", "High", "Very_High", "Underwater"])
AGE_BAND = ("age_bin", [0, 25, 35, 45, 55, 65, 100],
            ["Young", "Early_Career", "Mid_Career", "Senior", "Pre_Retire", "Retired"])

# Days-past-due bucket limits: bucket b holds dpd < limit, the last is open.
DPD_BUCKET_LIMITS = [30, 60, 90, 120]


def left_closed_ladder(x: Column, limits, worst) -> Column:
    """x < limit_1 → value_1, …, otherwise worst; NULL stays NULL."""
    x = lit(x)
    expr = F.when(x.isNull(), F.lit(None))
    for limit, value in limits:
        expr = expr.when(x < F.lit(limit), F.lit(value))
    return expr.otherwise(F.lit(worst))


def letter_grade(pd_col: Column) -> Column:
    return left_closed_ladder(pd_col, LETTER_GRADE_LIMITS, LETTER_GRADE_WORST)


def standardized_risk_weight(pd_col: Column) -> Column:
    return left_closed_ladder(pd_col, STANDARDIZED_WEIGHT_LIMITS,
                              STANDARDIZED_WEIGHT_WORST).cast("double")


def right_closed_band(x: Column, edges, labels) -> Column:
    """(e_0, e_1] → label_1 … ; NULL, NaN or out of range gives 'nan'."""
    x = lit(x)
    expr = F.when(x.isNull() | F.isnan(x.cast("double")), F.lit("nan"))
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        expr = expr.when((x > F.lit(lo)) & (x <= F.lit(hi)), F.lit(label))
    return expr.otherwise(F.lit("nan"))


def dpd_bucket(dpd: Column) -> Column:
    """0 if < 30, 1 if < 60, 2 if < 90, 3 if < 120, 4 otherwise; NULL stays NULL."""
    dpd = lit(dpd)
    expr = F.when(dpd.isNull(), F.lit(None).cast("int"))
    for b, limit in enumerate(DPD_BUCKET_LIMITS):
        expr = expr.when(dpd < F.lit(limit), F.lit(b))
    return expr.otherwise(F.lit(len(DPD_BUCKET_LIMITS)))
