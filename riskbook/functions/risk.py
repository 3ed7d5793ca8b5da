"""Credit-risk formulas as DataFrame transforms.

Long formulas (the IRB weight, the Vasicek conversions) are staged as
separate projections so that Catalyst never nests one polynomial inside
another; each helper adds its output column and drops its intermediates.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.numeric import clip, lit, logistic, norm_cdf, norm_ppf

# Φ⁻¹(.999): the IRB confidence level, folded to a literal.
NORM_PPF_999 = 3.090232306167813
# IRB PD floor and correlation bounds.
IRB_PD_FLOOR = 0.0003
RHO_LOW, RHO_HIGH = 0.12, 0.24
RHO_CLIP = (0.15, 0.24)
RHO_DECAY = 50.0


def _tmp(prefix: str) -> str:
    return f"__{prefix}_{uuid.uuid4().hex[:8]}"


def asset_correlation(pd_col: Column, clipped: bool = True) -> Column:
    """ρ = .12w + .24(1 − w), w = (1 − e^(−50·pd))/(1 − e^(−50)); clipped to [.15, .24] for cycle conversion."""
    p = lit(pd_col)
    w = (F.lit(1.0) - F.exp(F.lit(-RHO_DECAY) * p)) / F.lit(1.0 - math.exp(-RHO_DECAY))
    rho = F.lit(RHO_LOW) * w + F.lit(RHO_HIGH) * (F.lit(1.0) - w)
    return clip(rho, *RHO_CLIP) if clipped else rho


def with_irb_risk_weight(df: DataFrame, pd_col, lgd_col, out: str = "risk_weight",
                         maturity=2.5) -> DataFrame:
    """Add the IRB risk weight 12.5·K for each row.

    p = max(pd, .0003); ρ unclipped; b = (.11852 − .05478 ln p)²;
    K = max(0, lgd·(Φ((Φ⁻¹(p) + √ρ·Φ⁻¹(.999))/√(1 − ρ)) − p)·(1 + (M − 2.5)b)/(1 − 1.5b)).
    p >= 1 gives 0; a NULL PD or LGD gives NULL.
    """
    p, rho, g, lg = _tmp("p"), _tmp("rho"), _tmp("g"), _tmp("lgd")
    pd_c, lgd_c = lit(pd_col) if not isinstance(pd_col, str) else F.col(pd_col), \
        lit(lgd_col) if not isinstance(lgd_col, str) else F.col(lgd_col)
    m = lit(maturity) if not isinstance(maturity, str) else F.col(maturity)
    staged = df.withColumns({
        p: F.when(pd_c.isNull(), F.lit(None).cast("double")).otherwise(
            F.greatest(pd_c.cast("double"), F.lit(IRB_PD_FLOOR))),
        lg: lgd_c.cast("double"),
    })
    staged = staged.withColumn(rho, asset_correlation(F.col(p), clipped=False))
    staged = staged.withColumn(
        g, (norm_ppf(F.col(p)) + F.sqrt(F.col(rho)) * F.lit(NORM_PPF_999))
        / F.sqrt(F.lit(1.0) - F.col(rho)))
    b = F.pow(F.lit(0.11852) - F.lit(0.05478) * F.log(F.col(p)), 2)
    k = F.greatest(
        F.lit(0.0),
        F.col(lg) * (norm_cdf(F.col(g)) - F.col(p)) * (F.lit(1.0) + (m - F.lit(2.5)) * b)
        / (F.lit(1.0) - F.lit(1.5) * b))
    weight = (F.when(F.col(p).isNull() | F.col(lg).isNull(), F.lit(None).cast("double"))
              .when(F.col(p) >= F.lit(1.0), F.lit(0.0))
              .otherwise(F.lit(12.5) * k))
    return staged.withColumn(out, weight).drop(p, rho, g, lg)


def with_ttc_to_pit(df: DataFrame, pd_col: str, out: str, z=0.0) -> DataFrame:
    """Point-in-time PD Φ((Φ⁻¹(pd) − √ρ·z)/√(1 − ρ)), ρ clipped; pd 0 → 0, 1 → 1."""
    rho, g = _tmp("rho"), _tmp("g")
    pd_c = F.col(pd_col)
    staged = df.withColumn(rho, asset_correlation(pd_c, clipped=True))
    staged = staged.withColumn(
        g, (norm_ppf(pd_c) - F.sqrt(F.col(rho)) * lit(z)) / F.sqrt(F.lit(1.0) - F.col(rho)))
    value = (F.when(pd_c.isNull(), F.lit(None).cast("double"))
             .when(pd_c <= F.lit(0.0), F.lit(0.0))
             .when(pd_c >= F.lit(1.0), F.lit(1.0))
             .otherwise(norm_cdf(F.col(g))))
    return staged.withColumn(out, value).drop(rho, g)


def with_pit_to_ttc(df: DataFrame, pd_col: str, out: str, z=0.0) -> DataFrame:
    """Through-the-cycle PD Φ(Φ⁻¹(pd)·√(1 − ρ) + √ρ·z), ρ from the input PD."""
    rho, g = _tmp("rho"), _tmp("g")
    pd_c = F.col(pd_col)
    staged = df.withColumn(rho, asset_correlation(pd_c, clipped=True))
    staged = staged.withColumn(
        g, norm_ppf(pd_c) * F.sqrt(F.lit(1.0) - F.col(rho)) + F.sqrt(F.col(rho)) * lit(z))
    value = (F.when(pd_c.isNull(), F.lit(None).cast("double"))
             .when(pd_c <= F.lit(0.0), F.lit(0.0))
             .when(pd_c >= F.lit(1.0), F.lit(1.0))
             .otherwise(norm_cdf(F.col(g))))
    return staged.withColumn(out, value).drop(rho, g)


def scenario_pd(pd_col: Column, d_unemp: Column, d_gdp: Column, d_prop: Column) -> Column:
    """clip(pd·exp(15·Δunemployment − 10·Δgdp − 5·Δproperty), 0, 1)."""
    mult = F.exp(F.lit(15.0) * d_unemp - F.lit(10.0) * d_gdp - F.lit(5.0) * d_prop)
    return clip(pd_col * mult, 0.0, 1.0)


def scenario_lgd(lgd_col: Column, d_prop: Column) -> Column:
    """clip(lgd·(1 + max(−.3·Δproperty, 0)), .01, .99)."""
    return clip(lgd_col * (F.lit(1.0) + F.greatest(F.lit(-0.3) * d_prop, F.lit(0.0))), 0.01, 0.99)


def downturn_lgd(lgd_col: Column, multiplier=1.3, floor=0.1) -> Column:
    """max(clip(lgd·multiplier, .1, 1), floor), NULL-preserving."""
    stressed = clip(lgd_col * lit(multiplier), 0.1, 1.0)
    return F.when(stressed.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(stressed, lit(floor)))


def application_pd(score, dti, util, delinq, employment, ltv) -> Column:
    """Point-of-application PD: the rule logit without payment and macro terms."""
    z = (F.lit(-3.5) - F.lit(0.03) * (score - F.lit(600)) + F.lit(0.8) * dti
         + F.lit(1.2) * util + F.lit(0.15) * delinq - F.lit(0.02) * employment
         + F.lit(0.3) * F.greatest(ltv - F.lit(0.8), F.lit(0.0)))
    return logistic(z)
