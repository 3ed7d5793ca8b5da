"""Loan-level derivations over the clean book: payments, ratios, rule scores, exposure.

All are projections (one pass, no shuffle). Each column's own rounding is
part of its definition and uses binary half-to-even rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.numeric import clip, logistic, round_half_even, safe_div
from riskbook.operators.ordered import exact_quantiles

REVOLVING_PURPOSES = ["credit_card", "home_equity"]


def null_double() -> Column:
    return F.lit(None).cast("double")


def _c(name: str) -> Column:
    return F.col(name).cast("double")


def max0(x: Column) -> Column:
    """max(x, 0) that keeps NULL."""
    return F.when(x.isNull(), null_double()).otherwise(F.greatest(x, F.lit(0.0)))


def monthly_payment() -> Column:
    r = _c("interest_rate") / F.lit(1200.0)
    n = _c("loan_term_months")
    annuity = safe_div(_c("loan_amount") * r, F.lit(1.0) - F.pow(F.lit(1.0) + r, -n))
    flat = safe_div(_c("loan_amount"), n)
    return round_half_even(F.when(r == 0, flat).otherwise(annuity), 2)


def with_loan_payment(df: DataFrame) -> DataFrame:
    return df.withColumn("monthly_payment", monthly_payment())


def with_affordability(df: DataFrame) -> DataFrame:
    """monthly_income, dti_ratio and payment_to_income (needs monthly_payment)."""
    if "monthly_payment" not in df.columns:
        df = with_loan_payment(df)
    df = df.withColumn("monthly_income", _c("annual_income") / F.lit(12.0))
    dti = clip(safe_div(_c("loan_amount") + _c("other_debt"), _c("annual_income") + F.lit(1.0)), 0.01, 5.0)
    pti = clip(safe_div(F.col("monthly_payment"), F.col("monthly_income") + F.lit(1.0)), 0.01, 1.5)
    return df.withColumns({"dti_ratio": round_half_even(dti, 4),
                           "payment_to_income": round_half_even(pti, 4)})


def with_balance_and_ltv(df: DataFrame) -> DataFrame:
    rb = round_half_even(_c("total_credit_limit") * _c("credit_utilization"), 0)
    prop = _c("property_value")
    ltv = (F.when(prop.isNull(), null_double())
           .when(prop > 0, round_half_even(clip(safe_div(_c("loan_amount"), prop + F.lit(1.0)), 0.1, 1.5), 4))
           .otherwise(F.lit(0.0)))
    return df.withColumns({"revolving_balance": rb, "ltv_ratio": ltv})


def with_loan_derivations(df: DataFrame) -> DataFrame:
    """monthly_payment, monthly_income, dti_ratio, payment_to_income, revolving_balance, ltv_ratio."""
    return with_balance_and_ltv(with_affordability(with_loan_payment(df)))


def rule_logit() -> Column:
    """The rule score (logit) behind rule_pd; needs the loan derivations."""
    return (F.lit(-3.5) - F.lit(0.03) * (_c("credit_score") - F.lit(600.0))
            + F.lit(0.8) * F.col("dti_ratio") + F.lit(1.2) * _c("credit_utilization")
            + F.lit(0.15) * _c("num_delinquencies_2y") - F.lit(0.02) * _c("employment_years")
            + F.lit(0.5) * F.col("payment_to_income")
            + F.lit(0.3) * max0(F.col("ltv_ratio") - F.lit(0.8))
            + F.lit(0.1) * _c("unemployment_rate") - F.lit(0.05) * _c("gdp_growth"))


def with_rule_pd(df: DataFrame) -> DataFrame:
    return df.withColumn("rule_pd", round_half_even(logistic(rule_logit()), 6))


def top_risk_flags(derived: DataFrame, rate: float = 0.045) -> DataFrame:
    """flag = 1 where the rule logit is at or above its (1 − rate) quantile (ties all flagged)."""
    scored = derived.select("loan_id", rule_logit().alias("__z"))
    q = exact_quantiles(scored.withColumn("__g", F.lit(0)), ["__g"], "__z", [1.0 - rate])
    q = q.select(F.col("value").alias("__q"))
    # q is a single row: the quantile of the whole book.
    out = scored.join(F.broadcast(q), how="left")
    flag = F.when(F.col("__z").isNull(), F.lit(None).cast("int")).when(
        F.col("__z") >= F.col("__q"), F.lit(1)).otherwise(F.lit(0))
    return out.select("loan_id", flag.alias("flag"))


def rule_lgd() -> Column:
    prop = _c("property_value")
    secured = clip(F.lit(0.25) + F.lit(0.15) * F.col("ltv_ratio") - F.lit(0.05) * _c("hpi_change") / F.lit(100.0),
                   0.05, 0.95)
    unsecured = clip(F.lit(0.45) + F.lit(0.1) * _c("credit_utilization") + F.lit(0.02) * _c("unemployment_rate"),
                     0.1, 0.98)
    return F.when(prop.isNull(), null_double()).when(prop > 0, secured).otherwise(unsecured)


def realized_loss_columns() -> dict:
    d = F.col("default_flag")
    lgd = _c("lgd")
    known = (d == 1) & lgd.isNotNull()
    zero = d == 0

    def pick(v):
        return F.when(known, v).when(zero, F.lit(0.0)).otherwise(null_double())
    return {"lgd": pick(lgd), "recovery_rate": pick(round_half_even(F.lit(1.0) - lgd, 4)),
            "loss_amount": pick(round_half_even(_c("loan_amount") * lgd, 2))}


def with_ccf_exposure(df: DataFrame) -> DataFrame:
    """undrawn_amount, ccf and rule_ead (needs revolving_balance)."""
    if "revolving_balance" not in df.columns:
        df = with_balance_and_ltv(df)
    revolving = F.col("purpose").isin(*REVOLVING_PURPOSES)
    undrawn = F.when(revolving, round_half_even(max0(_c("total_credit_limit") - F.col("revolving_balance")), 0)) \
        .otherwise(F.when(F.col("purpose").isNull(), null_double()).otherwise(F.lit(0.0)))
    ccf = F.when(revolving, round_half_even(clip(F.lit(0.5) + F.lit(0.3) * _c("credit_utilization"), 0.1, 1.0), 4)) \
        .otherwise(F.when(F.col("purpose").isNull(), null_double()).otherwise(F.lit(1.0)))
    df = df.withColumns({"undrawn_amount": undrawn, "ccf": ccf})
    amount = _c("loan_amount")
    raw = amount + F.col("undrawn_amount") * F.col("ccf")
    capped = F.when(raw.isNull() | amount.isNull(), null_double()).otherwise(
        F.least(F.greatest(raw, F.lit(0.9) * amount), F.lit(1.5) * amount))
    return df.withColumn("rule_ead", round_half_even(capped, 2))


def origination_cohorts(book: DataFrame) -> DataFrame:
    return book.groupBy("origination_quarter").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("loan_amount").alias("total_amount"),
        F.sum("default_flag").cast("long").alias("n_defaults"),
    ).withColumn("default_rate", F.col("n_defaults") / F.col("n_loans"))


SEGMENT_COLUMNS = ("purpose", "region", "home_ownership")


def portfolio_summary(book: DataFrame, segment: str | None = None) -> DataFrame:
    """Size, defaults, exposure and loss severity of the book, whole or per segment."""
    if segment is not None and segment not in SEGMENT_COLUMNS:
        raise ValueError(f"segment must be one of {SEGMENT_COLUMNS}")
    seg = F.col(segment) if segment else F.lit("ALL")
    x = book.select(seg.alias("segment"), "default_flag", "ead", "loan_amount", "lgd")
    d_lgd = F.when((F.col("default_flag") == 1) & F.col("lgd").isNotNull(), F.col("lgd"))
    return x.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("default_flag").cast("long").alias("n_defaults"),
        (F.sum("default_flag") / F.count(F.lit(1))).alias("default_rate"),
        F.sum("ead").alias("total_ead"), F.avg("loan_amount").alias("mean_loan_amount"),
        F.avg(d_lgd).alias("mean_lgd_defaults"))
