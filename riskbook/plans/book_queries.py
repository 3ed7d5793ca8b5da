"""Jobs over the clean loan book: ingest, loan derivations, features and portfolio views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import derivations as dv
from riskbook.operators import features as ft
from riskbook.plans.sql_common import CLEAN_BOOK_CTE, DERIVED_CTE, clip, rnd
from riskbook.sources.loan_book import (BOOK_COLUMNS, VALID_PURPOSES, ingest_loan_book, load_clean_book,
                                        load_quarantine, read_book)
from riskbook.sources.feature_store import load_feature_table
from riskbook.sources.tables import table_path


def book(spark: SparkSession, root: str) -> DataFrame:
    return load_clean_book(spark, root)


def derived_book(spark: SparkSession, root: str) -> DataFrame:
    return dv.with_loan_derivations(book(spark, root))


def loan_book_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate and deduplicate the delivery feed, write book and quarantine, return the book."""
    paths = ingest_loan_book(spark, table_path(root, "loans"), out_root)
    return read_book(spark, paths["book"]).select(*BOOK_COLUMNS)


LOAN_BOOK_INGEST_SQL = f"WITH {CLEAN_BOOK_CTE} SELECT * EXCLUDE (origination_quarter), origination_quarter FROM book"


def loan_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected latest deliveries per reject reason and month of loading.

    A delivery with several reasons counts once under each. Reads the
    quarantine table that the ingest writes, so it follows the same checks.
    """
    q = load_quarantine(spark, root)
    reasons = q.select(F.explode(F.split("reject_reason", ";")).alias("reason"),
                       F.trunc(F.to_date("loaded_at"), "month").alias("load_month"))
    return reasons.groupBy("reason", "load_month").agg(F.count(F.lit(1)).alias("n_deliveries"))


_PURPOSE_LIST = ", ".join(f"'{p}'" for p in VALID_PURPOSES)
LOAN_QUARANTINE_REPORT_SQL = f"""WITH {CLEAN_BOOK_CTE},
judged AS (SELECT loaded_at, list_filter([
    CASE WHEN loan_amount IS NULL OR loan_amount <= 0 THEN 'loan_amount<=0' END,
    CASE WHEN loan_term_months IS NULL OR loan_term_months <= 0 THEN 'loan_term_months<=0' END,
    CASE WHEN interest_rate IS NULL OR interest_rate < 0 THEN 'interest_rate<0' END,
    CASE WHEN credit_score IS NOT NULL AND NOT (credit_score BETWEEN 300 AND 850)
         THEN 'credit_score_out_of_range' END,
    CASE WHEN credit_utilization IS NOT NULL AND NOT (credit_utilization BETWEEN 0 AND 1)
         THEN 'credit_utilization_out_of_range' END,
    CASE WHEN purpose IS NULL THEN 'purpose_missing' END,
    CASE WHEN purpose IS NOT NULL AND purpose NOT IN ({_PURPOSE_LIST}) THEN 'purpose_unknown' END],
  lambda x: x IS NOT NULL) AS reasons FROM latest_loans)
SELECT reason, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS n_deliveries
FROM judged, unnest(reasons) AS t(reason) GROUP BY 1, 2"""


def loan_payment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly instalment of each loan."""
    return dv.with_loan_payment(book(spark, root)).select("loan_id", "monthly_payment")


LOAN_PAYMENT_SQL = f"WITH {DERIVED_CTE} SELECT loan_id, monthly_payment FROM derived"


def affordability_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income, debt-to-income and payment-to-income of each loan."""
    return dv.with_affordability(book(spark, root)).select(
        "loan_id", "monthly_income", "dti_ratio", "payment_to_income")


AFFORDABILITY_RATIOS_SQL = f"WITH {DERIVED_CTE} SELECT loan_id, monthly_income, dti_ratio, payment_to_income FROM derived"


def balance_and_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Revolving balance and loan-to-value of each loan."""
    return dv.with_balance_and_ltv(book(spark, root)).select("loan_id", "revolving_balance", "ltv_ratio")


BALANCE_AND_LTV_SQL = f"WITH {DERIVED_CTE} SELECT loan_id, revolving_balance, ltv_ratio FROM derived"


def rule_pd(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based probability of default of each loan."""
    return dv.with_rule_pd(derived_book(spark, root)).select("loan_id", "rule_pd")


RULE_LOGIT_SQL = """(-3.5 - 0.03 * (credit_score - 600) + 0.8 * dti_ratio + 1.2 * credit_utilization
  + 0.15 * num_delinquencies_2y - 0.02 * employment_years + 0.5 * payment_to_income
  + 0.3 * (CASE WHEN ltv_ratio IS NULL THEN NULL ELSE greatest(ltv_ratio - 0.8, 0) END)
  + 0.1 * unemployment_rate - 0.05 * gdp_growth)"""

RULE_PD_SQL = f"WITH {DERIVED_CTE} SELECT loan_id, {rnd('1 / (1 + exp(-' + RULE_LOGIT_SQL + '))', 6)} AS rule_pd FROM derived"


def top_risk_flag(spark: SparkSession, root: str, rate: float = 0.045) -> DataFrame:
    """Flag loans whose rule score is at or above its (1 − rate) quantile."""
    return dv.top_risk_flags(derived_book(spark, root), rate)


TOP_RISK_FLAG_SQL = f"""WITH {DERIVED_CTE}, z AS (SELECT loan_id, {RULE_LOGIT_SQL} AS z FROM derived),
q AS (SELECT quantile_cont(z, 0.955) AS q FROM z WHERE z IS NOT NULL)
SELECT loan_id, CASE WHEN z IS NULL THEN NULL WHEN z >= q THEN 1 ELSE 0 END AS flag FROM z, q"""


def rule_lgd(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based loss given default of each loan."""
    return derived_book(spark, root).select("loan_id", dv.rule_lgd().alias("rule_lgd"))


RULE_LGD_SQL = f"""WITH {DERIVED_CTE} SELECT loan_id, CASE WHEN property_value IS NULL THEN NULL
  WHEN property_value > 0 THEN {clip('0.25 + 0.15 * ltv_ratio - 0.05 * hpi_change / 100', '0.05', '0.95')}
  ELSE {clip('0.45 + 0.1 * credit_utilization + 0.02 * unemployment_rate', '0.1', '0.98')} END AS rule_lgd
FROM derived"""


def realized_loss(spark: SparkSession, root: str) -> DataFrame:
    """Realised LGD, recovery rate and loss amount of each loan."""
    cols = dv.realized_loss_columns()
    return book(spark, root).select("loan_id", *[v.alias(k) for k, v in cols.items()])


REALIZED_LOSS_SQL = f"""WITH {CLEAN_BOOK_CTE} SELECT loan_id,
  CASE WHEN default_flag = 1 AND lgd IS NOT NULL THEN lgd WHEN default_flag = 0 THEN 0e0 END AS lgd,
  CASE WHEN default_flag = 1 AND lgd IS NOT NULL THEN {rnd('1 - lgd', 4)} WHEN default_flag = 0 THEN 0e0 END AS recovery_rate,
  CASE WHEN default_flag = 1 AND lgd IS NOT NULL THEN {rnd('loan_amount * lgd', 2)} WHEN default_flag = 0 THEN 0e0 END AS loss_amount
FROM book"""


def ccf_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Undrawn amount, credit conversion factor and rule exposure of each loan."""
    return dv.with_ccf_exposure(derived_book(spark, root)).select(
        "loan_id", "undrawn_amount", "ccf", "rule_ead")


CCF_EXPOSURE_SQL = f"""WITH {DERIVED_CTE}, c AS (SELECT loan_id, loan_amount,
  CASE WHEN purpose IN ('credit_card', 'home_equity') THEN
    {rnd('CASE WHEN total_credit_limit - revolving_balance IS NULL THEN NULL ELSE greatest(total_credit_limit - revolving_balance, 0) END', 0)}
    ELSE 0e0 END AS undrawn_amount,
  CASE WHEN purpose IN ('credit_card', 'home_equity') THEN {rnd(clip('0.5 + 0.3 * credit_utilization', '0.1', '1'), 4)}
    ELSE 1e0 END AS ccf FROM derived)
SELECT loan_id, undrawn_amount, ccf,
  {rnd('CASE WHEN loan_amount + undrawn_amount * ccf IS NULL THEN NULL ELSE least(greatest(loan_amount + undrawn_amount * ccf, 0.9 * loan_amount), 1.5 * loan_amount) END', 2)} AS rule_ead
FROM c"""


def origination_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Loans, amount and realised defaults per origination quarter."""
    return dv.origination_cohorts(book(spark, root))


ORIGINATION_COHORT_SQL = f"""WITH {CLEAN_BOOK_CTE} SELECT origination_quarter, count(*) AS n_loans,
  sum(loan_amount) AS total_amount, sum(default_flag) AS n_defaults, sum(default_flag) / count(*) AS default_rate
FROM book GROUP BY origination_quarter"""


def portfolio_summary(spark: SparkSession, root: str, segment: str | None = None) -> DataFrame:
    """Headline figures of the book, whole or per segment."""
    return dv.portfolio_summary(book(spark, root), segment)


PORTFOLIO_SUMMARY_SQL = f"""WITH {CLEAN_BOOK_CTE} SELECT 'ALL' AS segment, count(*) AS n_loans,
  sum(default_flag) AS n_defaults, sum(default_flag) / count(*) AS default_rate, sum(ead) AS total_ead,
  avg(loan_amount) AS mean_loan_amount, avg(CASE WHEN default_flag = 1 THEN lgd END) AS mean_lgd_defaults
FROM book"""


def _features_of(spark, root, cols_fn, deps=dv.with_loan_derivations):
    df = deps(book(spark, root))
    cols = cols_fn()
    return df.select("loan_id", *[v.alias(k) for k, v in cols.items()])


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten borrower ratio features of each loan."""
    return _features_of(spark, root, ft.ratio_columns)


RATIO_FEATURES_SQL = f"""WITH {DERIVED_CTE} SELECT loan_id,
  annual_income / nullif(num_credit_lines + 1, 0) AS income_per_credit_line,
  loan_amount / nullif(annual_income + 1, 0) AS loan_to_income,
  monthly_payment / nullif(monthly_income + 1, 0) AS monthly_burden,
  (loan_amount + revolving_balance) / nullif(annual_income + 1, 0) AS total_debt_burden,
  CASE WHEN total_credit_limit - revolving_balance IS NOT NULL
       THEN greatest(total_credit_limit - revolving_balance, 0) END AS available_credit,
  CASE WHEN total_credit_limit - revolving_balance IS NOT NULL
       THEN greatest(total_credit_limit - revolving_balance, 0) END / nullif(total_credit_limit + 1, 0) AS available_credit_pct,
  credit_history_months / nullif(num_credit_lines + 1, 0) AS credit_depth,
  num_delinquencies_2y / nullif(credit_history_months / 12 + 1, 0) AS delinquency_rate,
  CASE WHEN property_value IS NULL THEN NULL WHEN property_value > 0 THEN 1 - ltv_ratio ELSE 0 END AS equity_ratio,
  CASE WHEN property_value IS NULL THEN NULL WHEN property_value > 0 THEN property_value / nullif(annual_income + 1, 0)
       ELSE 0 END AS property_to_income
FROM derived"""


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Eleven pairwise products of each loan."""
    return _features_of(spark, root, ft.interaction_columns)


INTERACTION_FEATURES_SQL = f"""WITH {DERIVED_CTE} SELECT loan_id, """ + ", ".join(
    f"CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE) AS {n}" for n, (a, b) in ft.INTERACTIONS.items()) + " FROM derived"


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Squares, logs and roots of key loan columns."""
    return _features_of(spark, root, ft.polynomial_columns)


POLYNOMIAL_FEATURES_SQL = f"""WITH {DERIVED_CTE} SELECT loan_id, """ + ", ".join(
    [f"pow(CAST({s} AS DOUBLE), 2) AS {n}" for n, s in ft.SQUARES.items()]
    + [f"CASE WHEN {s} <= -1 THEN NULL ELSE ln(1 + {s}) END AS {n}" for n, s in ft.LOGS.items()]
    + [f"CASE WHEN {s} < 0 THEN NULL ELSE sqrt({s}) END AS {n}" for n, s in ft.ROOTS.items()]) + " FROM derived"


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed score, DTI, LTV and age bands of each loan."""
    return _features_of(spark, root, ft.band_columns)


def _band_sql(src: str, edges, labels) -> str:
    arms = " ".join(f"WHEN {src} > {lo} AND {src} <= {hi} THEN '{lab}'"
                    for lo, hi, lab in zip(edges[:-1], edges[1:], labels))
    return f"CASE WHEN {src} IS NULL THEN 'nan' {arms} ELSE 'nan' END"


RISK_BANDS_SQL = f"WITH {DERIVED_CTE} SELECT loan_id, " + ", ".join(
    f"{_band_sql(ft.BAND_SOURCES[n], e, lab)} AS {n}" for n, e, lab in ft.BANDS) + " FROM derived"


def macro_stress_features(spark: SparkSession, root: str) -> DataFrame:
    """Macro stress index, recession indicator and housing stress of each loan."""
    return _features_of(spark, root, ft.macro_stress_columns)


MACRO_STRESS_FEATURES_SQL = f"""WITH {DERIVED_CTE} SELECT loan_id,
  {rnd('0.4 * unemployment_rate / 10 + 0.3 * least(greatest(-gdp_growth / 5, 0), 1) + 0.2 * least(greatest(-hpi_change / 20, 0), 1) + 0.1 * fed_funds_rate / 8', 4)} AS macro_stress_index,
  CASE WHEN gdp_growth < 0 AND unemployment_rate > 6 THEN 1 ELSE 0 END AS recession_indicator,
  CASE WHEN hpi_change < -5 AND ltv_ratio > 0.8 THEN 1 ELSE 0 END AS housing_stress
FROM derived"""


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sorted-position codes of the three text categories and four bands."""
    df = dv.with_loan_derivations(book(spark, root)).withColumns(ft.band_columns())
    return ft.with_category_codes(df).select("loan_id", *[f"{c}_encoded" for c in ft.CODED_COLUMNS])


CATEGORY_CODES_SQL = (f"WITH {DERIVED_CTE}, banded AS (SELECT *, " + ", ".join(
    f"{_band_sql(ft.BAND_SOURCES[n], e, lab)} AS {n}" for n, e, lab in ft.BANDS) + " FROM derived) SELECT loan_id, "
    + ", ".join(f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'nan') COLLATE \"C\") - 1 AS INTEGER) AS {c}_encoded"
                for c in ft.CODED_COLUMNS) + " FROM banded")


def impute_clean(spark: SparkSession, root: str) -> DataFrame:
    """Borrower inputs with missing values filled by medians and infinities zeroed."""
    b = book(spark, root).select("loan_id", *ft.IMPUTE_COLUMNS)
    return ft.impute_clean(b).select("loan_id", *ft.IMPUTE_COLUMNS)


IMPUTE_CLEAN_SQL = f"WITH {CLEAN_BOOK_CTE}, med AS (SELECT " + ", ".join(
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) FILTER (WHERE isfinite(CAST({c} AS DOUBLE))) AS m_{c}"
    for c in ft.IMPUTE_COLUMNS) + " FROM book) SELECT loan_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN m_{c} WHEN isinf(CAST({c} AS DOUBLE)) THEN 0e0 "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in ft.IMPUTE_COLUMNS) + " FROM book, med"


def standardize(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Imputed borrower inputs centred and scaled with moments of the training rows."""
    b = book(spark, root)
    imputed = ft.impute_clean(b.select("loan_id", *ft.IMPUTE_COLUMNS))
    split = ft.holdout_split(b, seed)
    train = imputed.join(split.filter(F.col("split") == "train"), "loan_id", "left_semi")
    moments = ft.fit_moments(train, ft.IMPUTE_COLUMNS)
    return imputed.select("loan_id", *[v.alias(k) for k, v in ft.standardize_columns(moments).items()])


def holdout_split(spark: SparkSession, root: str, seed: int = 42, test_share: float = 0.2,
                  stratify: bool = True) -> DataFrame:
    """Seeded, stratified 80/20 split of the book."""
    return ft.holdout_split(book(spark, root), seed, test_share, stratify)


def portfolio_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most n loans."""
    return ft.portfolio_sample(book(spark, root), n, seed).select(
        "loan_id", "loan_amount", "default_flag", "ead")


def feature_table_build(spark: SparkSession, root: str) -> DataFrame:
    """The full model feature table of the clean book, written once beside the book."""
    return load_feature_table(spark, root)


def portfolio_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of accounts and exposure and mean conversion factor per loan purpose."""
    df = dv.with_ccf_exposure(dv.with_loan_derivations(book(spark, root)))
    per = df.groupBy("purpose").agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("ead").alias("exposure"),
                                    F.avg("ccf").alias("mean_ccf"))
    tot = df.agg(F.count(F.lit(1)).alias("__n"), F.sum("ead").alias("__e"))
    out = per.join(F.broadcast(tot), how="inner")
    return out.select("purpose", "n_accounts", F.try_divide(F.col("n_accounts"), F.col("__n")).alias("account_share"),
                      "exposure", F.try_divide(F.col("exposure"), F.col("__e")).alias("exposure_share"), "mean_ccf")
