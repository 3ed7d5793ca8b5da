"""Reference SQL building blocks (DuckDB dialect) over the raw feed tables.

``CLEAN_BOOK_CTE`` restates the clean loan book in SQL so that checks of the
derived jobs can be written as plain queries over the ``loans`` view.
"""

from riskbook.sources.tables import LOANS_SCHEMA

_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def normalised(col: str) -> str:
    return (f"translate(lower(regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')), '- ', '__')")


_DOUBLES = [f.name for f in LOANS_SCHEMA.fields if f.dataType.typeName() == "double"]
_REPLACE = ", ".join([f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES]
                     + [f"{normalised(c)} AS {c}" for c in ("purpose", "home_ownership", "region")])

CLEAN_BOOK_CTE = f"""
norm_loans AS (SELECT * REPLACE ({_REPLACE}) FROM loans),
latest_loans AS (
  SELECT * FROM norm_loans
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1),
book AS (
  SELECT *, CAST(year(origination_date) AS VARCHAR) || 'Q' || CAST(quarter(origination_date) AS VARCHAR)
         AS origination_quarter
  FROM latest_loans
  WHERE loan_amount > 0 AND loan_term_months > 0 AND interest_rate >= 0
    AND (credit_score IS NULL OR credit_score BETWEEN 300 AND 850)
    AND (credit_utilization IS NULL OR credit_utilization BETWEEN 0 AND 1)
    AND purpose IN ('auto', 'credit_card', 'home_equity', 'mortgage', 'personal',
                    'small_business', 'student'))
"""


def rnd(expr: str, places: int) -> str:
    """Binary half-to-even rounding, as the Spark jobs do it."""
    return f"(round_even(({expr}) * 1e{places}, 0) / 1e{places})"


def clip(expr: str, lo: str, hi: str) -> str:
    return f"(CASE WHEN ({expr}) IS NULL THEN NULL ELSE least(greatest(({expr}), {lo}), {hi}) END)"


DERIVED_CTE = CLEAN_BOOK_CTE + f""",
pay AS (
  SELECT *, {rnd("CASE WHEN interest_rate = 0 THEN loan_amount / loan_term_months ELSE "
                 "loan_amount * (interest_rate / 1200e0) / (1 - pow(1 + interest_rate / 1200e0, "
                 "-loan_term_months)) END", 2)} AS monthly_payment,
         annual_income / 12e0 AS monthly_income
  FROM book),
derived AS (
  SELECT *,
    {rnd(clip("(loan_amount + other_debt) / nullif(annual_income + 1, 0)", "0.01e0", "5e0"), 4)} AS dti_ratio,
    {rnd(clip("monthly_payment / nullif(monthly_income + 1, 0)", "0.01e0", "1.5e0"), 4)} AS payment_to_income,
    {rnd("total_credit_limit * credit_utilization", 0)} AS revolving_balance,
    CASE WHEN property_value IS NULL THEN NULL
         WHEN property_value > 0 THEN {rnd(clip("loan_amount / nullif(property_value + 1, 0)", "0.1e0", "1.5e0"), 4)}
         ELSE 0e0 END AS ltv_ratio
  FROM pay)
"""
