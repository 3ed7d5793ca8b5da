"""Declared schemas of the feeds and a reader that checks them before any row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskbook.session import join_path

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOANS_SCHEMA = _schema(
    ("loan_id", L), ("customer_id", L), ("branch_id", I), ("origination_date", TS),
    ("loaded_at", TS), ("age", I), ("employment_years", D), ("annual_income", D),
    ("credit_score", I), ("credit_history_months", I), ("num_credit_lines", I),
    ("num_delinquencies_2y", I), ("loan_amount", D), ("loan_term_months", I),
    ("interest_rate", D), ("other_debt", D), ("total_credit_limit", D),
    ("credit_utilization", D), ("property_value", D), ("unemployment_rate", D),
    ("gdp_growth", D), ("fed_funds_rate", D), ("hpi_change", D), ("purpose", S),
    ("home_ownership", S), ("region", S), ("notes", S), ("default_flag", I),
    ("months_to_default", I), ("lgd", D), ("ead", D))

LOAN_MONTHS_SCHEMA = _schema(
    ("loan_id", L), ("month", DT), ("servicer_id", I), ("days_past_due", I), ("status", S),
    ("balance", D), ("scheduled_payment", D), ("paid_amount", D), ("reported_at", TS))

APPLICATIONS_SCHEMA = _schema(
    ("app_id", L), ("customer_id", L), ("submitted_at", TS), ("received_at", TS),
    ("channel", S), ("credit_score", I), ("dti_ratio", D), ("credit_utilization", D),
    ("loan_amount", D), ("ltv_ratio", D), ("employment_years", D),
    ("num_delinquencies_2y", I), ("annual_income", D))

RATING_SNAPSHOTS_SCHEMA = _schema(
    ("loan_id", L), ("as_of", DT), ("grade", S), ("rated_by", S))

MODEL_SCORES_SCHEMA = _schema(
    ("loan_id", L), ("model_name", S), ("scored_at", TS), ("pd_score", D),
    ("lgd_score", D), ("ead_score", D))

MACRO_SCENARIOS_SCHEMA = _schema(
    ("scenario", S), ("unemployment_delta", D), ("gdp_delta", D),
    ("property_value_delta", D), ("description", S))

BUFFER_RATES_SCHEMA = _schema(("buffer", S), ("rate", D))

SCHEMAS = {
    "loans": LOANS_SCHEMA,
    "loan_months": LOAN_MONTHS_SCHEMA,
    "applications": APPLICATIONS_SCHEMA,
    "rating_snapshots": RATING_SNAPSHOTS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "macro_scenarios": MACRO_SCENARIOS_SCHEMA,
    "buffer_rates": BUFFER_RATES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A feed lacks a required column or carries it with another type."""


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise if a required column is missing or typed differently; extra columns are fine."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a feed from ``<root>/<name>.parquet`` and check its schema from the footer.

    Only the declared columns are selected, so later projections prune the
    Parquet scan further.
    """
    df = spark.read.parquet(table_path(root, name))
    expected = SCHEMAS[name]
    check_schema(df.schema, expected, name)
    return df.select(*[f.name for f in expected.fields])
