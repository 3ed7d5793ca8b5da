"""Streams over feeds that grow, are replaced, hold differing copies, or stop half way."""

import math
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskbook.sources.tables import LOAN_MONTHS_SCHEMA
from riskbook.streaming import delinquency as dq

START = datetime(2025, 1, 1)


def application(app_id, minutes=0, amount=1000.0, **other):
    row = dict(app_id=app_id, customer_id=1, submitted_at=START, received_at=START + timedelta(minutes=minutes),
               channel="web", credit_score=700, dti_ratio=0.3, credit_utilization=0.0, loan_amount=amount, ltv_ratio=0.0,
               employment_years=3.0, num_delinquencies_2y=0, annual_income=50_000.0)
    return row | other


def test_a_loan_is_alerted_once_with_its_earliest_report(spark, tmp_path):
    landing = tmp_path / "months"

    def land(rows):
        made = [(loan, datetime(2025, month, 1).date(), 1, dpd, "delinquent", 1.0, 1.0, 0.0, START + timedelta(days=day))
                for loan, month, dpd, day in rows]
        spark.createDataFrame(made, LOAN_MONTHS_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        found = dq.run_delinquency_alerts(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "state"))
        return sorted((r.loan_id, r.month.month, r.days_past_due) for r in found.collect())
    assert land([(1, 3, 95, 9), (1, 2, 91, 8), (1, 1, 92, 8), (1, 1, 60, 1), (2, 1, 30, 1)]) == [(1, 1, 92)]
    assert land([(1, 1, 90, 2), (2, 2, 120, 3)]) == [(1, 1, 92), (2, 2, 120)]
