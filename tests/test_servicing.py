"""The servicing status table: merges in any order, one month at a time, and after a stop."""

import os
from datetime import date, datetime, timedelta

import pytest

from riskbook.sources import servicing as sv
from riskbook.sources.tables import LOAN_MONTHS_SCHEMA


def reports(spark, rows):
    """Rows of (loan, month, days past due, day reported), reported in made-up amounts."""
    return spark.createDataFrame([(loan, date(2025, month, 1), 1, dpd, "Current", 10.0, 1.0, 1.0,
                                   datetime(2025, 6, 1) + timedelta(days=day)) for loan, month, dpd, day in rows], LOAN_MONTHS_SCHEMA)


def state(spark, root):
    return {(r.loan_id, r.month.month): r.days_past_due for r in sv.read_status(spark, root).collect()}


BATCHES = [[(1, 1, 0, 1), (2, 1, 0, 1), (1, 2, 30, 2)], [(1, 1, 60, 5), (3, 3, 0, 3)], [(1, 1, 90, 4), (2, 2, 0, 4)]]
MERGED = {(1, 1): 60, (2, 1): 0, (1, 2): 30, (3, 3): 0, (2, 2): 0}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2, 0, 1)])
def test_batches_give_the_same_table_in_any_order(spark, tmp_path, order):
    for i in order:
        sv.merge_batch(spark, str(tmp_path), reports(spark, BATCHES[i]))
    assert state(spark, str(tmp_path)) == MERGED


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    root = str(tmp_path)
    for i, batch in enumerate(BATCHES):
        assert sv.merge_batch(spark, root, reports(spark, batch), f"b{i}") == i
    assert sv.merge_batch(spark, root, reports(spark, BATCHES[0]), "b0") is None
    written = {v: {m for m in os.listdir(tmp_path / "months" / v) if m.startswith("month=")} for v in ("v=0", "v=1", "v=2")}
    assert written == {"v=0": {"month=2025-01-01", "month=2025-02-01"}, "v=1": {"month=2025-01-01", "month=2025-03-01"},
                       "v=2": {"month=2025-01-01", "month=2025-02-01"}}
    assert {m.month: v for m, v in sv.month_versions(spark, root).items()} == {1: 2, 2: 2, 3: 1}


def test_a_merge_that_stopped_before_its_commit_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    sv.merge_batch(spark, root, reports(spark, BATCHES[0]))
    before = state(spark, root)
    sv.merge_batch(spark, root, reports(spark, BATCHES[1]))
    # Without the marker, the second merge looks as if it had stopped after its files were written.
    os.remove(tmp_path / "current" / "v=1" / "_SUCCESS")
    assert state(spark, root) == before
    for batch in BATCHES[1:]:
        sv.merge_batch(spark, root, reports(spark, batch))
    assert state(spark, root) == MERGED


def test_an_empty_first_batch_gives_an_empty_table(spark, tmp_path):
    assert sv.read_status(spark, str(tmp_path)) is None
    sv.merge_batch(spark, str(tmp_path), reports(spark, []))
    assert state(spark, str(tmp_path)) == {}


def test_latest_reports_are_shuffled_once(spark):
    """The shuffle that brings a loan's reports together also brings those of a month together for writing."""
    plan = sv.latest_reports(reports(spark, BATCHES[0]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(month" in plan
