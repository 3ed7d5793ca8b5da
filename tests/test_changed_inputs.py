"""Replaced feeds, plain sessions, late files, time zones and results that are read late."""

import os
import shutil
import subprocess
import sys
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskbook.operators.validation import lgd_accuracy
from riskbook.plans import book_queries as bq
from riskbook.plans import report_queries as rq
from riskbook.plans import validation_queries as vq
from riskbook.sources.scores import select_run

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture
def own_root(small_root, tmp_path):
    """A copy of the smallest tables that a test may change."""
    for name in ("loans", "loan_months", "model_scores"):
        shutil.copyfile(os.path.join(small_root, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_a_replaced_loan_feed_is_read_anew(spark, own_root):
    before = bq.loan_payment(spark, own_root).count()
    path = os.path.join(own_root, "loans.parquet")
    pq.write_table(pq.read_table(path).slice(0, 40), path)
    assert 0 < bq.loan_payment(spark, own_root).count() <= 40 < before


def test_new_servicing_reports_reach_the_roll_rates(spark, own_root):
    path = os.path.join(own_root, "loan_months.parquet")
    whole = pq.read_table(path)
    pq.write_table(whole.slice(0, len(whole) // 4), path)
    first = rq.roll_rates(spark, own_root).agg(F.sum("n")).first()[0]
    pq.write_table(whole, path)
    assert rq.roll_rates(spark, own_root).agg(F.sum("n")).first()[0] > first


def test_a_session_without_any_settings_can_write(small_root, tmp_path):
    code = ("from riskbook.session import local_session; from riskbook.plans.book_queries import loan_payment; "
            f"print('rows', loan_payment(local_session(2), {small_root!r}).count())")
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": REPO}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=240)
    assert "rows" in done.stdout, done.stderr[-2000:]


def test_details_of_one_result_survive_the_next(spark, small_root, odd_root):
    for job in (vq.hosmer_lemeshow, vq.psi):
        first, second = job(spark, small_root), job(spark, odd_root)
        assert first.collect() and second.collect()


def test_runs_are_chosen_by_their_written_time(spark):
    at = datetime(2025, 3, 1, 6)
    scores = spark.createDataFrame([("pd_champion", at)], "model_name string, scored_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert select_run(scores, scored_at=at).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_r2_of_constant_losses_is_undefined(spark):
    rows = spark.createDataFrame([("m", 0.3, 0.2), ("m", 0.3, 0.4), ("m", 0.3, 0.3), ("n", 0.2, 0.2), ("n", 0.4, 0.4)],
                                 "model string, lgd double, lgd_score double")
    assert {r.model: r.r2 for r in lgd_accuracy(rows, ["model"]).collect()} == {"m": None, "n": 1.0}


def test_one_given_date_sets_its_end_of_the_migration(spark, small_root):
    given = vq.migration_matrix(spark, small_root, to_date=date(2025, 3, 31)).collect()
    both = vq.migration_matrix(spark, small_root, date(2024, 12, 31), date(2025, 3, 31)).collect()
    assert sorted(map(str, given)) == sorted(map(str, both))
