"""Late spells and the chance that they cure, and the yearly backtest's view of the past."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskbook.operators import cure
from riskbook.plans import model_queries as mq

from conftest import duck_over

STATUS = ("loan_id int, month date, bucket int, status string, scheduled_payment double, paid_amount double")


def test_a_late_month_knows_its_spell_so_far(spark):
    buckets = {1: [0, 1, 3, 2, 0, 1], 2: [None, 1, None, 1, 1, 0]}
    rows = [(loan, dt.date(2024, m, 1), b, "delinquent", 100.0, 25.0) for loan, bs in buckets.items() for m, b in enumerate(bs, 1)]
    got = cure.late_months(spark.createDataFrame(rows, STATUS)).sort("loan_id", "month").collect()
    assert [(r.loan_id, r.month.month, r.start_month.month, r.months_late, r.worst_bucket) for r in got] == [
        (1, 2, 2, 1, 1), (1, 3, 2, 2, 3), (1, 4, 2, 3, 3), (1, 6, 6, 1, 1), (2, 2, 2, 1, 1), (2, 4, 4, 1, 1), (2, 5, 4, 2, 1)]
    assert {r.paid_share for r in got} == {0.25}


def spells(spark, outcomes):
    """Made-up late months; the longer a spell, the less likely it cures."""
    rng = random.Random(5)
    return spark.createDataFrame(
        [(i, dt.date(2024, 1, 1), late := rng.randint(1, 6), rng.randint(1, 4), 4, rng.random(), outcomes(rng, late))
         for i in range(400)],
        "loan_id int, month date, months_late int, bucket int, worst_bucket int, paid_share double, cured boolean")


def test_cure_probabilities_average_the_share_that_cured_and_survive_saving(spark, tmp_path):
    rows = spells(spark, lambda rng, late: rng.random() < 0.9 - 0.13 * late)
    cure.save_cure(spark, str(tmp_path), *cure.fit_cure(rows))
    scored = cure.with_cure_probability(rows, *cure.load_cure(spark, str(tmp_path)))
    mean, share, short, long = scored.agg(
        F.avg("cure_probability"), F.avg(F.col("cured").cast("int")), F.avg(F.when(F.col("months_late") == 1, F.col("cure_probability"))),
        F.avg(F.when(F.col("months_late") == 6, F.col("cure_probability")))).first()
    assert mean == pytest.approx(share, rel=1e-6)
    assert short > 0.65 and long < 0.3


@pytest.mark.parametrize("outcome, n, expected", [(True, 400, 1.0), (False, 400, 0.0), (True, 0, 0.0)])
def test_one_outcome_or_none_gives_a_fixed_probability(spark, outcome, n, expected):
    rows = spells(spark, lambda rng, late: outcome)
    scored = cure.with_cure_probability(rows, *cure.fit_cure(rows.limit(n)))
    assert {r.cure_probability for r in scored.select("cure_probability").distinct().collect()} == {expected}


def test_yearly_backtest_counts_only_loans_known_before_the_year(spark, odd_root):
    got = mq.pd_yearly_backtest(spark, odd_root, backtest_years=2).sort("year").collect()
    con = duck_over(odd_root)
    con.register("book", mq.load_clean_book(spark, odd_root).select(
        "loan_id", F.year("origination_date").alias("y"), "default_flag", "months_to_default").toPandas())
    usable = "FROM book WHERE (default_flag = 0 OR months_to_default IS NOT NULL)"
    assert [r.year for r in got] == [2022, 2023]
    for r in got:
        assert r.n_training == con.execute(f"SELECT count(*) {usable} AND y < {r.year - 1}").fetchone()[0]
        assert (r.n_loans, r.n_defaults) == con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE default_flag = 1 AND months_to_default <= 12) {usable} AND y = {r.year}").fetchone()
        assert r.auc > 0.6 and r.n_defaults / 3 < r.expected_defaults < 3 * r.n_defaults
