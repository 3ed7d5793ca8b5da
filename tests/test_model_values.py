"""Capital, cycle, scaling, LGD scores, hazards and survival of small tables against their formulas."""

from math import exp, log, sqrt
from statistics import NormalDist, fmean, pstdev

import pytest

from riskbook.operators import capital as cap
from riskbook.operators import features as ft
from riskbook.operators import models as M
from riskbook.operators.fitting import FitResult

N = NormalDist()
SCORES = [(1, 0.02, 0.45, 1000.0), (2, 0.30, 0.20, 500.0), (3, 0.0001, 0.60, 2000.0), (4, None, 0.5, 900.0)]


def correlation(p):
    w = (1 - exp(-50 * p)) / (1 - exp(-50))
    return 0.12 * w + 0.24 * (1 - w)


def irb_weight(p, lgd):
    p = max(p, 0.0003)
    rho, b = correlation(p), (0.11852 - 0.05478 * log(p)) ** 2
    stressed = N.cdf((N.inv_cdf(p) + sqrt(rho) * N.inv_cdf(0.999)) / sqrt(1 - rho))
    return 12.5 * max(0, lgd * (stressed - p) / (1 - 1.5 * b))


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(SCORES, "loan_id long, pd_score double, lgd_score double, ead_score double")


def test_capital_follows_the_irb_formula(scores):
    r = cap.rwa_capital(scores, by=[]).first()
    rwa = sum(ead * irb_weight(p, lgd) for _, p, lgd, ead in SCORES if p is not None)
    assert r.n_accounts == 3 and r.total_exposure == 3500
    assert r.rwa_total == pytest.approx(rwa, rel=1e-6)
    assert (r.minimum_capital, r.total_capital_required) == pytest.approx((0.08 * rwa, 0.105 * rwa), rel=1e-6)


def test_stressed_pds_follow_the_single_factor_model(scores):
    def pit(p, z):
        rho = min(max(correlation(p), 0.15), 0.24)
        return N.cdf((N.inv_cdf(p) - sqrt(rho) * z) / sqrt(1 - rho))
    r = cap.factor_stress_pd(scores, by=[]).first()
    pds = [p for _, p, _, _ in SCORES if p is not None]
    assert r.n == 3 and r.mean_pd == pytest.approx(fmean(pds))
    assert r.mean_pit_base == pytest.approx(fmean(pit(p, 0) for p in pds), rel=1e-6)
    assert r.mean_pit_stressed == pytest.approx(fmean(pit(p, -2) for p in pds), rel=1e-6)


def test_inputs_are_scaled_by_the_training_rows(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (6.0, 5.0)], "x double, same double")
    moments = ft.fit_moments(train, ["x", "same"])
    r = spark.createDataFrame([(8.0, 7.0)], "x double, same double").withColumns(ft.standardize_columns(moments)).first()
    assert (r.x, r.same) == pytest.approx(((8 - 3) / pstdev([1, 2, 6]), 2.0))


def test_wide_inputs_are_prepared_with_few_calls_to_spark(spark, monkeypatch):
    names = [f"c{i}" for i in range(20)]
    rows = spark.createDataFrame([(None, float("nan"), float("-inf"), *[2.0] * 17)], ", ".join(f"{c} double" for c in names))
    prep = M.Prep(names, dict.fromkeys(names, 5.0), dict.fromkeys(names, (1.0, 2.0)))
    model = M.LogitModel(names, 0.5, [0.1] * 20)
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kw: (calls.append(1), send(*args, **kw))[1])
    scored = M.predict_probability(model, prep.apply(rows), names)
    n_calls = len(calls)
    r = scored.first()
    assert [r[c] for c in names] == [2.0, 2.0, -0.5, *[0.5] * 17]
    assert r.pd == pytest.approx(1 / (1 + exp(-0.5 - 0.1 * (3.5 + 8.5))))
    assert n_calls < 100 * len(names)


def test_lgd_scores_follow_the_coefficients(spark):
    prep = M.Prep(M.LGD_INPUTS, dict.fromkeys(M.LGD_INPUTS, 2.0))
    terms = ["intercept", *M.LGD_INPUTS, "log_phi"]
    fitted = FitResult(terms, [-1.0, 0.5, *[0.0] * (len(M.LGD_INPUTS) - 1), 1.0], True, 1, 0.0)
    rows = spark.createDataFrame([(i, v, *[None] * (len(M.LGD_INPUTS) - 1)) for i, v in enumerate([0.0, 3.0, None, 99.0])],
                                 "loan_id long, " + ", ".join(f"{c} double" for c in M.LGD_INPUTS))
    found = [r.lgd_beta for r in M.score_lgd_beta(rows, prep, fitted).sort("loan_id").collect()]
    assert found == pytest.approx([1 / (1 + exp(1)), 1 / (1 + exp(-0.5)), 0.5, 0.99])
