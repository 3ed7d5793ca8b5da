"""Column functions and capital operators against independent numbers.

Normal CDF and quantile are checked against ``statistics.NormalDist``, log
gamma against ``math.lgamma``; capital and stress figures against values
worked out by hand from the published formulas.
"""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.functions import numeric as N
from riskbook.functions.risk import with_irb_risk_weight, with_pit_to_ttc, with_ttc_to_pit
from riskbook.operators import capital as cap
from riskbook.operators import validation as V


def _column_values(spark, xs, fn):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    return [r["y"] for r in df.select(fn(F.col("x")).alias("y")).collect()]


def test_normal_cdf_matches_standard_library(spark):
    xs = np.linspace(-8, 8, 161)
    got = _column_values(spark, xs, N.norm_cdf)
    for x, y in zip(xs, got):
        assert abs(y - NormalDist().cdf(x)) < 1e-12


def test_normal_quantile_matches_standard_library(spark):
    ps = [1e-10, 1e-6, 0.0003, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1 - 1e-9]
    got = _column_values(spark, ps, N.norm_ppf)
    for p, y in zip(ps, got):
        assert abs(y - NormalDist().inv_cdf(p)) < 1e-9 * max(1.0, abs(y))


def test_chi_square_tail(spark):
    df = spark.createDataFrame([(12.4, 8), (3.0, 1), (20.0, 10)], "x double, k int")
    got = [r[0] for r in df.select(N.chi2_sf(F.col("x"), F.col("k"))).collect()]
    # Closed forms: 1 dof is 2(1 − Φ(√x)); an even dof k is e^(−x/2)·Σ_{j<k/2} (x/2)^j/j!.
    def even_tail(x, k):
        return math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(k // 2))
    assert abs(got[0] - even_tail(12.4, 8)) < 1e-9
    assert abs(got[1] - 2 * (1 - NormalDist().cdf(math.sqrt(3.0)))) < 1e-9
    assert abs(got[2] - even_tail(20.0, 10)) < 1e-9


def test_round_half_even_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (1.005,)], "x double")
    got = [r[0] for r in df.select(N.round_half_even(F.col("x"), 0)).collect()]
    assert got[:3] == [2.0, 4.0, -2.0]
    two = df.select(N.round_half_even(F.col("x"), 2)).collect()[3][0]
    assert two == 1.0  # 1.005 is stored just below 1.005


IRB_WEIGHTS = {0.0003: 0.144436, 0.01: 0.923168, 0.05: 1.498544, 0.10: 1.930869, 0.20: 2.382316,
               0.30: 2.488165, 0.50: 2.178691, 0.99: 0.056629, 1.0: 0.0}


def test_irb_risk_weights(spark):
    df = spark.createDataFrame([(p, 0.45) for p in IRB_WEIGHTS] + [(None, 0.45), (0.01, None)],
                               "pd double, lgd double")
    rows = with_irb_risk_weight(df, "pd", "lgd", "w", 2.5).collect()
    for r in rows:
        if r["pd"] is None or r["lgd"] is None:
            assert r["w"] is None
        else:
            assert abs(r["w"] - IRB_WEIGHTS[r["pd"]]) < 1e-6
    # A PD below the floor is weighted as the floor.
    low = with_irb_risk_weight(spark.createDataFrame([(0.0001, 0.45)], "pd double, lgd double"),
                               "pd", "lgd", "w").collect()[0]["w"]
    assert abs(low - IRB_WEIGHTS[0.0003]) < 1e-6


CYCLE = [(0.01, 0.004809, 0.053493, 0.011889), (0.05, 0.037204, 0.172604, 0.05),
         (0.10, 0.082259, 0.291204, 0.10), (0.20, 0.180656, 0.471023, 0.20)]


def test_cycle_conversion(spark):
    df = spark.createDataFrame([(p,) for p, *_ in CYCLE], "pd double")
    z0 = {r["pd"]: r["pit"] for r in with_ttc_to_pit(df, "pd", "pit", 0.0).collect()}
    z2 = {r["pd"]: r["pit"] for r in with_ttc_to_pit(df, "pd", "pit", -2.0).collect()}
    for p, at0, at2, back in CYCLE:
        assert abs(z0[p] - at0) < 1e-6
        assert abs(z2[p] - at2) < 1e-6
        pit = spark.createDataFrame([(z2[p],)], "pd double")
        assert abs(with_pit_to_ttc(pit, "pd", "ttc", -2.0).collect()[0]["ttc"] - back) < 1e-6


def _scores(spark, rows):
    return spark.createDataFrame(
        [(i, "m", None, p, l, e) for i, (p, l, e) in enumerate(rows)],
        "loan_id bigint, model_name string, scored_at timestamp_ntz, pd_score double, "
        "lgd_score double, ead_score double")


def test_expected_loss_and_economic_capital(spark):
    scores = _scores(spark, [(0.01, 0.45, 100000.0), (0.05, 0.45, 200000.0), (0.10, 0.45, 50000.0)])
    s = cap.expected_loss_summary(scores).collect()[0]
    assert abs(s["el_total"] - 7200.0) < 1e-6
    assert abs(s["el_std"] - 1656.804153) < 1e-5
    assert abs(s["el_p95"] - 4275.0) < 1e-6 and abs(s["el_p99"] - 4455.0) < 1e-6
    assert abs(s["el_p999"] - 4495.5) < 1e-6
    e = cap.economic_capital(scores, 0.999).collect()[0]
    assert abs(e["economic_capital"] - 8867.943761) < 1e-4
    assert abs(e["expected_shortfall"] - 16862.433915) < 1e-4


STRESS = {"baseline": (0.045, 0.475, 8700.00, 679522.74, 0.0),
          "adverse": (0.234314, 0.5035, 48018.77, 1133275.43, 420.6980),
          "severely_adverse": (0.613483, 0.524875, 149877.96, 861527.27, 1263.2953)}


def test_stress_scenarios(spark):
    run = _scores(spark, [(0.01, 0.40, 100000.0), (0.02, 0.45, 200000.0), (0.05, 0.50, 150000.0),
                          (0.10, 0.55, 50000.0)])
    # The three standard scenarios as shocks (fractions).
    # The three standard scenarios: shocks to unemployment, GDP and property values, as fractions.
    scen = spark.createDataFrame([("baseline", 0.0, 0.0, 0.0, "b"), ("adverse", 0.03, -0.02, -0.20, "a"),
                                  ("severely_adverse", 0.05, -0.04, -0.35, "s")],
                                 "scenario string, unemployment_delta double, gdp_delta double, "
                                 "property_value_delta double, description string")
    out = {r["scenario"]: r for r in cap.stress_scenarios(run, scen).collect()}
    for name, (mpd, mlgd, el, rwa, mig) in STRESS.items():
        r = out[name]
        assert abs(r["mean_pd"] - mpd) < 1e-6 and abs(r["mean_lgd"] - mlgd) < 1e-6
        assert abs(r["total_el"] - el) < 0.01 and abs(r["total_rwa"] - rwa) < 0.01
        assert abs(r["pd_migration_pct"] - mig) < 1e-3


@pytest.mark.parametrize("defaults,p_value,zone", [(30, 0.002819, "green"), (50, 1.0, "green"),
                                                   (62, 0.094458, "green"), (63, 0.069058, "yellow"),
                                                   (77, 0.000264, "yellow"), (78, 0.000148, "red")])
def test_binomial_backtest(spark, defaults, p_value, zone):
    g = spark.createDataFrame([("ALL", 1000, defaults, 0.05)], "grade string, n bigint, defaults bigint, mean_pd double")
    r = V.binomial_backtest(g).collect()[0]
    assert abs(r["p_value"] - p_value) < 2e-6
    assert r["zone"] == zone
    assert r["green_threshold"] == 62 and r["yellow_threshold"] == 77
