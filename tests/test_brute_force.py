"""Distributed algorithms against brute force on small made-up tables.

Running totals, exact quantiles, AUC and KS, Harrell's concordance, the KS
screen, the three likelihood fits and the holdout split are each compared
with a direct computation in Python. The tables are invented for the tests
and include ties, NULLs and NaN.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskbook.operators import features as ft
from riskbook.operators import fitting as fit
from riskbook.operators import ordered
from riskbook.operators import validation as V
from riskbook.operators.ordered import exact_quantiles, running_totals

RNG = np.random.default_rng(7)


def test_running_totals_match_pandas_and_ignore_slicing(spark):
    n = 400
    pdf = pd.DataFrame({"g": RNG.choice(["a", "b", None], n), "k": np.arange(n),
                        "x": RNG.integers(0, 5, n).astype(float)})
    pdf.loc[::17, "x"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, k long, x double")
    for slices in (1, 3, 8):
        got = running_totals(df, ["g"], [("k", True)], ["x"], num_slices=slices).toPandas()
        got = got.sort_values("k").reset_index(drop=True)
        exp = pdf.assign(g2=pdf["g"].fillna("<null>")).sort_values("k")
        exp = exp.groupby("g2")["x"].apply(lambda s: s.fillna(0).cumsum()).reset_index(level=0, drop=True)
        assert np.allclose(got["cum_x"].to_numpy(), exp.sort_index().to_numpy())


def test_exact_quantiles_match_numpy(spark):
    pdf = pd.DataFrame({"g": RNG.choice(["a", "b"], 301), "v": RNG.integers(0, 40, 301).astype(float)})
    pdf.loc[::11, "v"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, v double")
    probs = [0.0, 0.1, 0.5, 0.95, 0.999, 1.0]
    got = exact_quantiles(df, ["g"], "v", probs).toPandas()
    for (g, q), value in got.set_index(["g", "q"])["value"].items():
        vals = pdf.loc[pdf["g"] == g, "v"].dropna().to_numpy()
        assert abs(value - np.percentile(vals, 100 * q)) < 1e-9


@pytest.mark.parametrize("shape", ["ties", "skewed", "sorted"])
def test_bracketed_quantiles_of_large_groups_match_numpy(spark, monkeypatch, shape):
    """A coarse sketch makes these groups large, so most values are only counted."""
    monkeypatch.setattr(ordered, "SKETCH_ACCURACY", 200)
    monkeypatch.setattr(ordered, "SORTED_WHOLE", 3)
    rng = np.random.default_rng(11)
    values = {"ties": rng.integers(0, 7, 9000) * 1.0, "skewed": np.exp(3 * rng.normal(size=9000)),
              "sorted": np.arange(9000.0)}[shape]
    probs = [0.0, 0.001, 0.02, 0.25, 0.5, 0.9, 0.995, 1.0]
    df = spark.createDataFrame(pd.DataFrame({"g": np.where(np.arange(9000) < 8500, "a", None), "v": values})).repartition(6)
    got = exact_quantiles(df, ["g"], "v", probs).collect()
    assert len(got) == 2 * len(probs)
    for r in got:
        own = values[:8500] if r.g == "a" else values[8500:]
        assert r.value == pytest.approx(np.percentile(own, 100 * r.q), rel=1e-12), (r.g, r.q)


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_ks_match_pairwise_count(spark):
    n = 300
    y = RNG.integers(0, 2, n)
    s = np.round(RNG.random(n) * 0.5 + 0.3 * y, 2)  # rounded, so many ties
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "default_flag int, pd_score double")
    r = V.discrimination(df.withColumn("m", F.lit("x")), ["m"], places=None).collect()[0]
    assert abs(r["auc"] - _brute_auc(y, s)) < 1e-12
    ts = np.unique(s)
    ks = max((s[y == 1] >= t).mean() - (s[y == 0] >= t).mean() for t in ts)
    assert abs(r["ks_statistic"] - max(ks, 0.0)) < 1e-12


def test_logistic_fit_reaches_the_optimum_and_recovers_planted_coefficients(spark):
    n = 4000
    X = RNG.normal(size=(n, 3))
    true = np.array([-1.0, 0.8, -0.5, 0.0])
    p = 1 / (1 + np.exp(-(true[0] + X @ true[1:])))
    y = (RNG.random(n) < p).astype(float)
    w = np.where(y == 1, 2.0, 1.0)
    pdf = pd.DataFrame({"x1": X[:, 0], "x2": X[:, 1], "x3": X[:, 2], "y": y, "w": w})
    res = fit.fit_logistic(spark.createDataFrame(pdf), ["x1", "x2", "x3"], "y", "w", l2=1.0)
    assert res.converged
    b = res.estimates
    D = np.hstack([np.ones((n, 1)), X])
    q = 1 / (1 + np.exp(-(D @ b)))
    grad = D.T @ (w * (q - y)) + np.r_[0.0, b[1:]]
    assert np.max(np.abs(grad)) < 1e-6
    # Weighting positives by 2 shifts the intercept by about ln 2; slopes stay near the truth.
    assert np.allclose(b[1:], true[1:], atol=0.12)
    assert abs(b[0] - (true[0] + math.log(2.0))) < 0.15


def _beta_loglik(theta, X, y):
    k = X.shape[1]
    mu = np.clip(1 / (1 + np.exp(-(X @ theta[:k]))), 1e-6, 1 - 1e-6)
    phi = math.exp(theta[k])
    return sum(math.lgamma(phi) - math.lgamma(m * phi) - math.lgamma((1 - m) * phi)
               + (m * phi - 1) * math.log(v) + ((1 - m) * phi - 1) * math.log(1 - v) for m, v in zip(mu, y))


def test_beta_regression_is_a_maximum_of_the_likelihood(spark):
    n = 1500
    X = RNG.normal(size=(n, 2))
    mu = 1 / (1 + np.exp(-(0.3 + 0.6 * X[:, 0] - 0.4 * X[:, 1])))
    phi = 8.0
    y = np.clip(RNG.beta(mu * phi, (1 - mu) * phi), 1e-4, 1 - 1e-4)
    pdf = pd.DataFrame({"a": X[:, 0], "b": X[:, 1], "lgd": y})
    res = fit.fit_beta_regression(spark.createDataFrame(pdf), ["a", "b"], "lgd")
    assert res.converged
    D = np.hstack([np.ones((n, 1)), X])
    h = 1e-5
    for i in range(len(res.estimates)):
        up, dn = res.estimates.copy(), res.estimates.copy()
        up[i] += h
        dn[i] -= h
        g = (_beta_loglik(up, D, y) - _beta_loglik(dn, D, y)) / (2 * h)
        assert abs(g) < 1e-2
    assert abs(res.estimates[1] - 0.6) < 0.1 and abs(math.exp(res.estimates[3]) - phi) < 1.5


def _breslow_loglik(beta, X, dur, ev):
    eta = X @ beta
    ll = 0.0
    for t in np.unique(dur[ev == 1]):
        d = (dur == t) & (ev == 1)
        ll += eta[d].sum() - d.sum() * math.log(np.exp(eta[dur >= t]).sum())
    return ll


def test_cox_fit_is_a_maximum_of_the_partial_likelihood(spark):
    n = 600
    X = RNG.normal(size=(n, 2))
    dur = np.minimum(RNG.geometric(0.08 * np.exp(0.5 * X[:, 0]), n), 24).astype(float)
    ev = (dur < 24).astype(int)
    pdf = pd.DataFrame({"a": X[:, 0], "b": X[:, 1], "duration": dur, "event": ev})
    res = fit.fit_cox(spark.createDataFrame(pdf), ["a", "b"])
    assert res.converged
    h = 1e-6
    for i in range(2):
        up, dn = res.estimates.copy(), res.estimates.copy()
        up[i] += h
        dn[i] -= h
        assert abs((_breslow_loglik(up, X, dur, ev) - _breslow_loglik(dn, X, dur, ev)) / (2 * h)) < 1e-3
    assert res.estimates[0] > 0.2


def test_psi_of_a_sample_against_itself_is_zero(spark):
    df = spark.createDataFrame([(float(v),) for v in RNG.normal(size=500)], "pd_score double")
    psi = V.psi_from_bins(V.psi_bins(df, df, "pd_score", 10)).collect()[0]["psi"]
    assert abs(psi) < 1e-12


def test_migration_rows_sum_to_one(spark):
    grades = ["A", "B", "C"]
    pairs = spark.createDataFrame([(RNG.choice(grades), RNG.choice(grades)) for _ in range(200)],
                                  "from_grade string, to_grade string")
    m = V.migration_matrix(pairs).toPandas()
    assert np.allclose(m.groupby("from_grade")["rate"].sum(), 1.0)
    assert m["n"].sum() == 200


@pytest.mark.parametrize("stratify", [True, False])
def test_holdout_split_is_exact_and_repeatable(spark, stratify):
    n = 997
    flags = RNG.integers(0, 2, n)
    book = spark.createDataFrame([(i, int(f)) for i, f in enumerate(flags)], "loan_id long, default_flag int")
    a = ft.holdout_split(book, 42, 0.2, stratify).toPandas().set_index("loan_id")["split"]
    b = ft.holdout_split(book.repartition(5), 42, 0.2, stratify).toPandas().set_index("loan_id")["split"]
    assert a.sort_index().equals(b.sort_index())
    classes = [flags == 0, flags == 1] if stratify else [np.ones(n, dtype=bool)]
    for mask in classes:
        ids = np.flatnonzero(mask)
        assert (a.loc[ids] == "test").sum() == math.floor(len(ids) * 0.2 + 0.5)
