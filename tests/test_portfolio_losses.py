"""Portfolio loss figures against exact distributions, and capital movements against sums by hand."""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pytest

from riskbook.operators.capital import capital_flow

SCORES = "loan_id int, pd_score double, lgd_score double, ead_score double"
PHI, PPF = NormalDist().cdf, NormalDist().inv_cdf


def correlation(p):
    w = (1 - math.exp(-50 * p)) / (1 - math.exp(-50))
    return min(max(0.12 * w + 0.24 * (1 - w), 0.15), 0.24)


def exact_figures(loans, confidence):
    """Value at risk and shortfall from every set of defaulting loans, summed over a fine grid of the common factor."""
    zs = np.arange(-8, 8, 0.01)
    density = np.exp(-zs * zs / 2)
    density /= density.sum()
    chance = np.array([[PHI((PPF(p) - math.sqrt(correlation(p)) * z) / math.sqrt(1 - correlation(p))) for z in zs]
                       for p, _ in loans])
    outcomes = []
    for defaults in itertools.product([0, 1], repeat=len(loans)):
        joint = np.prod([c if d else 1 - c for c, d in zip(chance, defaults)], axis=0)
        outcomes.append((sum(d * loss for d, (_, loss) in zip(defaults, loans)), float(joint @ density)))
    outcomes.sort()
    reached = np.cumsum([q for _, q in outcomes])
    var = outcomes[int(np.searchsorted(reached, confidence))][0]
    return var, var + sum(q * (x - var) for x, q in outcomes if x > var) / (1 - confidence)


def risk_weight(p, lgd):
    p = max(p, 0.0003)
    w = (1 - math.exp(-50 * p)) / (1 - math.exp(-50))
    rho = 0.12 * w + 0.24 * (1 - w)
    b = (0.11852 - 0.05478 * math.log(p)) ** 2
    return 12.5 * lgd * (PHI((PPF(p) + math.sqrt(rho) * PPF(0.999)) / math.sqrt(1 - rho)) - p) / (1 - 1.5 * b)


def test_capital_movements_add_up_from_opening_to_closing(spark):
    first = {1: (0.02, 0.4, 1000.0), 2: (0.05, 0.3, 500.0), 3: (0.01, 0.6, 800.0)}
    second = {2: (0.08, 0.35, 450.0), 3: (0.01, 0.5, 900.0), 4: (0.1, 0.2, 300.0)}
    # Loan 5 lacks a score in the second run and loan 6 in both, so they count as gone and as never there.
    first[5], gaps = (0.03, 0.5, 200.0), [(5, None, 0.5, 200.0), (6, 0.1, None, 100.0)]
    tables = [spark.createDataFrame([(i, *v) for i, v in run.items()] + more, SCORES)
              for run, more in ((first, gaps[1:]), (second, gaps))]
    got = {r.driver: r for r in capital_flow(*tables).collect()}

    def both(p, lgd, ead):
        return np.array([ead * risk_weight(p, lgd), p * lgd * ead])
    kept = [(first[i], second[i]) for i in (2, 3)]
    expected = {
        "opening": (4, sum(both(*v) for v in first.values())), "left": (2, -both(*first[1]) - both(*first[5])),
        "new": (1, both(*second[4])),
        "exposure": (2, sum(both(a[0], a[1], b[2]) - both(*a) for a, b in kept)),
        "default_risk": (2, sum(both(b[0], a[1], b[2]) - both(a[0], a[1], b[2]) for a, b in kept)),
        "severity": (2, sum(both(*b) - both(b[0], a[1], b[2]) for a, b in kept)),
        "closing": (3, sum(both(*v) for v in second.values()))}
    assert set(got) == set(expected)
    for driver, (n, values) in expected.items():
        assert got[driver].n_loans == n
        assert (got[driver].rwa, got[driver].expected_loss) == pytest.approx(tuple(values), rel=1e-6)
    for c in ("rwa", "expected_loss"):
        assert sum(got[d][c] for d in expected if d != "closing") == pytest.approx(got["closing"][c])
    assert all(r.n_loans == 0 and r.rwa == 0 for r in capital_flow(*(t.limit(0) for t in tables)).collect())
