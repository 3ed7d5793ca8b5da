"""Category codes of columns with many values, and drift of many features at once."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.operators import features as ft
from riskbook.operators import validation as V
from riskbook.operators.fitting import partition_sums


def test_codes_follow_the_sorted_values_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(ft, "LITERAL_VALUES", 5)
    rng = random.Random(3)
    many = [None, "", "Z", "a", "é", "\U0001f600", *("".join(rng.choices("abXY", k=4)) for _ in range(80))]
    rows = [(i, rng.choice(many) if i % 3 else "common", rng.choice(["x", None])) for i in range(500)]
    found = ft.with_category_codes(spark.createDataFrame(rows, "id int, a string, b string"), ["a", "b"]).collect()
    assert len(found) == len(rows)
    for column in ("a", "b"):
        order = sorted({(r[column] or "nan") if r[column] is None else r[column] for r in found}, key=lambda v: v.encode())
        assert all(r[f"{column}_encoded"] == order.index("nan" if r[column] is None else r[column]) for r in found)


def slow_psi(expected, actual, n_bins=10):
    edges = np.percentile(expected, [100 * k / n_bins for k in range(1, n_bins)])
    e, a = ((np.bincount(np.searchsorted(edges, x, side="right"), minlength=n_bins) + 0.5) / (len(x) + 0.5 * n_bins)
            for x in (expected, actual))
    return float(np.sum((a - e) * np.log(a / e)))


def test_stability_of_all_features_equals_that_of_each(spark):
    rng = np.random.default_rng(5)
    n = 700
    old = rng.random(n) < 0.6
    columns = {"same": rng.normal(size=n), "moved": rng.normal(size=n) + 0.8 * ~old, "flag": rng.integers(0, 2, n) * 1.0,
               "gone": np.where(old, 1.0, np.nan), "holes": np.where(rng.random(n) < 0.3, np.nan, rng.random(n))}
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) + (bool(o),) for r, o in zip(zip(*columns.values()), old)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns) + ", old boolean")
    found = {r.feature: r for r in V.feature_stability(table, list(columns), F.col("old")).collect()}
    for name, values in columns.items():
        present = ~np.isnan(values)
        r = found[name]
        assert r.missing_training == pytest.approx(1 - present[old].mean())
        assert r.missing_current == pytest.approx(1 - present[~old].mean())
        if name == "gone":
            assert r.psi is None and r.status is None
        else:
            assert r.psi == pytest.approx(slow_psi(values[present & old], values[present & ~old]), abs=6e-5)
    assert found["moved"].status == "unstable" and found["same"].status == "stable"


def test_medians_and_moments_match_numpy(spark):
    rng = np.random.default_rng(5)
    columns = {"even": rng.normal(size=4000), "ties": rng.integers(0, 4, 4000).astype(float), "same": np.full(4000, 0.1)}
    rows = [tuple(map(float, r)) + (None if i % 3 else float(i), None) for i, r in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, "even double, ties double, same double, gaps double, none double").repartition(7)
    gaps = np.arange(0, 4000, 3, dtype=float)
    medians = ft.fit_medians(df.union(spark.createDataFrame([(float("nan"), float("inf"), None, None, None)], df.schema)), df.columns)
    assert medians["none"] is None
    expected = columns | {"gaps": gaps}
    moments = ft.fit_moments(df, df.columns)
    assert moments["same"] == (0.1, 1.0) and moments["none"] == (0.0, 1.0)
    for name, values in expected.items():
        assert medians[name] == pytest.approx(np.median(values), rel=1e-15)
        assert moments[name] == pytest.approx((values.mean(), values.std() if name != "same" else 1.0), rel=1e-12)


def test_a_pass_over_many_small_partitions_starts_few_tasks(spark):
    rows = spark.range(1000).repartition(100)
    batches = partition_sums(rows, lambda pdf: np.ones(1), 1)[0]
    assert 1 <= batches <= 2 * spark.sparkContext.defaultParallelism
