"""Fits over rows that are hard to fit: missing values, inputs without values, searches that fail."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.operators import fitting
from riskbook.operators import models as M
from riskbook.operators.fitting import fit_beta_regression, fit_cox, fit_least_squares, fit_logistic, partition_sums


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(8)
    made = []
    for i in range(400):
        x = rng.gauss(0, 1)
        made.append((x, int(rng.random() < 1 / (1 + np.exp(-x))), 1.0, min(max(0.4 + 0.1 * x, 0.02), 0.98),
                     float(rng.randint(1, 12)), None))
    return spark.createDataFrame(made, "x double, y int, w double, lgd double, duration double, empty double").withColumn(
        "event", F.col("y")).repartition(4).persist()


def test_a_missing_value_makes_the_sum_undefined(spark):
    table = spark.createDataFrame([(1.0,)] * 99 + [(float("nan"),)], "x double").repartition(4)
    assert np.isnan(partition_sums(table, lambda pdf: np.array([pdf["x"].sum(skipna=False)]), 1)[0])
    assert partition_sums(table.where("not isnan(x)"), lambda pdf: np.array([pdf["x"].sum()]), 1)[0] == 99


def test_fits_refuse_rows_with_missing_inputs(rows):
    for fit in (lambda: fit_logistic(rows, ["x", "empty"], "y", "w"), lambda: fit_beta_regression(rows, ["x", "empty"], "lgd"),
                lambda: fit_least_squares(rows, ["x", "empty"], "lgd"), lambda: fit_cox(rows, ["x", "empty"])):
        with pytest.raises(ValueError, match="empty"):
            fit()


def test_an_input_without_values_is_left_out(rows):
    prep = M.fit_prep(rows, ["x", "empty"])
    assert prep.left_out == ["empty"]
    ready, alone = prep.apply(rows), M.fit_prep(rows, ["x"]).apply(rows)
    for with_empty, without in (
            (fit_logistic(ready, ["x", "empty"], "y", "w"), fit_logistic(alone, ["x"], "y", "w")),
            (fit_beta_regression(ready, ["x", "empty"], "lgd"), fit_beta_regression(alone, ["x"], "lgd")),
            (fit_cox(ready, ["x", "empty"]), fit_cox(alone, ["x"]))):
        found, expected = (dict(zip(r.terms, r.estimates)) for r in (with_empty, without))
        assert with_empty.converged and found.pop("empty") == pytest.approx(0, abs=1e-9)
        assert found == pytest.approx(expected, rel=1e-5)


def test_a_search_that_finds_no_better_estimate_has_not_converged(rows, monkeypatch):
    """The objective is made to rise at every estimate but the first."""
    def rising(pdf, inputs, y_col, w_col, b):
        out = np.ones(1 + len(b) + len(b) ** 2) * (1.0 + 1e6 * np.abs(b).sum())
        out[1 + len(b):] = np.eye(len(b)).ravel()
        return out
    monkeypatch.setattr(fitting, "logistic_stats", rising)
    found = fit_logistic(rows, ["x"], "y", "w")
    assert not found.converged and found.estimates.tolist() == [0.0, 0.0]
