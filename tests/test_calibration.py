"""Isotonic calibration against the max-min formula, and its use on later scores."""

import os
import random
from fractions import Fraction

import pytest

from riskbook.operators.calibration import calibrate, fit_calibration
from riskbook.plans import validation_queries as vq


def max_min(rows):
    """For each score s, the maximum over a <= s of the minimum over b >= s of the mean label between a and b."""
    scores = sorted({s for s, _ in rows})

    def mean(a, b):
        labels = [y for s, y in rows if a <= s <= b]
        return Fraction(sum(labels), len(labels))
    means = {(a, b): mean(a, b) for a in scores for b in scores if a <= b}
    return {s: float(max(min(means[a, b] for b in scores if b >= s) for a in scores if a <= s)) for s in scores}


@pytest.mark.parametrize("seed, levels, tilt", [(1, 40, 0.5), (2, 8, 0.9), (3, 60, 0.0), (4, 30, -0.5)])
def test_calibration_equals_the_max_min_formula(spark, seed, levels, tilt):
    rng = random.Random(seed)
    rows = [(s := rng.randrange(levels) / levels, int(rng.random() < 0.5 + tilt * (s - 0.5))) for _ in range(300)]
    table = spark.createDataFrame(rows, "pd_score double, default_flag int")
    found = calibrate(table, fit_calibration(table)).collect()
    expected = max_min(rows)
    assert len(found) == len(rows)
    assert all(r.calibrated_pd == pytest.approx(expected[r.pd_score], abs=1e-12) for r in found)


def test_only_rows_with_scores_and_labels_are_learned_from(spark):
    rows = [(0.1, 0), (0.2, 1), (None, 1), (float("nan"), 1), (0.3, None)]
    table = spark.createDataFrame(rows, "pd_score double, default_flag int")
    fitted = fit_calibration(table)
    assert sorted((r.score_from, r.n, r.calibrated_pd) for r in fitted.collect()) == [(0.1, 1, 0.0), (0.2, 1, 1.0)]
    later = spark.createDataFrame([(i, s) for i, s in enumerate([0.0, 0.1, 0.15, 0.2, 0.9, None, float("nan")])],
                                  "loan_id int, pd_score double")
    assert [r.calibrated_pd for r in calibrate(later, fitted).sort("loan_id").collect()] == [0, 0, 0, 1, 1, None, None]
    assert [r.calibrated_pd for r in calibrate(later.limit(1), fit_calibration(table.limit(0))).collect()] == [None]


def test_the_written_map_serves_a_later_run(spark, small_root, tmp_path):
    earlier = vq.select_run(vq.read_scores(spark, small_root), offset=1).first().scored_at
    vq.pd_calibration_run(spark, small_root, scored_at=earlier, out_root=str(tmp_path))
    fitted = spark.read.parquet(os.path.join(tmp_path, "calibration_map"))
    later = vq.select_run(vq.read_scores(spark, small_root))
    found = calibrate(later, fitted).where("pd_score is not null").sort("pd_score").collect()
    values = [r.calibrated_pd for r in found]
    assert len(values) > 100 and values == sorted(values) and None not in values
