"""Boosted trees: what they learn, how many jobs that takes, and their saved form."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskbook.operators import models as M


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose outcome steps up with x; z says nothing."""
    x, z = F.col("id") % 10, F.col("id") % 7
    return spark.range(0, 2000, 1, 4).select(
        x.cast("double").alias("x"), z.cast("double").alias("z"), F.when(x >= 6, 5.0).otherwise(1.0).alias("y"),
        (x >= 6).cast("int").alias("default_flag")).persist()


def test_trees_find_the_step(rows):
    model = M.fit_regression_trees(rows, ["z", "x"], "y", n_trees=5, depth=2)
    assert model.predict(np.array([[0, 5], [0, 6], [3, 9]])) == pytest.approx([1, 5, 5])
    assert M.feature_importance(model, ["z", "x"])[0] == ("x", pytest.approx(1), 100)
    scored = M.predict_value(model, rows, ["z", "x"], "p")
    assert scored.agg(F.max(F.abs(F.col("p") - F.col("y")))).first()[0] == pytest.approx(0, abs=1e-9)


def test_jobs_do_not_grow_with_the_trees(spark, rows):
    spark.sparkContext.setJobGroup("boosting", "boosting")
    try:
        M.fit_pd_boosted(rows, ["z", "x"], n_trees=20, depth=3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 20


def test_saved_model_scores_the_same(spark, rows, tmp_path):
    model = M.fit_pd_boosted(rows, ["z", "x"], n_trees=10, depth=3)
    M.save_pd_model(spark, model, str(tmp_path / "model"))
    again = M.load_pd_model(spark, str(tmp_path / "model"), "boosted", ["z", "x"])
    x = np.array([[z, x] for z in range(7) for x in range(10)], dtype=float)
    assert np.array_equal(model.predict(x), again.predict(x))
    pds = [r.pd for r in M.predict_probability(again, rows, ["z", "x"]).select("x", "pd").distinct().sort("x").collect()]
    assert max(pds[:6]) < 0.5 < min(pds[-4:])
