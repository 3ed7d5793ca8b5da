"""End-to-end jobs on the smallest tables: saved models reload, the risk run exports, streams resume."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskbook.operators import features as ft
from riskbook.operators import models as M
from riskbook.plans import export_queries as xq
from riskbook.plans import model_queries as mq
from riskbook.session import join_path, work_dir
from riskbook.sources.loan_book import load_clean_book


def test_logistic_pd_is_saved_and_reloads_to_the_same_scores(spark, small_root):
    scored = mq.pd_logistic(spark, small_root).toPandas().set_index("loan_id")["pd"]
    out = mq._model_root(spark, small_root, "pd_logistic")
    prep, meta = M.load_state(spark, join_path(out, "state"))
    model = M.load_pd_model(spark, join_path(out, "model"), meta["kind"], prep.inputs)
    table, _, _ = mq.pd_inputs(spark, small_root)
    again = M.predict_probability(model, prep.apply(table), prep.inputs).select("loan_id", "pd")
    again = again.toPandas().set_index("loan_id")["pd"]
    assert len(scored) > 0 and scored.between(0, 1).all()
    assert (scored.sort_index() - again.sort_index()).abs().max() < 1e-12
    coefs = spark.read.parquet(join_path(out, "coefficients")).collect()
    assert {r["term"] for r in coefs} == {"intercept", *prep.inputs}


def test_the_new_pd_model_is_validated_on_test_loans_only(spark, small_root, monkeypatch, tmp_path):
    """Scores made up from the labels rank every default first, and overstate the defaults."""
    monkeypatch.setattr(mq, "pd_score", lambda s, root: load_clean_book(s, root).select(
        "loan_id", (F.col("default_flag") * 0.5 + 0.4 + F.col("loan_id") % 7 / 100).alias("pd")))
    found = mq.pd_holdout_validation(spark, small_root, str(tmp_path)).first()
    rows = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    split = ft.holdout_split(load_clean_book(spark, small_root)).where("split = 'test'").toPandas()
    assert set(rows["loan_id"]) == set(split["loan_id"]) and found.n_rows == len(rows)
    assert (found.auc, found.ks_statistic) == (1.0, 1.0) and found.psi >= 0
    assert found.actual_to_expected == pytest.approx(rows["default_flag"].sum() / rows["pd_score"].sum(), abs=1e-4)
    summary = spark.read.parquet(str(tmp_path / "summary")).collect()
    assert {(r.test, r.metric): r.value for r in summary}[("discrimination", "auc")] == 1.0


def test_risk_run_export_writes_every_section(spark, small_root):
    out = tempfile.mkdtemp(prefix="risk-run-", dir=work_dir(spark))
    doc = xq.risk_run_export(spark, small_root, out_root=out).collect()
    assert len(doc) == 1
    sections = ["portfolio", "features", "screening", "pd_models", "pd_holdout", "lgd_model", "ead_model", "validation",
                "capital_by_grade", "economic_capital", "stress_scenarios", "new_model_cycle", "new_model_capital",
                "new_model_economic_capital", "new_model_stress_scenarios", "modelled_capital"]
    assert list(doc[0].asDict()) == sections
    files = [f for f in os.listdir(join_path(out, "results.json")) if f.endswith(".json")]
    with open(join_path(join_path(out, "results.json"), files[0])) as fh:
        written = json.loads(fh.readline())
    assert list(written) == sections
    assert all(written.values()), "every section has a row"
    assert len(written["screening"][0]["top_features"]) == 10
    assert written["pd_holdout"][0]["n_rows"] > 0 and written["pd_holdout"][0]["traffic_light"]
    assert written["new_model_cycle"][0]["mean_pit_stressed"] > written["new_model_cycle"][0]["mean_pit_base"]
    assert sum(r["chosen"] for r in written["pd_models"]) == 1
    assert any(r["grade"] == "ALL" for r in written["capital_by_grade"])
    assert {r["scenario"] for r in written["stress_scenarios"]} >= {"baseline", "adverse"}


def test_capital_follows_the_chosen_pd_model(spark, small_root, monkeypatch):
    def run():
        out = tempfile.mkdtemp(prefix="capital-", dir=work_dir(spark))
        loans = xq.capital_inputs(spark, small_root, out).toPandas().set_index("loan_id")
        return loans, spark.read.parquet(join_path(out, "capital")).first()

    book = load_clean_book(spark, small_root).select("loan_id", "default_flag", "lgd", "ead").toPandas()
    book = book.set_index("loan_id")
    monkeypatch.setattr(xq.mq, "pd_score", lambda s, root: load_clean_book(s, root).select(
        "loan_id", F.lit(0.02).alias("pd")))
    loans, low = run()
    realised = book["lgd"].where(book["default_flag"] == 1).fillna(0.45)
    assert len(loans) == len(book) and (loans["lgd"] == realised[loans.index]).all()
    assert low["total_el"] == pytest.approx((0.02 * realised * book["ead"]).sum())
    monkeypatch.setattr(xq.mq, "pd_score", lambda s, root: load_clean_book(s, root).select(
        "loan_id", F.lit(0.04).alias("pd")))
    high = run()[1]
    assert high["total_el"] == pytest.approx(2 * low["total_el"]) and high["total_rwa"] > low["total_rwa"]
