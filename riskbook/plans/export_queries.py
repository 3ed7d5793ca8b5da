"""The whole risk chain on one loan book, exported as one nested results document.

The run screens the features, trains the PD, LGD and EAD models on the clean
book, validates the new PD model on the loans that it hasn't learned from and
carries its scores into capital, with assumed and with modelled losses. The
latest stored champion run is validated against realised defaults and carried
into capital too. Every summary becomes a section of one JSON document (per
model, per grade, per scenario); the per-loan tables stay as Parquet beside it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.risk import with_irb_risk_weight
from riskbook.operators import capital as cap
from riskbook.operators import derivations as dv
from riskbook.operators import features as ft
from riskbook.plans import model_queries as mq
from riskbook.plans import report_queries as rq
from riskbook.plans import screening_queries as sq
from riskbook.plans import validation_queries as vq
from riskbook.session import fresh_dir, join_path, work_dir
from riskbook.sources.export import export_results
from riskbook.sources.feature_store import load_feature_table
from riskbook.sources.loan_book import load_clean_book
from riskbook.sources.scores import CHAMPION
from riskbook.sources.tables import read_table, table_path


#: Loss severity of loans without a realised one.
ASSUMED_LGD = 0.45


def modelled_losses(spark: SparkSession, root: str) -> DataFrame:
    """Loss severity and exposure of every loan as the trained LGD and EAD models predict them."""
    return mq.lgd_blend(spark, root).select("loan_id", "lgd").join(
        mq.ead_score(spark, root).select("loan_id", F.col("ead_score").alias("ead")), "loan_id")


def capital_inputs(spark: SparkSession, root: str, out_root: str | None = None, modelled: bool = False) -> DataFrame:
    """PD of the chosen PD model, loss severity and exposure of every loan in the book.

    Severity and exposure are the realised ones, with a fixed severity for loans
    that haven't defaulted, or with ``modelled`` those of the trained models.

    Written as ``loan_inputs`` under ``out_root``, with the results that follow from
    them beside it: ``capital`` (expected loss and risk-weighted assets),
    ``economic_capital`` and ``stress_scenarios``.
    """
    out = out_root or fresh_dir(spark, "capital_inputs")
    severity = F.when(F.col("default_flag") == 1, F.col("lgd"))
    book = load_clean_book(spark, root).select(
        "loan_id", F.coalesce(severity, F.lit(ASSUMED_LGD)).alias("lgd"), "ead")
    losses = modelled_losses(spark, root) if modelled else book
    mq.pd_score(spark, root).select("loan_id", "pd").join(losses, "loan_id").select(
        "loan_id", "pd", "lgd", "ead").write.mode("overwrite").parquet(join_path(out, "loan_inputs"))
    inputs = spark.read.parquet(join_path(out, "loan_inputs"))
    scores = inputs.withColumnsRenamed({"pd": "pd_score", "lgd": "lgd_score", "ead": "ead_score"})
    weighted = with_irb_risk_weight(scores, "pd_score", "lgd_score", "risk_weight", 2.5)
    results = {
        "cycle": cap.factor_stress_pd(scores, by=[]),
        "capital": weighted.agg(F.avg("pd_score").alias("mean_pd"), F.sum("ead_score").alias("total_exposure"),
                                F.sum(cap.el_column()).alias("total_el"),
                                F.sum(F.col("ead_score") * F.col("risk_weight")).alias("total_rwa")),
        "economic_capital": cap.economic_capital(scores, by=[]),
        "stress_scenarios": cap.stress_scenarios(scores, read_table(spark, root, "macro_scenarios")),
    }
    for name, result in results.items():
        result.write.mode("overwrite").parquet(join_path(out, name))
    return inputs


def _run_folder(spark: SparkSession, root: str) -> str:
    fp = hashlib.sha1(table_path(root, "loans").encode()).hexdigest()[:16]
    return join_path(work_dir(spark), "risk_runs", fp)


def feature_section(table: DataFrame) -> DataFrame:
    """Row count of the feature table and its numbers of columns and model inputs."""
    n_inputs = len(ft.model_input_names(table))
    return table.agg(F.count(F.lit(1)).alias("n_loans")).select(
        "n_loans", F.lit(len(table.columns)).alias("n_columns"), F.lit(n_inputs).alias("n_model_inputs"))


def risk_run_export(spark: SparkSession, root: str, out_root: str | None = None,
                    model_name: str = CHAMPION) -> DataFrame:
    """Run features, PD, LGD, EAD, validation, capital and stress; write and return the document."""
    out = out_root or _run_folder(spark, root)
    book = load_clean_book(spark, root)
    capital = rq.regulatory_capital_run(spark, root, model_name, out_root=join_path(out, "capital"))
    new_model = join_path(out, "new_model")
    pd_models = mq.pd_training_run(spark, root)
    capital_inputs(spark, root, new_model)
    capital_inputs(spark, root, join_path(out, "modelled"), modelled=True)
    sq.feature_screening_run(spark, root, join_path(out, "screening"))
    sections = {
        "portfolio": dv.portfolio_summary(book, None),
        "features": feature_section(load_feature_table(spark, root)),
        "screening": spark.read.parquet(join_path(out, "screening", "summary")),
        "pd_models": pd_models,
        "pd_holdout": mq.pd_holdout_validation(spark, root, join_path(out, "pd_holdout")),
        "lgd_model": mq.lgd_training_run(spark, root),
        "ead_model": mq.ead_training_run(spark, root),
        "validation": vq.model_validation_run(spark, root, model_name, out_root=join_path(out, "validation")),
        "capital_by_grade": capital,
        "economic_capital": spark.read.parquet(join_path(out, "capital", "economic_capital")),
        "stress_scenarios": spark.read.parquet(join_path(out, "capital", "stress_scenarios")),
        **{f"new_model_{name}": spark.read.parquet(join_path(new_model, name))
           for name in ("cycle", "capital", "economic_capital", "stress_scenarios")},
        "modelled_capital": spark.read.parquet(join_path(out, "modelled", "capital")),
    }
    return export_results(spark, sections, join_path(out, "results.json"))
