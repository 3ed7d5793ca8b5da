"""PD, LGD and EAD models: input preparation, boosted trees and the distributed likelihood fits.

Fitted state (medians, moments, category codes, coefficients) is small and
saved next to the model, so scoring a new book applies exactly the
training transformation. Scoring is a projection; boosted trees score whole
Arrow batches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import clip, logistic, weighted_sum
from riskbook.operators import features as ft
from riskbook.operators.boosting import BoostedTrees, fit_boosted_trees, logistic_steps, squared_steps
from riskbook.operators.derivations import with_ccf_exposure, with_loan_derivations
from riskbook.operators.fitting import FitResult, fit_beta_regression, fit_cox, fit_least_squares, fit_logistic


# LGD inputs by theme: loan, collateral, borrower, macro, codes.
LGD_INPUTS = ["loan_amount", "loan_term_months", "interest_rate", "property_value", "ltv_ratio",
              "annual_income", "employment_years", "dti_ratio", "credit_score", "credit_history_months",
              "credit_utilization", "num_delinquencies_2y", "hpi_change", "unemployment_rate",
              "purpose_encoded", "region_encoded", "home_ownership_encoded"]
# EAD inputs by theme: loan, credit lines, borrower.
EAD_INPUTS = ["loan_amount", "loan_term_months", "interest_rate", "purpose_encoded", "num_credit_lines",
              "total_credit_limit", "credit_utilization", "revolving_balance", "undrawn_amount",
              "annual_income", "employment_years", "dti_ratio", "credit_score"]
LGD_CLIP = (0.01, 0.99)
BETA_WEIGHT, TREE_WEIGHT = 0.4, 0.6
EAD_FLOOR = 0.9


@dataclass
class Prep:
    """How raw inputs become model inputs: median fill, ±inf → 0, optional standardisation.

    An input without any value in the rows of the fit has no median and is left
    out: it counts as 0 in every row, so its coefficient is 0.
    """
    inputs: list[str]
    medians: dict[str, float | None]
    moments: dict[str, tuple[float, float]] | None = None
    extra: dict = field(default_factory=dict)

    @property
    def left_out(self) -> list[str]:
        return [c for c in self.inputs if self.medians.get(c) is None]

    def apply(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(ft.impute_columns(self.medians)).withColumns({c: F.lit(0.0) for c in self.left_out})
        if self.moments:
            df = df.withColumns(ft.standardize_columns(self.moments))
        return df

    def to_json(self) -> str:
        return json.dumps({"inputs": self.inputs, "medians": self.medians,
                           "moments": self.moments, "extra": self.extra})

    @staticmethod
    def from_json(text: str) -> "Prep":
        d = json.loads(text)
        mom = {k: tuple(v) for k, v in d["moments"].items()} if d["moments"] else None
        return Prep(d["inputs"], d["medians"], mom, d.get("extra", {}))


def fit_prep(fit_rows: DataFrame, inputs: list[str], scale_rows: DataFrame | None = None,
             standardize: bool = True) -> Prep:
    medians = ft.fit_medians(fit_rows, inputs)
    prep = Prep(inputs, medians)
    if standardize:
        cleaned = prep.apply(scale_rows if scale_rows is not None else fit_rows)
        prep.moments = ft.fit_moments(cleaned, inputs)
    return prep


def save_state(spark: SparkSession, path: str, prep: Prep, meta: dict) -> None:
    payload = json.dumps({"prep": prep.to_json(), "meta": meta | {"left_out": prep.left_out}})
    spark.createDataFrame([(payload,)], "state string").coalesce(1).write.mode("overwrite").json(path)


def load_state(spark: SparkSession, path: str) -> tuple[Prep, dict]:
    payload = json.loads(spark.read.json(path).collect()[0]["state"])
    return Prep.from_json(payload["prep"]), payload["meta"]


# ---------------------------------------------------------------- PD

def class_weights(train: DataFrame, label: str = "default_flag") -> dict[int, float]:
    """w = n/(2·n_class) for each class over the training rows."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    return {int(k): n / (2.0 * v) for k, v in counts.items() if v}


@dataclass
class LogitModel:
    """A fitted logistic model: intercept and one coefficient per input.

    Its saved form is the coefficient table itself (term, estimate), so the
    model is reloadable by any reader of Parquet, and scoring is one Column
    expression inside whole-stage code generation.
    """
    inputs: list[str]
    intercept: float
    coefficients: np.ndarray
    converged: bool = True

    def probability(self):
        return logistic(weighted_sum(self.intercept, dict(zip(self.inputs, self.coefficients))))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [
            (n, float(b)) for n, b in zip(self.inputs, self.coefficients)]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.terms(), "term string, estimate double").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, inputs: list[str]) -> "LogitModel":
        est = {r["term"]: r["estimate"] for r in spark.read.parquet(path).collect()}
        return LogitModel(list(inputs), est["intercept"], np.array([est[n] for n in inputs]))


def fit_pd_logistic(train: DataFrame, inputs: list[str], weighted: bool = True, c: float = 1.0,
                    max_iter: int = 100) -> LogitModel:
    """L2 logistic regression minimising Σ w·logloss + ‖b‖²/(2C), intercept unpenalised.

    Class weights are w = n/(2·n_class) over the training rows (or 1).
    """
    if weighted:
        w = class_weights(train)
        wcol = F.when(F.col("default_flag") == 1, F.lit(w.get(1, 1.0))).otherwise(F.lit(w.get(0, 1.0)))
    else:
        wcol = F.lit(1.0)
    data = train.select(*inputs, F.col("default_flag").cast("double").alias("__y"), wcol.alias("__w"))
    res = fit_logistic(data, inputs, "__y", "__w", l2=1.0 / c, max_iter=max_iter)
    return LogitModel(list(inputs), float(res.estimates[0]), np.asarray(res.estimates[1:]), res.converged)


def fit_pd_boosted(train: DataFrame, inputs: list[str], n_trees: int = 300, depth: int = 6,
                   rate: float = 0.05, subsample: float = 0.8, feature_share: float = 0.8,
                   min_rows: int = 5, positive_weight: float = 20.0, seed: int = 42) -> BoostedTrees:
    weight = F.when(F.col("default_flag") == 1, F.lit(positive_weight)).otherwise(F.lit(1.0))
    return fit_boosted_trees(train, inputs, 2 * F.col("default_flag") - 1, logistic_steps, n_trees, depth, rate, min_rows,
                             weight, subsample, feature_share, seed)


def predict_probability(model, df: DataFrame, inputs: list[str], out: str = "pd") -> DataFrame:
    if isinstance(model, LogitModel):
        return df.withColumn(out, model.probability())
    return df.withColumn(out, logistic(2 * model.score(inputs)))


def feature_importance(model, inputs: list[str]) -> list[tuple[str, float, float]]:
    """(feature, importance, importance_pct) descending; |coefficient| for the logistic model."""
    if isinstance(model, BoostedTrees):
        imp = model.importance(len(inputs))
    else:
        imp = np.abs(np.asarray(model.coefficients))
    total = float(np.sum(imp)) or 1.0
    rows = [(f, float(v), float(np.round(100.0 * v / total, 2))) for f, v in zip(inputs, imp)]
    return sorted(rows, key=lambda r: (-r[1], r[0]))


def save_pd_model(spark: SparkSession, model, path: str) -> None:
    model.save(spark, path)


def load_pd_model(spark: SparkSession, path: str, kind: str, inputs: list[str]):
    if kind == "logistic":
        return LogitModel.load(spark, path, inputs)
    return BoostedTrees.load(spark, path)


# ---------------------------------------------------------------- LGD

def lgd_frame(book: DataFrame) -> DataFrame:
    """Every loan with the 17 LGD inputs (codes fitted on the whole book)."""
    df = with_loan_derivations(book)
    return ft.with_category_codes(df, ["purpose", "region", "home_ownership"]).select(
        "loan_id", *LGD_INPUTS, "default_flag", "lgd")


def lgd_training_set(book: DataFrame) -> DataFrame:
    return lgd_frame(book).filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull()).drop("default_flag")


def beta_mean(coefs: dict[str, float], inputs: list[str]):
    return logistic(weighted_sum(coefs["intercept"], {c: coefs[c] for c in inputs}))


def fit_lgd_beta(train: DataFrame) -> tuple[Prep, FitResult]:
    prep = fit_prep(train, LGD_INPUTS)
    res = fit_beta_regression(prep.apply(train), LGD_INPUTS, "lgd")
    return prep, res


def fit_lgd_ols(train: DataFrame) -> tuple[Prep, FitResult]:
    prep = fit_prep(train, LGD_INPUTS)
    y = F.least(F.greatest(F.col("lgd"), F.lit(1e-4)), F.lit(1 - 1e-4))
    data = prep.apply(train).withColumn("__ly", F.log(y / (F.lit(1.0) - y)))
    res = fit_least_squares(data, LGD_INPUTS, "__ly")
    res.terms.append("log_phi")
    res.estimates = np.append(res.estimates, np.log(5.0))
    return prep, res


def score_lgd_beta(df: DataFrame, prep: Prep, res: FitResult, out: str = "lgd_beta") -> DataFrame:
    coefs = dict(zip(res.terms, res.estimates))
    x = prep.apply(df)
    return x.withColumn(out, clip(beta_mean(coefs, LGD_INPUTS), *LGD_CLIP))


def fit_regression_trees(train: DataFrame, inputs: list[str], label: str, n_trees: int, depth: int,
                         rate: float = 0.05, min_rows: int = 20, seed: int = 42) -> BoostedTrees:
    return fit_boosted_trees(train, inputs, F.col(label), squared_steps, n_trees, depth, rate, min_rows, seed=seed)


def predict_value(model, df: DataFrame, inputs: list[str], out: str) -> DataFrame:
    return df.withColumn(out, model.score(inputs))


# ---------------------------------------------------------------- EAD and survival

def ead_frame(book: DataFrame) -> DataFrame:
    df = with_ccf_exposure(with_loan_derivations(book))
    return ft.with_category_codes(df, ["purpose"])


def cox_eta(coefs: dict[str, float], inputs: list[str]):
    return weighted_sum(0.0, {c: coefs[c] for c in inputs})


def fit_cox_model(frame: DataFrame) -> tuple[Prep, FitResult]:
    """Cox model on standardised EAD inputs (medians and moments over all rows)."""
    prep = fit_prep(frame, EAD_INPUTS)
    res = fit_cox(prep.apply(frame).filter(F.col("duration").isNotNull()), EAD_INPUTS)
    return prep, res


def baseline_hazard(scored: DataFrame) -> DataFrame:
    """Breslow hazard per event time from rows with (duration, event, eta)."""
    per = scored.filter(F.col("duration").isNotNull()).groupBy("duration").agg(
        F.sum("event").cast("long").alias("events"), F.sum(F.exp("eta")).alias("__w"))
    # One row per distinct duration (months): a small table.
    w_desc = Window.partitionBy(F.lit(0)).orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("at_risk_weight", F.sum("__w").over(w_desc)).filter(F.col("events") > 0)
    per = per.withColumn("hazard", F.col("events") / (F.col("at_risk_weight") + F.lit(1e-10)))
    w_asc = Window.partitionBy(F.lit(0)).orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("duration", "events", "at_risk_weight", "hazard",
                      F.sum("hazard").over(w_asc).alias("cumulative_hazard"))


def floor_ead(pred: str = "ead_pred", amount: str = "loan_amount"):
    return F.greatest(F.col(pred), F.lit(EAD_FLOOR) * F.col(amount))
