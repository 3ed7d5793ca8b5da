"""Training and scoring jobs for the PD, LGD and EAD models.

Boosted models are saved under a fingerprint of the loan feed and their size,
so the jobs that select, score, blend or explain a model fit it only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.numeric import clip, round_half_even
from riskbook.operators import conversion
from riskbook.operators import features as ft
from riskbook.operators import models as M
from riskbook.operators import survival as sv
from riskbook.operators import validation as V
from riskbook.operators.boosting import BoostedTrees
from riskbook.operators.fitting import gathered
from riskbook.operators.ordered import row_positions
from riskbook.plans.sql_common import DERIVED_CTE, rnd
from riskbook.plans.sql_common import clip as sql_clip
from riskbook.plans.validation_queries import validation_figures
from riskbook.session import ensure_checkpoint_dir, fresh_dir, input_fingerprint, join_path, path_exists, work_dir
from riskbook.sources.feature_store import load_feature_table
from riskbook.sources.loan_book import VALID_PURPOSES, load_clean_book
from riskbook.sources.tables import read_table

PD_TREES, PD_DEPTH = 300, 6
LGD_TREES, LGD_DEPTH = 200, 4
EAD_TREES, EAD_DEPTH = 150, 4
# Layout version of saved models; a new layout never reads models saved under an old one.
MODEL_LAYOUT = "v3"


def _model_root(spark: SparkSession, root: str, name: str) -> str:
    fp = input_fingerprint(read_table(spark, root, "loans"))
    return join_path(work_dir(spark), "models", MODEL_LAYOUT, fp, name)


def _saved_trees(spark: SparkSession, out: str, fit) -> tuple[M.Prep, BoostedTrees]:
    """The boosted model saved in a folder with its input preparation; ``fit`` makes both on first use."""
    if not path_exists(spark, join_path(out, "state", "_SUCCESS")):
        prep, model = fit()
        model.save(spark, join_path(out, "model"))
        M.save_state(spark, join_path(out, "state"), prep, {"kind": "boosted"})
    return M.load_state(spark, join_path(out, "state"))[0], BoostedTrees.load(spark, join_path(out, "model"))


# ---------------------------------------------------------------- PD

def pd_inputs(spark: SparkSession, root: str, seed: int = 42):
    """Feature table, model inputs, median/standardisation state, and the stratified split."""
    book = load_clean_book(spark, root)
    table = load_feature_table(spark, root)
    inputs = ft.model_input_names(table)
    medians = ft.fit_medians(table, inputs)
    table = table.join(ft.holdout_split(book, seed), "loan_id")
    prep = M.Prep(inputs, medians)
    train = table.filter(F.col("split") == "train")
    prep.moments = ft.fit_moments(prep.apply(train), inputs)
    return table, inputs, prep


def _train_logistic(spark, root, prepared=None):
    table, inputs, prep = prepared or pd_inputs(spark, root)
    data = prep.apply(table).select("loan_id", "default_flag", "split", *inputs).persist()
    model = M.fit_pd_logistic(data.filter(F.col("split") == "train"), inputs)
    return data, inputs, prep, model


def pd_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted L2 logistic PD of every loan; model and coefficients are saved."""
    data, inputs, prep, model = _train_logistic(spark, root)
    out = _model_root(spark, root, "pd_logistic")
    M.save_pd_model(spark, model, join_path(out, "model"))
    M.save_state(spark, join_path(out, "state"), prep, {"kind": "logistic", "converged": model.converged})
    spark.createDataFrame(model.terms(), "term string, estimate double").write.mode("overwrite").parquet(
        join_path(out, "coefficients"))
    return M.predict_probability(model, data, inputs).select("loan_id", "pd")


def _train_boosted(spark, root, n_trees=PD_TREES, depth=PD_DEPTH, prepared=None):
    table, inputs, prep = prepared or pd_inputs(spark, root)
    raw = M.Prep(inputs, prep.medians)
    data = raw.apply(table).select("loan_id", "default_flag", "split", *inputs).persist()
    _, model = _saved_trees(
        spark, _model_root(spark, root, f"pd_{n_trees}_trees_{depth}_deep"),
        lambda: (raw, M.fit_pd_boosted(data.filter(F.col("split") == "train"), inputs, n_trees=n_trees, depth=depth)))
    return data, inputs, raw, model


def pd_boosted(spark: SparkSession, root: str, n_trees: int = PD_TREES, depth: int = PD_DEPTH) -> DataFrame:
    """Boosted-tree PD of every loan on unscaled inputs."""
    data, inputs, _, model = _train_boosted(spark, root, n_trees, depth)
    return M.predict_probability(model, data, inputs).select("loan_id", "pd")


def _select(spark, root, n_trees, depth):
    # One split, one set of medians and moments for both candidates.
    prepared = pd_inputs(spark, root)
    lg = _train_logistic(spark, root, prepared)
    bt = _train_boosted(spark, root, n_trees, depth, prepared)
    ensure_checkpoint_dir(spark)
    scored = {}
    for name, (data, inputs, prep, model) in {"logistic": lg, "boosted": bt}.items():
        s = M.predict_probability(model, data, inputs).select("loan_id", "default_flag", "split", "pd")
        scored[name] = s.withColumn("model", F.lit(name))
    # The metrics read these scores several times.
    test = gathered(scored["logistic"].unionByName(scored["boosted"]).filter(F.col("split") == "test")).withColumnRenamed(
        "pd", "pd_score").checkpoint()
    metrics = V.pd_metrics(test, ["model"]).collect()
    auc = {r["model"]: r["auc"] for r in metrics}
    chosen = "boosted" if (auc.get("boosted") or -1) >= (auc.get("logistic") or -1) else "logistic"
    return lg, bt, test, metrics, chosen


def pd_model_select(spark: SparkSession, root: str, n_trees: int = PD_TREES, depth: int = PD_DEPTH) -> DataFrame:
    """Holdout metrics of both PD models and which one is kept (higher 4-place AUC, trees on ties)."""
    _, _, _, metrics, chosen = _select(spark, root, n_trees, depth)
    rows = [(r["model"], r["n"], r["auc"], r["gini"], r["ks_statistic"], r["brier_score"], r["log_loss"],
             r["model"] == chosen) for r in metrics]
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double, gini double, ks_statistic double, "
                                       "brier_score double, log_loss double, chosen boolean")


def pd_training_run(spark: SparkSession, root: str, n_trees: int = PD_TREES, depth: int = PD_DEPTH) -> DataFrame:
    """Train both PD models, keep the better, save it and grade its holdout scores."""
    lg, bt, test, metrics, chosen = _select(spark, root, n_trees, depth)
    data, inputs, prep, model = lg if chosen == "logistic" else bt
    out = _model_root(spark, root, "pd_chosen")
    M.save_pd_model(spark, model, join_path(out, "model"))
    M.save_state(spark, join_path(out, "state"), prep, {"kind": chosen})
    grades = V.risk_grades(test.filter(F.col("model") == chosen), ["model"])
    grades.write.mode("overwrite").parquet(join_path(out, "holdout_grades"))
    m = {r["model"]: r for r in metrics}
    rows = [(name, m[name]["auc"], m[name]["gini"], m[name]["ks_statistic"], m[name]["brier_score"],
             m[name]["log_loss"], name == chosen) for name in sorted(m)]
    return spark.createDataFrame(rows, "model string, auc double, gini double, ks_statistic double, "
                                       "brier_score double, log_loss double, chosen boolean")


def pd_score(spark: SparkSession, root: str) -> DataFrame:
    """Score the current book with the saved chosen PD model (training it first if none is saved)."""
    out = _model_root(spark, root, "pd_chosen")
    if not path_exists(spark, join_path(out, "state", "_SUCCESS")):
        pd_training_run(spark, root)
    prep, meta = M.load_state(spark, join_path(out, "state"))
    model = M.load_pd_model(spark, join_path(out, "model"), meta["kind"], prep.inputs)
    table = load_feature_table(spark, root)
    scored = M.predict_probability(model, prep.apply(table), prep.inputs).select(
        "loan_id", F.lit(meta["kind"]).alias("model"), "pd")
    path = fresh_dir(spark, "pd_scores")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def pd_holdout_validation(spark: SparkSession, root: str, out_root: str | None = None, seed: int = 42) -> DataFrame:
    """Validate the saved chosen PD model on the loans that it hasn't learned from.

    Stability compares two halves of these loans, dealt by a hash of their key.
    The score and label of each are written as ``scores`` under ``out_root``, with
    the figures and details beside them.
    """
    out = out_root or fresh_dir(spark, "pd_holdout_validation")
    book = load_clean_book(spark, root)
    test = ft.holdout_split(book, seed).where(F.col("split") == "test").select("loan_id")
    scored = pd_score(spark, root).select("loan_id", F.col("pd").alias("pd_score")).join(test, "loan_id").join(
        book.select("loan_id", "default_flag"), "loan_id")
    dealt = row_positions(scored.withColumn("order", F.xxhash64("loan_id", F.lit("half"))), [],
                          [("order", True), ("loan_id", True)]).drop("order")
    dealt.withColumn("model", F.lit("pd_chosen")).write.mode("overwrite").parquet(join_path(out, "scores"))
    rows = spark.read.parquet(join_path(out, "scores"))
    half = rows.count() // 2
    return validation_figures(rows, ["model"], rows.where(F.col("position") <= half), rows.where(F.col("position") > half),
                              out).drop("model")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each input in the chosen PD model, as a percentage, descending."""
    out = _model_root(spark, root, "pd_chosen")
    if not path_exists(spark, join_path(out, "state", "_SUCCESS")):
        pd_training_run(spark, root)
    prep, meta = M.load_state(spark, join_path(out, "state"))
    model = M.load_pd_model(spark, join_path(out, "model"), meta["kind"], prep.inputs)
    rows = M.feature_importance(model, prep.inputs)
    return spark.createDataFrame([(meta["kind"], f, v, p) for f, v, p in rows],
                                 "model string, feature string, importance double, importance_pct double")


def pd_yearly_backtest(spark: SparkSession, root: str, backtest_years: int = 3, data_end: str = "2025-06-30") -> DataFrame:
    """Predicted against realised defaults of each recent year's loans, by a model that knows only earlier loans.

    A default counts if it came within twelve months. Each year's model learns
    from the loans whose twelve months were over when the year began; medians and
    scales come from them too, and category codes, which depend on the whole book, give
    way to one indicator per purpose. The economy at origination is left out: a few years of it
    say nothing about rates never seen before. Without both outcomes among them the model's figures are NULL.
    """
    # The latest years that ended at least twelve months before the data.
    last = date.fromisoformat(data_end)
    newest = last.year - 1 if (last.month, last.day) == (12, 31) else last.year - 2
    years = list(range(newest - backtest_years + 1, newest + 1))
    default = F.coalesce((F.col("default_flag") == 1) & (F.col("months_to_default") <= 12), F.lit(False))
    ensure_checkpoint_dir(spark)
    table = load_feature_table(spark, root)
    inputs = [c for c in ft.model_input_names(table) if not c.endswith("_encoded") and c not in ft.ECONOMY_INPUTS]
    purposes = {f"purpose_{p}": (F.col("purpose") == p).cast("double") for p in VALID_PURPOSES}
    rows = table.where((F.col("default_flag") == 0) | F.col("months_to_default").isNotNull()).withColumns(purposes).select(
        "loan_id", F.year("origination_date").alias("year"), default.cast("int").alias("default_flag"), *inputs, *purposes)
    inputs += purposes
    counts = {r["year"]: r for r in rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("default_flag").alias("defaults")).collect()}
    results = []
    for year in (y for y in years if y in counts):
        known = [c for y, c in counts.items() if y < year - 1]
        n, defaults = sum(c["n"] for c in known), sum(c["defaults"] for c in known)
        figures = (None, None, None, None)
        if 0 < defaults < n:
            train = rows.where(F.col("year") < year - 1)
            prep = M.fit_prep(train, inputs)
            model = M.fit_pd_logistic(prep.apply(train), inputs, weighted=False)
            scored = M.predict_probability(model, prep.apply(rows.where(F.col("year") == year)), inputs, "pd_score").select(
                "loan_id", "year", "default_flag", "pd_score").checkpoint()
            test = V.binomial_backtest(V.backtest_groups(scored).where(F.col("grade") == "ALL")).first()
            auc = V.discrimination(scored, ["year"]).first()["auc"]
            figures = (test["expected"], auc, test["actual_to_expected"], test["zone"])
        results.append((year, n, counts[year]["n"], counts[year]["defaults"], *figures))
    return spark.createDataFrame(results, "year int, n_training long, n_loans long, n_defaults long, "
                                          "expected_defaults double, auc double, actual_to_expected double, traffic_light string")


# ---------------------------------------------------------------- LGD

def lgd_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Defaulted loans with realised LGD and the seventeen LGD inputs."""
    return M.lgd_training_set(load_clean_book(spark, root))


def _lgd_split(spark, root, seed=42):
    book = load_clean_book(spark, root)
    # The written feature table carries the LGD inputs, coded on the whole book.
    frame = load_feature_table(spark, root).select("loan_id", *M.LGD_INPUTS, "default_flag", "lgd")
    split = ft.holdout_split(book, seed, stratify=False)
    frame = frame.join(split, "loan_id")
    defaults = frame.filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull())
    return frame, defaults.filter(F.col("split") == "train"), defaults.filter(F.col("split") == "test")


def _fit_rows(spark, res):
    return spark.createDataFrame(res.as_rows(), "term string, estimate double, converged boolean")


def lgd_beta_fit(spark: SparkSession, root: str) -> DataFrame:
    """Beta regression coefficients of realised LGD on standardised inputs."""
    _, train, _ = _lgd_split(spark, root)
    _, res = M.fit_lgd_beta(train)
    return _fit_rows(spark, res)


def lgd_logit_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of logit LGD on standardised inputs (with log_phi = ln 5)."""
    _, train, _ = _lgd_split(spark, root)
    _, res = M.fit_lgd_ols(train)
    return spark.createDataFrame([(t, float(e)) for t, e in zip(res.terms, res.estimates)],
                                 "term string, estimate double")


def lgd_beta_score(spark: SparkSession, root: str) -> DataFrame:
    """Beta-regression LGD of every loan of the book."""
    frame, train, _ = _lgd_split(spark, root)
    prep, res = M.fit_lgd_beta(train)
    return M.score_lgd_beta(frame, prep, res).select("loan_id", "lgd_beta")


def _regression_trees(spark, root, train, inputs, label, n_trees, depth):
    def fit():
        prep = M.Prep(inputs, ft.fit_medians(train, inputs))
        return prep, M.fit_regression_trees(prep.apply(train), inputs, label, n_trees, depth)

    return _saved_trees(spark, _model_root(spark, root, f"{label}_{n_trees}_trees_{depth}_deep"), fit)


def lgd_boosted(spark: SparkSession, root: str, n_trees: int = LGD_TREES, depth: int = LGD_DEPTH) -> DataFrame:
    """Boosted-tree LGD of every loan, clipped to [.01, .99]."""
    frame, train, _ = _lgd_split(spark, root)
    prep, model = _regression_trees(spark, root, train, M.LGD_INPUTS, "lgd", n_trees, depth)
    out = M.predict_value(model, prep.apply(frame), M.LGD_INPUTS, "__p")
    return out.select("loan_id", clip(F.col("__p"), *M.LGD_CLIP).alias("lgd_boosted"))


def _lgd_blend(spark, root, n_trees, depth):
    frame, train, test = _lgd_split(spark, root)
    bprep, bres = M.fit_lgd_beta(train)
    bprep, mean = (bprep, bres) if bres.converged else M.fit_lgd_ols(train)
    tprep, tmodel = _regression_trees(spark, root, train, M.LGD_INPUTS, "lgd", n_trees, depth)
    b = M.score_lgd_beta(frame, bprep, mean).select("loan_id", "lgd_beta")
    t = M.predict_value(tmodel, tprep.apply(frame), M.LGD_INPUTS, "__p").select(
        "loan_id", clip(F.col("__p"), *M.LGD_CLIP).alias("lgd_boosted"))
    blend = b.join(t, "loan_id").withColumn(
        "lgd", clip(F.lit(M.BETA_WEIGHT) * F.col("lgd_beta") + F.lit(M.TREE_WEIGHT) * F.col("lgd_boosted"), *M.LGD_CLIP))
    return frame, train, test, blend, bres


def lgd_blend(spark: SparkSession, root: str, n_trees: int = LGD_TREES, depth: int = LGD_DEPTH) -> DataFrame:
    """Final LGD of every loan: .4 beta regression + .6 boosted trees, clipped.

    If the beta regression doesn't converge, least squares on logit LGD take its place.
    """
    _, _, _, blend, _ = _lgd_blend(spark, root, n_trees, depth)
    return blend.select("loan_id", "lgd_beta", "lgd_boosted", "lgd")


def lgd_training_run(spark: SparkSession, root: str, n_trees: int = LGD_TREES, depth: int = LGD_DEPTH) -> DataFrame:
    """Fit the LGD blend on defaults and report holdout accuracy."""
    frame, train, test, blend, bres = _lgd_blend(spark, root, n_trees, depth)
    t = test.select("loan_id", F.col("lgd").alias("a")).join(blend, "loan_id")

    def r2(p):
        # Undefined (NULL) when the realised LGD of the holdout has no spread.
        return F.lit(1.0) - F.try_divide(F.sum(F.pow(F.col("a") - F.col(p), 2)),
                                         F.sum(F.pow(F.col("a") - F.col("__ma"), 2)))
    t = t.crossJoin(t.agg(F.avg("a").alias("__ma")))
    n_all = frame.filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull()).count()
    res = t.agg(r2("lgd").alias("r2"), F.sqrt(F.avg(F.pow(F.col("a") - F.col("lgd"), 2))).alias("rmse"),
                F.avg(F.abs(F.col("a") - F.col("lgd"))).alias("mae"), F.avg("a").alias("mean_lgd_actual"),
                F.avg("lgd").alias("mean_lgd_predicted"), r2("lgd_beta").alias("beta_r2"),
                r2("lgd_boosted").alias("gb_r2"))
    res = res.select(*[round_half_even(F.col(c), 4).alias(c) for c in res.columns])
    return res.withColumn("n_samples", F.lit(n_all).cast("long")).withColumn(
        "beta_converged", F.lit(bool(bres.converged)))


# ---------------------------------------------------------------- EAD and survival

def _cox(spark, root):
    # The written feature table carries the exposure inputs and outcomes.
    frame = load_feature_table(spark, root)
    surv = sv.survival_frame(frame, keep=tuple(M.EAD_INPUTS))
    prep, res = M.fit_cox_model(surv)
    coefs = dict(zip(res.terms, res.estimates))
    scored = prep.apply(surv).withColumn("eta", M.cox_eta(coefs, M.EAD_INPUTS))
    return frame, surv, prep, res, scored


def cox_fit(spark: SparkSession, root: str) -> DataFrame:
    """Cox coefficients of time to default on standardised EAD inputs, with convergence."""
    _, _, _, res, _ = _cox(spark, root)
    return spark.createDataFrame([(t, float(e), bool(res.converged)) for t, e in zip(res.terms, res.estimates)],
                                 "term string, estimate double, converged boolean")


def baseline_hazard(spark: SparkSession, root: str) -> DataFrame:
    """Breslow baseline hazard at each event time of the fitted Cox model."""
    *_, scored = _cox(spark, root)
    return M.baseline_hazard(scored)


def survival_score(spark: SparkSession, root: str) -> DataFrame:
    """Survival probability exp(−H·e^η) of every loan, H the summed baseline hazard."""
    *_, scored = _cox(spark, root)
    h = M.baseline_hazard(scored).agg(F.coalesce(F.sum("hazard"), F.lit(0.1)).alias("__H"))
    return scored.join(F.broadcast(h), how="inner").select(
        "loan_id", F.exp(-F.col("__H") * F.exp("eta")).alias("survival"))


def _ead_trees(spark, root, n_trees, depth, seed=42):
    book = load_clean_book(spark, root)
    frame = load_feature_table(spark, root).join(ft.holdout_split(book, seed, stratify=False), "loan_id")
    rows = frame.filter(F.col("ead").isNotNull())
    train = rows.filter(F.col("split") == "train")
    prep, model = _regression_trees(spark, root, train, M.EAD_INPUTS, "ead", n_trees, depth)
    pred = M.predict_value(model, prep.apply(frame), M.EAD_INPUTS, "ead_pred")
    return frame, pred


def ead_boosted(spark: SparkSession, root: str, n_trees: int = EAD_TREES, depth: int = EAD_DEPTH) -> DataFrame:
    """Boosted-tree prediction of observed exposure for every loan."""
    _, pred = _ead_trees(spark, root, n_trees, depth)
    return pred.select("loan_id", "ead_pred")


def ead_score(spark: SparkSession, root: str, n_trees: int = EAD_TREES, depth: int = EAD_DEPTH) -> DataFrame:
    """Predicted exposure per loan, floored at 90% of the loan amount."""
    _, pred = _ead_trees(spark, root, n_trees, depth)
    return pred.select("loan_id", M.floor_ead().alias("ead_score"))


def ead_training_run(spark: SparkSession, root: str, n_trees: int = EAD_TREES, depth: int = EAD_DEPTH) -> DataFrame:
    """Fit the Cox and exposure models; report concordance and holdout exposure error."""
    _, _, _, res, scored = _cox(spark, root)
    c = sv.concordance(scored.select(F.lit("cox").alias("model"), F.col("eta").alias("score"),
                                     "duration", "event"), ["model"])
    _, pred = _ead_trees(spark, root, n_trees, depth)
    test = pred.filter((F.col("split") == "test") & F.col("ead").isNotNull()).withColumn("ead_score", M.floor_ead())
    acc = V.ead_accuracy(test.withColumn("model", F.lit("cox")), ["model"])
    return c.join(acc, "model").withColumn("cox_converged", F.lit(bool(res.converged)))


def ccf_estimation(spark: SparkSession, root: str, n_bins: int = 10, out_root: str | None = None) -> DataFrame:
    """Conversion factor and exposure at default of every revolving loan, learned from those that defaulted.

    The factor of each utilisation bin is written as ``conversion_factors`` under ``out_root``, for later loans.
    """
    lines = conversion.revolving_lines(load_clean_book(spark, root))
    path = join_path(out_root or fresh_dir(spark, "ccf_estimation"), "conversion_factors")
    conversion.fit_conversion_factors(lines, n_bins).write.mode("overwrite").parquet(path)
    return conversion.apply_conversion_factors(lines, spark.read.parquet(path))


CCF_ESTIMATION_SQL = f"""WITH {DERIVED_CTE},
lines AS (SELECT loan_id, loan_amount, ead, default_flag, credit_utilization AS u,
    {rnd('CASE WHEN revolving_balance IS NOT NULL THEN greatest(total_credit_limit - revolving_balance, 0) END', 0)} AS undrawn
  FROM derived WHERE purpose IN ('credit_card', 'home_equity')),
learned AS (SELECT u, {sql_clip('(ead - loan_amount) / undrawn', '0.1e0', '1e0')} AS realised
  FROM lines WHERE default_flag = 1 AND undrawn > 0),
e AS (SELECT list_sort(list_distinct(quantile_cont(u, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM learned),
binned AS (SELECT lines.*, CASE WHEN u IS NOT NULL AND len(edges) > 0 THEN least(greatest(
    len(list_filter(edges, lambda x: x < u)) - 1, 0), greatest(len(edges) - 2, 0)) END AS bin FROM lines, e),
factors AS (SELECT least(greatest(len(list_filter(edges, lambda x: x < u)) - 1, 0), greatest(len(edges) - 2, 0)) AS bin,
    avg(realised) AS factor FROM learned, e GROUP BY 1),
judged AS (SELECT b.*, CASE WHEN b.bin IS NOT NULL THEN coalesce(factor, (SELECT avg(realised) FROM learned)) END AS ccf
  FROM binned b LEFT JOIN factors f ON f.bin = b.bin)
SELECT loan_id, CAST(bin AS INTEGER) AS ccf_bin, ccf AS estimated_ccf,
  {sql_clip('loan_amount + undrawn * ccf', '0.9e0 * loan_amount', '1.5e0 * loan_amount')} AS estimated_ead FROM judged
"""
