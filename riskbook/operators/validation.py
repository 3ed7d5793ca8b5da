"""Validation of PD, LGD and EAD runs: discrimination, calibration, stability, backtests.

Ordered statistics (ROC, AUC, KS, CAP) first aggregate rows to one row per
distinct score, then take running totals over a range-partitioned order, so
no window ever holds a whole run. Binning by quantiles uses exact
interpolated edges learned in one pass over the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions import ladders
from riskbook.functions.numeric import chi2_sf, log_gamma, round_half_even
from riskbook.operators.ordered import quantile_array, running_totals


def _eq_join_cond(left_cols, right_prefix):
    cond = F.lit(True)
    for g in left_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"{right_prefix}{g}"))
    return cond


def attach_small(df: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a per-group table (one row per group) onto rows, NULL-safe on the keys."""
    if not keys:
        return df.join(F.broadcast(small), how=how)
    renamed = small.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    joined = df.join(F.broadcast(renamed), _eq_join_cond(keys, "__k_"), how)
    return joined.drop(*[f"__k_{k}" for k in keys])


# ---------------------------------------------------------------- discrimination

def score_counts(rows: DataFrame, group_cols: list[str], score: str = "pd_score",
                 label: str = "default_flag") -> DataFrame:
    """Defaults and non-defaults per (group, distinct score)."""
    return rows.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col(label)).cast("long").alias("neg"))


def roc_points(rows: DataFrame, group_cols: list[str], score: str = "pd_score",
               label: str = "default_flag") -> DataFrame:
    """Per group and distinct score t: cumulative defaults / others with score ≥ t, and totals."""
    counts = score_counts(rows, group_cols, score, label)
    cum = running_totals(counts, group_cols, [("score", False)], ["pos", "neg"])
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return attach_small(cum, totals, group_cols)


def roc_curve(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    pts = roc_points(rows, group_cols)

    def rate(num, den):
        return F.when((F.col("P") > 0) & (F.col("N") > 0), F.col(num) / F.col(den))
    curve = pts.select(*group_cols, F.col("score").alias("threshold"),
                       rate("cum_neg", "N").alias("fpr"), rate("cum_pos", "P").alias("tpr"))
    totals = pts.select(*group_cols, "P", "N").dropDuplicates(group_cols)
    origin = totals.select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                           F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
                           F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr"))
    return origin.unionByName(curve)


def discrimination(rows: DataFrame, group_cols: list[str], places: int | None = 4) -> DataFrame:
    """auc (ties count half), gini = 2·auc − 1, one-sided ks = max(tpr − fpr); NULL for one class."""
    pts = roc_points(rows, group_cols)
    agg = pts.groupBy(*group_cols).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.lit(0.5) * F.col("pos"))).alias("__a"),
        F.max(F.try_divide(F.col("cum_pos"), F.col("P")) - F.try_divide(F.col("cum_neg"), F.col("N"))).alias("__ks"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    auc = F.when(ok, F.col("__a") / (F.col("P").cast("double") * F.col("N").cast("double")))
    ks = F.when(ok, F.greatest(F.col("__ks"), F.lit(0.0)))
    out = agg.select(*group_cols, (F.col("P") + F.col("N")).alias("n"), auc.alias("auc"), ks.alias("ks_statistic"))
    out = out.withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))
    if places is not None:
        out = out.withColumns({c: round_half_even(F.col(c), places) for c in ("auc", "gini", "ks_statistic")})
    return out.select(*group_cols, "n", "auc", "gini", "ks_statistic")


def accuracy_metrics(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Brier score and log loss (q bounded to [1e-15, 1 − 1e-15]), 6 places."""
    p, y = F.col("pd_score"), F.col("default_flag").cast("double")
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return rows.groupBy(*group_cols).agg(
        round_half_even(F.avg(F.pow(p - y, 2)), 6).alias("brier_score"),
        round_half_even(F.avg(ll), 6).alias("log_loss"))


def pd_metrics(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    d = discrimination(rows, group_cols)
    a = accuracy_metrics(rows, group_cols)
    return d.join(a, group_cols, "inner").select(*group_cols, "n", "auc", "gini", "ks_statistic",
                                                 "brier_score", "log_loss")


def cap_positions(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Every row's position in (score desc, loan_id asc) order with defaults so far."""
    x = rows.select(*group_cols, "loan_id", "pd_score", F.col("default_flag").cast("long").alias("d"),
                    F.lit(1).cast("long").alias("one"))
    cum = running_totals(x, group_cols, [("pd_score", False), ("loan_id", True)], ["one", "d"])
    totals = x.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("n_defaults"))
    return attach_small(cum.withColumnRenamed("cum_one", "position").drop("d", "one"), totals, group_cols)


def cap_curve(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    pos = cap_positions(rows, group_cols)
    k = F.greatest(F.lit(1), F.floor(F.col("n") / F.lit(100)).cast("long"))
    kept = pos.filter((F.col("position") - F.lit(1)) % k == 0)
    return kept.select(*group_cols, "position",
                       (F.col("position") / F.col("n")).alias("share_of_rows"),
                       F.when(F.col("n_defaults") > 0, F.col("cum_d") / F.col("n_defaults")).alias("share_of_defaults"))


def accuracy_ratio(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """(A − .5)/(.5 − dr/2) with A the trapezoid area of the full CAP without the origin.

    With x_i = i/n and y_i = cumD_i/D, A = (2·Σ y_i − y_1 − y_n)/(2n).
    """
    pos = cap_positions(rows, group_cols)
    agg = pos.groupBy(*group_cols).agg(
        F.first("n").alias("n"), F.first("n_defaults").alias("n_defaults"),
        F.sum(F.col("cum_d").cast("double")).alias("__s"),
        F.max(F.when(F.col("position") == 1, F.col("cum_d"))).alias("__y1"),
        F.max(F.when(F.col("position") == F.col("n"), F.col("cum_d"))).alias("__yn"))
    n, D = F.col("n").cast("double"), F.col("n_defaults").cast("double")
    area = (F.lit(2.0) * F.col("__s") / D - F.col("__y1") / D - F.col("__yn") / D) / (F.lit(2.0) * n)
    dr = D / n
    ar = F.when((F.col("n_defaults") > 0) & (F.col("n_defaults") < F.col("n")),
                round_half_even((area - F.lit(0.5)) / (F.lit(0.5) - dr / F.lit(2.0)), 4))
    return agg.select(*group_cols, ar.alias("accuracy_ratio"))


# ---------------------------------------------------------------- quantile bins

def quantile_edges(df: DataFrame, group_cols: list[str], value_col: str, n_bins: int = 10,
                   distinct: bool = True, inner_only: bool = False) -> DataFrame:
    """Per group, the k/n_bins quantiles (k = 0..n_bins, or 1..n_bins−1 for inner edges)."""
    ks = range(1, n_bins) if inner_only else range(0, n_bins + 1)
    probs = [k / n_bins for k in ks]
    edges = quantile_array(df, group_cols, value_col, probs, out="edges")
    if distinct:
        edges = edges.withColumn("edges", F.array_distinct("edges"))
    return edges


def right_closed_bin(x: Column, edges: Column) -> Column:
    """j with e_j < x ≤ e_{j+1}; x ≤ e_0 gives 0, x above the last edge the top bin; NULL/NaN → NULL."""
    below = F.size(F.filter(edges, lambda e: e < x))
    top = F.greatest(F.size(edges) - F.lit(2), F.lit(0))
    b = F.least(F.greatest(below - F.lit(1), F.lit(0)), top)
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int")).otherwise(b.cast("int"))


def with_quantile_bins(df: DataFrame, group_cols: list[str], value_col: str, out: str = "bin",
                       n_bins: int = 10, edges: DataFrame | None = None) -> DataFrame:
    if edges is None:
        edges = quantile_edges(df, group_cols, value_col, n_bins)
    x = attach_small(df, edges, group_cols, "left")
    return x.withColumn(out, right_closed_bin(F.col(value_col).cast("double"), F.col("edges"))).drop("edges")


# ---------------------------------------------------------------- calibration

def hosmer_lemeshow_groups(rows: DataFrame, group_cols: list[str], n_groups: int = 10) -> DataFrame:
    binned = with_quantile_bins(rows.select(*group_cols, "pd_score", "default_flag"), group_cols,
                                "pd_score", "hl_group", n_groups)
    return binned.groupBy(*group_cols, "hl_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("default_flag").cast("long").alias("observed"),
        F.avg("pd_score").alias("pbar")).withColumn("expected", F.col("n") * F.col("pbar"))


def hosmer_lemeshow(rows: DataFrame, group_cols: list[str], n_groups: int = 10,
                    detail: DataFrame | None = None) -> DataFrame:
    g = detail if detail is not None else hosmer_lemeshow_groups(rows, group_cols, n_groups)
    term = F.pow(F.col("observed") - F.col("expected"), 2) / (
        F.col("expected") * (F.lit(1.0) - F.col("pbar")) + F.lit(1e-10))
    agg = g.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("int").alias("groups"),
                                     F.sum(term).alias("__chi2"))
    dof = (F.col("groups") - F.lit(2)).cast("int")
    p = F.when(dof >= 1, round_half_even(chi2_sf(F.col("__chi2"), dof), 4))
    return agg.select(*group_cols, "groups", round_half_even(F.col("__chi2"), 2).alias("chi2"),
                      dof.alias("dof"), p.alias("p_value"), (p > F.lit(0.05)).alias("pass"))


def risk_grades(rows: DataFrame, group_cols: list[str], n_grades: int = 10) -> DataFrame:
    binned = with_quantile_bins(rows.select(*group_cols, "pd_score", "default_flag"), group_cols,
                                "pd_score", "__g", n_grades)
    agg = binned.groupBy(*group_cols, "__g").agg(
        F.count(F.lit(1)).alias("count"), F.avg("pd_score").alias("mean_pd"),
        F.avg(F.col("default_flag").cast("double")).alias("actual_dr"))
    return agg.select(*group_cols, F.concat(F.lit("Grade_"), (F.col("__g") + 1).cast("string")).alias("grade"),
                      "count", "mean_pd", "actual_dr")


def grade_separation(grades: DataFrame, group_cols: list[str]) -> DataFrame:
    agg = grades.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__k"), F.max("actual_dr").alias("__mx"),
                                          F.min("actual_dr").alias("__mn"))
    sep = F.when(F.col("__k") >= 2, F.col("__mx") / F.greatest(F.col("__mn"), F.lit(1e-6)))
    return agg.select(*group_cols, sep.alias("separation"))


def binomial_backtest(groups: DataFrame, key: str = "grade", tail_sd: float = 40.0) -> DataFrame:
    """Exact binomial test per group of (n, defaults, mean_pd), with traffic-light thresholds.

    The distribution is evaluated on the support n·p ± 40 sd (plus k), outside
    which the mass is below 1e-300; the support grows like √n, not like n.
    """
    n, k, p = F.col("n"), F.col("defaults"), F.col("mean_pd")
    sd = F.sqrt(n * p * (F.lit(1.0) - p))
    lo = F.greatest(F.lit(0), F.least(F.floor(n * p - F.lit(tail_sd) * sd - F.lit(10)).cast("long"), k))
    hi = F.least(n, F.greatest(F.ceil(n * p + F.lit(tail_sd) * sd + F.lit(10)).cast("long"), k))
    sup = groups.withColumn("__j", F.explode(F.sequence(lo, hi)))
    j = F.col("__j").cast("double")
    nd = n.cast("double")

    def logpmf(jj):
        t1 = F.when(jj == 0, F.lit(0.0)).otherwise(jj * F.log(p))
        t2 = F.when(jj == nd, F.lit(0.0)).otherwise((nd - jj) * F.log1p(-p))
        return log_gamma(nd + F.lit(1.0)) - log_gamma(jj + F.lit(1.0)) - log_gamma(nd - jj + F.lit(1.0)) + t1 + t2
    sup = sup.withColumn("__lp", logpmf(j)).withColumn("__lpk", logpmf(k.cast("double")))
    sup = sup.withColumn("__pmf", F.coalesce(F.exp("__lp"), F.lit(0.0)))
    # The support of one group is O(√n) rows, so a window per group is cheap.
    w = Window.partitionBy(key).orderBy("__j").rowsBetween(Window.unboundedPreceding, 0)
    sup = sup.withColumn("__cdf", F.sum("__pmf").over(w))
    pmf_k = F.coalesce(F.exp("__lpk"), F.lit(0.0))
    agg = sup.groupBy(key, "n", "defaults", "mean_pd").agg(
        F.sum(F.when(F.col("__pmf") <= pmf_k * F.lit(1 + 1e-7), F.col("__pmf")).otherwise(F.lit(0.0)))
        .alias("__pv"),
        F.min(F.when(F.col("__cdf") >= F.lit(0.95 - 1e-12), F.col("__j"))).alias("green_threshold"),
        F.min(F.when(F.col("__cdf") >= F.lit(0.9999 - 1e-12), F.col("__j"))).alias("yellow_threshold"))
    expected = F.col("n") * F.col("mean_pd")
    pv = round_half_even(F.least(F.col("__pv"), F.lit(1.0)), 6)
    zone = (F.when(F.col("defaults") <= F.col("green_threshold"), F.lit("green"))
            .when(F.col("defaults") <= F.col("yellow_threshold"), F.lit("yellow")).otherwise(F.lit("red")))
    return agg.select(key, "n", "defaults", "mean_pd", expected.alias("expected"),
                      round_half_even(F.col("defaults") / F.greatest(expected, F.lit(1.0)), 4)
                      .alias("actual_to_expected"),
                      pv.alias("p_value"), (pv > F.lit(0.05)).alias("pass"),
                      F.col("green_threshold").cast("long"), F.col("yellow_threshold").cast("long"),
                      zone.alias("zone"))


def backtest_groups(rows: DataFrame) -> DataFrame:
    """(grade, n, defaults, mean_pd) per letter grade of pd_score plus 'ALL'."""
    graded = rows.withColumn("grade", ladders.letter_grade(F.col("pd_score")))
    per = graded.groupBy("grade").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("default_flag").cast("long").alias("defaults"),
                                      F.avg("pd_score").alias("mean_pd"))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("default_flag").cast("long").alias("defaults"),
                     F.avg("pd_score").alias("mean_pd")).select(F.lit("ALL").alias("grade"), "*")
    return per.unionByName(total)


# ---------------------------------------------------------------- stability

def psi_bins(expected: DataFrame, actual: DataFrame, value_col: str, n_bins: int = 10,
             group_cols: list[str] | None = None) -> DataFrame:
    """Per (group, bin): expected and actual shares with left-closed quantile bins of the expected side.

    ``expected`` and ``actual`` carry ``value_col`` (NULLs dropped) and the
    group columns. Inner edges are interpolated quantiles of the expected
    values, repeats kept; share = (count + .5)/(N + .5·n_bins).
    """
    group_cols = group_cols or []
    e = expected.select(*group_cols, F.col(value_col).cast("double").alias("__x")).filter(
        F.col("__x").isNotNull() & ~F.isnan("__x"))
    a = actual.select(*group_cols, F.col(value_col).cast("double").alias("__x")).filter(
        F.col("__x").isNotNull() & ~F.isnan("__x"))
    edges = quantile_edges(e, group_cols, "__x", n_bins, distinct=False, inner_only=True)
    tagged = e.withColumn("__side", F.lit("e")).unionByName(a.withColumn("__side", F.lit("a")))
    tagged = attach_small(tagged, edges, group_cols, "inner")
    tagged = tagged.withColumn("bin", F.size(F.filter("edges", lambda x: x <= F.col("__x"))).cast("int"))
    counts = tagged.groupBy(*group_cols, "bin").agg(
        F.sum(F.when(F.col("__side") == "e", 1).otherwise(0)).cast("long").alias("expected_count"),
        F.sum(F.when(F.col("__side") == "a", 1).otherwise(0)).cast("long").alias("actual_count"))
    sizes = tagged.groupBy(*group_cols).agg(
        F.sum(F.when(F.col("__side") == "e", 1).otherwise(0)).cast("long").alias("__ne"),
        F.sum(F.when(F.col("__side") == "a", 1).otherwise(0)).cast("long").alias("__na"))
    full = sizes.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    cond = F.col("bin") == F.col("__cb")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__cg_{g}"))
    c2 = counts.select(*[F.col(g).alias(f"__cg_{g}") for g in group_cols], F.col("bin").alias("__cb"),
                       "expected_count", "actual_count")
    full = full.join(c2, cond, "left").drop("__cb", *[f"__cg_{g}" for g in group_cols])
    full = full.fillna(0, ["expected_count", "actual_count"])
    half = F.lit(0.5 * n_bins)
    return full.select(*group_cols, "bin", "expected_count", "actual_count",
                       ((F.col("expected_count") + F.lit(0.5)) / (F.col("__ne") + half)).alias("expected_share"),
                       ((F.col("actual_count") + F.lit(0.5)) / (F.col("__na") + half)).alias("actual_share"))


def psi_status(psi: Column) -> Column:
    return (F.when(psi.isNull(), F.lit(None)).when(psi < 0.10, F.lit("stable"))
            .when(psi < 0.25, F.lit("warning")).otherwise(F.lit("unstable")))


def psi_from_bins(bins: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    group_cols = group_cols or []
    term = (F.col("actual_share") - F.col("expected_share")) * F.log(F.col("actual_share") / F.col("expected_share"))
    agg = bins.groupBy(*group_cols).agg(round_half_even(F.sum(term), 4).alias("psi"))
    return agg.withColumn("status", psi_status(F.col("psi")))


def feature_stability(table: DataFrame, features: list[str], is_expected: Column, n_bins: int = 10) -> DataFrame:
    """PSI of every feature between the expected rows and the others, and each side's share of missing values.

    All features are taken together: one row per loan and feature, aggregated by
    feature. psi and status are NULL where a side has no value.
    """
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    long = table.select(F.coalesce(is_expected, F.lit(False)).alias("expected"), items.alias("__f")).select("expected", "__f.*")
    present = F.col("value").isNotNull() & ~F.isnan("value")

    def share_missing(side: Column) -> Column:
        return F.avg(F.when(side, F.when(present, 0.0).otherwise(1.0)))

    missing = long.groupBy("feature").agg(share_missing(F.col("expected")).alias("missing_training"),
                                          share_missing(~F.col("expected")).alias("missing_current"))
    drift = psi_from_bins(psi_bins(long.where("expected"), long.where("not expected"), "value", n_bins, ["feature"]), ["feature"])
    names = table.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    both = (F.col("missing_training") < 1) & (F.col("missing_current") < 1)
    return attach_small(attach_small(names, missing, ["feature"], "left"), drift, ["feature"], "left").select(
        "feature", F.when(both, F.col("psi")).alias("psi"), F.when(both, F.col("status")).alias("status"),
        "missing_training", "missing_current")


# ---------------------------------------------------------------- migration

def migration_matrix(pairs: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Counts and row shares from each grade to each grade over (from_grade, to_grade) pairs."""
    counts = pairs.groupBy("from_grade", "to_grade").agg(F.count(F.lit(1)).alias("n"))
    if labels is None:
        seen = pairs.select(F.explode(F.array("from_grade", "to_grade")).alias("g")).agg(
            F.array_sort(F.collect_set("g")).alias("labels"))
    else:
        seen = pairs.sparkSession.createDataFrame([(list(labels),)], "labels array<string>")
        counts = counts.filter(F.col("from_grade").isin(*labels) & F.col("to_grade").isin(*labels))
    # The label set is the grade scale: a few values, so all label pairs are few.
    grid = (seen.select(F.explode("labels").alias("from_grade"), "labels")
            .select("from_grade", F.explode("labels").alias("to_grade")))
    full = grid.join(counts, ["from_grade", "to_grade"], "left").fillna(0, ["n"])
    w = Window.partitionBy("from_grade")
    total = F.sum("n").over(w)
    return full.select("from_grade", "to_grade", F.col("n").cast("long"),
                       F.when(total > 0, F.col("n") / total).alias("rate"))


# ---------------------------------------------------------------- LGD / EAD accuracy

def lgd_accuracy(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    a, p = F.col("lgd"), F.col("lgd_score")
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.pow(a - p, 2)).alias("__sse"),
        F.avg(a).alias("mean_lgd_actual"), F.avg(p).alias("mean_lgd_predicted"),
        F.avg(F.abs(a - p)).alias("mae"), F.var_pop(a).alias("__var"), (F.max(a) > F.min(a)).alias("__spread"))
    r2 = F.when(F.col("__spread"), F.lit(1.0) - F.col("__sse") / (F.col("__var") * F.col("n")))
    rmse = F.sqrt(F.col("__sse") / F.col("n"))
    return agg.select(*group_cols, "n", round_half_even(r2, 4).alias("r2"), round_half_even(rmse, 4).alias("rmse"),
                      round_half_even(F.col("mae"), 4).alias("mae"),
                      round_half_even(F.col("mean_lgd_actual"), 4).alias("mean_lgd_actual"),
                      round_half_even(F.col("mean_lgd_predicted"), 4).alias("mean_lgd_predicted"))


def ead_accuracy(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    a, p = F.col("ead"), F.col("ead_score")
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(a > 0, F.abs(a - p) / a)).alias("__mape"),
        F.avg(F.pow(a - p, 2)).alias("__mse"), F.avg(a).alias("__ma"), F.avg(p).alias("__mp"),
        F.sum(p).alias("__tp"))
    return agg.select(*group_cols, "n", round_half_even(F.lit(100.0) * F.col("__mape"), 2).alias("mape"),
                      round_half_even(F.sqrt("__mse"), 2).alias("rmse"),
                      round_half_even(F.col("__ma"), 2).alias("mean_ead_actual"),
                      round_half_even(F.col("__mp"), 2).alias("mean_ead_predicted"),
                      round_half_even(F.col("__tp"), 2).alias("total_exposure"))


def value_histogram(rows: DataFrame, group_cols: list[str], cols: dict[str, str], n_bins: int = 20,
                    width: float = 0.05) -> DataFrame:
    """Counts of each value column in fixed bins of [0, 1]; 1 falls in the last bin; empty bins kept."""
    per = []
    for out, c in cols.items():
        x = F.col(c)
        b = F.when((x >= 0) & (x <= 1), F.least(F.floor(x / F.lit(width)), F.lit(n_bins - 1)).cast("int"))
        per.append(F.struct(F.lit(out).alias("k"), b.alias("bin")))
    long = rows.select(*group_cols, F.explode(F.array(*per)).alias("__kb")).select(
        *group_cols, "__kb.k", "__kb.bin").filter(F.col("bin").isNotNull())
    counts = long.groupBy(*group_cols, "bin").pivot("k", list(cols)).count()
    grid = rows.select(*group_cols).distinct().withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    out = grid.join(counts, [*group_cols, "bin"], "left").fillna(0, list(cols))
    return out.select(*group_cols, "bin", (F.col("bin") * F.lit(width)).alias("bin_low"),
                      *[F.col(c).cast("long").alias(c) for c in cols])
