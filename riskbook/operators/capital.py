"""Expected loss, risk-weighted assets, economic capital and macro stress.

Per-loan formulas are projections over stored score runs; portfolio figures
are one grouped aggregate per run (partial aggregation on every executor,
one small final merge). Percentiles are exact, from the range-partitioned
rank pass in :mod:`riskbook.operators.ordered`.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions import ladders
from riskbook.functions.risk import (asset_correlation, downturn_lgd, scenario_lgd, scenario_pd,
                                     with_irb_risk_weight, with_pit_to_ttc, with_ttc_to_pit)
from riskbook.operators.ordered import exact_quantiles
from riskbook.sources.scores import RUN_KEYS

LOAN_RUN_KEYS = ["loan_id", *RUN_KEYS]
MINIMUM_CAPITAL_RATE = 0.08
TOTAL_CAPITAL_RATE = 0.105
APPROACHES = ("irb_advanced", "standardized")
# Order in which capital buffers stack on top of risk-weighted assets.
BUFFER_ORDER = ["minimum", "conservation", "countercyclical", "systemic"]


def el_column() -> "F.Column":
    return F.col("pd_score") * F.col("lgd_score") * F.col("ead_score")


def expected_loss(scores: DataFrame) -> DataFrame:
    """el = pd·lgd·ead per scored loan (NULL if any factor is NULL)."""
    return scores.select(*LOAN_RUN_KEYS, el_column().alias("el"))


def irb_risk_weights(scores: DataFrame, maturity=2.5) -> DataFrame:
    out = with_irb_risk_weight(scores.select(*LOAN_RUN_KEYS, "pd_score", "lgd_score"),
                               "pd_score", "lgd_score", "risk_weight", maturity)
    return out.select(*LOAN_RUN_KEYS, "risk_weight")


def standardized_risk_weights(scores: DataFrame) -> DataFrame:
    return scores.select(*LOAN_RUN_KEYS,
                         ladders.standardized_risk_weight(F.col("pd_score")).alias("risk_weight"))


def letter_grades(scores: DataFrame) -> DataFrame:
    return scores.select(*LOAN_RUN_KEYS, ladders.letter_grade(F.col("pd_score")).alias("grade"))


def asset_correlations(scores: DataFrame) -> DataFrame:
    return scores.select(*LOAN_RUN_KEYS, asset_correlation(F.col("pd_score")).alias("rho"))


def ttc_to_pit(scores: DataFrame, z=0.0) -> DataFrame:
    out = with_ttc_to_pit(scores.select(*LOAN_RUN_KEYS, "pd_score"), "pd_score", "pit_pd", z)
    return out.select(*LOAN_RUN_KEYS, "pit_pd")


def pit_to_ttc(scores: DataFrame, z=0.0) -> DataFrame:
    out = with_pit_to_ttc(scores.select(*LOAN_RUN_KEYS, "pd_score"), "pd_score", "ttc_pd", z)
    return out.select(*LOAN_RUN_KEYS, "ttc_pd")


def downturn_lgds(scores: DataFrame, multiplier=1.3, floor=0.1) -> DataFrame:
    return scores.select(*LOAN_RUN_KEYS,
                         downturn_lgd(F.col("lgd_score"), multiplier, floor).alias("downturn_lgd"))


def expected_loss_summary(scores: DataFrame, by=RUN_KEYS) -> DataFrame:
    """Per run: total, mean, median, population sd, rate and .95/.99/.999 percentiles of loan EL."""
    by = list(by)
    el = scores.select(*by, el_column().alias("el"), "ead_score").filter(F.col("el").isNotNull())
    stats = el.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("el").alias("el_total"),
        F.avg("el").alias("el_mean"), F.stddev_pop("el").alias("el_std"),
        F.sum("ead_score").alias("total_exposure"))
    q = exact_quantiles(el, by, "el", [0.5, 0.95, 0.99, 0.999])
    qw = q.groupBy(*by).agg(*[F.max(F.when(F.col("q") == F.lit(p), F.col("value"))).alias(name)
                              for p, name in [(0.5, "el_median"), (0.95, "el_p95"),
                                              (0.99, "el_p99"), (0.999, "el_p999")]])
    qw = qw.select(*[F.col(c).alias(f"__q_{c}") for c in by], "el_median", "el_p95", "el_p99", "el_p999")
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__q_{c}"))
    out = stats.join(qw, cond, "left")
    rate = F.when(F.col("total_exposure") > 0, F.col("el_total") / F.col("total_exposure")).otherwise(0.0)
    return out.select(*by, "n_accounts", "el_total", "el_mean", "el_median", "el_std",
                      rate.alias("el_rate"), "total_exposure", "el_p95", "el_p99", "el_p999")


def rwa_capital(scores: DataFrame, approach: str = "irb_advanced", maturity=2.5,
                by=RUN_KEYS) -> DataFrame:
    """Per run: RWA, mean weight, exposure, density and minimum and total capital."""
    if approach not in APPROACHES:
        raise ValueError(f"unknown approach {approach!r}; use one of {APPROACHES}")
    by = list(by)
    rows = scores.filter(F.col("pd_score").isNotNull() & F.col("lgd_score").isNotNull()
                         & F.col("ead_score").isNotNull())
    if approach == "irb_advanced":
        rows = with_irb_risk_weight(rows, "pd_score", "lgd_score", "__w", maturity)
    else:
        rows = rows.withColumn("__w", ladders.standardized_risk_weight(F.col("pd_score")))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum(F.col("ead_score") * F.col("__w")).alias("rwa_total"),
        F.avg("__w").alias("avg_risk_weight"),
        F.sum("ead_score").alias("total_exposure"))
    density = F.when(F.col("total_exposure") > 0,
                     F.col("rwa_total") / F.col("total_exposure")).otherwise(0.0)
    return agg.select(*by, F.lit(approach).alias("approach"), "n_accounts", "rwa_total",
                      "avg_risk_weight", "total_exposure", density.alias("rwa_density"),
                      (F.col("rwa_total") * MINIMUM_CAPITAL_RATE).alias("minimum_capital"),
                      (F.col("rwa_total") * TOTAL_CAPITAL_RATE).alias("total_capital_required"))


def economic_capital(scores: DataFrame, confidence: float = 0.999, by=RUN_KEYS) -> DataFrame:
    """VaR, expected shortfall and economic capital from the spread of loan EL.

    s = sd_pop(el)·√n, z = Φ⁻¹(c): var = EL + z·s; ES = EL + s·φ(z)/(1 − c);
    economic capital = unexpected loss = max(z·s, 0).
    """
    by = list(by)
    z = NormalDist().inv_cdf(confidence)
    phi_z = math.exp(-z * z / 2.0) / math.sqrt(2.0 * math.pi)
    el = scores.select(*by, el_column().alias("el")).filter(F.col("el").isNotNull())
    agg = el.groupBy(*by).agg(F.sum("el").alias("EL"), F.count(F.lit(1)).alias("n"),
                              F.stddev_pop("el").alias("sd"))
    s = F.col("sd") * F.sqrt(F.col("n").cast("double"))
    ec = F.greatest(F.lit(z) * s, F.lit(0.0))
    return agg.select(
        *by, F.col("EL").alias("expected_loss"), (F.col("EL") + F.lit(z) * s).alias("var"),
        (F.col("EL") + s * F.lit(phi_z / (1.0 - confidence))).alias("expected_shortfall"),
        ec.alias("economic_capital"), ec.alias("unexpected_loss"),
        F.when(F.col("EL") > 0, F.lit(100.0) * ec / F.col("EL")).otherwise(0.0).alias("ec_as_pct_el"))


def under_scenarios(run: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each scored row once per scenario, with the scenario's shocks.

    The scenarios travel with the rows as one array, so the book is never shuffled.
    """
    shocks = F.struct("scenario", F.col("unemployment_delta").cast("double").alias("du"),
                      F.col("gdp_delta").cast("double").alias("dg"),
                      F.col("property_value_delta").cast("double").alias("dp"))
    packed = scenarios.agg(F.collect_list(shocks).alias("__all"))
    return (run.crossJoin(F.broadcast(packed)).withColumn("__s", F.explode("__all")).withColumns({
        "scenario": F.col("__s.scenario"), "__du": F.col("__s.du"), "__dg": F.col("__s.dg"), "__dp": F.col("__s.dp")})
        .drop("__s", "__all"))


def scenario_pds(run: DataFrame, scenarios: DataFrame) -> DataFrame:
    x = under_scenarios(run.select("loan_id", "pd_score"), scenarios)
    return x.select("loan_id", "scenario",
                    scenario_pd(F.col("pd_score"), F.col("__du"), F.col("__dg"), F.col("__dp"))
                    .alias("stressed_pd"))


def scenario_lgds(run: DataFrame, scenarios: DataFrame) -> DataFrame:
    x = under_scenarios(run.select("loan_id", "lgd_score"), scenarios)
    return x.select("loan_id", "scenario",
                    scenario_lgd(F.col("lgd_score"), F.col("__dp")).alias("stressed_lgd"))


def stress_scenarios(run: DataFrame, scenarios: DataFrame, maturity=2.5,
                     baseline_name: str = "baseline") -> DataFrame:
    """Mean stressed PD and LGD, EL and IRB RWA per scenario, with change against baseline."""
    rows = run.filter(F.col("pd_score").isNotNull() & F.col("lgd_score").isNotNull()
                      & F.col("ead_score").isNotNull()).select("pd_score", "lgd_score", "ead_score")
    x = under_scenarios(rows, scenarios)
    x = x.withColumn("__spd", scenario_pd(F.col("pd_score"), F.col("__du"), F.col("__dg"), F.col("__dp")))
    x = x.withColumn("__slgd", scenario_lgd(F.col("lgd_score"), F.col("__dp")))
    x = with_irb_risk_weight(x, "__spd", "__slgd", "__w", maturity)
    agg = x.groupBy("scenario").agg(
        F.avg("__spd").alias("mean_pd"), F.avg("__slgd").alias("mean_lgd"),
        F.sum(F.col("__spd") * F.col("__slgd") * F.col("ead_score")).alias("total_el"),
        F.sum(F.col("ead_score") * F.col("__w")).alias("total_rwa"),
        F.avg("pd_score").alias("__base_pd"))
    # One row per scenario: a tiny table, so a whole-table window is cheap.
    whole = Window.partitionBy(F.lit(0))
    base_el = F.max(F.when(F.col("scenario") == baseline_name, F.col("total_el"))).over(whole)
    el_inc = (F.when((F.col("scenario") == baseline_name) | base_el.isNull(), F.lit(0.0))
              .otherwise(F.lit(100.0) * (F.col("total_el") / F.greatest(base_el, F.lit(1.0)) - F.lit(1.0))))
    mig = F.lit(100.0) * (F.col("mean_pd") / F.greatest(F.col("__base_pd"), F.lit(1e-6)) - F.lit(1.0))
    return agg.select("scenario", "mean_pd", "mean_lgd", "total_el", "total_rwa",
                      mig.alias("pd_migration_pct"), el_inc.alias("el_increase_pct"))


def capital_stack(rwa: DataFrame, buffers: DataFrame) -> DataFrame:
    """Capital per buffer layer on RWA, and the cumulative stack in regulatory order.

    ``rwa`` is a one-row frame with ``rwa_total``.
    """
    order = F.coalesce(F.array_position(F.array(*[F.lit(b) for b in BUFFER_ORDER]), F.col("buffer")),
                       F.lit(len(BUFFER_ORDER) + 1))
    x = buffers.crossJoin(F.broadcast(rwa.select("rwa_total").limit(1)))
    x = x.withColumn("capital", F.col("rwa_total") * F.col("rate")).withColumn("__o", order)
    # The buffer table has a handful of rows: a whole-table window is cheap.
    w = Window.partitionBy(F.lit(0)).orderBy("__o", "buffer").rowsBetween(Window.unboundedPreceding, 0)
    return x.select("buffer", "rate", "capital", F.sum("capital").over(w).alias("cumulative_capital"))


def factor_stress_pd(scores: DataFrame, stress_z: float = -2.0, by=RUN_KEYS) -> DataFrame:
    """Mean PD and mean point-in-time PD at z = 0 and at ``stress_z`` per run."""
    by = list(by)
    rows = scores.filter(F.col("pd_score").isNotNull()).select(*by, "pd_score")
    rows = with_ttc_to_pit(rows, "pd_score", "__base", 0.0)
    rows = with_ttc_to_pit(rows, "pd_score", "__stress", stress_z)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("pd_score").alias("mean_pd"),
                                 F.avg("__base").alias("mean_pit_base"),
                                 F.avg("__stress").alias("mean_pit_stressed"))


# ---------------------------------------------------------------- movement between runs

def capital_flow(earlier: DataFrame, later: DataFrame, maturity: float = 2.5) -> DataFrame:
    """What moved risk-weighted assets and expected loss from one run to a later one.

    Loans that left and loans that are new count whole. For loans in both runs
    exposure, PD and LGD change one after another, so the drivers add up from
    ``opening`` to ``closing``. A loan is in a run if it has all three scores there.
    """
    def run(scores, k):
        return scores.select("loan_id", F.col("pd_score").alias(f"pd{k}"), F.col("lgd_score").alias(f"lgd{k}"),
                             F.col("ead_score").alias(f"ead{k}")).dropna()
    both = run(earlier, 1).join(run(later, 2), "loan_id", "full_outer")
    # Values after each change; NULL where the loan lacks one of the runs that they need.
    steps = [("pd1", "lgd1", "ead1"), ("pd1", "lgd1", "ead2"), ("pd2", "lgd1", "ead2"), ("pd2", "lgd2", "ead2")]
    for i, (p, lgd, ead) in enumerate(steps):
        both = with_irb_risk_weight(both, p, lgd, f"weight{i}", maturity).withColumns({
            f"rwa{i}": F.col(ead) * F.col(f"weight{i}"), f"el{i}": F.col(p) * F.col(lgd) * F.col(ead)})

    def part(driver, value, where=F.lit(True)):
        rwa, el = (F.when(where, value(m)) for m in ("rwa", "el"))
        return F.struct(F.lit(driver).alias("driver"), F.count(el).alias("n_loans"),
                        F.coalesce(F.sum(rwa), F.lit(0.0)).alias("rwa"),
                        F.coalesce(F.sum(el), F.lit(0.0)).alias("expected_loss"))

    def change(i):
        return lambda m: F.col(f"{m}{i}") - F.col(f"{m}{i - 1}")
    return both.agg(F.array(
        part("opening", lambda m: F.col(f"{m}0")),
        part("left", lambda m: -F.col(f"{m}0"), F.col("el3").isNull()),
        part("new", lambda m: F.col(f"{m}3"), F.col("el0").isNull()),
        part("exposure", change(1)), part("default_risk", change(2)), part("severity", change(3)),
        part("closing", lambda m: F.col(f"{m}3"))).alias("parts")).select(F.inline("parts"))
