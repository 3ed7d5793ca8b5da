"""Jobs over stored score runs: expected loss, capital, cycle conversion and stress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import capital as cap
from riskbook.operators.loss_distribution import portfolio_loss
from riskbook.sources.scores import CHAMPION, earliest_run, read_scores, select_run
from riskbook.sources.tables import read_table


def _scores(spark, root):
    return read_scores(spark, root)


def expected_loss(spark: SparkSession, root: str) -> DataFrame:
    """Expected loss pd·lgd·ead of every stored score row."""
    return cap.expected_loss(_scores(spark, root))


EXPECTED_LOSS_SQL = """
SELECT loan_id, model_name, scored_at, pd_score * lgd_score * ead_score AS el FROM model_scores
"""


def irb_risk_weight(spark: SparkSession, root: str, maturity: float = 2.5) -> DataFrame:
    """IRB risk weight of every stored score row."""
    return cap.irb_risk_weights(_scores(spark, root), maturity)


def standardized_risk_weight(spark: SparkSession, root: str) -> DataFrame:
    """Standardised-approach risk weight of every stored score row."""
    return cap.standardized_risk_weights(_scores(spark, root))


STANDARDIZED_RISK_WEIGHT_SQL = """
SELECT loan_id, model_name, scored_at,
  CASE WHEN pd_score IS NULL THEN NULL WHEN pd_score < 0.01 THEN 0.2e0 WHEN pd_score < 0.03 THEN 0.5e0
       WHEN pd_score < 0.10 THEN 1e0 WHEN pd_score < 0.20 THEN 1.5e0 ELSE 2.5e0 END AS risk_weight
FROM model_scores
"""


def letter_grade(spark: SparkSession, root: str) -> DataFrame:
    """Letter grade of every stored score row."""
    return cap.letter_grades(_scores(spark, root))


LETTER_GRADE_CASE = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} < 0.005 THEN 'AAA' WHEN {p} < 0.01 THEN 'AA'
  WHEN {p} < 0.02 THEN 'A' WHEN {p} < 0.03 THEN 'BBB' WHEN {p} < 0.05 THEN 'BB+'
  WHEN {p} < 0.07 THEN 'BB' WHEN {p} < 0.10 THEN 'BB-' WHEN {p} < 0.15 THEN 'B'
  WHEN {p} < 0.20 THEN 'B-' ELSE 'CCC' END"""

LETTER_GRADE_SQL = f"""
SELECT loan_id, model_name, scored_at, {LETTER_GRADE_CASE.format(p='pd_score')} AS grade FROM model_scores
"""


def asset_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Clipped asset correlation of every stored score row."""
    return cap.asset_correlations(_scores(spark, root))


ASSET_CORRELATION_SQL = """
SELECT loan_id, model_name, scored_at,
  CASE WHEN pd_score IS NULL THEN NULL ELSE least(greatest(
    0.12e0 * (1 - exp(-50 * pd_score)) / (1 - exp(-50e0))
    + 0.24e0 * (1 - (1 - exp(-50 * pd_score)) / (1 - exp(-50e0))), 0.15e0), 0.24e0) END AS rho
FROM model_scores
"""


def ttc_to_pit(spark: SparkSession, root: str, z: float = 0.0) -> DataFrame:
    """Point-in-time PD of every stored score row at systematic factor z."""
    return cap.ttc_to_pit(_scores(spark, root), z)


def pit_to_ttc(spark: SparkSession, root: str, z: float = 0.0) -> DataFrame:
    """Through-the-cycle PD of every stored score row at systematic factor z."""
    return cap.pit_to_ttc(_scores(spark, root), z)


def downturn_lgd(spark: SparkSession, root: str, multiplier: float = 1.3, floor: float = 0.1) -> DataFrame:
    """Downturn LGD of every stored score row."""
    return cap.downturn_lgds(_scores(spark, root), multiplier, floor)


DOWNTURN_LGD_SQL = """
SELECT loan_id, model_name, scored_at,
  CASE WHEN lgd_score IS NULL THEN NULL
       ELSE greatest(least(greatest(lgd_score * 1.3e0, 0.1e0), 1e0), 0.1e0) END AS downturn_lgd
FROM model_scores
"""


def expected_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: EL total, mean, median, sd, rate, exposure and high percentiles."""
    return cap.expected_loss_summary(_scores(spark, root))


EXPECTED_LOSS_SUMMARY_SQL = """
WITH e AS (SELECT model_name, scored_at, pd_score * lgd_score * ead_score AS el, ead_score
           FROM model_scores WHERE pd_score * lgd_score * ead_score IS NOT NULL)
SELECT model_name, scored_at, count(*) AS n_accounts, sum(el) AS el_total, avg(el) AS el_mean,
  quantile_cont(el, 0.5) AS el_median, stddev_pop(el) AS el_std,
  CASE WHEN sum(ead_score) > 0 THEN sum(el) / sum(ead_score) ELSE 0 END AS el_rate,
  sum(ead_score) AS total_exposure, quantile_cont(el, 0.95) AS el_p95,
  quantile_cont(el, 0.99) AS el_p99, quantile_cont(el, 0.999) AS el_p999
FROM e GROUP BY model_name, scored_at
"""


def rwa_capital(spark: SparkSession, root: str, approach: str = "irb_advanced",
                maturity: float = 2.5) -> DataFrame:
    """Per run: risk-weighted assets and capital under the chosen approach."""
    return cap.rwa_capital(_scores(spark, root), approach, maturity)


def economic_capital(spark: SparkSession, root: str, confidence: float = 0.999) -> DataFrame:
    """Per run: VaR, expected shortfall and economic capital from the spread of loan EL."""
    return cap.economic_capital(_scores(spark, root), confidence)


ECONOMIC_CAPITAL_SQL = """
WITH e AS (SELECT model_name, scored_at, pd_score * lgd_score * ead_score AS el FROM model_scores
           WHERE pd_score * lgd_score * ead_score IS NOT NULL),
a AS (SELECT model_name, scored_at, sum(el) AS el_sum, stddev_pop(el) * sqrt(count(*)) AS s
      FROM e GROUP BY model_name, scored_at)
SELECT model_name, scored_at, el_sum AS expected_loss, el_sum + 3.090232306167813 * s AS var,
  el_sum + s * (exp(-3.090232306167813 * 3.090232306167813 / 2) / sqrt(2 * pi())) / 0.001 AS expected_shortfall,
  greatest(3.090232306167813 * s, 0) AS economic_capital, greatest(3.090232306167813 * s, 0) AS unexpected_loss,
  CASE WHEN el_sum > 0 THEN 100 * greatest(3.090232306167813 * s, 0) / el_sum ELSE 0 END AS ec_as_pct_el
FROM a
"""


def _latest_champion(spark, root):
    return select_run(_scores(spark, root))


def scenario_pd(spark: SparkSession, root: str) -> DataFrame:
    """Stressed PD of each loan of the latest champion run under every macro scenario."""
    return cap.scenario_pds(_latest_champion(spark, root), read_table(spark, root, "macro_scenarios"))


LATEST_CHAMPION_CTE = """
run AS (SELECT * FROM model_scores WHERE model_name = 'pd_champion'
        AND scored_at = (SELECT max(scored_at) FROM model_scores WHERE model_name = 'pd_champion'))
"""

SCENARIO_PD_SQL = f"""
WITH {LATEST_CHAMPION_CTE}
SELECT loan_id, scenario, CASE WHEN pd_score IS NULL THEN NULL ELSE least(greatest(pd_score *
  exp(15 * unemployment_delta - 10 * gdp_delta - 5 * property_value_delta), 0), 1) END AS stressed_pd
FROM run CROSS JOIN macro_scenarios
"""


def scenario_lgd(spark: SparkSession, root: str) -> DataFrame:
    """Stressed LGD of each loan of the latest champion run under every macro scenario."""
    return cap.scenario_lgds(_latest_champion(spark, root), read_table(spark, root, "macro_scenarios"))


SCENARIO_LGD_SQL = f"""
WITH {LATEST_CHAMPION_CTE}
SELECT loan_id, scenario, CASE WHEN lgd_score IS NULL THEN NULL ELSE least(greatest(lgd_score *
  (1 + greatest(-0.3 * property_value_delta, 0)), 0.01), 0.99) END AS stressed_lgd
FROM run CROSS JOIN macro_scenarios
"""


def stress_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio PD, LGD, EL and RWA of the latest champion run under each scenario."""
    return cap.stress_scenarios(_latest_champion(spark, root), read_table(spark, root, "macro_scenarios"))


def capital_stack(spark: SparkSession, root: str) -> DataFrame:
    """Capital per buffer layer on the IRB RWA of the latest champion run."""
    rwa = cap.rwa_capital(_latest_champion(spark, root), "irb_advanced")
    return cap.capital_stack(rwa, read_table(spark, root, "buffer_rates"))


def factor_stress_pd(spark: SparkSession, root: str, stress_z: float = -2.0) -> DataFrame:
    """Per run: mean PD and mean point-in-time PD at a neutral and a downturn factor."""
    return cap.factor_stress_pd(_scores(spark, root), stress_z)


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """PD-score deciles per run from one pass of a mergeable quantile sketch."""
    probs = [round(0.1 * k, 1) for k in range(1, 10)]
    s = _scores(spark, root).filter(F.col("pd_score").isNotNull())
    agg = s.groupBy("model_name", "scored_at").agg(
        F.percentile_approx("pd_score", probs, accuracy).alias("__v"))
    return agg.select("model_name", "scored_at",
                      F.posexplode("__v").alias("__i", "value")).select(
        "model_name", "scored_at",
        F.round((F.col("__i") + 1) / F.lit(10.0), 1).alias("q"), "value")


def capital_flow_statement(spark: SparkSession, root: str, model_name: str = CHAMPION, earlier_at=None,
                           later_at=None) -> DataFrame:
    """Risk-weighted assets and expected loss of two runs of a model, and what moved them.

    Compares the model's first run with its latest unless other run times are given.
    """
    scores = _scores(spark, root)
    earlier = earliest_run(scores, model_name) if earlier_at is None else select_run(scores, model_name, earlier_at)
    return cap.capital_flow(earlier, select_run(scores, model_name, later_at))


def portfolio_loss_distribution(spark: SparkSession, root: str, confidences: tuple[float, ...] = (0.95, 0.999),
                                model_name: str = CHAMPION, scored_at=None) -> DataFrame:
    """Value at risk and expected shortfall of a scored book whose loans default together in bad times."""
    return portfolio_loss(select_run(_scores(spark, root), model_name, scored_at), confidences)
