"""Portfolio reports: capital by grade, branch and borrower views, servicing and application monitors."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions import ladders
from riskbook.functions.numeric import round_half_even
from riskbook.functions.risk import with_irb_risk_weight
from riskbook.operators import capital as cap
from riskbook.operators import survival as sv
from riskbook.operators import validation as V
from riskbook.plans.sql_common import CLEAN_BOOK_CTE
from riskbook.session import fresh_dir, input_fingerprint, join_path, work_dir
from riskbook.sources import servicing
from riskbook.sources.loan_book import load_clean_book
from riskbook.sources.scores import CHAMPION, read_scores, scored_book, select_run
from riskbook.sources.tables import read_table, table_path


def complete_run_rows(spark: SparkSession, root: str, model_name: str = CHAMPION, scored_at=None,
                      book_cols=("default_flag",)) -> DataFrame:
    """One run's rows with PD, LGD and EAD present, joined to the clean book."""
    run = select_run(read_scores(spark, root), model_name, scored_at)
    return scored_book(run, load_clean_book(spark, root), book_cols,
                       require=("pd_score", "lgd_score", "ead_score"))


COMPLETE_RUN_CTE = "WITH " + CLEAN_BOOK_CTE + """,
run AS (SELECT s.*, b.default_flag, b.branch_id, b.customer_id FROM model_scores s JOIN book b USING (loan_id)
        WHERE s.model_name = 'pd_champion'
          AND s.scored_at = (SELECT max(scored_at) FROM model_scores WHERE model_name = 'pd_champion')
          AND s.pd_score IS NOT NULL AND s.lgd_score IS NOT NULL AND s.ead_score IS NOT NULL)
"""


def el_by_grade(spark: SparkSession, root: str, model_name: str = CHAMPION, scored_at=None) -> DataFrame:
    """Accounts, mean PD, default rate, mean LGD and expected loss per letter grade."""
    rows = complete_run_rows(spark, root, model_name, scored_at)
    g = rows.withColumn("grade", ladders.letter_grade(F.col("pd_score")))
    return g.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg("pd_score").alias("mean_pd"),
        F.avg(F.col("default_flag").cast("double")).alias("default_rate"), F.avg("lgd_score").alias("mean_lgd"),
        F.sum(cap.el_column()).alias("total_el"))


def _grade_sql(p):
    return (f"CASE WHEN {p} < 0.005 THEN 'AAA' WHEN {p} < 0.01 THEN 'AA' WHEN {p} < 0.02 THEN 'A' "
            f"WHEN {p} < 0.03 THEN 'BBB' WHEN {p} < 0.05 THEN 'BB+' WHEN {p} < 0.07 THEN 'BB' "
            f"WHEN {p} < 0.10 THEN 'BB-' WHEN {p} < 0.15 THEN 'B' WHEN {p} < 0.20 THEN 'B-' ELSE 'CCC' END")


EL_BY_GRADE_SQL = COMPLETE_RUN_CTE + f"""
SELECT {_grade_sql('pd_score')} AS grade, count(*) AS n_accounts, avg(pd_score) AS mean_pd,
  avg(default_flag) AS default_rate, avg(lgd_score) AS mean_lgd, sum(pd_score * lgd_score * ead_score) AS total_el
FROM run GROUP BY 1
"""


def branch_risk_report(spark: SparkSession, root: str, model_name: str = CHAMPION, scored_at=None) -> DataFrame:
    """Exposure, EL, IRB RWA, default rate and EL share per originating branch."""
    rows = complete_run_rows(spark, root, model_name, scored_at, ("default_flag", "branch_id"))
    rows = with_irb_risk_weight(rows, "pd_score", "lgd_score", "__w", 2.5)
    per = rows.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("ead_score").alias("total_exposure"),
        F.sum(cap.el_column()).alias("total_el"), F.sum(F.col("ead_score") * F.col("__w")).alias("total_rwa"),
        F.avg(F.col("default_flag").cast("double")).alias("default_rate"))
    # One row per branch: the share needs the all-branch total, a small window.
    share = F.try_divide(F.col("total_el"), F.sum("total_el").over(Window.partitionBy(F.lit(0))))
    return per.withColumn("el_share", share)


def borrower_concentration(spark: SparkSession, root: str, k: int = 100, model_name: str = CHAMPION,
                           scored_at=None) -> DataFrame:
    """The k largest borrowers by exposure with their EL and share of the run's exposure."""
    rows = complete_run_rows(spark, root, model_name, scored_at, ("customer_id",))
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ead_score").alias("total_exposure"),
        F.sum(cap.el_column()).alias("total_el"))
    total = rows.agg(F.sum("ead_score").alias("__t"))
    top = per.orderBy(F.col("total_exposure").desc(), F.col("customer_id").asc()).limit(int(k))
    # The top k is at most k rows, so ranking it in one task is bounded by k.
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("total_exposure").desc(), F.col("customer_id").asc())
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(F.broadcast(total), how="inner").select(
        "rank", "customer_id", "n_loans", "total_exposure", "total_el",
        F.try_divide(F.col("total_exposure"), F.col("__t")).alias("exposure_share"))


BORROWER_CONCENTRATION_SQL = COMPLETE_RUN_CTE + """,
c AS (SELECT customer_id, count(*) AS n_loans, sum(ead_score) AS total_exposure,
             sum(pd_score * lgd_score * ead_score) AS total_el FROM run GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_exposure DESC, customer_id) AS INTEGER) AS rank, customer_id, n_loans,
  total_exposure, total_el, total_exposure / (SELECT sum(ead_score) FROM run) AS exposure_share
FROM c ORDER BY total_exposure DESC, customer_id LIMIT 100
"""


def regulatory_capital_run(spark: SparkSession, root: str, model_name: str = CHAMPION, scored_at=None,
                           out_root: str | None = None) -> DataFrame:
    """EL, IRB RWA and capital per letter grade and in total for one run.

    The per-loan capital table, economic capital and stress results are
    written beside the summary under ``out_root``.
    """
    rows = complete_run_rows(spark, root, model_name, scored_at)
    rows = with_irb_risk_weight(rows, "pd_score", "lgd_score", "risk_weight", 2.5)
    loans = rows.select("loan_id", "model_name", "scored_at", "pd_score", "lgd_score", "ead_score",
                        cap.el_column().alias("el"), "risk_weight",
                        (F.col("ead_score") * F.col("risk_weight")).alias("rwa"),
                        ladders.letter_grade(F.col("pd_score")).alias("grade"))
    out = out_root or fresh_dir(spark, "regulatory_capital", model_name)
    loans.write.mode("overwrite").parquet(join_path(out, "loan_capital"))
    loans = spark.read.parquet(join_path(out, "loan_capital"))
    cap.economic_capital(loans.withColumnRenamed("el", "__el"), by=["model_name", "scored_at"]) \
        .write.mode("overwrite").parquet(join_path(out, "economic_capital"))
    cap.stress_scenarios(loans, read_table(spark, root, "macro_scenarios")) \
        .write.mode("overwrite").parquet(join_path(out, "stress_scenarios"))
    aggs = [F.count(F.lit(1)).alias("n_accounts"), F.sum("ead_score").alias("total_exposure"),
            F.sum("el").alias("total_el"), F.sum("rwa").alias("total_rwa")]
    per = loans.groupBy("grade").agg(*aggs)
    total = loans.agg(*aggs).select(F.lit("ALL").alias("grade"), "*")
    both = per.unionByName(total)
    density = F.when(F.col("total_exposure") > 0, F.col("total_rwa") / F.col("total_exposure")).otherwise(0.0)
    return both.select("grade", "n_accounts", "total_exposure", "total_el", "total_rwa", density.alias("rwa_density"),
                       (F.col("total_rwa") * cap.MINIMUM_CAPITAL_RATE).alias("minimum_capital"),
                       (F.col("total_rwa") * cap.TOTAL_CAPITAL_RATE).alias("total_capital_required"))


# ---------------------------------------------------------------- servicing

def servicing_table_root(spark: SparkSession, root: str) -> str:
    fp = hashlib.sha1(table_path(root, "loan_months").encode()).hexdigest()[:16]
    return join_path(work_dir(spark), "servicing_status", fp)


def servicing_feed_merge(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge the servicing feed into the status table and return the current table."""
    target = table_root or servicing_table_root(spark, root)
    feed = read_table(spark, root, "loan_months")
    servicing.merge_batch(spark, target, feed, input_fingerprint(feed))
    return servicing.read_status(spark, target)


SERVICING_STATUS_CTE = r"""
latest_months AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY reported_at DESC) = 1),
status_table AS (
  SELECT loan_id, month, servicer_id, days_past_due,
    CASE WHEN days_past_due IS NULL THEN NULL WHEN days_past_due < 30 THEN 0 WHEN days_past_due < 60 THEN 1
         WHEN days_past_due < 90 THEN 2 WHEN days_past_due < 120 THEN 3 ELSE 4 END AS bucket,
    CASE WHEN translate(lower(regexp_replace(status, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '- ', '__')
         IN ('current', 'delinquent', 'default', 'charged_off', 'paid_off')
         THEN translate(lower(regexp_replace(status, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '- ', '__') END AS status,
    balance, scheduled_payment, paid_amount, reported_at
  FROM latest_months)
"""

SERVICING_FEED_MERGE_SQL = "WITH " + SERVICING_STATUS_CTE + " SELECT * FROM status_table"


def status_table(spark: SparkSession, root: str) -> DataFrame:
    """The current status table, with reports merged that have landed since."""
    return servicing_feed_merge(spark, root)


def roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of accounts per month and bucket 0–3 that are one bucket worse the next calendar month."""
    st = status_table(spark, root).select("loan_id", "month", "bucket")
    # Per-loan window: a loan has one row per reported month, so partitions are small.
    w = Window.partitionBy("loan_id").orderBy("month")
    x = st.withColumn("__nm", F.lead("month").over(w)).withColumn("__nb", F.lead("bucket").over(w))
    x = x.filter((F.col("__nm") == F.add_months("month", 1)) & F.col("__nb").isNotNull()
                 & F.col("bucket").between(0, 3))
    agg = x.groupBy("month", F.col("bucket").alias("from_bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("__nb") == F.col("bucket") + 1, 1).otherwise(0)).cast("long").alias("rolled"))
    return agg.select("month", F.col("from_bucket").cast("int"), "n", "rolled",
                      (F.lit(100.0) * F.col("rolled") / F.col("n")).alias("roll_rate_pct"))


ROLL_RATES_SQL = "WITH " + SERVICING_STATUS_CTE + """,
x AS (SELECT a.month, a.bucket AS from_bucket, b.bucket AS nb FROM status_table a JOIN status_table b
      ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
      WHERE b.bucket IS NOT NULL AND a.bucket BETWEEN 0 AND 3)
SELECT CAST(month AS DATE) AS month, CAST(from_bucket AS INTEGER) AS from_bucket, count(*) AS n,
  count(*) FILTER (WHERE nb = from_bucket + 1) AS rolled,
  100.0 * count(*) FILTER (WHERE nb = from_bucket + 1) / count(*) AS roll_rate_pct
FROM x GROUP BY ALL
"""


def delinquency_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and balance per month, servicer and delinquency bucket."""
    st = status_table(spark, root)
    agg = st.groupBy("month", "servicer_id", "bucket").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("balance").alias("total_balance"))
    # One row per (month, servicer, bucket): a small table.
    tot = F.sum("total_balance").over(Window.partitionBy("month", "servicer_id"))
    return agg.withColumn("balance_share", F.when(tot != 0, F.col("total_balance") / tot))


DELINQUENCY_SNAPSHOT_SQL = "WITH " + SERVICING_STATUS_CTE + """,
a AS (SELECT month, servicer_id, bucket, count(*) AS n_accounts, sum(balance) AS total_balance
      FROM status_table GROUP BY ALL)
SELECT month, servicer_id, bucket, n_accounts, total_balance,
  CASE WHEN sum(total_balance) OVER (PARTITION BY month, servicer_id) <> 0
       THEN total_balance / sum(total_balance) OVER (PARTITION BY month, servicer_id) END AS balance_share
FROM a
"""


# ---------------------------------------------------------------- vintages and survival

VINTAGE_MOBS = [0, 3, 6, 9, 12, 15, 18]


def vintage_curves(spark: SparkSession, root: str, as_of: str = "2025-06-30") -> DataFrame:
    """Cumulative default % per origination quarter at 0–18 months on book, NULL until seasoned."""
    b = load_clean_book(spark, root)
    agg = b.groupBy("origination_quarter").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.min(F.date_trunc("quarter", "origination_date")).alias("__start"),
        *[F.sum(F.when((F.col("default_flag") == 1) & (F.col("months_to_default") <= m), 1).otherwise(0))
          .alias(f"__d{m}") for m in VINTAGE_MOBS])
    last_day = F.date_sub(F.add_months(F.to_date("__start"), 3), 1)
    rows = agg.select("origination_quarter", "n_loans", last_day.alias("__last"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("mob"), F.col(f"__d{m}").alias("d")) for m in VINTAGE_MOBS])).alias("__m"))
    seasoned = F.add_months("__last", F.col("__m.mob")) <= F.to_date(F.lit(as_of))
    return rows.select("origination_quarter", F.col("__m.mob").cast("int").alias("mob"), "n_loans",
                       F.when(seasoned, F.lit(100.0) * F.col("__m.d") / F.col("n_loans")).alias("cum_default_pct"))


VINTAGE_CURVES_SQL = "WITH " + CLEAN_BOOK_CTE + """,
m AS (SELECT unnest([0, 3, 6, 9, 12, 15, 18]) AS mob),
c AS (SELECT origination_quarter, count(*) AS n_loans,
             CAST(date_trunc('quarter', min(origination_date)) AS DATE) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS last_day
      FROM book GROUP BY 1),
d AS (SELECT b.origination_quarter, m.mob, count(*) FILTER (WHERE b.default_flag = 1 AND b.months_to_default <= m.mob) AS k
      FROM book b, m GROUP BY ALL)
SELECT c.origination_quarter, CAST(d.mob AS INTEGER) AS mob, c.n_loans,
  CASE WHEN c.last_day + to_months(d.mob) <= DATE '2025-06-30' THEN 100.0 * d.k / c.n_loans END AS cum_default_pct
FROM c JOIN d USING (origination_quarter)
"""


def survival_frame(spark: SparkSession, root: str, horizon: int | None = None) -> DataFrame:
    """Duration in months and default event of each loan."""
    return sv.survival_frame(load_clean_book(spark, root), horizon)


SURVIVAL_FRAME_SQL = "WITH " + CLEAN_BOOK_CTE + """
SELECT loan_id, CAST(CASE WHEN default_flag = 1 AND months_to_default IS NULL THEN NULL
                          WHEN default_flag = 1 THEN greatest(1, months_to_default)
                          ELSE greatest(1, loan_term_months) END AS DOUBLE) AS duration,
       CAST(default_flag AS INTEGER) AS event FROM book
"""


def survival_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier survival % at months 0–12 per loan purpose."""
    frame = sv.survival_frame(load_clean_book(spark, root), keep=("purpose",))
    return sv.kaplan_meier(frame.withColumnRenamed("purpose", "segment"), "segment")


# ---------------------------------------------------------------- applications

def unique_applications(spark: SparkSession, root: str) -> DataFrame:
    """Applications once per app_id (resent copies carry the same content)."""
    apps = read_table(spark, root, "applications")
    w = Window.partitionBy("app_id").orderBy("received_at")
    return apps.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def psi_by_period(spark: SparkSession, root: str, n_bins: int = 10) -> DataFrame:
    """Monthly PSI of applicant credit scores against the first month."""
    apps = unique_applications(spark, root).filter(F.col("credit_score").between(300, 850))
    apps = apps.select(F.to_date(F.date_trunc("month", "submitted_at")).alias("month"),
                       F.col("credit_score").cast("double").alias("x"))
    first = apps.agg(F.min("month").alias("__first"))
    base = apps.join(F.broadcast(first), F.col("month") == F.col("__first"), "left_semi")
    edges = V.quantile_edges(base, [], "x", n_bins, distinct=False, inner_only=True)
    tagged = apps.join(F.broadcast(edges), how="inner").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e <= F.col("x"))))
    counts = tagged.groupBy("month", "bin").agg(F.count(F.lit(1)).alias("c"))
    sizes = counts.groupBy("month").agg(F.sum("c").alias("n"))
    grid = sizes.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    full = grid.join(counts, ["month", "bin"], "left").fillna(0, ["c"])
    full = full.withColumn("share", (F.col("c") + F.lit(0.5)) / (F.col("n") + F.lit(0.5 * n_bins)))
    exp = full.join(F.broadcast(first), F.col("month") == F.col("__first"), "inner").select(
        "bin", F.col("share").alias("e"))
    j = full.join(F.broadcast(exp), "bin")
    term = (F.col("share") - F.col("e")) * F.log(F.col("share") / F.col("e"))
    agg = j.groupBy("month").agg(F.first("n").alias("n"), F.sum(term).alias("__psi"))
    psi = round_half_even(F.col("__psi"), 4)
    return agg.select("month", F.col("n").cast("long"), psi.alias("psi"), V.psi_status(psi).alias("status"))


def approx_distinct_borrowers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per month of submission: exact distinct applications and approximate distinct customers."""
    apps = read_table(spark, root, "applications").select(
        F.to_date(F.date_trunc("month", "submitted_at")).alias("month"), "app_id", "customer_id")
    return apps.groupBy("month").agg(F.countDistinct("app_id").alias("n_applications"),
                                     F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
