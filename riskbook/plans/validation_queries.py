"""Jobs that validate stored PD, LGD and EAD runs against realised outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions import ladders
from riskbook.functions.text import trim_unicode
from riskbook.operators import calibration as cal
from riskbook.operators import derivations as dv
from riskbook.operators import features as ft
from riskbook.operators import survival as sv
from riskbook.operators import validation as V
from riskbook.plans.book_queries import REALIZED_LOSS_SQL, RISK_BANDS_SQL
from riskbook.plans.sql_common import CLEAN_BOOK_CTE, DERIVED_CTE
from riskbook.session import fresh_dir, join_path
from riskbook.sources.feature_store import load_feature_table
from riskbook.sources.loan_book import load_clean_book
from riskbook.sources.scores import (CHALLENGER, CHAMPION, RUN_KEYS, earliest_run, read_scores,
                                     scored_book, select_run)
from riskbook.sources.tables import read_table

SCORED_BOOK_CTE = "WITH " + CLEAN_BOOK_CTE + """,
rows AS (SELECT s.model_name, s.scored_at, s.loan_id, s.pd_score, s.lgd_score, s.ead_score,
                b.default_flag, b.purpose, b.lgd, b.ead
         FROM model_scores s JOIN book b USING (loan_id) WHERE s.pd_score IS NOT NULL)
"""


def pd_rows(spark: SparkSession, root: str, book_cols=("default_flag",)) -> DataFrame:
    """Stored scores with a PD, joined to the clean book."""
    return scored_book(read_scores(spark, root), load_clean_book(spark, root), book_cols)


def pd_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AUC, Gini, KS, Brier score and log loss of each stored PD run."""
    return V.pd_metrics(pd_rows(spark, root), RUN_KEYS)


# Exact AUC with ties counted half and the one-sided KS, written with window sums.
PD_METRICS_SQL = SCORED_BOOK_CTE + """,
c AS (SELECT model_name, scored_at, pd_score AS s, sum(default_flag) AS pos, sum(1 - default_flag) AS neg
      FROM rows GROUP BY ALL),
t AS (SELECT model_name, scored_at, sum(pos) AS P, sum(neg) AS N, sum(pos + neg) AS n_rows FROM c GROUP BY ALL),
cu AS (SELECT c.*, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM c
       WINDOW w AS (PARTITION BY model_name, scored_at ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
d AS (SELECT cu.model_name, cu.scored_at, any_value(t.n_rows) AS n_rows, any_value(P) AS P, any_value(N) AS N,
             sum(neg * (cp - 0.5 * pos)) / (any_value(P) * any_value(N)) AS auc,
             greatest(max(cp / P - cn / N), 0) AS ks
      FROM cu JOIN t USING (model_name, scored_at) GROUP BY ALL),
a AS (SELECT model_name, scored_at, avg(pow(pd_score - default_flag, 2)) AS brier,
             avg(-(default_flag * ln(least(greatest(pd_score, 1e-15), 1 - 1e-15))
                   + (1 - default_flag) * ln(1 - least(greatest(pd_score, 1e-15), 1 - 1e-15)))) AS ll
      FROM rows GROUP BY ALL)
SELECT model_name, scored_at, n_rows AS n,
  CASE WHEN P > 0 AND N > 0 THEN round_even(auc * 1e4, 0) / 1e4 END AS auc,
  CASE WHEN P > 0 AND N > 0 THEN round_even((2 * auc - 1) * 1e4, 0) / 1e4 END AS gini,
  CASE WHEN P > 0 AND N > 0 THEN round_even(ks * 1e4, 0) / 1e4 END AS ks_statistic,
  round_even(brier * 1e6, 0) / 1e6 AS brier_score, round_even(ll * 1e6, 0) / 1e6 AS log_loss
FROM d JOIN a USING (model_name, scored_at)
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Full ROC curve of each stored PD run, one point per distinct score."""
    return V.roc_curve(pd_rows(spark, root), RUN_KEYS)


ROC_CURVE_SQL = SCORED_BOOK_CTE + """,
c AS (SELECT model_name, scored_at, pd_score AS s, sum(default_flag) AS pos, sum(1 - default_flag) AS neg
      FROM rows GROUP BY ALL),
t AS (SELECT model_name, scored_at, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY ALL),
cu AS (SELECT c.*, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM c
       WINDOW w AS (PARTITION BY model_name, scored_at ORDER BY s DESC ROWS UNBOUNDED PRECEDING))
SELECT model_name, scored_at, NULL::DOUBLE AS threshold,
  CASE WHEN P > 0 AND N > 0 THEN 0e0 END AS fpr, CASE WHEN P > 0 AND N > 0 THEN 0e0 END AS tpr FROM t
UNION ALL
SELECT model_name, scored_at, s, CASE WHEN P > 0 AND N > 0 THEN cn / N END, CASE WHEN P > 0 AND N > 0 THEN cp / P END
FROM cu JOIN t USING (model_name, scored_at)
"""


def discrimination(spark: SparkSession, root: str) -> DataFrame:
    """AUC, Gini and KS of each stored PD run per loan purpose and overall."""
    rows = pd_rows(spark, root, ("default_flag", "purpose"))
    tagged = rows.withColumn("segment", F.col("purpose")).unionByName(
        rows.withColumn("segment", F.lit("ALL")))
    return V.discrimination(tagged, [*RUN_KEYS, "segment"])


def cap_curve(spark: SparkSession, root: str) -> DataFrame:
    """Thinned cumulative accuracy profile of each stored PD run."""
    return V.cap_curve(pd_rows(spark, root), RUN_KEYS)


CAP_CURVE_SQL = SCORED_BOOK_CTE + """,
p AS (SELECT model_name, scored_at,
        row_number() OVER (PARTITION BY model_name, scored_at ORDER BY pd_score DESC, loan_id) AS position,
        sum(default_flag) OVER (PARTITION BY model_name, scored_at ORDER BY pd_score DESC, loan_id
                                ROWS UNBOUNDED PRECEDING) AS cd,
        count(*) OVER (PARTITION BY model_name, scored_at) AS n,
        sum(default_flag) OVER (PARTITION BY model_name, scored_at) AS D
      FROM rows)
SELECT model_name, scored_at, position, position / n AS share_of_rows,
       CASE WHEN D > 0 THEN cd / D END AS share_of_defaults
FROM p WHERE (position - 1) % greatest(1, n // 100) = 0
"""


def accuracy_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy ratio of each stored PD run from its full CAP curve."""
    return V.accuracy_ratio(pd_rows(spark, root), RUN_KEYS)


ACCURACY_RATIO_SQL = SCORED_BOOK_CTE + """,
p AS (SELECT model_name, scored_at,
        row_number() OVER (PARTITION BY model_name, scored_at ORDER BY pd_score DESC, loan_id) AS i,
        sum(default_flag) OVER (PARTITION BY model_name, scored_at ORDER BY pd_score DESC, loan_id
                                ROWS UNBOUNDED PRECEDING) AS cd,
        count(*) OVER (PARTITION BY model_name, scored_at) AS n,
        sum(default_flag) OVER (PARTITION BY model_name, scored_at) AS D
      FROM rows),
q AS (SELECT *, lag(cd) OVER (PARTITION BY model_name, scored_at ORDER BY i) AS pcd FROM p),
a AS (SELECT model_name, scored_at, any_value(n) AS n, any_value(D) AS D,
             sum(CASE WHEN i >= 2 THEN (1.0 / n) * (cd / D + pcd / D) / 2 END) AS A FROM q GROUP BY ALL)
SELECT model_name, scored_at,
  CASE WHEN D > 0 AND D < n THEN round_even(((A - 0.5) / (0.5 - (D / n) / 2)) * 1e4, 0) / 1e4 END AS accuracy_ratio
FROM a
"""


def hosmer_lemeshow(spark: SparkSession, root: str, n_groups: int = 10,
                    detail_path: str | None = None) -> DataFrame:
    """Hosmer-Lemeshow test of each stored PD run; the per-group detail is written beside it."""
    rows = pd_rows(spark, root)
    detail = V.hosmer_lemeshow_groups(rows, RUN_KEYS, n_groups)
    path = detail_path or fresh_dir(spark, "validation", "hosmer_lemeshow_groups")
    detail.write.mode("overwrite").parquet(path)
    return V.hosmer_lemeshow(rows, RUN_KEYS, n_groups, detail=spark.read.parquet(path))


def risk_grades(spark: SparkSession, root: str) -> DataFrame:
    """Ten PD-decile grades of each stored run with count, mean PD and realised default rate."""
    return V.risk_grades(pd_rows(spark, root), RUN_KEYS)


QUANTILE_GRADES_CTE = SCORED_BOOK_CTE + """,
e AS (SELECT model_name, scored_at, list_distinct(list_sort(quantile_cont(pd_score,
        [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM rows GROUP BY ALL),
g AS (SELECT r.*, least(greatest(len(list_filter(edges, lambda x: x < pd_score)) - 1, 0),
                        greatest(len(edges) - 2, 0)) AS g FROM rows r JOIN e USING (model_name, scored_at))
"""

RISK_GRADES_SQL = QUANTILE_GRADES_CTE + """
SELECT model_name, scored_at, 'Grade_' || CAST(g + 1 AS VARCHAR) AS grade, count(*) AS count,
       avg(pd_score) AS mean_pd, avg(default_flag) AS actual_dr FROM g GROUP BY ALL
"""


def grade_separation(spark: SparkSession, root: str) -> DataFrame:
    """Worst over best realised default rate across the risk grades of each run."""
    return V.grade_separation(V.risk_grades(pd_rows(spark, root), RUN_KEYS), RUN_KEYS)


GRADE_SEPARATION_SQL = QUANTILE_GRADES_CTE + """,
r AS (SELECT model_name, scored_at, g, avg(default_flag) AS dr FROM g GROUP BY ALL)
SELECT model_name, scored_at, CASE WHEN count(*) >= 2 THEN max(dr) / greatest(min(dr), 1e-6) END AS separation
FROM r GROUP BY ALL
"""


def binomial_backtest(spark: SparkSession, root: str, model_name: str = CHAMPION,
                      scored_at=None) -> DataFrame:
    """Binomial backtest per letter grade (and ALL) of one stored PD run, with traffic lights."""
    run = select_run(read_scores(spark, root), model_name, scored_at)
    rows = scored_book(run, load_clean_book(spark, root))
    return V.binomial_backtest(V.backtest_groups(rows))


def psi(spark: SparkSession, root: str, expected: tuple | None = None, actual: tuple | None = None,
        n_bins: int = 10, detail_path: str | None = None) -> DataFrame:
    """PSI of PD scores between a baseline run and a later run (default: first and last champion)."""
    scores = read_scores(spark, root).filter(F.col("pd_score").isNotNull())
    e = select_run(scores, *expected) if expected else earliest_run(scores)
    a = select_run(scores, *actual) if actual else select_run(scores)
    bins = V.psi_bins(e, a, "pd_score", n_bins)
    path = detail_path or fresh_dir(spark, "validation", "psi_bins")
    bins.write.mode("overwrite").parquet(path)
    res = V.psi_from_bins(spark.read.parquet(path))
    ts = e.agg(F.max("scored_at").alias("expected_scored_at")).crossJoin(
        a.agg(F.max("scored_at").alias("actual_scored_at")))
    return ts.crossJoin(res).select("expected_scored_at", "actual_scored_at", "psi", "status")


PSI_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE pd_score IS NOT NULL AND model_name = 'pd_champion'),
e AS (SELECT pd_score AS x FROM s WHERE scored_at = (SELECT min(scored_at) FROM s)),
a AS (SELECT pd_score AS x FROM s WHERE scored_at = (SELECT max(scored_at) FROM s)),
edges AS (SELECT quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS ed FROM e),
tag AS (SELECT 'e' AS side, len(list_filter(ed, lambda v: v <= x)) AS bin FROM e, edges
        UNION ALL SELECT 'a', len(list_filter(ed, lambda v: v <= x)) FROM a, edges),
bins AS (SELECT range AS bin FROM range(10)),
cnt AS (SELECT b.bin, count(*) FILTER (WHERE side = 'e') AS ce, count(*) FILTER (WHERE side = 'a') AS ca
        FROM bins b LEFT JOIN tag t USING (bin) GROUP BY b.bin),
tot AS (SELECT sum(ce) AS ne, sum(ca) AS na FROM cnt),
sh AS (SELECT (ce + 0.5) / (ne + 5) AS es, (ca + 0.5) / (na + 5) AS ac FROM cnt, tot),
p AS (SELECT round_even(sum((ac - es) * ln(ac / es)) * 1e4, 0) / 1e4 AS psi FROM sh)
SELECT (SELECT min(scored_at) FROM s) AS expected_scored_at, (SELECT max(scored_at) FROM s) AS actual_scored_at,
  psi, CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'warning' ELSE 'unstable' END AS status
FROM p
"""


def rating_pairs(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """(loan_id, from_grade, to_grade) between two quarter-end snapshots.

    The default for ``to_date`` is the latest snapshot, for ``from_date`` the one before ``to_date``.
    """
    snaps = read_table(spark, root, "rating_snapshots").select(
        "loan_id", "as_of", F.upper(trim_unicode(F.col("grade"))).alias("grade")).distinct()
    if from_date is None or to_date is None:
        to_date = to_date or snaps.agg(F.max("as_of")).first()[0]
        before = snaps.filter(F.col("as_of") < F.lit(to_date)).agg(F.max("as_of")).first()[0]
        from_date = from_date or before or to_date
    snaps = snaps.filter(F.col("grade").isNotNull())
    f = snaps.filter(F.col("as_of") == F.lit(from_date)).select("loan_id", F.col("grade").alias("from_grade"))
    t = snaps.filter(F.col("as_of") == F.lit(to_date)).select("loan_id", F.col("grade").alias("to_grade"))
    return f.join(t, "loan_id", "inner")


def migration_matrix(spark: SparkSession, root: str, from_date=None, to_date=None,
                     labels: list[str] | None = None) -> DataFrame:
    """Rating migration counts and row shares between two snapshots."""
    return V.migration_matrix(rating_pairs(spark, root, from_date, to_date), labels)


MIGRATION_MATRIX_SQL = r"""
WITH s AS (SELECT DISTINCT loan_id, as_of,
             upper(regexp_replace(grade, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS grade
           FROM rating_snapshots),
d AS (SELECT as_of FROM (SELECT DISTINCT as_of FROM s) ORDER BY as_of DESC LIMIT 2),
p AS (SELECT f.grade AS from_grade, t.grade AS to_grade FROM s f JOIN s t USING (loan_id)
      WHERE f.as_of = (SELECT min(as_of) FROM d) AND t.as_of = (SELECT max(as_of) FROM d)
        AND f.grade IS NOT NULL AND t.grade IS NOT NULL),
l AS (SELECT from_grade AS g FROM p UNION SELECT to_grade FROM p),
grid AS (SELECT a.g AS from_grade, b.g AS to_grade FROM l a CROSS JOIN l b),
c AS (SELECT from_grade, to_grade, count(*) AS n FROM p GROUP BY ALL),
f AS (SELECT grid.from_grade, grid.to_grade, coalesce(c.n, 0) AS n FROM grid LEFT JOIN c USING (from_grade, to_grade))
SELECT from_grade, to_grade, n,
  CASE WHEN sum(n) OVER (PARTITION BY from_grade) > 0 THEN n / sum(n) OVER (PARTITION BY from_grade) END AS rate
FROM f
"""


def lgd_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = scored_book(read_scores(spark, root), load_clean_book(spark, root),
                       ("default_flag", "lgd"), require=("lgd_score",))
    return rows.filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull())


def lgd_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R², RMSE, MAE and means of each stored LGD run on defaulted loans."""
    return V.lgd_accuracy(lgd_rows(spark, root), RUN_KEYS)


LGD_METRICS_SQL = "WITH " + CLEAN_BOOK_CTE + """,
r AS (SELECT s.model_name, s.scored_at, b.lgd AS a, s.lgd_score AS p FROM model_scores s JOIN book b USING (loan_id)
      WHERE b.default_flag = 1 AND b.lgd IS NOT NULL AND s.lgd_score IS NOT NULL)
SELECT model_name, scored_at, count(*) AS n,
  round_even(CASE WHEN sum(pow(a - (SELECT avg(a) FROM r r2 WHERE r2.model_name = r.model_name
        AND r2.scored_at = r.scored_at), 2)) > 0 THEN 1 - sum(pow(a - p, 2)) / sum(pow(a - (SELECT avg(a) FROM r r2
        WHERE r2.model_name = r.model_name AND r2.scored_at = r.scored_at), 2)) END * 1e4, 0) / 1e4 AS r2,
  round_even(sqrt(avg(pow(a - p, 2))) * 1e4, 0) / 1e4 AS rmse, round_even(avg(abs(a - p)) * 1e4, 0) / 1e4 AS mae,
  round_even(avg(a) * 1e4, 0) / 1e4 AS mean_lgd_actual, round_even(avg(p) * 1e4, 0) / 1e4 AS mean_lgd_predicted
FROM r GROUP BY model_name, scored_at
"""


def ead_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAPE, RMSE and means of each stored exposure run."""
    rows = scored_book(read_scores(spark, root), load_clean_book(spark, root), ("ead",),
                       require=("ead_score",)).filter(F.col("ead").isNotNull())
    return V.ead_accuracy(rows, RUN_KEYS)


EAD_METRICS_SQL = "WITH " + CLEAN_BOOK_CTE + """,
r AS (SELECT s.model_name, s.scored_at, b.ead AS a, s.ead_score AS p FROM model_scores s JOIN book b USING (loan_id)
      WHERE b.ead IS NOT NULL AND s.ead_score IS NOT NULL)
SELECT model_name, scored_at, count(*) AS n,
  round_even(100 * avg(CASE WHEN a > 0 THEN abs(a - p) / a END) * 1e2, 0) / 1e2 AS mape,
  round_even(sqrt(avg(pow(a - p, 2))) * 1e2, 0) / 1e2 AS rmse, round_even(avg(a) * 1e2, 0) / 1e2 AS mean_ead_actual,
  round_even(avg(p) * 1e2, 0) / 1e2 AS mean_ead_predicted, round_even(sum(p) * 1e2, 0) / 1e2 AS total_exposure
FROM r GROUP BY model_name, scored_at
"""


def lgd_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Realised and predicted LGD counts of defaulted loans in 20 bins, per stored run."""
    return V.value_histogram(lgd_rows(spark, root), RUN_KEYS,
                             {"actual_count": "lgd", "predicted_count": "lgd_score"})


LGD_HISTOGRAM_SQL = "WITH " + CLEAN_BOOK_CTE + """,
r AS (SELECT s.model_name, s.scored_at, b.lgd AS a, s.lgd_score AS p FROM model_scores s JOIN book b USING (loan_id)
      WHERE b.default_flag = 1 AND b.lgd IS NOT NULL AND s.lgd_score IS NOT NULL),
g AS (SELECT DISTINCT model_name, scored_at, range AS bin FROM r, range(20)),
ac AS (SELECT model_name, scored_at, CAST(least(floor(a / 0.05), 19) AS BIGINT) AS bin, count(*) AS c FROM r
       WHERE a BETWEEN 0 AND 1 GROUP BY ALL),
pc AS (SELECT model_name, scored_at, CAST(least(floor(p / 0.05), 19) AS BIGINT) AS bin, count(*) AS c FROM r
       WHERE p BETWEEN 0 AND 1 GROUP BY ALL)
SELECT g.model_name, g.scored_at, CAST(g.bin AS INTEGER) AS bin, g.bin * 0.05 AS bin_low,
  coalesce(ac.c, 0) AS actual_count, coalesce(pc.c, 0) AS predicted_count
FROM g LEFT JOIN ac USING (model_name, scored_at, bin) LEFT JOIN pc USING (model_name, scored_at, bin)
"""


def concordance_index(spark: SparkSession, root: str) -> DataFrame:
    """Harrell's C between each stored PD run and observed time to default."""
    frame = sv.survival_frame(load_clean_book(spark, root))
    scores = read_scores(spark, root).filter(F.col("pd_score").isNotNull())
    rows = scores.join(frame, "loan_id", "inner").withColumnRenamed("pd_score", "score")
    return sv.concordance(rows, RUN_KEYS)


def champion_challenger_compare(spark: SparkSession, root: str, champion: tuple | None = None,
                                challenger: tuple | None = None) -> DataFrame:
    """Discrimination of two runs on their common loans, and how far their ratings agree."""
    scores = read_scores(spark, root).filter(F.col("pd_score").isNotNull())
    a = select_run(scores, *(champion or (CHAMPION,))).select("loan_id", F.col("pd_score").alias("pa"))
    b = select_run(scores, *(challenger or (CHALLENGER,))).select("loan_id", F.col("pd_score").alias("pb"))
    book = load_clean_book(spark, root).select("loan_id", "default_flag")
    common = a.join(b, "loan_id").join(book, "loan_id")
    long = common.select("loan_id", "default_flag", F.lit("a").alias("side"), F.col("pa").alias("pd_score")) \
        .unionByName(common.select("loan_id", "default_flag", F.lit("b").alias("side"), F.col("pb").alias("pd_score")))
    d = V.discrimination(long, ["side"]).groupBy().agg(
        F.max(F.when(F.col("side") == "a", F.col("auc"))).alias("auc_champion"),
        F.max(F.when(F.col("side") == "b", F.col("auc"))).alias("auc_challenger"))
    agree = common.agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg((ladders.letter_grade(F.col("pa")) == ladders.letter_grade(F.col("pb"))).cast("double"))
        .alias("grade_agreement"),
        F.avg(F.abs(F.col("pa") - F.col("pb"))).alias("mean_abs_pd_diff"))
    return agree.crossJoin(d).select("n_common", "auc_champion", "auc_challenger",
                                     (F.col("auc_challenger") - F.col("auc_champion")).alias("auc_difference"),
                                     "grade_agreement", "mean_abs_pd_diff")


def _run_list(scores: DataFrame, model_name: str) -> list:
    return [r["scored_at"] for r in scores.filter(F.col("model_name") == model_name)
            .select("scored_at").distinct().orderBy("scored_at").collect()]


def model_validation_run(spark: SparkSession, root: str, model_name: str = CHAMPION, scored_at=None,
                         baseline_scored_at=None, out_root: str | None = None) -> DataFrame:
    """Discrimination, calibration, stability and backtest of one run; details written beside it."""
    scores = read_scores(spark, root)
    runs = _run_list(scores, model_name)
    scored_at = scored_at or runs[-1]
    earlier = [r for r in runs if r < scored_at]
    baseline_scored_at = baseline_scored_at or (earlier[-1] if earlier else None)
    run = select_run(scores, model_name, scored_at)
    rows = scored_book(run, load_clean_book(spark, root))
    keys = RUN_KEYS
    out = join_path(out_root or fresh_dir(spark, "validation"),
                    f"{model_name}_{str(scored_at).replace(' ', 'T').replace(':', '')}")
    base = None
    if baseline_scored_at is not None:
        base = select_run(scores, model_name, baseline_scored_at)
    return validation_figures(rows, keys, base, run, out)


def validation_figures(rows: DataFrame, keys: list[str], base: DataFrame | None, actual: DataFrame,
                       out: str) -> DataFrame:
    """All validation figures of scored rows with outcomes, which ``keys`` name as one run.

    Stability compares the scores of ``actual`` with those of ``base``; without it,
    it is NULL. Details and a summary are written under ``out``.
    """
    spark = rows.sparkSession
    hl_groups = V.hosmer_lemeshow_groups(rows, keys, 10)
    hl_groups.write.mode("overwrite").parquet(join_path(out, "hosmer_lemeshow_groups"))
    hl = V.hosmer_lemeshow(rows, keys, 10, detail=spark.read.parquet(join_path(out, "hosmer_lemeshow_groups")))
    bt = V.binomial_backtest(V.backtest_groups(rows).filter(F.col("grade") == "ALL"))
    res = V.discrimination(rows, keys).join(V.accuracy_ratio(rows, keys), keys).join(hl, keys).crossJoin(bt.select(
        F.col("actual_to_expected"), F.col("p_value").alias("backtest_p_value"), F.col("zone").alias("traffic_light")))
    if base is not None:
        bins = V.psi_bins(base, actual, "pd_score", 10)
        bins.write.mode("overwrite").parquet(join_path(out, "psi_bins"))
        p = V.psi_from_bins(spark.read.parquet(join_path(out, "psi_bins")))
    else:
        p = spark.createDataFrame([(None, None)], "psi double, status string")
    res = res.crossJoin(p).select(
        *keys, F.col("n").alias("n_rows"), "auc", "gini", "ks_statistic", "accuracy_ratio",
        F.col("chi2").alias("hl_chi2"), F.col("p_value").alias("hl_p_value"), F.col("pass").alias("hl_pass"),
        "psi", F.col("status").alias("psi_status"), "actual_to_expected", "backtest_p_value", "traffic_light")
    res.write.mode("overwrite").parquet(join_path(out, "result"))
    res = spark.read.parquet(join_path(out, "result"))
    validation_summary(res, keys).write.mode("overwrite").parquet(join_path(out, "summary"))
    return res


def validation_summary(result: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Scalar validation results as (test, metric, value, text_value) rows."""
    num = {"discrimination": ["auc", "gini", "ks_statistic", "accuracy_ratio"],
           "hosmer_lemeshow": ["hl_chi2", "hl_p_value"], "psi": ["psi"],
           "backtest": ["actual_to_expected", "backtest_p_value"]}
    txt = {"hosmer_lemeshow": ["hl_pass"], "psi": ["psi_status"], "backtest": ["traffic_light"]}
    items = [F.struct(F.lit(t).alias("test"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                      F.lit(None).cast("string").alias("text_value")) for t, ms in num.items() for m in ms]
    items += [F.struct(F.lit(t).alias("test"), F.lit(m).alias("metric"), F.lit(None).cast("double").alias("value"),
                       F.col(m).cast("string").alias("text_value")) for t, ms in txt.items() for m in ms]
    return result.select(*keys, F.explode(F.array(*items)).alias("__r")).select(*keys, "__r.*")



def lgd_by_collateral(spark: SparkSession, root: str) -> DataFrame:
    """Realised against predicted LGD of each stored run by security and loan-to-value band."""
    book = dv.with_loan_derivations(load_clean_book(spark, root))
    value = F.col("property_value")
    segment = F.when(value.isNull(), "unknown").when(value > 0, "secured").otherwise("unsecured")
    book = book.select("loan_id", "default_flag", "lgd", segment.alias("segment"),
                       ft.band_columns()["ltv_bin"].alias("ltv_band"))
    rows = scored_book(read_scores(spark, root), book, ("default_flag", "lgd", "segment", "ltv_band"),
                       require=("lgd_score",)).filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull())
    keys = [*RUN_KEYS, "segment", "ltv_band"]
    return V.lgd_accuracy(rows, keys).select(*keys, "n", "mean_lgd_actual", "mean_lgd_predicted", "rmse", "mae")


LGD_BY_COLLATERAL_SQL = f"WITH {DERIVED_CTE}" + """,
r AS (SELECT s.model_name, s.scored_at, s.lgd_score AS p, d.lgd AS a,
        CASE WHEN d.property_value IS NULL THEN 'unknown' WHEN d.property_value > 0 THEN 'secured' ELSE 'unsecured' END
          AS segment,
        b.ltv_bin AS ltv_band
      FROM model_scores s JOIN derived d USING (loan_id) JOIN (""" + RISK_BANDS_SQL + """) b USING (loan_id)
      WHERE d.default_flag = 1 AND d.lgd IS NOT NULL AND s.lgd_score IS NOT NULL)
SELECT model_name, scored_at, segment, ltv_band, count(*) AS n, round_even(avg(a) * 1e4, 0) / 1e4 AS mean_lgd_actual,
  round_even(avg(p) * 1e4, 0) / 1e4 AS mean_lgd_predicted, round_even(sqrt(avg(pow(a - p, 2))) * 1e4, 0) / 1e4 AS rmse,
  round_even(avg(abs(a - p)) * 1e4, 0) / 1e4 AS mae
FROM r GROUP BY ALL
"""


def expected_loss_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Expected loss of each stored run against the loss that its loans made, per purpose and in total."""
    book = load_clean_book(spark, root)
    book = book.withColumn("loss_amount", dv.realized_loss_columns()["loss_amount"])
    rows = scored_book(read_scores(spark, root), book, ("purpose", "loss_amount"),
                       require=("pd_score", "lgd_score", "ead_score")).filter(F.col("loss_amount").isNotNull())
    rows = rows.withColumn("el", F.col("pd_score") * F.col("lgd_score") * F.col("ead_score"))
    parts = rows.groupBy(*RUN_KEYS, "purpose").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("el").alias("expected_loss"),
        F.sum("loss_amount").alias("realized_loss"))
    total = parts.groupBy(*RUN_KEYS).agg(*[F.sum(c).alias(c) for c in ("n_loans", "expected_loss", "realized_loss")])
    both = parts.unionByName(total.withColumn("purpose", F.lit("ALL")))
    return both.withColumn("realized_to_expected", F.when(
        F.col("expected_loss") != 0, F.col("realized_loss") / F.col("expected_loss")))


EXPECTED_LOSS_BACKTEST_SQL = f"WITH {CLEAN_BOOK_CTE}" + """,
r AS (SELECT s.model_name, s.scored_at, b.purpose, pd_score * lgd_score * ead_score AS el, l.loss_amount
      FROM model_scores s JOIN book b USING (loan_id) JOIN (""" + REALIZED_LOSS_SQL + """) l USING (loan_id)
      WHERE pd_score * lgd_score * ead_score IS NOT NULL AND l.loss_amount IS NOT NULL),
a AS (SELECT * FROM r UNION ALL SELECT model_name, scored_at, 'ALL', el, loss_amount FROM r)
SELECT model_name, scored_at, purpose, count(*) AS n_loans, sum(el) AS expected_loss, sum(loss_amount) AS realized_loss,
  CASE WHEN sum(el) <> 0 THEN sum(loss_amount) / sum(el) END AS realized_to_expected
FROM a GROUP BY ALL
"""


def pd_calibration_run(spark: SparkSession, root: str, model_name: str = CHAMPION, scored_at=None,
                       out_root: str | None = None) -> DataFrame:
    """Isotonic default rate of every score of one stored run, by default the champion's latest.

    The map from scores to calibrated PDs is written as ``calibration_map`` under
    ``out_root``; ``calibrate`` applies it to later scores.
    """
    path = join_path(out_root or fresh_dir(spark, "pd_calibration"), "calibration_map")
    run = select_run(read_scores(spark, root), model_name, scored_at)
    rows = scored_book(run, load_clean_book(spark, root))
    cal.fit_calibration(rows).write.mode("overwrite").parquet(path)
    return cal.calibrate(rows.select("loan_id", "pd_score"), spark.read.parquet(path))


# The isotonic fit as the maximum over lower scores of the least mean up to a higher score.
PD_CALIBRATION_RUN_SQL = SCORED_BOOK_CTE + """,
run AS (SELECT * FROM rows WHERE model_name = 'pd_champion'
        AND scored_at = (SELECT max(scored_at) FROM model_scores WHERE model_name = 'pd_champion')),
c AS (SELECT pd_score, row_number() OVER (ORDER BY pd_score) AS k, count(*) AS n, sum(default_flag) AS d
      FROM run GROUP BY pd_score),
t AS (SELECT *, sum(n) OVER (ORDER BY k) AS cn, sum(d) OVER (ORDER BY k) AS cd FROM c),
m AS (SELECT a.k AS low, b.k, b.pd_score,
             min((b.cd - a.cd + a.d) / (b.cn - a.cn + a.n)) OVER (
               PARTITION BY a.k ORDER BY b.k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS least
      FROM t a JOIN t b ON a.k <= b.k),
f AS (SELECT pd_score, max(least) AS calibrated_pd FROM m GROUP BY pd_score)
SELECT loan_id, pd_score, calibrated_pd FROM run JOIN f USING (pd_score)
"""


def feature_stability(spark: SparkSession, root: str, cutoff=date(2024, 7, 1)) -> DataFrame:
    """Drift of each model input from loans made before ``cutoff`` to later ones, with its share of missing values."""
    table = load_feature_table(spark, root)
    return V.feature_stability(table, ft.model_input_names(table), F.col("origination_date") < F.lit(cutoff))
