"""What became of each loan over time: delinquency episodes, label checks and defaults after a rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.text import UNICODE_SPACE_CLASS, trim_unicode
from riskbook.plans.report_queries import SERVICING_STATUS_CTE, status_table
from riskbook.plans.sql_common import CLEAN_BOOK_CTE
from riskbook.sources.loan_book import load_clean_book
from riskbook.sources.tables import read_table

DEFAULT_STATUSES = ("default", "charged_off")


def _in_default(status: Column) -> Column:
    return F.coalesce(status.isin(*DEFAULT_STATUSES), F.lit(False))


def delinquency_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of months in which a loan was past due, and whether it cured afterwards.

    ``cured`` is NULL while the month after the episode is unknown and the loan is not in default.
    """
    st = status_table(spark, root).select("loan_id", "month", "bucket", "status")
    # Per-loan windows: a loan has one row per reported month, so partitions are small.
    w = Window.partitionBy("loan_id").orderBy("month")
    follows = F.lead("month").over(w) == F.add_months("month", 1)
    late = st.withColumn("next_bucket", F.when(follows, F.lead("bucket").over(w))).filter(F.col("bucket") >= 1)
    months = F.year("month") * 12 + F.month("month")
    runs = late.withColumn("run", months - F.row_number().over(w)).groupBy("loan_id", "run").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("n_months"), F.max("bucket").cast("int").alias("worst_bucket"),
        F.max_by(F.struct("status", "next_bucket"), "month").alias("last"))
    cured = F.when(F.col("last.next_bucket") == 0, True).when(_in_default(F.col("last.status")), False)
    return runs.select("loan_id", "start_month", "end_month", "n_months", "worst_bucket", cured.alias("cured"))


DELINQUENCY_EPISODES_SQL = "WITH " + SERVICING_STATUS_CTE + """,
late AS (SELECT * FROM status_table WHERE bucket >= 1),
starts AS (SELECT l.loan_id, l.month AS start_month FROM late l ANTI JOIN late p
           ON p.loan_id = l.loan_id AND p.month = l.month - INTERVAL 1 MONTH),
ends AS (SELECT l.loan_id, l.month AS end_month, l.status FROM late l ANTI JOIN late n
         ON n.loan_id = l.loan_id AND n.month = l.month + INTERVAL 1 MONTH),
episodes AS (SELECT s.loan_id, s.start_month, min(e.end_month) AS end_month, arg_min(coalesce(e.status, ''), e.end_month) AS status
             FROM starts s JOIN ends e ON e.loan_id = s.loan_id AND e.end_month >= s.start_month GROUP BY ALL)
SELECT e.loan_id, e.start_month, e.end_month,
  CAST((SELECT count(*) FROM late l WHERE l.loan_id = e.loan_id AND l.month BETWEEN e.start_month AND e.end_month) AS INTEGER) AS n_months,
  CAST((SELECT max(bucket) FROM late l WHERE l.loan_id = e.loan_id AND l.month BETWEEN e.start_month AND e.end_month) AS INTEGER) AS worst_bucket,
  CASE WHEN n.bucket = 0 THEN true WHEN e.status IN ('default', 'charged_off') THEN false END AS cured
FROM episodes e LEFT JOIN status_table n ON n.loan_id = e.loan_id AND n.month = e.end_month + INTERVAL 1 MONTH
"""


def book_servicing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Loans on whose default the book and the servicing reports disagree, or that the book lacks."""
    serviced = status_table(spark, root).groupBy("loan_id").agg(
        F.max("month").alias("last_month"), F.max(_in_default(F.col("status"))).alias("defaulted"))
    book = load_clean_book(spark, root).select("loan_id", "default_flag", F.lit(True).alias("booked"))
    issue = (F.when(F.col("booked").isNull(), "not_in_book")
             .when((F.col("default_flag") == 1) & ~F.col("defaulted"), "default_only_in_book")
             .when((F.col("default_flag") == 0) & F.col("defaulted"), "default_only_in_servicing"))
    return serviced.join(book, "loan_id", "left").select(
        "loan_id", issue.alias("issue"), "last_month").filter(F.col("issue").isNotNull())


BOOK_SERVICING_RECONCILIATION_SQL = "WITH " + CLEAN_BOOK_CTE + "," + SERVICING_STATUS_CTE + """,
judged AS (SELECT s.loan_id, max(s.month) AS last_month,
             count(*) FILTER (WHERE s.status IN ('default', 'charged_off')) AS bad FROM status_table s GROUP BY 1)
SELECT loan_id, 'not_in_book' AS issue, last_month FROM judged WHERE loan_id NOT IN (SELECT loan_id FROM book)
UNION ALL SELECT loan_id, 'default_only_in_book', last_month FROM judged JOIN book USING (loan_id)
  WHERE default_flag = 1 AND bad = 0
UNION ALL SELECT loan_id, 'default_only_in_servicing', last_month FROM judged JOIN book USING (loan_id)
  WHERE default_flag = 0 AND bad > 0
"""


def rating_default_study(spark: SparkSession, root: str, horizon: int = 12, data_end: str = "2025-06-30") -> DataFrame:
    """Default rate of each grade within ``horizon`` months after each rating date.

    Only dates whose whole horizon lies before ``data_end`` count, and only loans not yet in default.
    """
    until = F.add_months("as_of", horizon)
    ratings = read_table(spark, root, "rating_snapshots").filter(until <= F.lit(data_end).cast("date")).select(
        "loan_id", "as_of", F.upper(trim_unicode(F.col("grade"))).alias("grade")).filter(
        F.col("grade").isNotNull()).distinct()
    defaulted = F.col("default_flag") == 1
    book = load_clean_book(spark, root).filter(~F.coalesce(defaulted, F.lit(False)) | F.col("months_to_default").isNotNull())
    dates = book.select("loan_id", F.when(defaulted, F.add_months(
        "origination_date", F.col("months_to_default").cast("int"))).alias("default_date"))
    rated = ratings.join(dates, "loan_id").filter(
        F.col("default_date").isNull() | (F.col("default_date") > F.col("as_of")))
    n_defaults = F.count(F.when(F.col("default_date") <= until, 1))
    return rated.groupBy("as_of", "grade").agg(
        F.count(F.lit(1)).alias("n_loans"), n_defaults.alias("n_defaults"),
        (n_defaults / F.count(F.lit(1))).alias("default_rate"))


RATING_DEFAULT_STUDY_SQL = "WITH " + CLEAN_BOOK_CTE + f""",
ratings AS (SELECT DISTINCT loan_id, as_of,
              upper(regexp_replace(grade, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')) AS grade
            FROM rating_snapshots WHERE grade IS NOT NULL AND as_of + INTERVAL 12 MONTH <= DATE '2025-06-30'),
dated AS (SELECT r.as_of, r.grade, b.default_flag, b.months_to_default,
            CASE WHEN b.default_flag = 1 THEN b.origination_date + to_months(CAST(b.months_to_default AS INTEGER)) END AS defaulted
          FROM ratings r JOIN book b USING (loan_id))
SELECT as_of, grade, count(*) AS n_loans, count(*) FILTER (WHERE defaulted <= as_of + INTERVAL 12 MONTH) AS n_defaults,
  count(*) FILTER (WHERE defaulted <= as_of + INTERVAL 12 MONTH) / count(*) AS default_rate
FROM dated WHERE NOT coalesce(default_flag = 1 AND (months_to_default IS NULL OR defaulted <= as_of), false) GROUP BY ALL
"""
