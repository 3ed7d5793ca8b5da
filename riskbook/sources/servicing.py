"""The servicing status table: latest report per (loan, month), stored by month.

Each merge reads and rewrites only the months that its batch touches, keeping
the report with the greatest ``reported_at`` per (loan_id, month). The new files
go beside the old ones; a small list says which version of each month is
current. The merge counts only once Spark's commit has written the list's
``_SUCCESS`` marker, so a stopped merge leaves the table as it was and rerunning
it is safe. Keeping the maximum makes the merge idempotent and order-free:
replaying a batch, or merging batches in any order, gives the same table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.ladders import dpd_bucket
from riskbook.functions.text import normalise_category
from riskbook.session import join_path, list_names, path_exists
from riskbook.sources.tables import LOAN_MONTHS_SCHEMA, check_schema

# Servicing statuses the status table accepts, after normalisation.
VALID_STATUSES = ["current", "delinquent", "default", "charged_off", "paid_off"]
STATUS_COLUMNS = ["loan_id", "month", "servicer_id", "days_past_due", "bucket", "status", "balance",
                  "scheduled_payment", "paid_amount", "reported_at"]
#: List of the months in the table and the version that holds each.
LIST_SCHEMA = "month date, version int"
#: Parts that each month's loans are dealt into, and so the most files that hold a month.
MONTH_PARTS = 16


def normalise_reports(reports: DataFrame) -> DataFrame:
    check_schema(reports.schema, LOAN_MONTHS_SCHEMA, "loan_months")
    st = normalise_category(F.col("status"))
    return reports.select(
        "loan_id", "month", "servicer_id", "days_past_due",
        dpd_bucket(F.col("days_past_due")).alias("bucket"),
        F.when(st.isin(*VALID_STATUSES), st).alias("status"),
        "balance", "scheduled_payment", "paid_amount", "reported_at")


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per (loan_id, month): the greatest reported_at (ties are copies)."""
    # One shuffle by month and part serves both this choice and the writing by month.
    part = F.pmod(F.xxhash64("loan_id"), F.lit(MONTH_PARTS))
    w = Window.partitionBy("month", "__part", "loan_id").orderBy(F.col("reported_at").desc())
    return reports.withColumn("__part", part).repartition("month", "__part").withColumn(
        "__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn", "__part")


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """The newest version whose list of months was completed, or None for an empty table."""
    lists = join_path(table_root, "current")
    versions = [int(n[2:]) for n in list_names(spark, lists) if n.startswith("v=")]
    return next((v for v in sorted(versions, reverse=True) if path_exists(spark, join_path(lists, f"v={v}", "_SUCCESS"))), None)


def month_versions(spark: SparkSession, table_root: str) -> dict[date, int]:
    """The version that holds each month's current rows."""
    v = current_version(spark, table_root)
    if v is None:
        return {}
    return {r["month"]: r["version"] for r in spark.read.schema(LIST_SCHEMA).parquet(
        join_path(table_root, "current", f"v={v}")).collect()}


def _read_months(spark: SparkSession, table_root: str, versions: dict[date, int]) -> DataFrame:
    schema = normalise_reports(spark.createDataFrame([], LOAN_MONTHS_SCHEMA)).schema
    if not versions:
        return spark.createDataFrame([], schema)
    base = join_path(table_root, "months")
    paths = [join_path(base, f"v={v}", f"month={month}") for month, v in sorted(versions.items())]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*STATUS_COLUMNS)


def read_status(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current rows of all months, or None if nothing was merged yet."""
    if current_version(spark, table_root) is None:
        return None
    return _read_months(spark, table_root, month_versions(spark, table_root))


def batch_done(spark: SparkSession, table_root: str, batch_id: str) -> bool:
    return path_exists(spark, join_path(table_root, "merged", batch_id, "_SUCCESS"))


def merge_batch(spark: SparkSession, table_root: str, batch: DataFrame, batch_id: str | None = None) -> int | None:
    """Upsert one batch of raw servicing reports; returns the version written.

    With a ``batch_id``, a batch already merged is skipped (None is returned);
    the id is logged only after its version is complete, so a stop between
    the two simply merges the batch again, which changes nothing. Reports
    without a month belong to no status and are left out.
    """
    if batch_id is not None and batch_done(spark, table_root, batch_id):
        return None
    incoming = normalise_reports(batch).filter(F.col("month").isNotNull())
    versions, v = month_versions(spark, table_root), current_version(spark, table_root)
    nxt = 0 if v is None else v + 1
    touched = [r["month"] for r in incoming.select("month").distinct().collect()]
    stored = _read_months(spark, table_root, {m: versions[m] for m in touched if m in versions})
    latest_reports(stored.unionByName(incoming)).write.mode("overwrite").partitionBy("month").parquet(
        join_path(table_root, "months", f"v={nxt}"))
    current = versions | dict.fromkeys(touched, nxt)
    spark.createDataFrame(list(current.items()), LIST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        join_path(table_root, "current", f"v={nxt}"))
    if batch_id is not None:
        spark.createDataFrame([(batch_id, nxt)], "batch_id string, version int") \
            .write.mode("overwrite").parquet(join_path(table_root, "merged", batch_id))
    return nxt
