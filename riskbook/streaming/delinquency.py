"""Delinquency alerts: one alert the first time a loan is reported 90 or more days past due.

Only qualifying reports reach the stateful step, so the shuffle carries the
delinquent tail of the servicing feed, not the feed. The state per loan is its
alert; it lives in the checkpoint, so alerts survive restarts and are never
repeated, and a later report (a restatement that lowers the days past due
included) never retracts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.session import join_path
from riskbook.sources.tables import LOAN_MONTHS_SCHEMA
from riskbook.streaming.feeds import first_copies, run_available, stream_source, take_in

ALERT_DPD = 90
ALERT_COLUMNS = ["loan_id", "month", "days_past_due", "reported_at"]
ALERT_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("reported_at", T.TimestampNTZType())])


def qualifying_reports(reports: DataFrame, threshold: int = ALERT_DPD) -> DataFrame:
    return reports.filter(F.col("days_past_due") >= threshold).select(*ALERT_COLUMNS)


def start_delinquency_alerts(spark: SparkSession, source_path: str, out_dir: str,
                             checkpoint_dir: str, threshold: int = ALERT_DPD,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None):
    """Append one alert per loan: its first qualifying report to land, the earliest of those that land together.

    Each micro-batch writes its own ``batch_id=N`` folder with overwrite, so a
    batch that is replayed after a failure never repeats an alert.
    """
    reports = stream_source(spark, source_path, LOAN_MONTHS_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out_dir, "alerts", f"batch_id={batch_id}"))

    alerts = first_copies(qualifying_reports(reports, threshold), "loan_id", ["reported_at", "month"])
    writer = alerts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(join_path(out_dir, "alerts")).select(*ALERT_COLUMNS)


def run_delinquency_alerts(spark: SparkSession, source_path: str, out_dir: str,
                           checkpoint_dir: str, **kw) -> DataFrame:
    """Process everything that is new in a feed, then return all alerts so far."""
    source_path = take_in(spark, source_path, LOAN_MONTHS_SCHEMA)
    run_available(start_delinquency_alerts(spark, source_path, out_dir, checkpoint_dir, **kw))
    return read_alerts(spark, out_dir)
