"""The clean loan book: latest valid delivery per loan, normalised, with a quarantine.

The delivery feed repeats rows and restates loans. The book keeps, for each
``loan_id``, the delivery with the greatest ``loaded_at``; if that delivery
fails validation it goes to quarantine with its reasons and the loan has no
row (an older valid delivery never stands in for it).

``ingest_loan_book`` writes the book as Parquet partitioned by
``origination_quarter`` plus the quarantine table. Output folders are keyed by
a fingerprint of the input files, so a complete earlier output is reused, and
Spark's commit protocol writes ``_SUCCESS`` only after every file is in place,
so a run that stopped part way is simply written again.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.text import normalise_category
from riskbook.session import input_fingerprint, join_path, path_exists, work_dir
from riskbook.sources.tables import LOANS_SCHEMA, check_schema, read_table, table_path

BOOK_FORMAT_VERSION = "1"

# Loan purposes the book accepts, after normalisation.
VALID_PURPOSES = ["auto", "credit_card", "home_equity", "mortgage", "personal",
                  "small_business", "student"]
TEXT_CATEGORIES = ["purpose", "home_ownership", "region"]
DOUBLE_COLUMNS = [f.name for f in LOANS_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

BOOK_COLUMNS = [f.name for f in LOANS_SCHEMA.fields] + ["origination_quarter"]
BOOK_SCHEMA = T.StructType(list(LOANS_SCHEMA.fields)
                           + [T.StructField("origination_quarter", T.StringType(), True)])


def quarter_label(ts) -> "F.Column":
    """'2020Q1' style label: year, 'Q', calendar quarter."""
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def normalise_feed(loans: DataFrame) -> DataFrame:
    """NaN → NULL in every double column; trimmed, lower-cased, '_'-joined categories."""
    repl = {c: F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))
            for c in DOUBLE_COLUMNS}
    repl.update({c: normalise_category(F.col(c)) for c in TEXT_CATEGORIES})
    return loans.withColumns(repl)


def latest_deliveries(loans: DataFrame) -> DataFrame:
    """One row per loan_id: the delivery with the greatest loaded_at.

    Rows tied on (loan_id, loaded_at) are copies, so any of them will do. The
    rank filter lets Spark cut each partition to its top row before the
    shuffle (window group limit).
    """
    w = Window.partitionBy("loan_id").orderBy(F.col("loaded_at").desc())
    return (loans.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def reject_reason(df: DataFrame) -> "F.Column":
    """Semicolon-joined reasons a delivery is invalid, or NULL when it is valid."""
    c = F.col
    checks = [
        (c("loan_amount").isNull() | (c("loan_amount") <= 0), "loan_amount<=0"),
        (c("loan_term_months").isNull() | (c("loan_term_months") <= 0), "loan_term_months<=0"),
        (c("interest_rate").isNull() | (c("interest_rate") < 0), "interest_rate<0"),
        (c("credit_score").isNotNull() & ~c("credit_score").between(300, 850),
         "credit_score_out_of_range"),
        (c("credit_utilization").isNotNull() & ~c("credit_utilization").between(0.0, 1.0),
         "credit_utilization_out_of_range"),
        (c("purpose").isNull(), "purpose_missing"),
        (c("purpose").isNotNull() & ~c("purpose").isin(*VALID_PURPOSES), "purpose_unknown"),
    ]
    joined = F.concat_ws(";", *[F.when(cond, F.lit(msg)) for cond, msg in checks])
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def judged_latest(loans: DataFrame) -> DataFrame:
    """Latest delivery per loan, normalised, with its reject reason."""
    check_schema(loans.schema, LOANS_SCHEMA, "loans")
    latest = latest_deliveries(normalise_feed(loans.select(*[f.name for f in LOANS_SCHEMA.fields])))
    return (latest.withColumn("reject_reason", reject_reason(latest))
            .withColumn("origination_quarter", quarter_label(F.col("origination_date"))))


def clean_loan_book(loans: DataFrame) -> DataFrame:
    """The book as a lazy DataFrame, without writing it."""
    judged = judged_latest(loans)
    return judged.filter(F.col("reject_reason").isNull()).select(*BOOK_COLUMNS)


def quarantine(loans: DataFrame) -> DataFrame:
    """Latest deliveries that fail validation, with their reasons."""
    judged = judged_latest(loans)
    return judged.filter(F.col("reject_reason").isNotNull()).select(*BOOK_COLUMNS, "reject_reason")


def ingest_loan_book(spark: SparkSession, feed_path: str, out_root: str | None = None) -> dict:
    """Validate, deduplicate and write the loan book; reuse a complete earlier output.

    Returns the paths of the written ``book`` and ``quarantine`` tables.
    """
    raw = spark.read.parquet(feed_path)
    check_schema(raw.schema, LOANS_SCHEMA, "loans")
    root = out_root or join_path(work_dir(spark), "loan_book", input_fingerprint(raw, BOOK_FORMAT_VERSION))
    book_path, quarantine_path = join_path(root, "book"), join_path(root, "quarantine")
    if (path_exists(spark, join_path(book_path, "_SUCCESS"))
            and path_exists(spark, join_path(quarantine_path, "_SUCCESS"))):
        return {"book": book_path, "quarantine": quarantine_path, "reused": True}
    judged = judged_latest(raw)
    (judged.filter(F.col("reject_reason").isNotNull())
     .select(*BOOK_COLUMNS, "reject_reason")
     .write.mode("overwrite").parquet(quarantine_path))
    (judged.filter(F.col("reject_reason").isNull()).select(*BOOK_COLUMNS)
     .hint("rebalance", "origination_quarter")
     .write.mode("overwrite").partitionBy("origination_quarter").parquet(book_path))
    return {"book": book_path, "quarantine": quarantine_path, "reused": False}


def read_book(spark: SparkSession, book_path: str) -> DataFrame:
    return spark.read.schema(BOOK_SCHEMA).parquet(book_path).select(*BOOK_COLUMNS)


def load_clean_book(spark: SparkSession, root: str) -> DataFrame:
    """The clean loan book for the feeds under ``root`` (written once, then reused)."""
    paths = ingest_loan_book(spark, table_path(root, "loans"))
    return read_book(spark, paths["book"])


def load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    paths = ingest_loan_book(spark, table_path(root, "loans"))
    return spark.read.parquet(paths["quarantine"])


__all__ = ["VALID_PURPOSES", "BOOK_COLUMNS", "BOOK_SCHEMA", "clean_loan_book", "quarantine",
           "ingest_loan_book", "load_clean_book", "load_quarantine", "read_book",
           "judged_latest", "latest_deliveries", "normalise_feed", "quarter_label",
           "read_table"]
