"""The model feature table of a clean loan book, written once beside the book and reused.

Model training, scoring and feature screening all start from the same wide
table of derived features. Building it is a long projection plus one
aggregate (the category codes), so it is written once per clean book, in the
book's own folder, whose name already fingerprints the input files. Jobs then
read plain Parquet columns, so their plans stay small and their scans prune
to the columns they use. Spark writes ``_SUCCESS`` only after every file is in
place, so an interrupted build is simply built again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.operators import features as ft
from riskbook.session import join_path, path_exists
from riskbook.sources.loan_book import ingest_loan_book, read_book
from riskbook.sources.tables import table_path

FEATURE_FORMAT_VERSION = "1"


def feature_table_path(spark: SparkSession, root: str) -> str:
    paths = ingest_loan_book(spark, table_path(root, "loans"))
    book_root = paths["book"].rstrip("/").rpartition("/")[0]
    return join_path(book_root, f"features_v{FEATURE_FORMAT_VERSION}")


def load_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of the clean book under ``root`` (notes dropped), built on first use."""
    path = feature_table_path(spark, root)
    if not path_exists(spark, join_path(path, "_SUCCESS")):
        paths = ingest_loan_book(spark, table_path(root, "loans"))
        book = read_book(spark, paths["book"])
        ft.feature_table(book).drop("notes").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
