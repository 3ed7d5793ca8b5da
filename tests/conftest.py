"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

import os

import duckdb
import pytest

from riskbook.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
FEEDS = ["loans", "loan_months", "applications", "rating_snapshots", "model_scores",
         "macro_scenarios", "buffer_rates"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, "riskbook-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(DATA_DIR, "odd")


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each feed of ``root`` as a view under its own name."""
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
