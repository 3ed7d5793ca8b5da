"""riskbook: loan-portfolio credit-risk analytics on Spark DataFrames.

Row formulas live in :mod:`riskbook.functions` as Column builders, table
operators in :mod:`riskbook.operators`, table readers and writers in
:mod:`riskbook.sources`, end-to-end jobs in :mod:`riskbook.plans` and
Structured Streaming jobs in :mod:`riskbook.streaming`.
"""

__version__ = "0.1.0"
