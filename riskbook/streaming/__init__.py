"""Structured Streaming jobs: application scoring, application volumes and delinquency alerts.

Every job takes in what is new in a feed of Parquet files, keeps its progress
and state in a checkpoint folder, and writes to a sink that is exactly-once
across restarts (the file sink, or per-batch folders overwritten by batch id).
"""
