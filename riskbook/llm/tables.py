"""Helpers shared by the corpus jobs: saved tables, size-checked joins and document folds."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.session import join_path, work_dir

#: A side of a join is broadcast only after it was counted and found to have at most this many rows.
BROADCAST_ROWS = 200_000
#: A key is hot if it holds more than this share of the rows, so there are fewer than its inverse.
HOT_SHARE = 1e-3


def save(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which cuts its lineage.

    With ``by``, reading the rows of one value of that column reads their files alone.
    """
    path = join_path(work_dir(df.sparkSession), f"corpus-{uuid.uuid4().hex}")
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def small(table: DataFrame) -> DataFrame:
    """Mark a saved table for broadcasting if it is small; beyond that Spark shuffles both sides."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def fold(id_col: Column, folds: int) -> Column:
    """Stable fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def lookup(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row with its group's row when one group may hold much of the table.

    ``groups`` is a saved table, unique by ``key``, and ``size`` its column with
    the number of rows in the group. Hot groups, of which there are fewer than
    ``1 / HOT_SHARE``, are broadcast; only the rows of the others are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > F.lit(total * HOT_SHARE)
    hot = groups.where(is_hot)
    known = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~is_hot), key)
    return known.unionByName(rest)


def without(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``, a one-column table; null ids stay."""
    gone = small(save(dropped.toDF("dropped_id")))
    return docs.join(gone, docs[id_col] == gone["dropped_id"], "left_anti")
