"""Connected components of a large graph by alternating star contractions.

Every round hangs each node's larger neighbours on its smallest one, then each
node's smaller neighbours, until only stars are left. The number of edges never
grows and the rounds grow with the logarithm of the nodes. Nodes stay in Spark;
each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.session import work_dir


def _hang(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Hang the neighbours ``v`` of each node ``u`` on the node's smallest neighbour or itself."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    hung = pairs.join(lowest, "u")
    if keep_self:
        own = lowest.select(F.col("u").alias("a"), F.col("low").alias("b"))
        hung = hung.select(F.col("v").alias("a"), F.col("low").alias("b")).unionByName(own)
    else:
        hung = hung.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    return hung.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns); root is its component's smallest node.

    Edges with a null end and loops are ignored; a node without other edges is not returned.
    """
    work_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(mark).first()[0]
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        larger = _hang(both, keep_self=False)
        edges = _hang(larger.toDF("u", "v"), keep_self=True).checkpoint()
        after = edges.agg(mark).first()[0]
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).toDF("node", "root")
