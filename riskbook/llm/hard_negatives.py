"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Anchors and candidates meet in cells of bounded size. In each cell, tiles of
their scores come from Strassen's recursive multiplication on 64-bit integers,
so scores are exact. Bounded heaps keep the best entries of a cell, and the
heaps of all cells are merged by rank. A first pass finds each anchor's
positives, a second one the negatives in the window that each positive opens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskbook.llm.tables import save

#: About so many anchors and candidates make a cell.
CELL_ANCHORS = 512
CELL_CANDIDATES = 4096
#: Candidates are multiplied in tiles of so many.
TILE = 1024
#: Matrices with a side of at most this length are multiplied directly.
DIRECT = 48


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices with seven products of half their size; odd sides get a row of zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def offer(heap: list[tuple], size: int, scores: np.ndarray, ids: np.ndarray) -> None:
    """Push scored ids onto a heap of the ``size`` best; higher scores are better, then smaller ids."""
    if len(heap) == size:
        wanted = scores >= heap[0][0]
        scores, ids = scores[wanted], ids[wanted]
    if len(scores) > size:
        wanted = scores >= np.partition(scores, -size)[-size]
        scores, ids = scores[wanted], ids[wanted]
    for entry in zip(scores.tolist(), (-ids).tolist()):
        if len(heap) < size:
            heappush(heap, entry)
        else:
            heappushpop(heap, entry)


def matrix(vectors: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Scaled components rounded down; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    scaled = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = scaled
    if np.abs(out).max(initial=0) ** 2 * width * 100 >= 2 ** 63:
        raise OverflowError("the scores of such large vectors don't fit in 64 bits")
    return out.astype(np.int64)


def tiles(anchors: pa.Table, candidates: pa.Table, scale: int) -> Iterable[tuple]:
    """(scores, ids, labels) of a cell's candidates, tile by tile; scores have a row per anchor."""
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates))
    left, right = matrix(anchors["vector"], scale, width), matrix(candidates["vector"], scale, width)
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    for at in range(0, len(ids), TILE):
        part = slice(at, at + TILE)
        yield multiply(left, right[part].T), ids[part], labels[part]


def best_positives(anchors: pa.Table, candidates: pa.Table, scale: int, size: int) -> list[tuple]:
    """(anchor id, score, id) of a cell's best candidates that share the anchor's label."""
    own_ids, own_labels = anchors["id"].to_pylist(), anchors["label"].to_numpy()
    heaps = [[] for _ in own_ids]
    for scores, ids, labels in tiles(anchors, candidates, scale):
        for heap, own_id, own_label, row in zip(heaps, own_ids, own_labels, scores):
            wanted = (labels == own_label) & (ids != own_id)
            offer(heap, size, row[wanted], ids[wanted])
    return [(own_id, score, -i) for own_id, heap in zip(own_ids, heaps) for score, i in heap]


def best_negatives(anchors: pa.Table, candidates: pa.Table, scale: int, size: int, window: tuple[int, int]) -> list[tuple]:
    """(anchor id, positive id, positive score, score, id) of a cell's best candidates in each positive's window."""
    least, most = window
    own_ids, own_labels = anchors["id"].to_pylist(), anchors["label"].to_numpy()
    positives = anchors["positives"].to_pylist()
    heaps = [[[] for _ in found] for found in positives]
    for scores, ids, labels in tiles(anchors, candidates, scale):
        for own_heaps, found, own_label, row in zip(heaps, positives, own_labels, scores):
            other = labels != own_label
            other_ids, hundredfold = ids[other], 100 * row[other]
            for heap, positive in zip(own_heaps, found):
                wanted = (hundredfold >= least * positive["score"]) & (hundredfold <= most * positive["score"])
                offer(heap, size, hundredfold[wanted] // 100, other_ids[wanted])
    return [(own_id, positive["id"], positive["score"], score, -i)
            for own_id, found, own_heaps in zip(own_ids, positives, heaps)
            for positive, heap in zip(found, own_heaps) for score, i in heap]


def in_cells(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int,
             find: Callable[[pa.Table, pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Apply ``find`` to every pairing of a part of the anchors with a part of the rows."""
    across, down = (max(1, math.ceil(n / size)) for n, size in ((n_rows, CELL_CANDIDATES), (n_anchors, CELL_ANCHORS)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))})

    kinds = [f.split() for f in schema.split(", ")]
    arrow = pa.schema([(name, to_arrow_type(rows.schema["id"].dataType) if kind == "id" else pa.int64())
                       for name, kind in kinds])
    returned = ", ".join(f"{name} {rows.schema['id'].dataType.simpleString() if kind == 'id' else kind}"
                         for name, kind in kinds)

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        found = find(left, right) if left.num_rows and right.num_rows else []
        columns = zip(*found) if found else [[]] * len(arrow)
        return pa.table([pa.array(values, type=field.type) for values, field in zip(columns, arrow)], schema=arrow)

    keys = ["anchor_part", "row_part"]
    return (dealt(anchors, "anchor_part", down, "row_part", across).groupBy(*keys)
            .cogroup(dealt(rows, "row_part", across, "anchor_part", down).groupBy(*keys)).applyInArrow(cell, returned))


def ranked(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Merge the heaps of all cells: the best rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for anchors and their positives.

    ``is_anchor`` is a condition on the columns of ``rows``, whose ids are integers.
    A score is the inner product of two vectors whose components were multiplied by
    ``scale`` and rounded down. The ``positives`` best other rows of an anchor's
    label are its positives; for each, the ``negatives`` best rows of another label
    are returned whose score lies within ``window``, in percent of the positive's.
    Ties go to the smaller id.

    Rows with a null id or label, or with a null vector or a null or non-finite
    component, take no part. Of rows that share an id one counts, the least by
    label and vector. Shorter vectors count as if they ended in zeros. Vectors
    so large that scores don't fit in 64 bits stop the job.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = save(rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector"),
                            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
                .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    n_anchors, n_rows = anchors.count(), rows.count()
    found = in_cells(anchors, rows, n_anchors, n_rows, lambda a, c: best_positives(a, c, scale, positives),
                     "anchor_id id, score long, found_id id")
    kept = ranked(found, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    paired = save(anchors.join(kept, anchors["id"] == kept["anchor_id"]).drop("anchor_id"))
    found = in_cells(paired, rows, n_anchors, n_rows, lambda a, c: best_negatives(a, c, scale, negatives, window),
                     "anchor_id id, positive_id id, positive_score long, score long, found_id id")
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
