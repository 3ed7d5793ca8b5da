"""Hard negatives against all pairs, computed one by one."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from riskbook.llm import hard_negatives as hn


def test_recursive_product_equals_the_direct_one():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (49, 50, 51), (97, 200, 99), (130, 64, 257)):
        a, b = rng.integers(-10**6, 10**6, shape[:2]), rng.integers(-10**6, 10**6, shape[1:])
        assert (hn.multiply(a, b) == a @ b).all()


def expected(rows, every, positives, negatives):
    usable = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in usable.items())
        for p_score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            window = [s for s in scored if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            out += [(a, p, rank, i, -p_score, -s) for rank, (s, i, _) in enumerate(window[:negatives], 1)]
    return sorted(out)


def mined(table, every, **options):
    return sorted(tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % every == 0, **options).collect())


def test_negatives_equal_those_of_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "CELL_ANCHORS", 20)
    monkeypatch.setattr(hn, "CELL_CANDIDATES", 150)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.7]) for _ in range(5)], rng.randint(0, 3)) for i in range(600)]
    rows[40] = (40, None, 1)
    rows[50] = (50, [0.1, None, 0.2, 0.0, 0.0], 1)
    rows[60] = (60, [0.1, math.nan, 0.2, 0.0, 0.0], 1)
    rows[61] = (61, [0.1, math.inf, 0.2, 0.0, 0.0], 1)
    rows[70] = (70, [0.5] * 5, None)
    table = spark.createDataFrame([(*r, 0) for r in rows + rows[:30]],
                                  "vec_id long, embedding array<double>, label int, score int")
    assert mined(table, 10) == expected(rows, 10, 5, 10)
    assert mined(table, 10, positives=2, negatives=3) == expected(rows, 10, 2, 3)


def test_empty_tables_and_lonely_labels_give_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert mined(table, 1) == []
    assert mined(table.limit(0), 1) == []


def test_shorter_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (3, [], 2)],
                                  "vec_id long, embedding array<float>, label int")
    assert mined(table, 10) == [(0, 1, 1, 2, 65536, 32768)]
