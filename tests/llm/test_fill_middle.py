"""Fill-in-the-middle texts against plain cuts of the token list."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.llm.fill_middle import BoundarySet, Marks, fill_in_middle, restored

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


@pytest.mark.parametrize("offsets", [
    [0], [0, 1, 2, 3], list(range(0, 400, 3)), list(range(0, 70_000, 2)), list(range(100_000)),
    [5, 65_535, 65_536, 65_537, 200_000, 1 << 20], [*range(3000), *range(70_000, 140_000, 5), 140_000, 140_001]])
def test_select_returns_the_offset_of_each_rank(offsets):
    found = BoundarySet(np.array(offsets, dtype=np.int64))
    assert [found.select(k) for k in range(len(offsets))] == offsets


def test_every_kind_of_container_is_used():
    kinds = {type(c).__name__ for c in BoundarySet(np.array(
        [*range(0, 60_000, 2), *range(65_536, 131_072), 131_080, 131_090], dtype=np.int64)).containers}
    assert kinds == {"BitmapContainer", "RunContainer", "ArrayContainer"}


def expected(key, text):
    """The same cuts made on a list of units."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in Marks()) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units_and_restored(spark):
    rng = random.Random(1)
    odd = [None, "", " ", "a", "<P>", "x <M y", "<", "<S", "é\U0001f600ß\x00\r\n", "a<S><", "word " * 60_000, "é" * 70_000]
    texts = odd + ["".join(rng.choices(["ab", "C", " ", "1", "<", ">", "é", "\n", "\U0001f600"], k=rng.randint(1, 40)))
                   for _ in range(500)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "a", "clash"), (None, "null id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted((tuple(r) for r in found), key=key) == sorted(
        ((i, *expected(i, t), t or "") for i, t, _ in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_marks_that_could_be_mistaken_are_refused(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    for marks in (Marks("aba", "<S>", "<M>"), Marks("<P>", "<P>", "<M>"), Marks("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)
