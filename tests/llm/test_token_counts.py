"""Token counts after edits against encoding the edited text anew."""

import random

import numpy as np
from pyspark.sql import functions as F

from riskbook.llm.queries import subword_vocabulary
from riskbook.llm.token_counts import Counter, TokenTree, count_edited

PARTS = [" ", "  ", "\n", "\t", "'", "'s", "'re", "l", "r", "The", "1", "23", "!", "..", "é", "日", "　", "xxxxx", " ab"]


def test_counts_after_random_edits_match_a_full_encoding():
    rng, counter = random.Random(6), Counter(subword_vocabulary())
    for _ in range(600):
        tree = TokenTree("".join(rng.choices(PARTS, k=rng.choice([0, 1, 3, 40]))), counter)
        for _ in range(4):
            start = rng.randint(-2, len(tree.text) + 2)
            tree.edit(start, start + rng.choice([-1, 0, 1, 4, 50]), "".join(rng.choices(PARTS, k=rng.choice([0, 1, 3]))))
            assert tree.tokens == len(counter.encoding.encode_ordinary(tree.text))
            # Every pre-token keeps a leaf of its own, also after it is stored.
            pieces = [(len(p), counter[p]) for p in counter.split.findall(tree.text)]
            assert np.frombuffer(tree.stored(), "<i4").reshape(-1, 2).tolist() == [list(p) for p in pieces]
            if rng.random() < 0.3:
                tree = TokenTree(tree.text, counter, tree.stored())


def test_an_edit_of_a_long_text_encodes_only_its_surroundings():
    tree = TokenTree("some words here " * 20_000, Counter(subword_vocabulary()))
    tree.edit(100_000, 100_004, "other")
    assert 0 < tree.encoded < 60


def test_odd_rows(spark):
    change = "array<struct<start: int, end: int, replacement: string>>"
    rows = [(1, "two words", [(0, 3, "2")]), (None, None, None), (2, "", [(5, None, "new"), None]), (2, "same", []),
            (3, "gone", [(None, 100, None)])]
    docs = spark.createDataFrame([(*r, 9) for r in rows], f"doc_id long, text string, edits {change}, n_tokens int")
    found = sorted((str(r.id), r.n_tokens_before, r.n_tokens, r.n_chars) for r in count_edited(docs, subword_vocabulary()).collect())
    assert found == [("1", 2, 2, 7), ("2", 0, 1, 3), ("2", 2, 2, 4), ("3", found[3][1], 0, 0), ("None", 0, 0, 0)]
    assert count_edited(docs.limit(0), subword_vocabulary()).collect() == []


def test_stored_trees_spare_later_edits_the_encoding(spark, tmp_path):
    change = "array<struct<start: int, end: int, replacement: string>>"
    text = "some words here " * 5_000
    docs = spark.createDataFrame([(1, text, [(100, 104, "other")]), (2, None, [(0, 0, "new text")])],
                                 f"doc_id long, text string, edits {change}")
    count_edited(docs, subword_vocabulary(), keep_trees=True).write.parquet(str(tmp_path / "trees"))
    edited = spark.read.parquet(str(tmp_path / "trees"))
    again = edited.select("id", "text", "tree", F.expr(f"cast(array(struct(3, 3, 'x y')) as {change})").alias("edits"))
    found = count_edited(again, subword_vocabulary(), "id", tree_col="tree", keep_trees=True).sort("id").collect()
    anew = count_edited(again, subword_vocabulary(), "id", keep_trees=True).sort("id").collect()
    assert found == anew and found[1].text == "newx y text" and found[0].n_chars_encoded < 60
    # A tree that says otherwise than its text shows that the stored one is used.
    marked = again.where("id = 2").withColumn("tree", F.expr("X'0300000064000000' || X'0500000001000000'"))
    assert count_edited(marked, subword_vocabulary(), "id", tree_col="tree").first().n_tokens_before == 101
