"""Benchmark passages found through the positional index, against a search of every window."""

import re
import random

from riskbook.llm.decontamination import (LEAST_SHARE, WINDOW, contamination, drop_contaminated,
                                          find_passages)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, position int, item string, word string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items):
    """Search every document for every window, one position at a time."""
    out = {}
    for doc, text in docs:
        if doc is None:
            continue
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(WINDOW, len(p))
            windows = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(item)} if item is not None else set()
        out[doc] = (len(own), len(hit), sorted(found), bool(hit) and LEAST_SHARE * len(hit) >= len(own))
    return out


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, t, 1, "a", "b") for i, t in docs], DOCS),
            spark.createDataFrame([(i, t, 2) for i, t in items], "item_id int, text string, doc int"))


def found(docs, items):
    return {r.id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect()}


def test_passages_match_a_search_of_every_window(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "a"] * 6 + [f"w{i}" for i in range(60)] + ["É", "é", "x1", "İ"]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, text(rng.randint(14, 40))) for i in range(12)]
    items += [(20, "the of a"), (21, "short one"), (22, ""), (23, None), (24, "the " * 20), (25, items[0][1]),
              (None, items[1][1]), (3, text(15)), (26, "the")]
    docs = []
    for i in range(60):
        parts = [text(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 2)):
            passage = words(rng.choice(items[:12])[1])
            start = rng.randint(0, len(passage) - 10)
            parts += [", ".join(passage[start:start + rng.randint(10, 30)]).upper(), text(rng.randint(0, 40))]
        docs.append((i, rng.choice(["", "... "]) + " ".join(parts)))
    docs += [(70, None), (71, ""), (72, "!!"), (73, "short one"), (74, "SHORT-one!"), (75, "the " * 5000)]
    assert found(*frames(spark, docs, items)) == expected(docs, items)
    plain = items[:12]
    assert found(*frames(spark, docs, plain)) == expected(docs, plain)
    assert any(v[3] for v in expected(docs, plain).values())


def test_repeated_rows_count_once_and_rows_without_id_stay(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = [(1, passage), (1, passage), (2, "clean text"), (None, passage)]
    tables = frames(spark, docs, [(5, passage)])
    assert found(*tables) == {1: (20, 20, ["5"], True), 2: (2, 0, [], False)}
    kept = drop_contaminated(*tables)
    assert kept.columns == tables[0].columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "None"]


def test_empty_tables(spark):
    docs, items = frames(spark, [(1, "some words")], [(5, "some words")])
    assert found(docs.limit(0), items) == {}
    assert found(docs, items.limit(0)) == {1: (2, 0, [], False)}


def test_proximity_finds_phrases_with_an_added_word(spark):
    passage = [f"p{i}" for i in range(WINDOW)]
    docs = [(1, " ".join(passage)), (2, " ".join([*passage[:6], "extra", *passage[6:]])),
            (3, " ".join(reversed(passage)))]
    tables = frames(spark, docs, [(5, " ".join(passage))])
    exact, _ = find_passages(*tables)
    near, _ = find_passages(*tables, slop=1)
    assert {r.doc for r in exact.select("doc").distinct().collect()} == {1}
    assert {r.doc for r in near.select("doc").distinct().collect()} == {1, 2}


def test_proximity_matches_a_search_of_every_alignment(spark):
    rng = random.Random(12)
    vocabulary = ["the", "of"] * 5 + [f"w{i}" for i in range(30)]
    items = [(i, rng.choices(vocabulary, k=n)) for i, n in enumerate([13, 16, 20, 3, 1])]
    docs = [(0, [items[0][1][1], items[0][1][0], *items[0][1][2:]])]
    for i in range(1, 40):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(passage))
            passage[at:at + 2] = passage[at:at + 2][::-1]
        docs.append((i, rng.choices(vocabulary, k=rng.randint(0, 9)) + passage + rng.choices(vocabulary, k=3)))
    tables = frames(spark, [(i, " ".join(t)) for i, t in docs], [(i, " ".join(t)) for i, t in items])
    for slop in (1, 2):
        every = set()
        for doc, own in docs:
            for item, passage in items:
                size = min(WINDOW, len(passage))
                for start in range(len(passage) - size + 1):
                    for place in range(-size - slop, len(own) + slop):
                        if all(passage[start + k] in own[max(place + k - slop, 0):max(place + k + slop + 1, 0)]
                               for k in range(size)):
                            every |= {(doc, item, place + k) for k in range(size)}
        hits, _ = find_passages(*tables, slop=slop)
        assert {(r.doc, r.item_id, r.position) for r in hits.collect()} == every
        assert any((0, 0, k) in every for k in range(WINDOW))
