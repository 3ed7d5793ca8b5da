"""Exact and near duplicates, and graph components, against brute force on small tables."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskbook.llm.components import connected_components
from riskbook.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from riskbook.llm.simhash_dedup import drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, length int, id string, slot int, fingerprint string"
LONG = "word " * 30_000


def table(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x", 1, "y") for i, t in texts], SCHEMA)


TEXTS = [(1, "a  b\tc"), (2, "a b c"), (3, "a b d"), (4, None), (5, ""), (6, " "), (7, LONG), (8, LONG + "\n"),
         (9, LONG + "x"), (10, "A b c"), (11, "a\xa0b c"), (12, "a b c"), (12, "a b c"), (None, "a b c")]


def test_exact_duplicates_match_brute_force(spark):
    expected, groups = [], {}
    named = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in TEXTS if i is not None]
    for i, t in named:
        groups.setdefault(t, []).append(i)
    for i, t in named:
        expected.append((i, min(groups[t]), len(groups[t])))
    assert sorted(map(tuple, exact_duplicates(table(spark, TEXTS)).collect())) == sorted(expected)
    with_digests = exact_duplicates(table(spark, TEXTS), digests=True).collect()
    assert sorted((*r[:3], r.text_sha256) for r in with_digests) == sorted(
        (*e, hashlib.sha256(t.encode()).hexdigest()) for e, (_, t) in zip(expected, named))


def test_exact_duplicates_are_dropped_with_all_columns_kept(spark):
    docs = table(spark, TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 4, 6, 7, 9, 10, 11, None], key=str)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    assert exact_duplicates(docs).collect() == []
    assert near_duplicates(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []


def slow_fingerprint(text, size=3):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "one", "One two", "a b c", "a b c d", "É é É é a A", "x y z " * 9000])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(text.encode(), 3) == slow_fingerprint(text)


def slow_components(values):
    """Smallest id reachable over fingerprints within two bits of each other."""
    root = {i: i for i, _ in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            a_root, b_root = find(i), find(j)
            root[max(a_root, b_root)] = min(a_root, b_root)
    return {i: find(i) for i in root}


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(vocabulary, 300))
        for _ in range(10):
            base[rng.integers(len(base))] = str(rng.choice(vocabulary))
            texts.append(" ".join(base))
    texts += ["", None, "one", "two", "one", "a b"]
    docs = table(spark, list(enumerate(texts, start=3)))
    found = {r.id: r for r in near_duplicates(docs).collect()}
    expected = slow_components([(i, slow_fingerprint(t or "")) for i, t in enumerate(texts, start=3)])
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(set(map(slow_fingerprint, map(str, texts))))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    edges = [*chain, *star, (3, 3), (None, 5), (200, 201), (201, 200), (201, 202), (-5, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    expected = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)} | {201: 200, 202: 200, 300: -5}
    assert {k: v for k, v in found.items() if k != v} == expected
