"""Packing: whole results, limits, and the number of sequences against exhaustive search."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskbook.llm.packing import Example, Limits, pack_sequences, sequences, tokenised
from riskbook.llm.queries import byte_vocabulary


def ids_of(n, first=0):
    return np.arange(first, first + n, dtype="<u4").tobytes()


def by_sequence(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    return found


def assert_whole(rows, examples, limits):
    """Every token lies in one piece, pieces are gapless and no sequence breaks a limit."""
    parts = defaultdict(dict)
    for r in rows:
        assert len(r.token_ids) == 4 * r.length > 0
        assert r.start not in parts[r.id]
        parts[r.id][r.start] = r.token_ids
    assert {k: b"".join(p[s] for s in sorted(p)) for k, p in parts.items()} == {k: ids for k, ids in examples.items() if ids}
    for own in by_sequence(rows).values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limits.tokens and len(own) <= limits.segments
        assert sum(r.loss_tokens for r in own) <= limits.loss_tokens


def test_sequences_are_full_or_powers_of_two(spark):
    rng = random.Random(2)
    sizes = [0, 1, 1, 1, 9000, 100, 2047] + [int(rng.paretovariate(0.8)) % 5000 for _ in range(3000)]
    examples = {i: ids_of(n, i) for i, n in enumerate(sizes)}
    limits = Limits(2048, 40, 2048)
    docs = spark.createDataFrame([(i, bytearray(ids), 5) for i, ids in examples.items()],
                                 "id long, token_ids binary, offset int").repartition(3)
    rows = pack_sequences(docs, limits).collect()
    assert_whole(rows, examples, limits)
    lengths = [sum(r.length for r in own) for own in by_sequence(rows).values()]
    assert all(n & (n - 1) == 0 for n in lengths)


def test_all_three_limits_hold_for_instruction_data(spark):
    rng = random.Random(5)
    limits = Limits(64, 4, 24)
    examples, rows = {}, []
    for i in range(600):
        n = rng.randint(1, 90)
        share = rng.choice([0.0, 0.2, 0.9, 1.0])
        examples[i] = ids_of(n, i)
        rows.append((i, bytearray(examples[i]), bytearray(int(rng.random() < share) for _ in range(n))))
    table = spark.createDataFrame(rows, "id long, token_ids binary, loss binary")
    for cut in (True, False):
        found = pack_sequences(table, limits, cut=cut, loss_col="loss").collect()
        assert_whole(found, examples, limits)
        marks = {i: loss for i, _, loss in rows}
        assert all(r.loss_tokens == sum(marks[r.id][r.start:r.start + r.length]) for r in found)
        if not cut:
            small = {i for i, ids, loss in rows if len(ids) // 4 <= 64 and sum(loss) <= 24}
            assert all(r.length == r.example_tokens for r in found if r.id in small)


def fewest_bins(demands, limits):
    """The least number of sequences, by trying every division of a few examples."""
    def fits(group):
        return all(sum(d[k] for d in group) <= limits[k] for k in range(3))

    best = len(demands)
    for choice in itertools.product(range(len(demands)), repeat=len(demands)):
        if all(c <= i for i, c in enumerate(choice)):
            groups = defaultdict(list)
            for c, d in zip(choice, demands):
                groups[c].append(d)
            if len(groups) < best and all(map(fits, groups.values())):
                best = len(groups)
    return best


def test_few_more_sequences_than_the_least_possible():
    rng = random.Random(7)
    used = least = 0
    for _ in range(40):
        demands = [(n := rng.randint(1, 10), 1, rng.randint(0, min(n, 8))) for _ in range(6)]
        limits = Limits(12, 3, 8)
        examples = [Example(i, ids_of(n), bytes([1] * loss + [0] * (n - loss))) for i, (n, _, loss) in enumerate(demands)]
        used += sum(1 for _ in sequences(iter(examples), limits, cut=False))
        least += fewest_bins(demands, limits)
    assert least <= used <= 1.1 * least


def test_token_ids_are_those_of_the_tokenizers_library(spark):
    library = Tokenizer.from_file(os.path.join(os.path.dirname(byte_vocabulary()), "byte_bpe_50k.json"))
    rng = random.Random(3)
    pool = [chr(c) for c in range(1, 0x500)] + ["'s", "'ll", "the", " ", "  ", "\n", "<|endoftext|>", "日", "\U0001f600"] * 20
    texts = [None, "", " " * 5000, "x" * 20_000, "a \n b", "<|endoftext|>"] + [
        "".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "null id")], "doc_id long, text string")
    found = {r.id: np.frombuffer(r.token_ids, "<u4").tolist() for r in tokenised(docs, byte_vocabulary(), last=1).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        assert found[i] == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_odd_rows_and_an_empty_table(spark):
    rows = [(None, bytearray(ids_of(3))), (None, bytearray(ids_of(3))), (1, None), (2, bytearray(ids_of(2)))]
    table = spark.createDataFrame(rows, "id long, token_ids binary")
    found = pack_sequences(table).groupBy("id").agg(F.sum("length").alias("n")).collect()
    assert {r.id: r.n for r in found} == {None: 6, 2: 2}
    assert pack_sequences(table.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack_sequences(table, Limits(segments=0))
