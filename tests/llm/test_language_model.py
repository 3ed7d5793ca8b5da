"""Language-model scores: exact base scores, real probabilities and better ones than word counts alone."""

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskbook.llm import attention, language_model
from riskbook.llm.language_model import score_documents
from riskbook.llm.queries import subword_vocabulary
from riskbook.llm.tables import fold


#: Made-up subwords: two in three open a word.
OPENS = np.arange(attention.KNOWN) % 3 > 0


def test_next_subword_probabilities_add_up_and_ignore_what_follows():
    rng = np.random.default_rng(1)
    model = attention.Attention.start(rng.integers(0, 50, attention.SUBWORDS), OPENS)
    read = rng.integers(0, attention.SUBWORDS, 20)
    total = 0.0
    for last in np.arange(attention.SUBWORDS):
        following = np.append(read[1:], last)
        total += math.exp(model.log_probabilities(read, following, np.array([20]))[0][-1])
    assert abs(total - 1) < 1e-3
    both = model.log_probabilities(np.tile(read, 2), np.tile(following, 2), np.array([20, 20]))[0]
    assert np.allclose(both[:20], both[20:], atol=1e-5)
    changed = read.copy()
    changed[10:] = 7
    assert np.allclose(model.log_probabilities(changed, following, np.array([20]))[0][:10], both[:10], atol=1e-5)


def test_the_chance_of_an_opening_is_the_sum_over_all_openings():
    rng = np.random.default_rng(4)
    model = attention.Attention.start(rng.integers(0, 50, attention.SUBWORDS), OPENS)
    model.weights["block"] *= 20
    read, total = rng.integers(0, attention.KNOWN, 6), 0.0
    for last in np.flatnonzero(OPENS):
        logs, opens = model.log_probabilities(read, np.append(read[1:], last), np.array([6]))
        total += math.exp(logs[-1])
    free = -OPENS.sum() % attention.SIDE  # unused places in the openings' last block have a small share
    assert total <= math.exp(opens[-1]) + 1e-5 and math.exp(opens[-1]) - total < 1e-4 * free + 1e-5


def test_probabilities_of_the_words_that_may_follow_add_up_to_one_at_most():
    encoding = language_model.subwords(subword_vocabulary())
    words = language_model._Words(encoding, {})
    rng = random.Random(2)
    single = [encoding.decode_single_token_bytes(i)[1:] for i in np.flatnonzero(language_model.word_openings(encoding)[:-1])]
    candidates = sorted({w.lower() for w in single if w and not w.split()[1:] and w.strip() == w})
    candidates += [a + b for a, b in zip(rng.choices(candidates, k=3000), rng.choices(candidates, k=3000))]
    texts = [language_model.tokens(b" ".join(rng.choices(candidates[:40], k=30))) for _ in range(200)]
    model = attention.train([language_model._spell(words, [t])[2][:-1] for t in texts], language_model.END,
                            language_model.word_openings(encoding))
    for context in ([], texts[0][:1], texts[1][:9]):
        following = [[*context, w, b""] for w in set(candidates)]
        _, logs = language_model.word_log10(model, words, following)
        chances = 10 ** logs.reshape(len(following), -1)
        assert 0.5 < chances[:, len(context)].sum() + 10 ** language_model.word_log10(
            model, words, [[*context, b""]])[1][-1] <= 1.001


def test_windows_score_every_subword_once_after_at_least_four():
    for length in (1, 3, 4, 16, 17, 18, 100):
        places, scored = attention.windows(length)
        assert sorted(places[scored]) == list(range(length))
        read = np.broadcast_to(np.arange(1, attention.WINDOW + 1), places.shape)
        assert (read >= np.minimum(places + 1, 4))[scored].all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = attention.Attention.start(np.ones(attention.SUBWORDS), OPENS)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    shape = (3, attention.WINDOW)
    read, following = rng.integers(0, 40, shape), rng.integers(0, 4000, shape)
    counted = rng.random(shape) < 0.8
    _, gradients = model.gradients(read, following, counted)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weight.shape)
        losses = []
        for step in (1e-2, -2e-2):
            weight[at] += step
            losses.append(model.gradients(read, following, counted)[0])
        weight[at] += 1e-2
        assert np.isclose((losses[0] - losses[1]) / 2e-2, gradients[name][at], rtol=0.05, atol=1e-4), name


def test_scores_of_documents(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["The", "of", "and", "stone", "river"], k=30)) + f" only{i}" for i in range(200)]
    rows = [*enumerate(texts), (900, None), (901, ""), (None, "The stone"), (902, "x" * 5000), (5, texts[5])]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    usable = fold(F.col("doc_id"), 7) != 2
    found = score_documents(docs, usable, subword_vocabulary()).collect()
    assert len(found) == len(rows)
    words = {i: (t or "").lower().split() + [""] for i, t in rows}
    counts = Counter(w for i, t in rows if i is not None and zlib.crc32(str(i).encode()) % 7 != 2 for w in words[i])
    size = sum(counts.values())
    for r in found:
        own = [counts[w] for w in words[r.id]]
        base = sum(math.log10((c + 1) / (size + len(counts) + 1)) for c in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), size)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score_documents(docs.limit(0), usable, subword_vocabulary()).collect() == []


def test_long_unseen_words_count_in_full(spark):
    rng = random.Random(4)
    held_out = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][:3]
    # Made-up words without spaces, as encoded data has them.
    word = "".join(rng.choices("bcdfghjklmnpqrstvwxz0123456789", k=4000))
    texts = dict(zip(held_out, ["stone", f"stone {word[:2000]}", f"stone {word}"]))
    docs = spark.createDataFrame([(i, texts.get(i, "the stone of the river")) for i in range(100)],
                                 "doc_id long, text string")
    found = score_documents(docs, fold(F.col("doc_id"), 7) != 2, subword_vocabulary()).collect()
    scores = {r.id: r.score for r in found}
    short, long, longest = (scores[i] for i in held_out)
    assert longest < 1.5 * long < 1.5 * (short - 500)


def test_attention_learns_from_documents_beyond_the_first_sample(spark, monkeypatch):
    monkeypatch.setattr(language_model, "START_DOCS", 10)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "of", "stone", "river"], k=40)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    first = {r.doc_id for r in docs.orderBy(F.xxhash64("doc_id")).limit(10).collect()}
    other = F.when(F.col("doc_id").isin(first), F.col("text")).otherwise("entirely different words")
    usable = F.lit(True)
    model, changed = (language_model.train_model(d, usable, subword_vocabulary())
                      for d in (docs, docs.withColumn("text", other)))
    words = language_model._Words(language_model.subwords(subword_vocabulary()), {})
    new = [language_model.tokens(b"entirely different words")]
    assert language_model.word_log10(changed, words, new)[1].sum() > language_model.word_log10(model, words, new)[1].sum()


def test_gradients_add_up_over_partitions(spark):
    rng = np.random.default_rng(3)
    model = attention.Attention.start(np.ones(attention.SUBWORDS), OPENS)
    texts = [rng.integers(0, attention.SUBWORDS, n).astype("<u2") for n in (0, 1, 15, 16, 300, 9000)]
    rows = spark.createDataFrame([(t.tobytes(),) for t in texts], "subwords binary").repartition(4)
    found = language_model._gradient_sums(model, rows)
    assert found[0] == sum(len(t) + 1 for t in texts)
    assert np.allclose(found, attention.gradient_sums(model, texts, language_model.END), rtol=1e-3, atol=1e-2)
    assert language_model._gradient_sums(model, rows.limit(0))[0] == 0


def test_extreme_weights_give_finite_probabilities():
    rng = np.random.default_rng(5)
    model = attention.Attention.start(np.ones(attention.SUBWORDS), OPENS)
    for name in ("query", "key", "block"):
        model.weights[name] *= 1000
    read = rng.integers(0, attention.SUBWORDS, 200)
    assert np.isfinite(model.log_probabilities(read, np.roll(read, -1), np.array([200]))[0]).all()
