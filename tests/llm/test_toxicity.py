"""Held-out accuracy and odd inputs of the toxicity classifier."""

import pickle
import random

from pyspark.sql import functions as F

from riskbook.llm import toxicity
from riskbook.llm.tables import fold
from riskbook.llm.toxicity import decided, drop_toxic, scorer, train, train_on


def made_up(n, seed):
    """Invented texts: a toxic one holds a made-up insult, whose ending varies, anywhere in it."""
    rng = random.Random(seed)
    plain = [f"{a}{b}" for a in ("tor", "mel", "sin", "pak", "lum") for b in ("a", "en", "is", "or", "ul", "et")]
    texts, labels = [], []
    for _ in range(n):
        words = rng.choices(plain, k=rng.randint(5, 200))
        toxic = rng.random() < 0.2
        if toxic:
            words.insert(rng.randint(0, len(words)), "grobbl" + rng.choice(plain))
        texts.append(" ".join(words).capitalize() + ".")
        labels.append(int(toxic))
    return texts, labels


def test_held_out_texts_are_told_apart():
    texts, labels = made_up(500, 1)
    model = pickle.loads(pickle.dumps(train(texts, labels, ["en"] * 250 + ["de"] * 250)))
    held_out, expected = made_up(300, 2)
    right = sum((model.score(t) >= 0.5) == bool(y) for t, y in zip(held_out, expected))
    assert right >= 0.97 * len(expected)
    assert set(model.thresholds) == {"en", "de"}
    long = " ".join(held_out[0].split() * 2000)
    assert abs(model.score(long) - model.score(held_out[0])) < 0.2


def test_scores_of_odd_rows_and_missing_labels(spark):
    texts, labels = made_up(200, 3)
    rows = [(i, t, "en", 1.0) for i, t in enumerate(texts)] + [(900, None, None, None), (None, "", "xx", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    marked = [(i, y, 0) for i, y in enumerate(labels)] + [(None, 1, 0), (5, None, 0), (7000, 1, 0), (3, labels[3], 1)]
    known = spark.createDataFrame(marked, "doc_id long, toxic int, text int")
    model = train_on(docs, known, fold(F.col("doc_id"), 5) != 0)
    scores = docs.select(scorer(model)("text").alias("s")).collect()
    assert len(scores) == 202 and all(0 <= r.s <= 1 for r in scores)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and 100 < kept.count() < 202

    untrained = train_on(docs, known.limit(0))
    assert drop_toxic(docs, untrained).count() == 202
    assert drop_toxic(docs.limit(0), untrained).count() == 0


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    """The made-up insult stands only in the documents whose ids have the largest hashes."""
    monkeypatch.setattr(toxicity, "SHARE_DOCS", 2_000)
    ids = spark.range(8_600).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash"))
    first = ids.orderBy("hash").limit(8_000).agg(F.max("hash")).first()[0]
    docs = ids.withColumn("toxic", (F.col("hash") > first).cast("int")).select(
        "doc_id", "toxic", F.lit("en").alias("lang"), F.when(F.col("toxic") == 1, "tor grobbl mel").otherwise("tor mel").alias("text"))
    model = train_on(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert model.score("sin grobbl pak") > 0.5 > model.score("sin tor pak")


def test_thresholds_apply_by_language(spark):
    model = train([], [], [])
    model.thresholds = {"en": 0.3, None: 0.9}
    rows = spark.createDataFrame([("en", 0.4), ("de", 0.4), (None, 0.6), ("de", 0.6)], "lang string, s double")
    assert [r.d for r in rows.select(decided(model, F.col("s"), F.col("lang")).alias("d")).collect()] == [
        True, False, False, True]
