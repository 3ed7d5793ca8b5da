"""Held-out grades of invented texts, and odd inputs of the grader."""

import random

import numpy as np
import pytest

from riskbook.llm.quality import Features, graded, train, train_on


def made_up(n, seed, middle=0.25):
    """Invented texts: grade 0 shouts, grade 1 has a careless word, grade 2 neither."""
    rng = random.Random(seed)
    plain = ["river", "stone", "garden", "letter", "window", "autumn", "bridge", "music"]
    texts, grades = [], []
    for _ in range(n):
        grade = 1 if rng.random() < middle else rng.choice([0, 2, 2])
        words = rng.choices(plain, k=rng.randint(10, 80))
        if grade == 0:
            words = [w.upper() + "!!" for w in words]
        elif grade == 1:
            words.insert(rng.randint(0, len(words)), "gonna")
        texts.append(" ".join(words))
        grades.append(grade)
    return texts, grades


def test_held_out_texts_get_their_grades():
    model = train(*made_up(600, 1), top=2)
    assert list(model.thresholds) == sorted(model.thresholds)
    texts, grades = made_up(300, 2)
    right = sum(round(float(model.at_least(t).sum())) == g for t, g in zip(texts, grades))
    assert right >= 0.95 * len(texts)


@pytest.mark.parametrize("middle", [0.0, 0.005, 0.01, 0.05])
def test_a_rare_middle_grade_leaves_the_order_of_texts(middle):
    model = train(*made_up(2000, 4, middle), top=2)
    assert np.abs(model.thresholds).max() < 20 and np.diff(model.thresholds).min() > 0
    texts, grades = made_up(400, 5)
    expected = {g: [float(model.at_least(t).sum()) for t, own in zip(texts, grades) if own == g] for g in (0, 2)}
    assert max(expected[0]) < 0.5 < 1.5 < min(expected[2])


def test_chances_are_those_of_the_cumulative_link_model():
    """Each grade's chance is the difference of two logistic functions of the same merit."""
    model = train(*made_up(300, 6), top=2)
    found = Features().of("river STONE!!")
    merit = float(model.weights[found].sum()) / len(found) ** 0.5
    expected = [1 / (1 + np.exp(t - merit)) for t in model.thresholds]
    assert model.at_least("river STONE!!") == pytest.approx(expected)


def test_odd_rows_and_missing_ratings(spark):
    texts, grades = made_up(100, 3)
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (None, ""), (501, "a " * 200_000)], "doc_id long, text string")
    ratings = spark.createDataFrame([*enumerate(grades), (None, 1), (3, None), (4, 9), (900, 1)], "doc_id long, grade int")
    for model in (train_on(docs, ratings, 2), train_on(docs, ratings.limit(0), 2)):
        found = docs.select(graded(model, docs["text"], spark).alias("g")).select("g.*").collect()
        assert len(found) == 103
        assert all(0 <= r.expected_grade <= 2 and 0 <= r.top_probability <= 1 for r in found)
