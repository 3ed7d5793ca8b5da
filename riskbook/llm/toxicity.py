"""Toxicity of documents by a small convolutional text classifier, trained in numpy.

A word is embedded as the sum of the vectors hashed from the word and from its
first letters, so that unseen forms of a known stem are recognised. Filters of
several widths slide over the word vectors, each keeps its strongest response
anywhere in the text, and a logistic layer turns these into a probability.
Embeddings start from how much each feature leans to toxic texts and are then
trained with everything else. Decision thresholds are calibrated by language;
the score itself sees nothing but the text.

All labelled documents are learned from. Spark deals them into shares; in each
round every share trains a copy of the weights, and the copies are averaged.
"""

from __future__ import annotations

import copy
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.tables import small

#: Labelled documents that one task trains on, about.
SHARE_DOCS = 8_000
WORDS = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6)
BUCKETS = 1 << 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
#: Filters of each width.
FILTERS = 4
#: Training documents that must hold a feature before it gets a vector.
LEAST_DOCS = 3
#: Documents' worth of average evidence that each feature starts with.
PRIOR_DOCS = 5
#: Rounds of training; each goes through all documents once.
EPOCHS = 3
RATE = 0.01
#: One in so many training documents is kept for calibrating the thresholds.
CALIBRATION = 5
#: Words whose responses a Python worker remembers.
REMEMBERED = 300_000
#: Words whose responses are pooled at once.
BLOCK = 16_384


def features(word: str) -> list[int]:
    """Hash buckets of a lower-case word and of its stems."""
    parts = [f"{word}$", *(word[:n] for n in STEMS if len(word) >= n)]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


class _Words(dict):
    """Place of each word in a growing table of its features' buckets; place 0 and unused columns have none."""

    def __init__(self):
        super().__init__({"": 0})
        self.buckets = np.full((1 << 14, len(STEMS) + 1), BUCKETS, dtype=np.int32)

    def __missing__(self, word: str) -> int:
        place = len(self)
        if place == len(self.buckets):
            self.buckets = np.concatenate([self.buckets, np.full_like(self.buckets, BUCKETS)])
        found = features(word)
        self.buckets[place, :len(found)] = found
        self[word] = place
        return place

    def places(self, text: list[str]) -> np.ndarray:
        """Places of the words of a text, and after them 0 for the widest filter."""
        out = np.zeros(len(text) + max(WIDTHS), dtype=np.int64)
        out[:len(text)] = np.fromiter(map(self.__getitem__, text), dtype=np.int64, count=len(text))
        return out


class _Responses:
    """Responses of the words met so far to every filter tap: first taps of all filters, then second ones, and so on."""

    def __init__(self, model: Classifier):
        self.words, self.rows, self.used = _Words(), model.rows(), 0
        self.taps = model.embedding @ np.concatenate(
            [f[tap] for tap in range(max(WIDTHS)) for f in model.filters if tap < len(f)], axis=1)
        self.table = self.taps[:0]

    def of(self, text: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table of responses and the places in it of the text's words."""
        places = self.words.places(text)
        if self.used < len(self.words):
            new = slice(self.used, len(self.words))
            if len(self.table) < len(self.words):
                table = np.zeros((len(self.words.buckets), self.taps.shape[1]), dtype=np.float32)
                table[:self.used] = self.table[:self.used]
                self.table = table
            self.table[new] = self.taps[self.rows[self.words.buckets[new]]].sum(axis=1)
            self.used = len(self.words)
        return self.table, places


@dataclass
class Classifier:
    """Trained weights. The vectors of the known ``buckets`` follow row 0 of ``embedding``, which is zero.

    ``filters[k]`` holds the taps of the filters of width ``WIDTHS[k]``, shaped
    (width, DIMENSIONS, FILTERS). ``thresholds`` are the decision thresholds by language.
    """

    buckets: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "responses"}

    def rows(self) -> np.ndarray:
        """The row of every bucket in ``embedding``, and 0 for none."""
        rows = np.zeros(BUCKETS + 1, dtype=np.int32)
        rows[self.buckets] = np.arange(1, len(self.embedding))
        return rows

    def weight_rows(self) -> np.ndarray:
        """All weights as rows of one table: first the embedding, then the others."""
        others = np.concatenate([*(f.ravel() for f in self.filters), self.offsets, self.weights, [self.bias]])
        return np.concatenate([self.embedding, np.pad(others, (0, -len(others) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def set_weight_rows(self, rows: np.ndarray) -> None:
        self.embedding, others = rows[:len(self.embedding)].astype(np.float32), rows[len(self.embedding):].ravel()
        arrays = [*self.filters, self.offsets, self.weights]
        ends = np.cumsum([a.size for a in arrays])
        for array, end in zip(arrays, ends):
            array[...] = others[end - array.size:end].reshape(array.shape)
        self.bias = float(others[ends[-1]])

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a text without known words has the base rate."""
        if "responses" not in self.__dict__ or len(self.responses.words) > REMEMBERED:
            self.responses = _Responses(self)
        table, places = self.responses.of(words(text))
        best = np.full(len(self.offsets), -np.inf, dtype=np.float32)
        for start in range(0, len(places) - max(WIDTHS) + 1, BLOCK):
            part = table[places[start:start + BLOCK + max(WIDTHS) - 1]]
            n, first = len(part) - max(WIDTHS) + 1, len(self.offsets)
            sums = part[:n, :first].copy()
            for tap in range(1, max(WIDTHS)):
                own = FILTERS * sum(width > tap for width in WIDTHS)
                sums[:, -own:] += part[tap:n + tap, first:first + own]
                first += own
            best = np.maximum(best, sums.max(axis=0))
        return _logistic(float(np.maximum(best + self.offsets, 0) @ self.weights) + self.bias)


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _count(labelled: Iterable[tuple[list[str], int]]) -> np.ndarray:
    """How many texts, and how many toxic ones, hold a feature of each bucket."""
    held, bad, known = np.zeros(BUCKETS + 1, dtype=np.int64), np.zeros(BUCKETS + 1, dtype=np.int64), _Words()
    for found, label in labelled:
        if len(known) > REMEMBERED:
            known = _Words()
        places = known.places(found)
        own = known.buckets[places].ravel()
        held[own] += 1  # Once for each text, however often the bucket is in it.
        if label:
            bad[own] += 1
    return np.stack([held[:-1], bad[:-1]])


def _start(counts: np.ndarray, n: int, n_toxic: int) -> Classifier:
    """Weights before training: embeddings lean as their features do, the first filters read that lean."""
    seed = np.random.default_rng(0)
    known = np.flatnonzero(counts[0] >= LEAST_DOCS)
    held, bad = counts[:, known]
    rate = float(np.clip(n_toxic / max(n, 1), 1e-3, 1 - 1e-3))
    embedding = seed.normal(0, 0.05, (len(known) + 1, DIMENSIONS)).astype(np.float32)
    share = (bad + PRIOR_DOCS * rate) / (held + PRIOR_DOCS)
    embedding[1:, 0] = (np.log(share / (1 - share)) - np.log(rate / (1 - rate))) / 2
    embedding[0] = 0
    filters = [seed.normal(0, 0.05, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for taps in filters:
        taps[0, 0, :] += 1 / len(taps)
    return Classifier(known, embedding, filters, np.full(len(WIDTHS) * FILTERS, -1, dtype=np.float32),
                      np.full(len(WIDTHS) * FILTERS, 0.2, dtype=np.float32), float(np.log(rate / (1 - rate))))


class _Adam:
    """Adam steps for a list of arrays that are changed in place."""

    def __init__(self, arrays: list[np.ndarray]):
        self.arrays, self.steps = arrays, 0
        self.first = [np.zeros_like(a) for a in arrays]
        self.second = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        size = RATE * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for a, g, m, v in zip(self.arrays, gradients, self.first, self.second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= size * m / (np.sqrt(v) + 1e-8)


def train(texts: Iterable[str | None], toxic: Iterable[int], languages: Iterable[str | None]) -> Classifier:
    """Fit the classifier on labelled texts in memory and calibrate its thresholds by language.

    Without texts of both labels the score of every text is the base rate.
    """
    texts, toxic = list(texts), np.array(list(toxic), dtype=int)
    kept_back = np.arange(len(texts)) % CALIBRATION == CALIBRATION - 1
    found, labels = [words(texts[i]) for i in np.flatnonzero(~kept_back)], toxic[~kept_back]
    model = _start(_count(zip(found, labels)), len(labels), int(labels.sum()))
    if not 0 < labels.sum() < len(labels):
        model.weights[:] = 0
        return model
    _fit(model, found, labels, EPOCHS)
    model.thresholds = _thresholds(pd.DataFrame({
        "lang": pd.Series(list(languages), dtype=object), "score": [model.score(t) if k else 0.0 for t, k in zip(texts, kept_back)],
        "label": toxic, "n": 1})[kept_back])
    return model


def _fit(model: Classifier, texts: Iterable[list[str]], toxic: np.ndarray, epochs: int, seed: int = 0) -> None:
    """Train on one text at a time; only the words of the strongest responses pass a gradient on."""
    listed = _Words()
    sequences = [listed.places(t).astype(np.int32) for t in texts]
    parts = model.rows()[listed.buckets[:len(listed)]]
    bias = np.array([model.bias], dtype=np.float32)
    adam = _Adam([*model.filters, model.offsets, model.weights, bias])
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        vectors = model.embedding[parts].sum(axis=1)
        for i in random.permutation(len(sequences)):
            places = sequences[i]
            x = vectors[places]
            tops, best = [], []
            for taps in model.filters:
                n = len(x) - len(taps) + 1
                response = sum(x[j:n + j] @ tap for j, tap in enumerate(taps))
                top = response.argmax(axis=0)
                tops.append(top)
                best.append(response[top, np.arange(FILTERS)])
            pooled = np.maximum(np.concatenate(best) + model.offsets, 0)
            error = _logistic(float(pooled @ model.weights + bias[0])) - toxic[i]
            back = error * model.weights * (pooled > 0)
            gradients = []
            for k, (taps, top) in enumerate(zip(model.filters, tops)):
                own = back[k * FILTERS:(k + 1) * FILTERS]
                at = top[None, :] + np.arange(len(taps))[:, None]
                gradients.append((x[at] * own[None, :, None]).transpose(0, 2, 1))
                change = -RATE * taps.transpose(0, 2, 1) * own[None, :, None]
                rows = parts[places[at]]
                np.add.at(model.embedding, rows, np.broadcast_to(change[:, :, None], (*rows.shape, DIMENSIONS)))
            model.embedding[0] = 0
            adam.step([*gradients, back, error * pooled, np.array([error], dtype=np.float32)])
    model.bias = float(bias[0])


def _thresholds(scored: pd.DataFrame) -> dict[str | None, float]:
    """The threshold of each language with the fewest errors on its texts; of equals that nearest to 0.5.

    ``scored`` has the number ``n`` of texts for each lang, score and label.
    """
    found = {}
    for language, own in scored.groupby("lang", dropna=False):
        scores, place = np.unique(own["score"], return_inverse=True)
        clean, bad = (np.bincount(place, own["n"] * (own["label"].astype(bool) == kind), len(scores)) for kind in (False, True))
        cuts = np.concatenate([[0.5], (scores[1:] + scores[:-1]) / 2])
        below = np.searchsorted(scores, cuts)
        errors = np.append(0, bad.cumsum())[below] + clean.sum() - np.append(0, clean.cumsum())[below]
        found[None if pd.isna(language) else language] = float(min(zip(errors, abs(cuts - 0.5), cuts))[2])
    return found


def train_on(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
             text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic") -> Classifier:
    """Fit the classifier on all labelled documents, shared out over Spark's tasks.

    ``usable`` restricts the labels. Labels without a document, an id or a value are ignored.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = chosen if usable is None else chosen.where(usable)
    chosen = chosen.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
    rows = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = rows.join(small(chosen), "labelled").withColumn(
        "kept_back", F.pmod(F.xxhash64("labelled"), F.lit(CALIBRATION)) == 0).drop("labelled")
    n, n_toxic = known.where(~F.col("kept_back")).agg(
        F.count(F.lit(1)), F.coalesce(F.count_if(F.col("label") != 0), F.lit(0))).first()
    shares = known.repartition(max(1, -(-n // SHARE_DOCS))).persist(StorageLevel.DISK_ONLY)
    fitted = shares.where(~F.col("kept_back")).select("text", "label")
    model = _start(_count_all(fitted), n, n_toxic)
    if 0 < n_toxic < n:
        for epoch in range(EPOCHS):
            _train_round(model, fitted, epoch)
        scored = shares.where("kept_back").select("lang", F.round(scorer(model)(F.col("text")), 4).alias("score"), "label")
        model.thresholds = _thresholds(scored.groupBy("lang", "score", "label").agg(F.count(F.lit(1)).alias("n")).toPandas())
    else:
        model.weights[:] = 0
    shares.unpersist()
    return model


def _count_all(fitted: DataFrame) -> np.ndarray:
    """``_count`` over all rows of (text, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bad = _count((words(t.as_py()), y.as_py()) for batch in batches for t, y in zip(*batch.columns))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found]), pa.array(bad[found])],
                                         names=["bucket", "held", "bad"])

    sums = fitted.mapInArrow(run, "bucket long, held long, bad long").groupBy("bucket").agg(
        F.sum("held").alias("held"), F.sum("bad").alias("bad")).toArrow()
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    counts[:, sums["bucket"].to_numpy()] = sums["held"].to_numpy(), sums["bad"].to_numpy()
    return counts


def _train_round(model: Classifier, fitted: DataFrame, epoch: int) -> None:
    """Train a copy of the weights on each partition, and take each weight's mean over the copies that changed it."""
    shared = fitted.sparkSession.sparkContext.broadcast(model)
    columns = [f"w{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels = copy.deepcopy(shared.value), []

        def texts() -> Iterator[list[str]]:
            for batch in batches:
                labels.extend(batch.column(1).to_pylist())
                yield from (words(t.as_py()) for t in batch.column(0))

        _fit(own, texts(), labels, 1, epoch)
        before, after = shared.value.weight_rows(), own.weight_rows()
        changed = np.flatnonzero((before != after).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, after[changed].astype(np.float64).T)],
                                         names=["place", *columns])

    changes = fitted.mapInArrow(run, ", ".join(["place long", *(f"{c} double" for c in columns)]))
    means = changes.groupBy("place").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    rows = model.weight_rows()
    rows[means["place"].to_numpy()] = np.column_stack([means[c].to_numpy() for c in columns])
    model.set_weight_rows(rows)
    shared.destroy()


def scorer(model: Classifier):
    """A column function from text to its toxicity score; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def decided(model: Classifier, score: Column, lang: Column) -> Column:
    """Whether a score reaches its language's threshold, which is 0.5 for languages without labels."""
    threshold = F.lit(0.5)
    for language, value in model.thresholds.items():
        threshold = F.when(lang.eqNullSafe(F.lit(language)), value).otherwise(threshold)
    return score >= threshold


def drop_toxic(docs: DataFrame, model: Classifier, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that are not toxic by their language's threshold."""
    return docs.where(~decided(model, scorer(model)(F.col(text_col)), F.col(lang_col)))
