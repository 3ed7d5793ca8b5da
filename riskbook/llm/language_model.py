"""Log probabilities of documents under a language model learned from the corpus.

A word's probability mixes two parts: a small self-attention model that spells
the word by its subwords, and its end, after those before it, and the word's
share of all training tokens. Each part's probabilities of all words that may
follow add up to 1 at most, so those of the mixture do too. Both learn from every training document; a sample only gives
the attention model's first weights. Counts of frequent words travel with the
tasks; only the rarer words of a text are shuffled to meet their counts.
"""

from __future__ import annotations

import base64
import math
import operator
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskbook.llm import attention
from riskbook.llm.tables import save

#: Documents that give the attention model's first weights at most: those with the smallest hashes of their ids.
START_DOCS = 2_500
#: Parts of the documents that each move the weights once, and the first step size.
STEPS = 24
STEP_RATE = 0.01
#: Frequent words whose counts every task holds, and the length in bytes of the longest of them.
FREQUENT = 200_000
LONGEST_FREQUENT = 64
#: Distinct words that a task holds at once, when counting or scoring.
REMEMBERED = 400_000
#: Words that are scored at once, unless one document has more.
TOGETHER = 4_000
#: Weight of the attention model in a word's probability.
SPELLED = 0.8
#: Subword that ends every text, and the empty word that stands for it.
END = attention.KNOWN - 1
END_WORD = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z as a-z, and the end."""
    return [*(text or b"").lower().split(), END_WORD]


def subwords(path: str) -> tiktoken.Encoding:
    """The most frequent merges of a public byte-level vocabulary, given as a file of ranks."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("subwords", pat_str=r"(?s).{1,64}", special_tokens={},
                             mergeable_ranks={t: r for t, r in ranks.items() if r < END})


def word_openings(encoding: tiktoken.Encoding) -> np.ndarray:
    """Whether each known subword opens a word: it starts with a space, or is the end."""
    return np.array([encoding.decode_single_token_bytes(i).startswith(b" ") for i in range(END)] + [True])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of all tokens; each task adds up its own before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) >= REMEMBERED:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    def packed(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    parts = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class _Words(dict):
    """Place of each word in growing tables of its subwords and its count, which is -1 if it isn't frequent."""

    def __init__(self, encoding: tiktoken.Encoding, frequent: dict[bytes, int]):
        super().__init__()
        self.encoding, self.frequent = encoding, frequent
        self.spelling = np.zeros(1 << 16, dtype=np.int64)
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.counts = np.zeros(1 << 14, dtype=np.float64)

    def __missing__(self, word: bytes) -> int:
        spelled = self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace")) if word else [END]
        place = len(self)
        start = int(self.starts[place])
        while start + len(spelled) > len(self.spelling):
            self.spelling = np.concatenate([self.spelling, np.zeros_like(self.spelling)])
        if place + 1 == len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.spelling[start:start + len(spelled)] = spelled
        self.starts[place + 1] = start + len(spelled)
        self.counts[place] = self.frequent.get(word, -1)
        self[word] = place
        return place


def _spell(words: _Words, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all words, the number of subwords of each, and the subwords of all."""
    places = np.fromiter((p for t in texts for p in map(words.__getitem__, t)), dtype=np.int64,
                         count=sum(map(len, texts)))
    starts = words.starts[places]
    sizes = words.starts[places + 1] - starts
    ends = np.cumsum(sizes)
    return places, sizes, words.spelling[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]


def word_log10(model: attention.Attention, words: _Words, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words of the texts, and the attention model's log10 probability of each.

    A word is spelled given that one starts, and up to where the next one starts;
    the end of a text has nothing after it.
    """
    places, sizes, following = _spell(words, texts)
    firsts = np.cumsum(sizes) - sizes
    openings = firsts[np.cumsum([0, *map(len, texts[:-1])])]
    read = np.roll(following, 1)
    read[openings] = END
    logs, starts = model.log_probabilities(read, following, np.diff(openings, append=len(following)))
    starts = starts[firsts].astype(np.float64)
    ends = np.where(following[firsts] == END, 0.0, np.roll(starts, -1))
    return places, (np.add.reduceat(logs.astype(np.float64), firsts) - starts + ends) / math.log(10)


def train_model(docs: DataFrame, usable: Column, vocabulary: str, id_col: str = "doc_id",
                text_col: str = "text") -> attention.Attention:
    """Fit the attention model on all usable documents, from weights that a sample of them gives."""
    chosen = docs.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).alias("chosen")).orderBy(
        F.xxhash64("chosen")).limit(START_DOCS)
    rows = docs.select(F.col(id_col).alias("chosen"), F.col(text_col).cast("binary").alias("text"))
    texts = rows.join(F.broadcast(chosen), "chosen").toArrow().sort_by("chosen")["text"]
    encoding = subwords(vocabulary)
    words = _Words(encoding, {})
    model = attention.train([_spell(words, [tokens(t.as_py())])[2][:-1] for t in texts], END, word_openings(encoding))
    return refine(model, docs.where(usable), vocabulary, id_col, text_col)


def refine(model: attention.Attention, docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
           text_col: str = "text") -> attention.Attention:
    """Move the weights by the gradients of all documents, summed over Spark's partitions.

    The documents are dealt into ``STEPS`` parts by hash, and each part makes one step.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = subwords(vocabulary)
        words = _Words(encoding, {})
        for batch in batches:
            spelled = []
            for text in batch.column(1):
                if len(words) > REMEMBERED:
                    words = _Words(encoding, {})
                spelled.append(_spell(words, [tokens(text.as_py())])[2][:-1].astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spelled, pa.binary())],
                                             names=["part", "subwords"])

    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(STEPS)).alias("part"),
                        F.col(text_col).cast("binary").alias("text"))
    spelled = save(dealt.mapInArrow(spell, "part long, subwords binary"), by="part")
    adam = attention.Adam(model)
    for step in range(STEPS):
        sums = _gradient_sums(model, spelled.where(F.col("part") == step).select("subwords"))
        if sums[0]:
            adam.step(attention.mean_gradients(model, sums), STEP_RATE * (1 - step / STEPS))
    return model


def _gradient_sums(model: attention.Attention, spelled: DataFrame) -> np.ndarray:
    """Sums over all texts, given as packed subwords; partitions are added up in a tree."""
    shared = spelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (np.frombuffer(t.as_py(), "<u2") for batch in batches for t in batch.column(0))
        sums = attention.gradient_sums(shared.value, texts, END)
        if sums[0]:
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    parts = spelled.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
    sums = parts.treeAggregate(np.zeros(1), operator.add, operator.add)
    shared.destroy()
    return sums


def mixed(log10_spelled, share, power, log10):
    """log10 of a word's probability from the attention model's log10 and the word's share of all tokens."""
    return log10(SPELLED * power(10.0, log10_spelled) + (1 - SPELLED) * share)


def score_documents(docs: DataFrame, usable: Column, vocabulary: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row, whatever its id.

    The model learns from the ``usable`` rows. ``score`` is its log10 probability
    of the text and ``base_score`` that of its words one by one, from their counts
    plus one; ``n_known`` tokens occur in training. A null text is empty and has
    one token, its end. ``vocabulary`` is a file of byte-pair ranks on every machine.
    """
    spark = docs.sparkSession
    counts = save(count_words(docs.where(usable), text_col))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.octet_length("word") <= LONGEST_FREQUENT).orderBy(F.desc("n"), "word").limit(FREQUENT)
    frequent = frequent.toArrow()
    shared = spark.sparkContext.broadcast((
        train_model(docs, usable, vocabulary, id_col, text_col),
        dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist()))))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType
    sums = pa.struct([("id", to_arrow_type(kind)), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                      ("base", pa.float64()), ("score", pa.float64())])
    schema = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("spelled", pa.float64()), ("sums", sums)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        encoding = subwords(vocabulary)
        words, row = _Words(encoding, known), TaskContext.get().partitionId() << 33
        ids, texts, size = [], [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                ids.append(batch.column(0)[i].as_py())
                texts.append(tokens(batch.column(1)[i].as_py()))
                size += len(texts[-1])
                if size >= TOGETHER:
                    if len(words) > REMEMBERED:
                        words = _Words(encoding, known)
                    yield from scored(model, words, row, ids, texts)
                    row += len(ids)
                    ids, texts, size = [], [], 0
        if ids:
            yield from scored(model, words, row, ids, texts)

    def scored(model, words, row, ids, texts) -> Iterator[pa.RecordBatch]:
        """One row with the sums over frequent words for each text, and one for each other word."""
        places, spelled = word_log10(model, words, texts)
        n = words.counts[places]
        common = n >= 0
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        share = np.where(common, n, 0) / max(total, 1)
        base = np.add.reduceat(np.where(common, np.log10(np.maximum(n, 0) + 1), 0), starts)
        score = np.add.reduceat(np.where(common, mixed(spelled, share, np.power, np.log10), 0), starts)
        own = row + np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([
            pa.array(own), pa.array([b" %d" % i for i in own], pa.binary()), pa.nulls(len(ids), pa.float64()),
            pa.StructArray.from_arrays([pa.array(ids, sums.field(0).type), pa.array(lengths),
                                        pa.array(np.add.reduceat(common.astype(np.int64), starts)),
                                        pa.array(base), pa.array(score)], fields=list(sums))], schema=schema)
        rare = np.flatnonzero(~common)
        if len(rare):
            all_words = [w for t in texts for w in t]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(own, lengths)[rare]), pa.array([all_words[i] for i in rare], pa.binary()),
                pa.array(spelled[rare]), pa.nulls(len(rare), sums)], schema=schema)

    parts = rows.mapInArrow(run, "row long, word binary, spelled double, sums struct<"
                                 f"id: {kind.simpleString()}, n_tokens: long, n_known: long, base: double, score: double>")
    n = F.coalesce("n", F.lit(0))
    known = mixed(F.col("spelled"), n / F.lit(max(total, 1)), lambda a, b: F.pow(F.lit(a), b), F.log10)
    # The probability of a long unseen word is too small for a double, but its logarithm isn't.
    score = F.when(n > 0, known).otherwise(F.col("spelled") + math.log10(SPELLED))
    met = parts.join(counts, "word", "left").select(
        "row", "sums.id", "sums.n_tokens", F.coalesce("sums.n_known", (n > 0).cast("long")).alias("n_known"),
        F.coalesce("sums.base", F.log10(n + 1)).alias("base"), F.coalesce("sums.score", score).alias("score"))
    added = met.groupBy("row").agg(F.max("id").alias("id"), *[
        F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    every = F.col("n_tokens") * math.log10(total + distinct + 1)
    return added.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        (F.col("base") - every).alias("base_score"), "score")
