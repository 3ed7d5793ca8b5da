"""BPE encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskbook.llm.bpe import encode_documents, load
from riskbook.llm.queries import word_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary())


def assert_same(text, library):
    bpe = load(word_vocabulary())
    ids = bpe.encode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "", " \n\t", "Hello, world! It's 2024.", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ", "İstanbul",
    "é é ẞ ß", "a\x1cb\x1fc", "\x85a　b", "日本語 한국어 \U0001f600", "naïve'LL we'Re", "x" * 3000, "\x00\x7f"])
def test_texts_encode_and_decode_as_in_the_library(text, library):
    assert_same(text, library)


def test_random_texts_encode_as_in_the_library(library):
    rng = random.Random(3)
    pool = [chr(c) for c in range(1, 0x400)] + ["'s", "'t", "the", "ing", " ", "<|endoftext|>"] * 30
    for _ in range(2000):
        assert_same("".join(rng.choices(pool, k=rng.randint(1, 15))), library)


def test_every_row_is_encoded(spark, library):
    rows = [(1, "two words", 5), (1, "two words", 5), (None, None, None), (2, "", 0), (3, "long " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = encode_documents(docs, word_vocabulary()).collect()
    assert sorted((str(r.id), r.n_tokens) for r in found) == [
        ("1", 2), ("1", 2), ("2", 0), ("3", 50_000), ("None", 0)]
    assert encode_documents(docs.limit(0), word_vocabulary()).collect() == []
    assert "decoded" not in encode_documents(docs, word_vocabulary(), decoded=False).columns


def test_pipeline_returns_the_decoded_text_with_the_ids(spark, library):
    docs = spark.createDataFrame([(1, "Two words, it's"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in corpus_pipeline.bpe_encoding(spark, docs, "").collect()}
    for key, text in ((1, "Two words, it's"), (2, "")):
        ids = np.frombuffer(found[key].token_ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert found[key].decoded == library.decode(ids, skip_special_tokens=False)


def test_words_are_forgotten_when_a_task_ends(spark, library):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string").coalesce(1)

    def remembered(batches):
        for batch in batches:
            bpe = load(word_vocabulary())
            yield pa.RecordBatch.from_pydict({"n": [len(bpe.remembered) + len(bpe.pieces)] * batch.num_rows})

    # Both steps run in the same Python workers, one after the other.
    for _ in range(2 * spark.sparkContext.defaultParallelism):
        assert encode_documents(docs, word_vocabulary()).collect()[0].n_tokens == 2
        assert docs.mapInArrow(remembered, "n long").collect()[0].n == 0


def test_vocabulary_path_follows_the_environment():
    assert word_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
