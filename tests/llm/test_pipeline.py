"""The whole corpus pipeline on made-up documents: every stage takes effect, in order, and odd rows do no harm."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskbook.llm.queries import word_vocabulary

POOL = [f"{a}{b}{c}" for a in ("ba", "lo", "ti", "re", "mu", "sen") for b in ("da", "ko", "ri") for c in ("n", "s", "l", "m", "")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot int, keep_id long"


def words(rng, n):
    return " ".join(rng.choices(POOL, k=n))


@pytest.fixture
def corpus(spark, tmp_path):
    """Folder of tables in which documents 1 to 9 each meet one stage; rude words are the invented 'zgrak' and 'vexol'."""
    rng = random.Random(12)
    passage = words(rng, 40)
    docs = {i: words(rng, 60) for i in range(100, 500)}
    for i in range(100, 500, 4):
        docs[i] += " zgrak vexol" * 8
    labels = [(i, 1, int(i % 4 == 0)) for i in docs]
    clean = words(rng, 400)
    docs |= {1: clean, 2: clean.replace(" ", "  "), 3: clean + " end", 4: passage + " " + words(rng, 60),
             5: words(rng, 50) + " zgrak vexol" * 8, 6: None, 7: "", 8: words(rng, 20_000), 9: "one"}

    def write(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write([(i, t, "en", "web", len(t or ""), 1, 2) for i, t in docs.items()]
          + [(None, "a text without an id", None, None, None, None, None), (9, "one", "en", "web", 3, 1, 2)], DOCS, "documents")
    write(labels, "doc_id long, quality int, toxic int", "labels")
    write([("b1", passage), ("b2", None)], "item_id string, text string", "benchmark")
    return str(tmp_path), docs


def test_each_stage_drops_what_it_is_for(spark, corpus):
    root, docs = corpus
    found = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in found}
    assert kept & set(range(1, 10)) == {1, 6, 8, 9} and None in kept
    ordinary = {i for i in range(100, 500) if i % 4}
    assert len(kept & ordinary) >= 0.98 * len(ordinary) and not kept & set(range(100, 500, 4))
    library = Tokenizer.from_file(word_vocabulary())
    for r in found:
        text = "a text without an id" if r.doc_id is None else docs[r.doc_id]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_stages_keep_the_columns_of_documents_and_pass_empty_tables(spark, corpus):
    root, _ = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        assert found.count() == 0
        if name != "bpe_encoding":
            assert found.columns == docs.columns
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "exact_dedup", "near_dedup", "decontamination", "bpe_encoding"]
