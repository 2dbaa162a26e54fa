"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from corpus import SCHEMA, odd_documents
from tokenizers import Tokenizer

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary files")


def test_stages_on_a_small_corpus(spark, scratch_dir):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(80, 300))) + "." for _ in range(120)]
    texts[5] = texts[4]
    texts += [None, "", " ".join(["$$$"] * 90)]
    line = "\nthis made-up notice stands at the end of many documents"
    docs = spark.createDataFrame([(i, (t + line if t and i % 4 == 0 else t), "en", None, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch_dir)
        assert now.columns == docs.columns
    kept = {r.doc_id: r.text for r in now.collect()}
    assert set(kept) == set(range(120)) - {5}
    assert sum(line in t for t in kept.values()) == 1
    assert kept[7] == texts[7]
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in rows} == set(kept)
    sequences = {}
    for r in rows:
        sequences[r.sequence_id] = sequences.get(r.sequence_id, 0) + r.length
    assert max(sequences.values()) <= 1024
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in sorted(rows, key=lambda r: r.start):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert {i: coder.decode(found[:-1]) for i, found in ids.items()} == kept


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_odd_rows(spark, scratch_dir):
    docs = odd_documents(spark)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert rows and {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, start, length), (b, following, _) in zip(places, places[1:]):
        assert following == (start + length if a == b else 0)
