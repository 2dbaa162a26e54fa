"""Ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from corpus import SCHEMA, odd_documents

from statpanel.llm.piece_encoding import decoded_texts, encode_texts, encoded_texts, read_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")


def test_ids_equal_the_library():
    rng = random.Random(6)
    coder, pieces, known = sentencepiece.SentencePieceProcessor(model_file=MODEL), read_pieces(MODEL), {}
    parts = ["the", "ing", "tion", " ", " ", "  ", "     ", "\n", "\t", "é", "ß", "中文", "🤗", "▁", "aaaa", "!!", "0", "12", "'s",
             "\u0001", "\0", "zz", "er", "on", "A", "International", "ﬁ", "====", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(4000)] + ["a" * 3000, " " * 50]
    texts += [" " * 100_000, "x " + " " * 20_000 + "y", "".join(rng.choice("etaoinshrdlu") for _ in range(200_000)), "é中" * 5000]
    texts += ["".join(rng.choice("etaoinshrdlu ") for _ in range(200)) for _ in range(500)]
    for got, want, text in zip(encode_texts(pieces, texts, known), coder.encode(texts, num_threads=1), texts):
        assert np.frombuffer(got, "<u4").tolist() == want, text


def test_round_trip_of_documents(spark):
    docs = odd_documents(spark)
    rows = decoded_texts(encoded_texts(docs, MODEL), MODEL).collect()
    assert sorted(r.text for r in rows) == sorted(r.text or "" for r in docs.collect())
    assert encoded_texts(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
