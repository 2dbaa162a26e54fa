"""Pieces against the tokenizers library, and packings checked for gaps and size."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import SCHEMA, odd_documents
from tokenizers import Tokenizer

from statpanel.llm.byte_tokens import ByteCoder, byte_ranks
from statpanel.llm.packing import evolved, packed, token_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary files")
def test_pieces_and_sequences(spark):
    marked = "made up  <|endoftext|> for<|endoftext|><|endoftext|>\n the test <|endoftext"
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(1000, marked)], "doc_id long, text string"), True)
    coder = Tokenizer.from_file(VOCABULARY)
    assert coder.encode(marked, add_special_tokens=False).ids.count(coder.token_to_id("<|endoftext|>")) == 3
    want = Counter()
    for r in docs.collect():
        want[tuple(coder.encode(r.text or "", add_special_tokens=False).ids) + (2,)] += 1
    rows = packed(token_pieces(docs, VOCABULARY, capacity=256, with_ids=True), capacity=256, island_size=40).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and (r.length == 256 or r.piece == 0)
        texts[r.doc_key, r.text_key].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in texts.values():
        parts.sort()
        ids = tuple(np.frombuffer(b"".join(dict(parts).values()), "<u4").tolist())
        copies = len(parts) / len(dict(parts))
        assert want[ids] >= copies
    assert sum(r.length for r in rows) == sum(len(ids) * n for ids, n in want.items())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 256 + 1


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary files")
def test_very_long_white_space():
    own, other = ByteCoder(*byte_ranks(VOCABULARY)), Tokenizer.from_file(VOCABULARY)
    for text in ("a" + " " * 2_000_000 + "b", " \n" * 600_000, "a " + "\u3000" * 20_000 + "\n<|endoftext|> b" + " " * 12_000 + ". c"):
        assert own.encode(text) == other.encode(text, add_special_tokens=False).ids


def test_evolution_beats_a_greedy_trap():
    # Best fit, longest first, needs four bins of ten here; three hold everything.
    lengths = [5, 5, 4, 4, 3, 3, 3, 3]
    found = evolved(lengths, 10, [], [], 60, random.Random(0))
    assert sorted(i for b in found for i in b) == list(range(len(lengths)))
    assert len(found) == 3
    assert len(evolved(lengths, 10, found, [(3, 3, 4)], 5, random.Random(1))) == 3


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary files")
def test_no_documents(spark):
    assert packed(token_pieces(spark.createDataFrame([], SCHEMA), VOCABULARY)).count() == 0
