"""Aligned tokens against dictionaries over the libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from corpus import SCHEMA, odd_documents
from tokenizers import Tokenizer

from statpanel.llm import token_alignment
from statpanel.llm.byte_tokens import byte_ranks
from statpanel.llm.token_alignment import aligned_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")


def expected(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    names = {i: token for token, i in byte_ranks(VOCABULARY)[0].items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or {b"".join(names[i] for i in a), b"".join(map(piece, b))} != {f" {text}".encode()}:
            found.append((0, 0, "", []))
            continue
        ends = []
        for ids, read in ((a, names.__getitem__), (b, piece)):
            at, places = 0, {}
            for i in ids:
                at += len(read(i))
                places[at] = i
            ends.append(places)
        links = [(ends[0][x], ends[1][x]) for x in sorted(set(ends[0]) & set(ends[1]))]
        groups, sides = [], ["", ""]
        for x in sorted(set(ends[0]) | set(ends[1])):
            sides = [f"{so_far},{side[x]}" if x in side else so_far for so_far, side in zip(sides, ends)]
            if x in ends[0] and x in ends[1]:
                groups.append("|".join(side[1:] for side in sides))
                sides = ["", ""]
        counts.update(links)
        found.append((len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, digest, links in found]


@pytest.mark.parametrize("slices", [64, 2])
def test_alignment_against_dictionaries(spark, monkeypatch, slices):
    monkeypatch.setattr(token_alignment, "SLICES_A_TASK", slices)
    made_up = ["▁ is no space", "<|endoftext|> <s> <0x41>", " two  spaces ", "\t\n", "\0nul", "𐍈 ﬁ é", "x" * 60_000, " " * 30_000 + "end"]
    docs = odd_documents(spark, n=30).unionByName(spark.createDataFrame(
        [(2000 + i, t, *[None] * 4) for i, t in enumerate(made_up)], SCHEMA)).repartition(6)
    rows = docs.collect()
    want = sorted((-2 ** 63 if r.doc_id is None else r.doc_id, *e) for r, e in zip(rows, expected([r.text for r in rows])))
    got = aligned_tokens(docs, VOCABULARY, MODEL).drop("text_key").collect()
    assert sorted(map(tuple, got)) == want
    assert sum(r.n_links > 0 for r in got) > 20


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], SCHEMA), VOCABULARY, MODEL).count() == 0
