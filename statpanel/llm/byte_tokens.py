"""Byte-level BPE ids, read from a ``tokenizers`` vocabulary file and encoded by ``tiktoken``."""

from __future__ import annotations

import json
import re
from functools import cached_property

import tiktoken

#: How byte-level BPE cuts a text before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that long: matching it with ``CUTS`` could exhaust the expression's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_ranks(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Each token's bytes and id, and each added token's text and id, from a
    byte-level BPE file whose ids follow its merges.

    Such files write printable Latin-1 bytes as themselves and number the others from U+0100.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    return {bytes(map(byte.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
            if token not in added}, added


class ByteCoder:
    """Encodes texts of any kind; the strings of ``added`` get their own ids."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        self.ranks, self.added = ranks, added
        self.coder = tiktoken.Encoding("bytes", pat_str=CUTS, mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """Merges white space as one piece, with an expression that needs no stack."""
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character of white space goes with what follows, unless that is encoded apart.
            apart = run.end() == len(text) or text.startswith(tuple(self.added), run.end())
            end = run.end() if apart else run.end() - 1
            ids += self.coder.encode(text[at:run.start()], allowed_special="all")
            ids += self.spaces.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.coder.encode(text[at:], allowed_special="all")
