"""Remove long byte strings that also start earlier in the corpus.

Candidate strings meet in buckets by minimiser.  There, the suffixes of all
differing strings are ordered up to the minimum length, which gives their
Burrows-Wheeler transform.  Starting from the interval of all suffixes,
breadth-first backward extension finds where neighbouring suffixes stop
sharing 0, 1, 2, ... bytes; it ends at the minimum length, and suffixes that
are still together begin with the same string.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import keyed_texts, with_edits
from statpanel.llm.shared_windows import RUN, covered, joined_runs, mixed, repeated_windows, sliding_min

CHUNK = 1 << 20


GRAM = 12
LOW = np.uint64((1 << 31) - 1)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 33-bit hash of the 12 bytes from each place on, in the upper bits."""
    part = text.astype(np.uint64)
    for step in (1, 2, 4):
        part = part[:-step] | part[step:] << np.uint64(8 * step)
    return mixed(mixed(part[:8 - GRAM]) + part[GRAM - 8:]) & ~LOW


def _cut(width: int):

    def runs(body: bytes) -> tuple[np.ndarray, list[bytes]]:
        found, strings = [], []
        for begin in range(0, len(body) - width + 1, CHUNK):
            hashes = gram_hashes(np.frombuffer(body, np.uint8, min(CHUNK + width - 1, len(body) - begin), begin))
            at = np.arange(len(hashes), dtype=np.uint64)
            left = sliding_min(hashes | at, width - GRAM + 1)
            right = sliding_min(hashes | LOW - at, width - GRAM + 1)
            turns = np.flatnonzero((left[1:] ^ left[:-1]) > LOW) + 1
            a, b = np.append(0, turns), np.append(turns, len(left))
            rows = np.zeros(len(a), RUN)
            rows["key"], rows["start"], rows["count"] = mixed(left[a] & ~LOW) >> np.uint64(32), a + begin, b - a
            rows["size"] = b - a + width - 1
            rows["loops"] = (left[a] & LOW) != LOW - (right[b - 1] & LOW)
            found.append(rows)
            strings += [body[i:j] for i, j in zip((a + begin).tolist(), (b + begin + width - 1).tolist())]
        return joined_runs(found), strings
    return runs


def places_in_order(values: np.ndarray, most: int) -> np.ndarray:
    """Like a stable argsort of values from 0 to ``most``; sorting value and
    place in one number is several times faster."""
    bits = len(values).bit_length()
    if most >> (63 - bits):
        return np.argsort(values, kind="stable")
    packed = values << bits | np.arange(len(values))
    packed.sort()
    return packed & ((1 << bits) - 1)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, ordered by their first ``depth`` symbols (below 512) or more."""
    n, done = len(text), 4
    padded = np.concatenate([text, np.zeros(3, text.dtype)]).astype(np.int64)
    key, most = sum(padded[i:i + n] << 9 * (3 - i) for i in range(4)), 1 << 36
    while True:
        order = places_in_order(key, most)
        ranked = key[order]
        new = np.concatenate([[0], ranked[1:] != ranked[:-1]])
        if done >= depth or new.sum() == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        key, most = rank * (n + 1), (n + 1) ** 2
        key[:-done] += rank[done:] + 1
        done *= 2


def prefix_classes(text: np.ndarray, depth: int) -> np.ndarray:
    """A number for every suffix, equal where the first ``depth`` symbols are.

    Symbol 0 ends a string; suffixes that reach it within ``depth`` have no
    meaningful number.
    """
    n = len(text)
    order = suffix_order(text, depth)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = text[order - 1]  # the transform
    step = place[order - 1]  # where backward extension by that symbol leads
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for length in range(1, depth + 1):
        size = high - low
        members = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        interval = np.repeat(np.arange(len(low)), size)
        if length > 1:
            inside = before[members] != 0
            members, interval = members[inside], interval[inside]
        if not len(members):
            break
        target = step[members]
        turn = places_in_order(target, n)
        target, interval, symbol = target[turn], interval[turn], before[members][turn]
        edge = np.flatnonzero(np.r_[True, (interval[1:] != interval[:-1]) | (symbol[1:] != symbol[:-1]), True])
        low, high = target[edge[:-1]], target[edge[1:] - 1] + 1
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True  # the suffixes here share length - 1 symbols
    return np.cumsum(border[:-1])[place]


def may_share(strings: list[bytes], width: int) -> np.ndarray:
    """Which strings can have a window in common with another one.

    A common window lies around the same least gram in both, and so holds the
    gram with at least half of the rest on one side of it.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    start = np.cumsum(lengths) - lengths
    hashes = gram_hashes(np.frombuffer(b"".join(strings) + bytes(GRAM), np.uint8))[:lengths.sum()]
    inside = np.arange(len(hashes)) - np.repeat(start, lengths)
    hashes[inside > np.repeat(lengths - GRAM, lengths)] = ~np.uint64(0)
    number, place = np.repeat(np.arange(len(strings)), lengths), inside
    least = hashes == np.repeat(np.minimum.reduceat(hashes, start), lengths)
    half = (width - GRAM) // 2
    owner: dict[tuple[bool, bytes], int] = {}
    found = np.zeros(len(strings), bool)
    for i, at in zip(number[least].tolist(), place[least].tolist()):
        text = strings[i]
        for side, part in ((False, text[at - half:at + GRAM] if at >= half else b""), (True, text[at:at + GRAM + half])):
            if len(part) == GRAM + half:
                first = owner.setdefault((side, part), i)
                if first != i:
                    found[i] = found[first] = True
    many = np.bincount(number[least], minlength=len(strings)) > 1  # such a string can repeat its own windows
    return found | many


def _extended_windows(width: int):
    def classes(strings: list[bytes], counts: np.ndarray) -> np.ndarray:
        compared = may_share(strings, width)
        result = -1 - np.arange(counts.sum())  # windows of the others are all different
        result[np.repeat(compared, counts)] = extended(list(compress(strings, compared)), counts[compared])
        return result - result.min()

    def extended(strings: list[bytes], counts: np.ndarray) -> np.ndarray:
        text = np.zeros(sum(map(len, strings)) + len(strings), np.int16)
        if not len(text):
            return np.empty(0, np.int64)
        lengths = counts + width - 1
        start = np.cumsum(lengths + 1) - lengths - 1
        inside = np.ones(len(text), bool)
        inside[start + lengths] = False
        text[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int16) + 1
        return prefix_classes(text, width)[np.repeat(start - (np.cumsum(counts) - counts), counts)
                                           + np.arange(counts.sum())]
    return classes


def repeated_substrings(docs: DataFrame, width: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_key, text_key, spans) of the ``width``-byte strings (32 or more) that also
    start in a smaller document or earlier in the same one.

    Texts are UTF-8 bytes, null ones empty; no string crosses documents.
    """
    if width < 32:
        raise ValueError("strings of at least 32 bytes are compared")
    return repeated_windows(keyed_texts(docs, doc_id, text), _cut(width), _extended_windows(width), True, 2 << 20)


def kept_bytes(body: bytes, spans: list[dict] | None, width: int) -> tuple[int, bytes]:
    """The number of removed runs, and the bytes outside them."""
    if not spans:
        return 0, body
    gone = covered(spans, len(body), width)
    return (int(gone[0]) + int((gone[1:] > gone[:-1]).sum()),
            np.frombuffer(body, np.uint8)[~gone].tobytes())


def remove_repeated_substrings(docs: DataFrame, width: int = 100, doc_id: str = "doc_id",
                               text: str = "text") -> DataFrame:
    """``docs`` without the repeated strings; characters cut in half go too."""
    def kept(body: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([b if s is None else kept_bytes(b.encode(), s, width)[1].decode(errors="ignore")
                         for b, s in zip(body.to_pylist(), spans.to_pylist())], pa.string())

    edits = repeated_substrings(docs, width, doc_id, text)
    return (with_edits(docs, edits, doc_id, text)
            .withColumn(text, F.arrow_udf(kept, "string")(F.col(text), F.col("_edit_spans")))
            .select(*docs.columns))
