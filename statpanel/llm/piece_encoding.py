"""SentencePiece encoding by matching all pieces against a suffix array.

No piece holds a word end followed by a space mark, so a text falls into
chunks that encode alone, and each distinct chunk of a task is encoded once.
New chunks are joined and their suffixes ordered; a binary search finds the
range of suffixes that begin with each piece, which gives all edges from
position to position.  Sorted by position, the edges are relaxed: a piece
follows the piece before it only if merging by score would leave both alone,
and exactly one piece passes at each position.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from statpanel.llm.common import arrow_batch, keyed_texts, sliced
from statpanel.llm.substring_dedup import suffix_order

MARK = "▁".encode()
CHUNKS = regex.compile(r"▁*[^▁]+|▁+")
KNOWN_CHUNKS = 400_000
#: Relaxing takes one step per position for all chunks together; a longer chunk would walk alone.
LONGEST_CHUNK = 2_000
GROUP_BYTES = 1 << 18


class Pieces(NamedTuple):
    """A vocabulary as arrays over token numbers; the last number stands for any unknown character."""
    texts: list[bytes]
    ids: np.ndarray
    rank: np.ndarray  # in merge order; -1 for single characters
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray  # left * count + right of every two pieces that make a piece, sorted
    pair_rank: np.ndarray
    byte_ids: list[int]
    scores: dict[str, float]


def merged(symbols: list[str], scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge the best-scored pair, the leftmost among equals, until none is left; and the last merge.

    Pairs wait in a heap, and merged symbols are skipped by links to their neighbours.
    """
    symbols, count, last, waiting = list(symbols), len(symbols), None, []
    after, before = list(range(1, count + 1)), list(range(-1, count))

    def offer(i: int) -> None:
        if i >= 0 and after[i] < count and (joined := symbols[i] + symbols[after[i]]) in scores:
            heapq.heappush(waiting, (-scores[joined], i, after[i], joined))

    for i in range(count):
        offer(i)
    while waiting:
        _, i, j, joined = heapq.heappop(waiting)
        if after[i] != j or symbols[i] is None or symbols[j] is None or symbols[i] + symbols[j] != joined:
            continue  # one of the two has been merged since
        last = symbols[i], symbols[j]
        symbols[i], symbols[j], after[i] = joined, None, after[j]
        before[after[j]] = i
        offer(before[i])
        offer(i)
    return [s for s in symbols if s is not None], last


def read_pieces(model: str) -> Pieces:
    """Read a model of the merging kind with byte fallback."""
    coder = sentencepiece.SentencePieceProcessor(model_file=model)
    every = range(coder.get_piece_size())
    normal = [i for i in every if not (coder.is_byte(i) or coder.is_control(i) or coder.is_unknown(i) or coder.is_unused(i))]
    scores = {coder.id_to_piece(i): coder.get_score(i) for i in normal}
    last = {p: merged(list(p), scores) for p in scores}
    texts = sorted((p for p in scores if last[p][0] == [p]), key=str.encode)
    number = {p: i for i, p in enumerate(texts)}
    order = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
    count = len(texts) + 1
    rank, left, right = np.full(count, -1), np.full(count, -1), np.full(count, -1)
    pairs = {}
    for p, i in number.items():
        if len(p) > 1:
            rank[i] = order[scores[p]]
            left[i], right[i] = (number[x] for x in last[p][1])
            pairs |= {number[p[:k]] * count + number[p[k:]]: rank[i] for k in range(1, len(p))
                      if p[:k] in number and p[k:] in number}
    keys = np.array(sorted(pairs))
    return Pieces([p.encode() for p in texts], np.array([coder.piece_to_id(p) for p in texts], np.uint32), rank, left,
                  right, keys, np.array([pairs[k] for k in keys.tolist()]),
                  [coder.piece_to_id(f"<0x{b:02X}>") for b in range(256)], scores)


def stay_apart(pieces: Pieces, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the characters of piece ``a`` and then ``b`` ends in these two.

    Looking back in time, the piece merged last is undone first; before that,
    its inner part lay beside the other piece, and must not have had a better merge.
    """
    result, at = np.ones(len(a), bool), np.arange(len(a))
    limit, count = np.full(len(a), np.iinfo(np.int64).max), len(pieces.rank)
    while len(at):
        key = a * count + b
        found = np.minimum(np.searchsorted(pieces.pairs, key), len(pieces.pairs) - 1)
        joined = (pieces.pairs[found] == key) & (pieces.pair_rank[found] < limit)
        result[at[joined]] = False
        rank_a, rank_b = pieces.rank[a], pieces.rank[b]
        go = ~joined & (np.maximum(rank_a, rank_b) >= 0)
        undo_a = rank_a > rank_b  # of equal merges the left one comes first
        limit = np.where(undo_a, rank_a, rank_b + 1)[go]
        a, b = np.where(undo_a, pieces.right[a], a)[go], np.where(undo_a, b, pieces.left[b])[go]
        at = at[go]
    return result


def encode_chunks(pieces: Pieces, chunks: list[bytes]) -> list[bytes]:
    """The ids of each chunk as little-endian 32-bit numbers."""
    text = np.frombuffer(b"\0".join(chunks) + b"\0", np.uint8)
    lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
    start = np.cumsum(lengths + 1) - lengths - 1
    widths = np.array([*map(len, pieces.texts), 0])
    most, unknown = int(widths.max()) + 1, len(pieces.texts)
    order = suffix_order(text.astype(np.int16), most)
    padded = np.concatenate([text, np.zeros(most, np.uint8)])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, most)[order].view(f"S{most}").ravel()
    low = np.searchsorted(suffixes, np.array(pieces.texts, f"S{most}"))
    high = np.searchsorted(suffixes, np.array([p + b"\xff" for p in pieces.texts], f"S{most}"))
    size = high - low
    piece = np.repeat(np.arange(unknown), size)
    at = order[np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)]

    lone = (text & 0xC0) != 0x80  # characters that no piece stands for
    lone[start + lengths] = False
    lone[at[pieces.rank[piece] < 0]] = False
    other = np.flatnonzero(lone)
    width = 1 + (text[other] >= 0xC0) + (text[other] >= 0xE0) + (text[other] >= 0xF0)
    piece, end = np.concatenate([piece, np.full(len(other), unknown)]), np.concatenate([at + widths[piece], other + width])
    at = np.concatenate([at, other])

    offset = at - np.repeat(start, lengths + 1)[at]
    turn = np.argsort(offset.astype(np.uint16) if lengths.max() < 1 << 16 else offset, kind="stable")
    at, end, piece = at[turn], end[turn], piece[turn]
    last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
    edges = np.flatnonzero(np.r_[True, np.diff(offset[turn]) > 0, True])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        here, now, there = at[a:b], piece[a:b], end[a:b]
        if a:
            reached = np.flatnonzero(last[here] >= 0)
            here, now, there = here[reached], now[reached], there[reached]
            key, which = np.unique(last[here] * (unknown + 1) + now, return_inverse=True)
            good = stay_apart(pieces, key // (unknown + 1), key % (unknown + 1))[which]
            here, now, there = here[good], now[good], there[good]
        last[there], back[there] = now, here

    steps, chunk, place = [], np.arange(len(chunks)), start + lengths
    while len(chunk):  # from the chunks' ends back to their starts
        steps.append((chunk, last[place], place))
        place = back[place]
        go = place > start[chunk]
        chunk, place = chunk[go], place[go]
    chunk, number, place = (np.concatenate(x) for x in zip(*steps))
    turn = np.lexsort((place, chunk))
    chunk, number, place = chunk[turn], number[turn], place[turn]
    ids = np.append(pieces.ids, 0)[number]
    cuts = np.searchsorted(chunk, np.arange(len(chunks) + 1)).tolist()
    raw = ids.astype("<u4").tobytes()
    out = [raw[4 * a:4 * b] for a, b in zip(cuts[:-1], cuts[1:])]
    for c in np.unique(chunk[number == unknown]).tolist():
        a, b = cuts[c], cuts[c + 1]
        out[c] = _packed(chain.from_iterable(
            map(pieces.byte_ids.__getitem__, text[back[p]:p].tolist()) if n == unknown else [i]
            for i, n, p in zip(ids[a:b].tolist(), number[a:b].tolist(), place[a:b].tolist())))
    return out


def _packed(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def _stepwise(pieces: Pieces, chunk: str) -> bytes:
    """For very long chunks, and for those that begin with several space marks, whose pieces have equal scores."""
    numbers = dict(zip(pieces.texts, pieces.ids.tolist()))
    symbols = [s.encode() for s in merged(list(chunk), pieces.scores)[0]]
    return _packed(chain.from_iterable([numbers[s]] if s in numbers else [pieces.byte_ids[b] for b in s] for s in symbols))


def chunks_of(text: str) -> list[str]:
    """The text's chunks without their first space mark."""
    if not text:
        return []
    if "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
        return [c[1:] for c in CHUNKS.findall("▁" + text.replace(" ", "▁"))]
    return text.split(" ")


def encode_texts(pieces: Pieces, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
    """Each text's ids; ``known`` keeps the ids of chunks between calls."""
    cut = [chunks_of(t) for t in texts]
    if len(known) > KNOWN_CHUNKS:
        known.clear()
    new = [c for c in set(chain.from_iterable(cut)) if c not in known]
    alone = {c for c in new if c.startswith("▁") or len(c) > LONGEST_CHUNK}
    known.update((c, _stepwise(pieces, "▁" + c)) for c in alone)
    group, size = [], 0
    for c in chain((c for c in new if c not in alone), [None]):
        if group and (c is None or size > GROUP_BYTES):
            known.update(zip(group, encode_chunks(pieces, [MARK + g.encode() for g in group])))
            group, size = [], 0
        if c is not None:
            group.append(c)
            size += len(c) + 4
    return [b"".join(map(known.__getitem__, c)) for c in cut]


def _encode_rows(shared):
    schema = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("ids", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = Pieces(*shared.value), {}
        for batch in sliced(batches, 4 << 20):
            texts = [b.decode() for b in batch["body"].to_pylist()]
            yield arrow_batch(schema, doc_key=batch["doc_key"], text_key=batch["text_key"],
                              ids=encode_texts(pieces, texts, known))
    return rows


def encoded_texts(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_key, text_key, ids): the library's own ids as little-endian 32-bit
    numbers; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(model)))
    return keyed_texts(docs, doc_id, text).mapInArrow(_encode_rows(shared), "doc_key long, text_key long, ids binary")


def decoded_texts(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_key, text_key, ids, text): what the ids stand for.  Space marks in
    the first text read back as spaces."""
    pieces = read_pieces(model)
    table = [b""] * (int(max(pieces.ids.max(), max(pieces.byte_ids))) + 1)
    for i, p in zip(pieces.ids.tolist(), pieces.texts):
        table[i] = p.replace(MARK, b" ")
    for b, i in enumerate(pieces.byte_ids):
        table[i] = bytes([b])
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    schema = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [b"".join(map(shared.value.__getitem__, np.frombuffer(i, "<u4").tolist()))[1:].decode(errors="replace")
                     for i in batch["ids"].to_pylist()]
            yield arrow_batch(schema, **{c: batch[c] for c in schema.names[:3]}, text=texts)
    return encoded.select("doc_key", "text_key", "ids").mapInArrow(
        rows, "doc_key long, text_key long, ids binary, text string")
