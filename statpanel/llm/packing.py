"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut so that only the first piece is short;
full pieces are sequences of their own.  The short pieces are dealt to islands
of bounded size, each of which evolves packings with a grouping genetic
algorithm: crossover injects whole well-filled bins of one packing into
another, removes the bins that hold the same pieces, and best-fits the
displaced pieces.  Between epochs the full bins of each island migrate to the
next one as length patterns; the poorly filled bins of all islands are dealt
anew at the end.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.byte_tokens import ByteCoder, byte_ranks
from statpanel.llm.common import arrow_batch, keyed_texts, sliced, stored

PIECES = "doc_key long, text_key long, piece int, start long, length int, ids_crc32 long, ids binary"


def _piece_rows(ranks, capacity: int, end_id: int, with_ids: bool):
    schema = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("piece", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, added = ranks.value
        coder = ByteCoder(tokens, added)
        narrow = max(end_id, *tokens.values(), *added.values()) < 1 << 16
        for batch in sliced(batches):
            out = []
            for doc, text, body in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*coder.encode(body.decode()), end_id], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for i, end in enumerate(ends):
                    start = max(0, end - capacity) if i else 0
                    part = ids[start:end]
                    kept = (part.astype("<u2") if narrow else part).tobytes() if with_ids else None
                    out.append((doc, text, i, start, end - start, zlib.crc32(part), kept))
            yield arrow_batch(schema, **dict(zip(schema.names, zip(*out) if out else [[]] * 7)))
    return rows


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    The vocabulary's added tokens get their own ids inside a text too; null texts are empty.
    ``ids`` are little-endian numbers of 16 bits where the vocabulary has no larger ids, else of 32 bits.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(byte_ranks(vocabulary))
    return keyed_texts(docs, doc_id, text).mapInArrow(_piece_rows(ranks, capacity, end_id, with_ids), PIECES)


class Packing:
    """Bins of item numbers, with the bins found by their free space."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = ()):
        self.lengths, self.capacity, self.bins, self.free = lengths, capacity, [], []
        self.spaces, self.open = defaultdict(list), 0
        for items in bins:
            self.add(items, capacity - sum(lengths[i] for i in items))

    def add(self, items: list[int], free: int) -> None:
        self.bins.append(items)
        self.free.append(free)
        self._offer(len(self.bins) - 1, free)

    def _offer(self, number: int, free: int) -> None:
        if free:
            self.spaces[free].append(number)
            self.open |= 1 << free

    def best_fit(self, items: list[int], rng: random.Random | None = None) -> None:
        """Place items where they leave the least space: the longest first, or in random order."""
        order = rng.sample(items, len(items)) if rng else sorted(items, key=self.lengths.__getitem__, reverse=True)
        for item in order:
            length = self.lengths[item]
            fits = self.open >> length
            if not fits:
                self.add([item], self.capacity - length)
                continue
            free = length + (fits & -fits).bit_length() - 1
            number = self.spaces[free].pop()
            if not self.spaces[free]:
                self.open &= ~(1 << free)
            self.bins[number].append(item)
            self.free[number] = free - length
            self._offer(number, free - length)

    def fitness(self) -> tuple[int, float]:
        """Fewer bins are better; among equals, unevenly filled ones, which leave room."""
        return -len(self.bins), sum((self.capacity - f) ** 2 for f in self.free)


def crossed(a: Packing, b: Packing, rng: random.Random) -> Packing:
    """``a`` with about half of the full bins of ``b`` injected."""
    injected = [items for items, free in zip(b.bins, b.free) if free <= a.capacity >> 8 and rng.random() < 0.5]
    taken = {i for items in injected for i in items}
    stay = [items for items in a.bins if taken.isdisjoint(items)]
    child = Packing(a.lengths, a.capacity, [list(x) for x in stay + injected])
    child.best_fit([i for items in a.bins if not taken.isdisjoint(items) for i in items if i not in taken])
    return child


def evolved(lengths: list[int], capacity: int, known: list[list[int]], patterns: list[tuple[int, ...]],
            generations: int, rng: random.Random) -> list[list[int]]:
    """The best packing after some generations, never worse than ``known``.

    ``patterns`` are lengths of full bins elsewhere, rebuilt from local items where they can be.
    """
    everything = range(len(lengths))
    people = []
    if known:
        people.append(Packing(lengths, capacity, known))
    by_length = defaultdict(list)
    for i in everything:
        by_length[lengths[i]].append(i)
    for wanted in ([], patterns) if patterns else ([],):
        pool, bins = {k: list(v) for k, v in by_length.items()}, []
        for pattern in wanted:
            if all(len(pool.get(x, ())) >= pattern.count(x) for x in pattern):
                bins.append([pool[x].pop() for x in pattern])
        person = Packing(lengths, capacity, bins)
        person.best_fit([i for left in pool.values() for i in left])
        people.append(person)
    least = -(-sum(lengths) // capacity)
    for _ in range(generations):
        people.sort(key=Packing.fitness, reverse=True)
        if len(people[0].bins) == least:
            break
        stranger = Packing(lengths, capacity)
        stranger.best_fit(everything, rng)
        child = crossed(people[0], rng.choice([*people[1:], stranger]), rng)
        people = [*people[:3], child]
    return max(people, key=Packing.fitness).bins


def _evolve(capacity: int, generations: int, seed: int):
    def island(items: pd.DataFrame, migrants: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("row", ignore_index=True)
        known = [] if not len(items) or items["bin"][0] < 0 else [list(x) for x in items.groupby("bin").indices.values()]
        patterns = sorted(tuple(sorted(map(int, x))) for x in migrants["lengths"])
        bins = evolved(items["length"].tolist(), capacity, known, patterns, generations, random.Random(seed))
        number, offset = np.empty(len(items), np.int64), np.empty(len(items), np.int64)
        lengths = items["length"].to_numpy()
        for b, members in enumerate(bins):
            number[members] = b
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return items.assign(bin=number, offset=offset)
    return island


def _islands(items: DataFrame, capacity: int, island_size: int, epochs: int, generations: int) -> DataFrame:
    """(row, length, island, bin, offset) of the packed items."""
    count = max(1, math.ceil(items.count() / island_size))
    state = items.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(count)).alias("island"),
                         F.lit(-1).cast("long").alias("bin"), F.lit(0).cast("long").alias("offset"))
    for epoch in range(epochs):
        full = state.where("bin >= 0").groupBy("island", "bin").agg(
            F.sum("length").alias("filled"), F.collect_list("length").alias("lengths")).where(F.col("filled") == capacity)
        migrants = full.select(F.pmod(F.col("island") + 1, F.lit(count)).alias("island"), "lengths")
        state = stored(state.groupBy("island").cogroup(migrants.groupBy("island")).applyInPandas(
            _evolve(capacity, generations, epoch), "row long, length int, island long, bin long, offset long"), "packing")
    return state


def _widened(ids: pa.Array) -> pa.Array:
    """16-bit numbers as 32-bit numbers."""
    return pa.array([None if raw is None else np.frombuffer(raw, "<u2").astype("<u4").tobytes() for raw in ids.to_pylist()],
                    pa.binary())


def packed(pieces: DataFrame, capacity: int = 1024, island_size: int = 8192, epochs: int = 2,
           generations: int = 12) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the piece's ``offset`` in its sequence.

    Sequences are gapless from 0 and hold at most ``capacity`` ids.  Rows that
    repeat are packed like any others.  ``ids`` come back as 32-bit numbers.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    state = _islands(pieces.where(F.col("length") < capacity), capacity, island_size, epochs, generations)
    state = state.join(state.groupBy("island", "bin").agg(F.sum("length").alias("filled")), ["island", "bin"])
    poor = F.col("filled") < 0.98 * capacity
    again = _islands(state.where(poor), capacity, island_size, epochs, generations)
    number = lambda step: ((F.col("island") * 2 + step) * 2 ** 32 + F.col("bin")).alias("sequence_id")
    places = state.where(~poor).select("row", number(0), "offset").union(again.select("row", number(1), "offset"))
    whole = pieces.where(F.col("length") == capacity).select(
        "row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    narrow = F.length("ids") == 2 * F.col("length")
    return pieces.join(places.union(whole), "row").drop("row").withColumn(
        "ids", F.when(narrow, F.arrow_udf(_widened, "binary")("ids")).otherwise(F.col("ids")))
