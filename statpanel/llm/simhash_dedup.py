"""Near-duplicate groups from SimHash fingerprints, compared bit plane by bit plane.

Distinct fingerprints meet in buckets that agree on three of five bit fields,
which two flipped bits cannot avoid.  A bucket's fingerprints are stored as 64
vertical bit planes; the whole batch is compared with itself shifted by 1, 2,
... places, 64 pairs a machine word.  Carry-save counters add up the differing
bits, and words whose pairs all exceed the radius are abandoned early.  Only a
spanning tree of each bucket's links leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import KEYS, arrow_batch, keyed_texts, partitions, sliced, stored, with_edits
from statpanel.llm.components import components

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(body: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if over half the shingles' hashes set it."""
    words = body.translate(LOWER).split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64)
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    bits = 0
    for bit in range(8):  # eight byte-wide counters a word, which 255 hashes cannot overflow
        sums = ((padded >> np.uint64(bit)) & EACH_BYTE).reshape(-1, 255).sum(1)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            bits |= 1 << int(8 * byte + bit)
    return bits


def _fingerprints(shingle: int):
    schema = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("fingerprint", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = np.fromiter((fingerprint(b, shingle) for b in batch["body"].to_pylist()), np.uint64)
            yield arrow_batch(schema, doc_key=batch["doc_key"], text_key=batch["text_key"],
                              fingerprint=found.view(np.int64))
    return rows


def _exceeds(counters: list[np.ndarray], overflow: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose binary counter is above the radius."""
    above, equal = np.zeros_like(overflow), np.full_like(overflow, ~np.uint64(0))
    for i, plane in reversed(list(enumerate(counters))):
        if radius >> i & 1:
            equal &= plane
        else:
            above |= equal & plane
            equal &= ~plane
    return above | overflow


def close_pairs(planes: np.ndarray, valid: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Places i whose fingerprint is within the radius of that at i + shift.

    ``planes`` is (64, words + padding), ``valid`` the lanes to compare.
    """
    words = np.flatnonzero(valid)
    over = ~valid[words]
    counters = [np.zeros_like(over) for _ in range(radius.bit_length())]
    skip, bit = divmod(shift, 64)
    for b in range(64):
        row = planes[b]
        moved = row[words + skip] >> np.uint64(bit)
        if bit:
            moved |= row[words + skip + 1] << np.uint64(64 - bit)
        carry = row[words] ^ moved
        for i, plane in enumerate(counters):
            counters[i], carry = plane ^ carry, plane & carry
        over |= carry
        if b % 8 == 7:
            dead = _exceeds(counters, over, radius)
            alive = np.flatnonzero(~dead)
            if not len(alive):
                return alive
            words, over = words[alive], dead[alive]
            counters = [plane[alive] for plane in counters]
    lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, lane = np.nonzero(lanes)
    return words[word] * 64 + lane


def bucket_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside buckets; rows are sorted by bucket."""
    n = len(bucket)
    edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    after = np.repeat(edge[1:], np.diff(edge)) - np.arange(n)  # rows from here to the bucket's end
    size = -(-n // 64) * 64
    bits = np.zeros((64, size), np.uint8)
    for b in range(64):
        bits[b, :n] = prints >> np.uint64(b) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    planes = np.pad(planes, ((0, 0), (0, planes.shape[1] + 2)))
    parent, left, right = np.arange(n), [], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for shift in range(1, int(after.max(initial=1))):
        lanes = np.zeros(size, np.uint8)
        lanes[:n] = after > shift
        valid = np.packbits(lanes, bitorder="little").view(np.uint64)
        i = close_pairs(planes, valid, shift, radius)
        i = i[parent[i] != parent[i + shift]]
        for a, b in zip(i.tolist(), (i + shift).tolist()):
            if (x := root(a)) != (y := root(b)):
                parent[max(x, y)] = min(x, y)
                left.append(a)
                right.append(b)
        if len(i):
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return np.array(left, np.int64), np.array(right, np.int64)


def _links(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch[c].to_numpy(zero_copy_only=False) for c in ("table", "field", "fingerprint", "node")]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if held is None or not len(held[0]):
                continue
            table, field, prints, docs = held
            change = np.r_[True, (table[1:] != table[:-1]) | (field[1:] != field[:-1])]
            starts = np.flatnonzero(change)
            cut = len(table) if batch is None else int(starts[-1])  # the last bucket may go on
            held = [x[cut:] for x in held]
            bucket = np.cumsum(change)[:cut]
            sizes = np.bincount(bucket)
            many = np.flatnonzero(sizes[bucket] > 1)
            if len(many):
                left, right = bucket_links(bucket[many], prints[many].view(np.uint64), radius)
                yield arrow_batch(schema, a=docs[many][left], b=docs[many][right])
    return rows


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2,
                   doc_id: str = "doc_id", text: str = "text", by_id: bool = True) -> DataFrame:
    """(doc_key, text_key, fingerprint, component) for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Texts whose fingerprints differ in at most ``radius`` bits (0 to 2) are linked; the
    component is the smallest key that links reach.  Texts without words have
    fingerprint 0 and are linked like any other.  All rows of one document,
    repeats included, share its group.  Without ``by_id`` only the texts count:
    different texts under one id, or without an id, stay apart, and the
    component is the smallest fingerprint.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the bit fields find pairs of up to two differing bits")
    prints = stored(keyed_texts(docs, doc_id, text).mapInArrow(
        _fingerprints(shingle), "doc_key long, text_key long, fingerprint long"), "fingerprints")
    heads = stored(prints.groupBy("fingerprint").agg(F.min("doc_key" if by_id else "fingerprint").alias("node")), "fingerprint-heads")
    fields = [((1 << hi) - (1 << lo)) for lo, hi in ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))]
    masks = [int(np.uint64(sum(three)).view(np.int64)) for three in combinations(fields, 3)]
    buckets = heads.select("fingerprint", "node", F.posexplode(F.array(*map(F.lit, masks))).alias("table", "mask")) \
        .withColumn("field", F.col("fingerprint").bitwiseAND(F.col("mask"))).drop("mask")
    links = (buckets.repartition(partitions(docs), "table", "field")
             .sortWithinPartitions("table", "field", "fingerprint").mapInArrow(_links(radius), "a long, b long"))
    # One document can head several fingerprints when its id repeats with other texts.
    heads = heads.join(components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(heads, "fingerprint").select(*KEYS, "fingerprint", "component")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-equal texts, unchanged: the smallest id's, and one of its exact repeats."""
    groups = simhash_groups(docs, shingle, radius, doc_id, text, by_id=False)
    first = groups.groupBy("component").agg(F.min(F.struct(*KEYS)).alias("first")).select("first.*")
    return (with_edits(docs, first.withColumn("stays", F.lit(True)), doc_id, text).where("_edit_stays")
            .dropDuplicates([f"_edit_{key}" for key in KEYS]).select(*docs.columns))
