"""Align the tokens of two tokenizers and count which ids stand for the same text.

Both tokenizers cut the same bytes; where a token of each side ends at the same
byte, the two are linked.  How good a link is depends on how often its id pair
is linked anywhere, so every pair has to be counted over all documents and the
counts have to come back to each document.

The counting works like an external sort.  Each slice of documents spills its
links as one compressed run per digit of the second side's id, ordered by that
id, then by the first side's, then by document.  Tasks merge the runs of one
digit and a bounded number of slices with a heap and count each pair; the
ordered totals give every second-side id its highest count.  A second pass over
the same runs adds the counts up per document and sends one small block per
slice back.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.llm.byte_tokens import ByteCoder, byte_ranks
from statpanel.llm.common import arrow_batch, keyed_texts, partitions, sliced, stored

#: Runs of a slice; the last digits of the second side's ids choose the run.
DIGITS = 32
#: Slices whose runs one task merges.
SLICES_A_TASK = 64
DOCS = [("doc_key", pa.int64()), ("text_key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
SPILL = pa.schema([("slice", pa.int64()), ("digit", pa.int32()), ("size", pa.int64()), ("run", pa.binary()),
                   ("docs", pa.list_(pa.struct(DOCS)))])
SPILL_SQL = """slice long, digit int, size long, run binary, docs array<struct<doc_key: long, text_key: long,
    n_a: long, n_b: long, n_groups: long, groups_sha256: string>>"""
RESULT = pa.schema([*DOCS[:5], ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), DOCS[5]])


class Sides:
    """Both tokenizers, the bytes of every id, and the ids as printed in a group."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = ByteCoder(ranks, {})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (self.a_bytes, self.b_bytes)]
        self.printed = [f"{i}{end}" for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                        for end in ends for i in range(n)]

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both sides' ids of each text with a space before it; none if a side does not give its bytes back."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            wanted = f" {text}".encode()
            a = self.a.encode(f" {text}") if text else []
            whole = text and all(b"".join(map(side.__getitem__, ids)) == wanted for side, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (np.array(a, np.int64), np.array(b, np.int64)) if whole else (np.zeros(0, np.int64),) * 2


def aligned(a: np.ndarray, b: np.ndarray, sides: Sides) -> tuple[np.ndarray, np.ndarray, str]:
    """The linked places in ``a`` and in ``b``, and the groups between links as text."""
    end_a, end_b = np.cumsum(sides.sizes[0][a]), np.cumsum(sides.sizes[1][b])
    _, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[at_a], last_b[at_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(a) + len(b), np.int64)
    n_a, n_b = len(sides.a_bytes), len(sides.b_bytes)
    # Each group shows its first-side ids, then its second-side ids.
    order[np.arange(len(a)) + np.r_[0, at_b + 1][group_a]] = a + n_a * last_a
    order[np.arange(len(b)) + (at_a + 1)[group_b]] = b + 2 * n_a + n_b * last_b
    return at_a, at_b, "".join(map(sides.printed.__getitem__, order.tolist()))[:-1]


def _squeezed(*columns: np.ndarray) -> tuple[int, bytes]:
    raw = b"".join([np.array([len(c) for c in columns], "<i8").tobytes(), *(c.astype("<u4").tobytes() for c in columns)])
    return len(raw), pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def _opened(size: int, run: bytes, count: int) -> list[np.ndarray]:
    raw = pa.decompress(run, size, codec="zstd", asbytes=True)
    lengths = np.frombuffer(raw, "<i8", count)
    return np.split(np.frombuffer(raw, "<u4", offset=8 * count), np.cumsum(lengths)[:-1])


def pair_run(key: np.ndarray, doc: np.ndarray) -> tuple[int, bytes]:
    """A run of links given as pair keys and documents: the distinct pairs in order,
    the links and the documents of each, and per document its number and its links."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new_pair = np.r_[True, key[1:] != key[:-1]]
    record = np.flatnonzero(new_pair | np.r_[True, doc[1:] != doc[:-1]])
    pair = np.flatnonzero(new_pair)
    docs = np.diff(np.r_[np.searchsorted(record, pair), len(record)])
    return _squeezed(key[pair] >> 32, key[pair] & 0xFFFFFFFF, np.diff(np.r_[pair, len(key)]), docs,
                     doc[record], np.diff(np.r_[record, len(key)]))


def _spilled(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, number = Sides(*shared.value), TaskContext.get().partitionId() << 32
        for batch in sliced(batches):
            docs, keys, owners = [], [], []
            ids = sides.tokens([b.decode() for b in batch["body"].to_pylist()])
            for i, (doc, text, (a, b)) in enumerate(zip(batch["doc_key"].to_pylist(), batch["text_key"].to_pylist(), ids)):
                if not len(a):
                    docs.append((doc, text, 0, 0, 0, ""))
                    continue
                at_a, at_b, groups = aligned(a, b, sides)
                docs.append((doc, text, len(a), len(b), len(at_a), hashlib.sha256(groups.encode()).hexdigest()))
                keys.append(b[at_b] << 32 | a[at_a])
                owners.append(np.full(len(at_a), i))
            out = [(number, -1, 0, None, [dict(zip([name for name, _ in DOCS], d)) for d in docs])]
            if keys:
                key, doc = np.concatenate(keys), np.concatenate(owners)
                digit = (key >> 32) % DIGITS
                out += [(number, d, *pair_run(key[digit == d], doc[digit == d]), None) for d in np.unique(digit).tolist()]
            yield arrow_batch(SPILL, **dict(zip(SPILL.names, zip(*out))))
            number += 1
    return rows


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each pair over the runs of a task, in the order of both ids."""
    runs = []
    for batch in batches:
        for size, run in zip(batch["size"].to_pylist(), batch["run"].to_pylist()):
            b, a, links = _opened(size, run, 6)[:3]
            runs.append((b.astype(np.int64) << 32 | a, links.astype(np.int64)))
    pairs = heapq.merge(*(zip(key.tolist(), links.tolist()) for key, links in runs), key=itemgetter(0))
    counted = [(key, sum(n for _, n in same)) for key, same in groupby(pairs, key=itemgetter(0))]
    key, links = np.array(counted, np.int64).reshape(-1, 2).T
    yield arrow_batch(pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]), a=key & 0xFFFFFFFF, b=key >> 32, n=links)


def _returned(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Per slice, the best links and the counts of its documents, added up over the pairs of one digit."""
    schema = pa.schema([("slice", pa.int64()), ("doc", pa.list_(pa.int32())), ("n_best", pa.list_(pa.int64())), ("count_sum", pa.list_(pa.int64()))])
    if not runs.num_rows:
        return schema.empty_table()
    key = totals["b"].to_numpy() << 32 | totals["a"].to_numpy()
    order = np.argsort(key)
    key, n, best = key[order], totals["n"].to_numpy()[order], totals["best"].to_numpy()[order]
    out = []
    for number, size, run in zip(*(runs[c].to_pylist() for c in ("slice", "size", "run"))):
        b, a, _, docs, doc, links = _opened(size, run, 6)
        at = np.repeat(np.searchsorted(key, b.astype(np.int64) << 32 | a), docs)
        order = np.argsort(doc, kind="stable")
        starts = np.flatnonzero(np.diff(doc[order], prepend=-1))
        links = links.astype(np.int64)
        out.append((number, doc[order][starts].astype(np.int32), np.add.reduceat((links * best[at])[order], starts),
                    np.add.reduceat((links * n[at])[order], starts)))
    return pa.table(dict(zip(schema.names, zip(*out))), schema)


def _summed(rows: pa.Table) -> pa.Table:
    """The documents of one slice with what came back to them."""
    docs = pa.concat_arrays([x.values for x in rows["docs"] if x.is_valid])
    best, count = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for doc, n_best, count_sum in zip(*(rows[c] for c in ("doc", "n_best", "count_sum"))):
        if doc.is_valid:
            at = doc.values.to_numpy()
            best[at] += n_best.values.to_numpy()
            count[at] += count_sum.values.to_numpy()
    plain = {name: docs.field(i) for i, (name, _) in enumerate(DOCS)}
    return pa.table({**plain, "n_links": plain["n_groups"], "n_best": best, "count_sum": count}).select(RESULT.names).cast(RESULT)


def aligned_tokens(docs: DataFrame, vocabulary: str, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_key, text_key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    ``vocabulary`` is a byte-level BPE file (side a), ``model`` a SentencePiece
    model (side b).  Texts that are null or empty, or that one side does not
    give back byte by byte, have no tokens.  Rows that repeat count like any others.
    """
    spark = docs.sparkSession
    with open(model, "rb") as file:
        shared = spark.sparkContext.broadcast((byte_ranks(vocabulary)[0], file.read()))
    spill = stored(keyed_texts(docs, doc_id, text).mapInArrow(_spilled(shared), SPILL_SQL), "links")
    slices = max(1, spill.where("digit < 0").count())
    groups = -(-slices // SLICES_A_TASK)
    runs = spill.where("digit >= 0").select("slice", "digit", "size", "run", F.pmod(F.xxhash64("slice"), F.lit(groups)).alias("part"))
    counted = runs.repartition(partitions(docs), "digit", "part").mapInArrow(_merged, "a long, b long, n long")
    highest = F.max("n").over(Window.partitionBy("b"))
    totals = stored(counted.groupBy("b", "a").agg(F.sum("n").alias("n"))
                    .withColumn("best", (F.col("n") == highest).cast("long")), "pairs")
    keys = ["digit", "part"]
    asked = totals.withColumns({"digit": (F.col("b") % DIGITS).cast("int"),
                                "part": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))})
    back = runs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _returned, "slice long, doc array<int>, n_best array<long>, count_sum array<long>")
    rows = spill.where("digit < 0").select("slice", "docs").unionByName(back, allowMissingColumns=True)
    return rows.groupBy("slice").applyInArrow(_summed, """doc_key long, text_key long, n_a long, n_b long, n_groups long,
        n_links long, n_best long, count_sum long, groups_sha256 string""")
