"""Drop lines that many documents share, keeping each in one document.

Hashes of normalised lines are range-partitioned together with the document,
and sorted within partitions, so each line's rows stream past with its last
document first.  A line that a large share of all documents holds spreads over
several partitions: only the first and last line of a partition can continue
in a neighbour, and those few are settled by a broadcast summary.  The result
is a compressed bitmap of kept lines for each document that loses any, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import (KEYS, arrow_batch, keyed_texts, partitions, sliced, stored,
                                    with_edits)

BLANKS = b" \t\n\v\f\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LINES = pa.schema([("line", pa.binary()), ("doc_key", pa.int64()), ("text_key", pa.int64()),
                   ("places", pa.list_(pa.int32())), ("n_lines", pa.int32())])
LINES_DDL = "line binary, doc_key long, text_key long, places array<int>, n_lines int"
MARKED = pa.schema([*LINES, ("open", pa.bool_()), ("new_doc", pa.int32())])


def _code_points(raw: bytes) -> int:
    return len(raw) if raw.isascii() else len(raw.decode("utf-8", "replace"))


def _line_rows(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            out = []
            for doc, text, body in zip(*(c.to_pylist() for c in batch.columns)):
                lines, places = body.split(b"\n"), {}
                for i, line in enumerate(lines):
                    if len(line) >= min_chars:
                        key = line.strip(BLANKS)
                        if len(key) >= min_chars and _code_points(key) >= min_chars:
                            places.setdefault(xxhash.xxh3_128_digest(key.translate(LOWER)), []).append(i)
                out += [(line, doc, text, at, len(lines)) for line, at in places.items()]
            yield arrow_batch(LINES, **dict(zip(LINES.names, zip(*out) if out else [[]] * 5)))
    return rows


def _shared(min_docs: int):
    """Marks the rows to drop; rows of a partition's first and last line stay open."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def marked(rows: list, is_open: bool) -> pa.RecordBatch:
            new = [int(i == 0 or r[:2] != rows[i - 1][:2]) for i, r in enumerate(rows)]
            return arrow_batch(MARKED, **dict(zip(LINES.names, zip(*rows))), open=[is_open] * len(rows), new_doc=new)

        first, held, drops = True, [], []
        for _, run in groupby(stream(), itemgetter(0)):
            if held and first:
                yield marked(held, True)
                first = False
            elif held:
                last_doc = held[0][1]
                rest = [r for r in held if r[1] != last_doc]
                if len({r[1] for r in rest}) + 1 >= min_docs:
                    drops += rest
            if len(drops) > 10_000:
                yield marked(drops, False)
                drops = []
            held = list(run)
        if drops:
            yield marked(drops, False)
        if held:
            yield marked(held, True)
    return settle


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("keep", pa.binary())])
    for batch in batches:
        doc, text, n_lines, places = (c.to_pylist() for c in batch.columns)
        keep = []
        for n, lists in zip(n_lines, places):
            bits = np.ones(n, np.uint8)
            for at in lists:
                bits[at] = 0
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield arrow_batch(schema, doc_key=doc, text_key=text, keep=keep)


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_key, text_key, keep) for every document that loses lines.

    A line's key is the line stripped of ASCII white space at both ends with
    A-Z lower-cased.  Keys of ``min_chars`` code points or more that
    ``min_docs`` documents hold are kept only in the one with the largest id,
    with all their repeats there.  Null and empty texts have one empty line.
    """
    lines = stored(keyed_texts(docs, doc_id, text).mapInArrow(_line_rows(min_chars), LINES_DDL), "lines")
    order = ["line", F.desc("doc_key")]
    marked = stored(lines.repartitionByRange(partitions(docs), *order).sortWithinPartitions(*order)
                    .mapInArrow(_shared(min_docs), LINES_DDL + ", open boolean, new_doc int"), "shared-lines")
    held = marked.where("open")
    # At most two lines of each partition are open, and a document's rows for a line share a partition.
    totals = F.broadcast(held.groupBy("line").agg(F.sum("new_doc").alias("n_docs"),
                                                  F.max("doc_key").alias("last_doc")))
    drops = marked.where("not open").unionByName(
        held.join(totals, "line").where(f"n_docs >= {int(min_docs)} and doc_key < last_doc")
        .select(*marked.columns))
    return (drops.groupBy(*KEYS).agg(F.first("n_lines").alias("n_lines"), F.collect_list("places").alias("places"))
            .mapInArrow(_bitmaps, "doc_key long, text_key long, keep binary"))


def kept_lines(body: bytes, keep: bytes | None) -> tuple[int, list[bytes]]:
    """A text's number of lines and those that its bitmap keeps."""
    lines = body.split(b"\n")
    if keep is None:
        return len(lines), lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return len(lines), [lines[i] for i in np.flatnonzero(bits)]


def _kept_text(body: pa.Array, keep: pa.Array) -> pa.Array:
    return pa.array([b if k is None else b"\n".join(kept_lines(b.encode(), k)[1]).decode()
                     for b, k in zip(body.to_pylist(), keep.to_pylist())], pa.string())


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines dropped from its texts; all rows and columns stay."""
    edits = shared_line_bitmaps(docs, min_chars, min_docs, doc_id, text)
    return (with_edits(docs, edits, doc_id, text)
            .withColumn(text, F.arrow_udf(_kept_text, "string")(F.col(text), F.col("_edit_keep")))
            .select(*docs.columns))
