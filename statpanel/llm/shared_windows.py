"""Find windows that occur before, by sending runs of windows to buckets.

A window's minimiser is the least hash of the short grams inside it, so equal
windows have equal minimisers.  Consecutive windows with one minimiser are cut
out as one string and travel to the minimiser's bucket.  Equal strings of one
batch travel once: the later ones are settled before the shuffle, so a passage
that a large share of all documents holds costs one string a batch.  Inside a
bucket only strings that share their minimiser can share a window; how those
are compared is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import KEYS, arrow_batch, partitions, sliced

#: An occurrence of a run: minimiser, number of its document, first window, windows, bytes, and whether windows may repeat inside.
RUN = np.dtype([("key", "<u4"), ("doc", "<i4"), ("start", "<i4"), ("count", "<i4"), ("size", "<i4"), ("loops", "?")])
BLOCK = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("runs", pa.binary()), ("texts", pa.binary()),
                   ("size", pa.int64())])
SPANS = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def joined_runs(parts: list[np.ndarray]) -> np.ndarray:
    """RUN rows end to end; joining their bytes is much faster than ``concatenate``
    for many short parts."""
    return parts[0] if len(parts) == 1 else np.frombuffer(bytearray().join(parts), RUN)


def _blocks(cut: Callable, buckets: int, within_doc: bool):
    """``cut(body)`` gives the RUN rows of one text, without ``doc``, and their strings."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            # One of each row's exact repeats stands for all: spans go back by these keys, and a text is not before itself.
            docs, order = np.unique(np.stack([batch[c].to_numpy() for c in KEYS], 1), axis=0, return_index=True)
            bodies = batch["body"].take(pa.array(order)).to_pylist()
            found, strings = [], []
            for i, body in enumerate(bodies):
                runs, parts = cut(body)
                runs["doc"] = i
                found.append(runs)
                strings += parts
            runs, first = joined_runs(found), {}
            if not len(runs):
                continue
            earlier = np.fromiter((first.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))
            same = earlier < np.arange(len(runs))
            if not within_doc:
                same &= docs[runs["doc"], 0] > docs[runs["doc"][earlier], 0]
            runs["size"][same] = 0  # settled: all its windows occur before
            bucket = np.where(same, runs["doc"], runs["key"] >> np.uint32(3)) % buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0, True])
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                chosen = order[a:b]
                part, text = runs[chosen], b"".join(strings[i] for i in chosen[~same[chosen]])
                used, part["doc"] = np.unique(part["doc"], return_inverse=True)
                # Columns of one field each compress better than rows.
                columns = b"".join(part[name].tobytes() for name in RUN.names)
                out.append((int(bucket[order[a]]), docs[used].tobytes(), _squeezed(columns), _squeezed(text), len(text)))
            yield arrow_batch(BLOCK, **dict(zip(BLOCK.names, zip(*out))))
    return rows


def _squeezed(raw: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True) if raw else b""


def _opened(docs: bytes, runs: bytes, texts: bytes, size: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    raw = pa.CompressedInputStream(pa.BufferReader(runs), "zstd").read()
    rows, at = np.empty(len(raw) // RUN.itemsize, RUN), 0
    for name in RUN.names:
        rows[name] = np.frombuffer(raw, RUN[name], len(rows), at)
        at += RUN[name].itemsize * len(rows)
    text = pa.decompress(texts, size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(docs, np.int64).reshape(-1, 2), rows, text


def _span_rows(docs: np.ndarray, runs: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return arrow_batch(SPANS, doc_key=docs[runs["doc"], 0], text_key=docs[runs["doc"], 1], start=start, count=count)


def _repeats(classes: Callable, within_doc: bool, most_bytes: int):
    """``classes(strings, counts)`` numbers all windows of the strings, equal ones alike."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_docs, all_runs, texts, n_docs = [], [], [], 0
        for batch in batches:
            for _, *block in zip(*(c.to_pylist() for c in batch.columns)):
                docs, runs, text = _opened(*block)
                done = runs["size"] == 0
                if done.any():
                    yield _span_rows(docs, runs[done], runs["start"][done], runs["count"][done])
                runs = runs[~done]
                runs["doc"] += n_docs
                n_docs += len(docs)
                all_docs.append(docs)
                all_runs.append(runs)
                texts.append(text)
        if not all_runs or not sum(map(len, all_runs)):
            return
        docs, runs = np.concatenate(all_docs), np.concatenate(all_runs)
        block = np.repeat(np.arange(len(all_runs)), [len(r) for r in all_runs])
        ends = np.concatenate([np.cumsum(r["size"], dtype=np.int64) for r in all_runs])
        # By minimiser, then in the order that decides which occurrence is first.
        order = np.lexsort((runs["start"], docs[runs["doc"], 1], docs[runs["doc"], 0], runs["key"]))
        edges = np.flatnonzero(np.r_[True, np.diff(runs["key"][order].astype(np.int64)) != 0, True])
        group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        needed = (np.diff(edges)[group] > 1) | runs["loops"][order]
        order, group = order[needed], group[needed]
        size = np.cumsum(runs["size"][order], dtype=np.int64)
        begin = 0
        while begin < len(order):  # whole groups of a bounded number of bytes at a time
            last = group[min(np.searchsorted(size, (size[begin - 1] if begin else 0) + most_bytes), len(order) - 1)]
            end = int(np.searchsorted(group, last, "right"))
            part = order[begin:end]
            strings = [texts[b][e - s:e] for b, e, s in
                       zip(block[part].tolist(), ends[part].tolist(), runs["size"][part].tolist())]
            yield from _compared(docs, runs[part], group[begin:end], strings)
            begin = end

    def _compared(docs, runs, group, strings):
        first = {}
        same = np.fromiter((first.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))
        ids = docs[runs["doc"]]
        _, number = np.unique(ids if within_doc else ids[:, :1], axis=0, return_inverse=True)
        place = number.reshape(-1).astype(np.int64) << 32
        if within_doc:
            place += runs["start"]
        heads = np.flatnonzero(same == np.arange(len(same)))
        alone = np.bincount(group[heads] - group[0])[group[heads] - group[0]] == 1
        simple = np.zeros(len(same), bool)
        simple[heads[alone & ~runs["loops"][heads]]] = True
        # Groups of one distinct string: every later occurrence repeats the first as a whole.
        whole = simple[same] & (place[same] < place)
        if whole.any():
            yield _span_rows(docs, runs[whole], runs["start"][whole], runs["count"][whole])
        heads = heads[~simple[heads]]
        if not len(heads):
            return
        counts = runs["count"][heads].astype(np.int64)
        found = classes([strings[i] for i in heads], counts)
        offset = np.cumsum(counts) - counts
        inside = np.arange(counts.sum()) - np.repeat(offset, counts)
        at = np.repeat(place[heads], counts) + (inside if within_doc else 0)
        least = np.full(int(found.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, found, at)
        before = least[found]
        where = np.full(len(same), -1)
        where[heads] = np.arange(len(heads))
        start, count, chosen = [], [], []
        for i in np.flatnonzero(where[same] >= 0).tolist():
            h = where[same[i]]
            a, n = offset[h], counts[h]
            gone = before[a:a + n] < (place[i] + inside[a:a + n] if within_doc else place[i])
            if gone.all():
                start.append(0), count.append(int(n)), chosen.append(i)
            elif gone.any():
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
                    start.append(a), count.append(b - a), chosen.append(i)
        if chosen:
            yield _span_rows(docs, runs[chosen], runs["start"][chosen] + np.array(start), np.array(count))
    return rows


def repeated_windows(texts: DataFrame, cut: Callable, classes: Callable, within_doc: bool,
                     most_bytes: int = 4 << 20) -> DataFrame:
    """(doc_key, text_key, spans): runs of windows that also start earlier.

    ``texts`` has the columns of ``keyed_texts``.  Earlier means in a smaller
    document, or with ``within_doc`` also at a smaller place of the same one.
    """
    buckets = partitions(texts)
    spans = (texts.mapInArrow(_blocks(cut, buckets, within_doc),
                              "bucket int, docs binary, runs binary, texts binary, size long")
             .repartitionById(buckets, F.col("bucket"))
             .mapInArrow(_repeats(classes, within_doc, most_bytes),
                         "doc_key long, text_key long, start int, count int"))
    return spans.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def covered(spans: list[dict] | None, length: int, width: int) -> np.ndarray:
    """Which of ``length`` units lie in a window of ``width`` units that starts in a span."""
    change = np.zeros(length + 1, np.int32)
    if spans:
        start = np.array([s["start"] for s in spans])
        np.add.at(change, start, 1)
        np.add.at(change, start + np.array([s["count"] for s in spans]) + width - 1, -1)
    return np.cumsum(change[:-1]) > 0
