"""Remove passages of many words that a document with a smaller id holds.

Consecutive word windows that share a minimiser travel as one packed string to
its bucket.  There the windows of strings that share a minimiser are sorted
exactly: ranks of single words are doubled up to the window's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import keyed_texts, with_edits
from statpanel.llm.shared_windows import RUN, covered, mixed, repeated_windows, sliding_min


def _cut(width: int, gram: int):
    def runs(body: bytes) -> tuple[np.ndarray, list[bytes]]:
        words = body.split()
        n = len(words) - width + 1
        if n < 1:
            return np.empty(0, RUN), []
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        grams = hashes[:len(words) - gram + 1]
        for i in range(1, gram):
            grams = mixed(grams) + hashes[i:i + len(grams)]
        least = sliding_min(mixed(grams), width - gram + 1)
        edges = np.flatnonzero(np.r_[True, least[1:] != least[:-1], True])
        found = np.zeros(len(edges) - 1, RUN)
        found["key"], found["start"], found["count"] = mixed(least[edges[:-1]]) >> np.uint64(32), edges[:-1], np.diff(edges)
        strings = [b" ".join(words[a:b + width - 1]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        found["size"] = list(map(len, strings))
        return found, strings
    return runs


def _sorted_windows(width: int):
    def classes(strings: list[bytes], counts: np.ndarray) -> np.ndarray:
        words = b" ".join(strings).split(b" ")
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        rank, done = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), 1
        while done < width:
            step = min(done, width - done)
            pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
            rank, done = np.unique(pairs, return_inverse=True)[1], done + step
        lengths = counts + width - 1
        start = np.cumsum(lengths) - lengths
        return rank[np.repeat(start - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
    return classes


def repeated_passages(docs: DataFrame, width: int = 50, gram: int = 4, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_key, text_key, spans) of windows of ``width`` words that start in a smaller document too.

    Words are runs of anything but ASCII white space; null and empty texts have none.
    """
    return repeated_windows(keyed_texts(docs, doc_id, text), _cut(width, gram), _sorted_windows(width), False)


def kept_words(body: bytes, spans: list[dict] | None, width: int) -> tuple[int, list[bytes]]:
    """A text's number of words and those outside repeated windows."""
    words = body.split()
    if not spans:
        return len(words), words
    return len(words), [words[i] for i in np.flatnonzero(~covered(spans, len(words), width))]


def remove_repeated_passages(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed; in changed texts one space joins the words."""
    def kept(body: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([b if s is None else b" ".join(kept_words(b.encode(), s, width)[1]).decode()
                         for b, s in zip(body.to_pylist(), spans.to_pylist())], pa.string())

    edits = repeated_passages(docs, width, doc_id=doc_id, text=text)
    return (with_edits(docs, edits, doc_id, text)
            .withColumn(text, F.arrow_udf(kept, "string")(F.col(text), F.col("_edit_spans")))
            .select(*docs.columns))
