"""Text quality by a vote of the nearest labelled texts.

Whole texts become counts of neighbouring byte pairs, hashed to a fixed
number of columns, and of words that repeat the word before.  Weighted by rarity and projected onto the leading singular
vectors of a bounded labelled sample, they are latent-semantic vectors.  The
labelled vectors are broadcast; documents are compared with all of them in
blocks, and the most similar ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import arrow_batch, id_key, keyed_texts, sliced

COLUMNS = 2048 + 1  # the last one stands for words that repeat the word before
PIECE = 1 << 20
#: A byte pair's column, by multiplicative hashing.
PAIR_COLUMN = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int16)


class Neighbours(NamedTuple):
    """What a fit leaves: column weights and directions, and the labelled vectors."""
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def pair_rates(body: bytes) -> np.ndarray:
    """Square roots of the shares of the text's byte pairs in each column, and
    of its words that repeat the word before."""
    counts = np.zeros(COLUMNS, np.int64)
    for start in range(0, len(body), PIECE):
        part = np.frombuffer(body, np.uint8, min(PIECE + 1, len(body) - start), start).astype(np.uint16)
        counts += np.bincount(PAIR_COLUMN[part[:-1] << 8 | part[1:]], minlength=COLUMNS)
    rates = counts / max(counts.sum(), 1)
    words = body.split()
    rates[-1] = sum(map(eq, words, islice(words, 1, None))) / max(len(words), 1)
    return np.sqrt(rates).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _rate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_key", pa.int64()), ("label", pa.float64()), ("rates", pa.binary())])
    for batch in sliced(batches):
        yield arrow_batch(schema, doc_key=batch["doc_key"], label=batch["label"],
                          rates=[pair_rates(b).tobytes() for b in batch["body"].to_pylist()])


def fit_neighbours(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = 4096, dimensions: int = 64,
                   doc_id: str = "doc_id", text: str = "text") -> Neighbours:
    """Learn from at most ``most_rows`` labelled documents, spread evenly by a hash of the id.

    Null labels are left out; an id that is labelled twice counts with its mean label.
    Without any labelled document the model scores every text 0.5.
    """
    sample = (labels.where(F.col(label).isNotNull()).groupBy(id_key(F.col(doc_id)).alias("doc_key"))
              .agg(F.avg(label).alias("label")).orderBy(F.xxhash64("doc_key"), "doc_key").limit(most_rows))
    rows = (keyed_texts(docs, doc_id, text).join(F.broadcast(sample), "doc_key")
            .select("doc_key", "label", "body").mapInArrow(_rate_rows, "doc_key long, label double, rates binary")
            .limit(2 * most_rows).toPandas().drop_duplicates("doc_key").sort_values("doc_key"))
    if rows.empty:
        nothing = np.zeros((0, dimensions), np.float32)
        return Neighbours(np.zeros(COLUMNS, np.float32), np.zeros((COLUMNS, dimensions), np.float32), nothing,
                          nothing[:, 0])
    rates = np.frombuffer(b"".join(rows["rates"]), np.float32).reshape(-1, COLUMNS)
    weights = np.log((1 + len(rates)) / (1 + (rates > 0).sum(0))).astype(np.float32) + 1
    values, vectors = np.linalg.eigh((unit := _unit(rates * weights)).T @ unit)
    directions = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], np.float32)
    return Neighbours(weights, directions, _unit(unit @ directions), rows["label"].to_numpy(np.float32))


def vote(model: Neighbours, rates: np.ndarray, voters: int) -> np.ndarray:
    """Similarity-weighted mean label of each row's nearest labelled vectors;
    the mean of all labels for a row without any content.

    Vectors exactly as near as the last voter vote too, so ties need no order.
    """
    if not len(model.labels):
        return np.full(len(rates), 0.5)
    near = _unit(_unit(rates * model.weights) @ model.directions) @ model.vectors.T
    k = min(voters, near.shape[1])
    last = np.partition(near, -k, axis=1)[:, -k:].min(1, keepdims=True)
    weight = np.where(near >= last, np.maximum(near, 0), 0)
    total = weight.sum(1, dtype=np.float64)
    return np.where(total > 0, weight @ model.labels / np.maximum(total, 1e-12), model.labels.mean())


def _scores(model, voters: int, block: int = 512):
    schema = pa.schema([("doc_key", pa.int64()), ("score", pa.float64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                rates = np.stack([pair_rates(b) for b in part["body"].to_pylist()])
                yield arrow_batch(schema, doc_key=part["doc_key"],
                                  score=np.clip(vote(Neighbours(*model.value), rates, voters), 0, 1))
    return rows


def neighbour_scores(docs: DataFrame, model: Neighbours, voters: int = 15, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(doc_key, score) for every row: the share of the vote for label 1.

    Null and empty texts get the sample's mean label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return keyed_texts(docs, doc_id, text).mapInArrow(_scores(shared, voters), "doc_key long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
