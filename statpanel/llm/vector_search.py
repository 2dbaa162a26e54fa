"""Approximate nearest neighbours by cosine: one small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard holds a hierarchical
navigable small-world graph as flat arrays: for every layer its members and a
fixed-width table of neighbours.  Searches run for a block of queries at once,
one step of the beam, which opens a few nodes, at a time.  Shard results carry exact cosines and are
merged per query.  Equal vectors share one node, so a vector that many rows
repeat does not fill its neighbours' lists.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.llm.common import stored

LINKS = 16
OPENED = 4  #: nodes whose neighbours a search looks at in one step; times a list's length it must stay below 256
SPREAD = 4  #: partitions for each group of heavy work, so that few groups meet in one task
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def beam(units: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
         width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that each query reaches, nearest first, and their cosines."""
    n = len(queries)
    ids, near = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
    done, seen = np.ones((n, width), bool), np.zeros((n, len(units)), np.uint8)
    for column in entries.T:
        fresh = seen[np.arange(n), column] == 0
        slot = (ids >= 0).sum(1) % width
        at = np.flatnonzero(fresh)
        ids[at, slot[at]] = column[at]
        near[at, slot[at]] = np.einsum("ij,ij->i", queries[at], units[column[at]])
        done[at, slot[at]] = False
        seen[at, column[at]] = 1
    active, opened = np.arange(n), min(OPENED, width)
    while len(active):
        waiting = np.where(done[active], -np.inf, near[active])
        best = np.argpartition(-waiting, opened - 1, axis=1)[:, :opened]
        open_ = np.take_along_axis(waiting, best, 1) > -np.inf
        go = open_.any(1)
        active, best, open_ = active[go], best[go], open_[go]
        if not len(active):
            break
        done[active[:, None], best] = True
        around = np.where(open_[:, :, None], links[ids[active[:, None], best]], -1).reshape(len(active), -1)
        row, column = np.nonzero((around >= 0) & (seen[active[:, None], around] == 0))
        node = around[row, column]
        seen[active[row], node] = column + 1
        once = seen[active[row], node] == column + 1  # a node may be in several of the lists
        row, column, node = row[once], column[once], node[once]
        # The new nodes of each query, moved to the left.
        place = np.arange(len(row)) - np.searchsorted(row, row)
        shape = (len(active), int(place.max()) + 1 if len(row) else 0)
        fresh, cosines = np.full(shape, -1), np.full(shape, -np.inf, np.float32)
        fresh[row, place] = node
        cosines[row, place] = np.einsum("ij,ij->i", queries[active[row]], units[node])
        all_near = np.concatenate([near[active], cosines], 1)
        top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(all_near, top, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], fresh], 1), top, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], fresh < 0], 1), top, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def spread_out(units: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, nearest first, those nearer to it than to any chosen before."""
    between = units[ids] @ units[ids].transpose(0, 2, 1)
    chosen, closest = np.zeros(ids.shape, bool), np.full(ids.shape, -np.inf, np.float32)
    for k in range(ids.shape[1]):
        take = (ids[:, k] >= 0) & (near[:, k] > closest[:, k]) & (chosen.sum(1) < most)
        chosen[:, k] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, k]), closest)
    return chosen


def layer_links(units: np.ndarray, members: np.ndarray, most: int, width: int, block: int = 256) -> np.ndarray:
    """The neighbour table of one layer; its rows are filled for ``members`` only."""
    links, near = np.full((len(units), most), -1), np.full((len(units), most), -np.inf, np.float32)
    begin = 0
    while begin < len(members):
        new = members[begin:begin + min(block, max(begin, 32))]
        queries, width_now = units[new], min(width, begin + len(new))
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        ids, cosines = np.broadcast_to(new, among.shape), among
        if begin:
            entries = np.broadcast_to(members[np.linspace(0, begin - 1, 4).astype(int)], (len(new), 4))
            found, found_near = beam(units, links, queries, entries, width)
            ids, cosines = np.concatenate([found, ids], 1), np.concatenate([found_near, cosines], 1)
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :width_now]
        ids, cosines = np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1)
        ids = np.where(cosines > -np.inf, ids, -1)
        row, column = np.nonzero(spread_out(units, ids, cosines, most // 2))
        a, b, c = new[row], ids[row, column], cosines[row, column]
        # Both directions join the lists that are there; the nearest stay.
        touched = np.unique(np.concatenate([a, b]))
        old_row, old_column = np.nonzero(links[touched] >= 0)
        node = np.concatenate([a, b, touched[old_row]])
        other = np.concatenate([b, a, links[touched][old_row, old_column]])
        value = np.concatenate([c, c, near[touched][old_row, old_column]])
        _, once = np.unique(node * len(units) + other, return_index=True)
        once = once[np.lexsort((-value[once], node[once]))]
        node, other, value = node[once], other[once], value[once]
        rank = np.arange(len(node)) - np.searchsorted(node, node)
        stay = rank < most
        links[touched], near[touched] = -1, -np.inf
        links[node[stay], rank[stay]], near[node[stay], rank[stay]] = other[stay], value[stay]
        begin += len(new)
    return links


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _graph(width: int):
    def build(rows: pa.Table) -> pa.Table:
        size, shard = rows["size"][0].as_py(), rows["shard"][0].as_py()
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], _matrix(rows["vector"], size)[order]
        _, first, node = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        nodes = vectors[first]
        units = (nodes / np.linalg.norm(nodes, axis=1, keepdims=True)).astype(np.float32)
        rng = np.random.default_rng(7)
        height = (-np.log(1 - rng.random(len(nodes))) / math.log(LINKS)).astype(int)
        parts = {"ids": ids, "node": node.reshape(-1), "vectors": nodes, "layers": np.array([height.max() + 1])}
        for level in range(height.max() + 1):
            members = np.flatnonzero(height >= level)
            table = layer_links(units, rng.permutation(members), LINKS * (1 if level else 2), width)
            parts[f"members{level}"], parts[f"links{level}"] = members, table[members].astype(np.int32)
        file = io.BytesIO()
        np.savez(file, **parts)
        return pa.table({"size": [size], "shard": [shard], "graph": [file.getvalue()]},
                        pa.schema([("size", pa.int32()), ("shard", pa.int64()), ("graph", pa.binary())]))
    return build


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector, size) without vectors that are null, all zero, or hold nulls, NaN or infinities.
    Rows that repeat count once."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).distinct().withColumn("size", F.size(v)))


def build_index(vectors: DataFrame, shard_rows: int = 8192, width: int = 64) -> DataFrame:
    """(size, shard, graph): graphs over all rows of ``usable_vectors``.

    Vectors of different lengths lie in different shards and are never compared.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    dealt = dealt.repartition(SPREAD * shards, "size", "shard")  # a given number is not merged, however small the rows
    return stored(dealt.groupBy("size", "shard").applyInArrow(_graph(width), "size int, shard long, graph binary"),
                  "vector-index")


def _search(k: int, width: int):
    def nearest(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not queries.num_rows or not index.num_rows:
            return FOUND.empty_table()
        part = np.load(io.BytesIO(index["graph"][0].as_py()))
        ids, nodes = part["ids"], part["vectors"]
        own, vectors = queries["vec_id"].to_numpy(), _matrix(queries["vector"], nodes.shape[1])
        norms = np.linalg.norm(nodes, axis=1)
        units = (nodes / norms[:, None]).astype(np.float32)
        lengths = np.linalg.norm(vectors, axis=1)
        wanted = (vectors / lengths[:, None]).astype(np.float32)
        entries = None
        for level in range(int(part["layers"][0]) - 1, -1, -1):
            members = part[f"members{level}"]
            links = np.full((len(nodes), part[f"links{level}"].shape[1]), -1)
            links[members] = part[f"links{level}"]
            if entries is None:
                entries = np.broadcast_to(members[:8], (len(own), len(members[:8])))
            reach = width if level == 0 else 4
            found, _ = beam(units, links, wanted, entries, reach)
            entries = np.where(found >= 0, found, found[:, :1])
        member = np.argsort(part["node"], kind="stable")  # rows of each node by id
        start = np.searchsorted(part["node"][member], np.arange(len(nodes) + 1))
        row, column = np.nonzero(found >= 0)
        node = found[row, column]
        score = (vectors[row] * nodes[node]).sum(1) / (lengths[row] * norms[node])
        copies = np.minimum(start[node + 1] - start[node], k + 1)
        each = np.repeat(np.arange(len(node)), copies)
        inside = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
        vec, query, score = ids[member[start[node[each]] + inside]], row[each], score[each]
        other = vec != own[query]
        vec, query, score = vec[other], query[other], score[other]
        order = np.lexsort((-score, vec, query))  # an id's nearest vector stands for it
        once = order[np.r_[True, np.diff(vec[order]) != 0] | np.r_[True, np.diff(query[order]) != 0]] if len(order) else order
        vec, query, score = vec[once], query[once], score[once]
        order = np.lexsort((vec, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < k]
        return pa.table({"query_id": own[query[order]], "vec_id": vec[order], "score": score[order]}, FOUND)
    return nearest


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int = 5, width: int = 128,
                    block_rows: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest rows but itself.

    Nearest first, ties to the smaller id; fewer rows where there are fewer
    candidates.  Rows that share an id are one candidate and one query, by
    their nearest vectors.  Every block of queries meets every shard once.
    """
    blocks = max(1, math.ceil(queries.count() / block_rows))
    shards = index.agg(F.max("shard")).first()[0]
    asked = queries.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)),
                                 "shard": F.explode(F.sequence(F.lit(0), F.lit(shards or 0)).cast("array<long>"))})
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    keys = ["size", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        _search(k, width), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
