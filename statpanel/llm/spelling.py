"""Group the spelling variants of a corpus: words one edit apart.

Two words differ by one inserted, deleted or replaced code point exactly when
their common prefix and common suffix together reach the longer length minus
one.  So one of the two covers at least half of that length, and only words
that share such a half are compared: as padded code-point matrices, block
against block.  Groups that outgrow a block are dealt to one tile per pair of
blocks, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import partitions, stored

#: Letters of the Latin-1 alphabets, with the two signs between them.
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TILE = ["side", "longest", "shared", "first", "second"]
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def word_runs(docs: DataFrame, min_chars: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word): every run of letters of at least ``min_chars`` code points,
    with A to Z in lower case.  Null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    run = F.col("word")
    plain = F.octet_length(run) == F.length(run)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")) \
        .withColumn("word", F.when(plain, F.lower(run)).otherwise(F.translate(run, UPPER, LOWER)))


def frequent_words(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the column ``word``, without null, short and rare words."""
    return occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_count)


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words as rows padded at the right, as rows padded at the left, and their lengths."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    if len(flat) and flat.max() < 256:
        flat = flat.astype(np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words))
    row = np.repeat(np.arange(len(words)), size)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    left, right = (np.zeros((len(words), int(size.max(initial=0))), flat.dtype) for _ in range(2))
    left[row, column] = flat
    right[row, column + (right.shape[1] - size)[row]] = flat
    return left, right, size


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns every row of ``a`` has in common with every row of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):
        same &= x[:, None] == y
        if not same.any():
            break
        length += same
    return length


def one_edit_apart(a: tuple, b: tuple, longest: int, by_suffix: bool) -> np.ndarray:
    """Which words of ``a`` and ``b``, given as ``code_points``, are one edit apart,
    the longer one has ``longest`` code points, and they share the half that is asked for.

    A pair that shares both halves belongs to the prefix.
    """
    size = np.maximum.outer(a[2], b[2])
    least = np.minimum.outer(a[2], b[2])
    prefix = np.minimum(common_length(a[0], b[0]), least)
    suffix = np.minimum(common_length(a[1][:, ::-1], b[1][:, ::-1]), least)
    half = longest // 2
    asked = (suffix >= half) & (prefix < half) if by_suffix else prefix >= half
    return (size == longest) & asked & (prefix + suffix >= size - 1) & (prefix < size)


def _near_rows(words: list[str], n: np.ndarray, near: np.ndarray, others: list[str], other_n: np.ndarray) -> pa.RecordBatch:
    """Per word its number of near words and the first of them; ``others`` have the best form first."""
    count = near.sum(1)
    row = np.flatnonzero(count)
    best = near[row].argmax(1)
    return pa.RecordBatch.from_arrays([pa.array([words[i] for i in row], pa.string()), pa.array(count[row], pa.int64()),
                                       pa.array(other_n[best], pa.int64()), pa.array([others[i] for i in best], pa.string())],
                                      schema=FOUND)


def _tiles(block: int):
    """Compare the words of each tile; rows come sorted by tile."""
    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        side, longest, first, second = (rows[c][0].as_py() for c in ("side", "longest", "first", "second"))
        words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
        order = np.lexsort((words, -n))
        words, n, own = words[order], n[order], rows["block"].to_numpy()[order]
        parts = [np.flatnonzero(own == first), np.flatnonzero(own == second)] if first != second else [np.arange(len(n))]
        known = [code_points(words[p].tolist()) for p in parts]
        step = max(1, (1 << 22) // max(1, len(parts[-1])))
        lists = [(words[p].tolist(), n[p]) for p in parts]
        near = np.concatenate([one_edit_apart(tuple(x[i:i + step] for x in known[0]), known[-1], longest, side == 1)
                               for i in range(0, len(parts[0]), step)] or [np.zeros((0, len(parts[-1])), bool)])
        yield _near_rows(*lists[0], near, *lists[-1])
        if first != second:
            yield _near_rows(*lists[1], near.T, *lists[0])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small groups of one side and length are compared together, up to a few hundred words at a time.
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            cuts = tile_cuts(waiting)
            for a, b in zip(cuts[:-2], cuts[1:-1]):
                yield from compared(waiting.slice(a, b - a))
            waiting = waiting.slice(cuts[-2]).combine_chunks() if len(cuts) > 1 else None
        if waiting is not None and waiting.num_rows:
            yield from compared(waiting)
    return rows


def tile_cuts(rows: pa.Table, together: int = 256) -> list[int]:
    """Where one comparison ends and the next begins: never inside a tile, always
    where the side, the length or the pair of blocks changes."""
    kind = np.stack([rows[c].to_numpy() for c in ("side", "longest", "first", "second")], 1)
    shared = rows["shared"].to_numpy()
    new_kind = np.any(kind[1:] != kind[:-1], axis=1)
    starts = np.flatnonzero(np.r_[True, new_kind | (shared[1:] != shared[:-1])]) if len(shared) else np.array([], int)
    must = np.r_[True, new_kind]
    cuts = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(shared)]):
        if not cuts or must[start] or end - cuts[-1] > together:
            cuts.append(start)
    return [*cuts, len(shared)]


def near_words(words: DataFrame, block: int = 4096) -> DataFrame:
    """(word, n_near, form_n, form): for words with near words, how many there are
    and the most frequent one, ties to the smaller in code-point order.

    ``words`` has distinct words with their counts ``n``.
    """
    size = F.length("word")
    halves = [F.struct(F.lit(side).alias("side"), longest.alias("longest"),
                       F.xxhash64(F.left("word", half) if side == 0 else F.right("word", half)).alias("shared"))
              for longest in (size, size + 1) for half in [F.floor(longest / 2).cast("int")] for side in (0, 1)]
    group = ["side", "longest", "shared"]
    dealt = stored(words.select("word", "n", F.explode(F.array(*halves)).alias("half")).select("word", "n", "half.*"), "halves")
    sizes = dealt.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"),
                                      F.max(F.length("word")).alias("reached"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    # A group whose words all miss the longer length has its pairs elsewhere.
    spread = (dealt.join(sizes.where(F.col("reached") == F.col("longest")), group).withColumn("block", own)
              .withColumn("tile", F.explode(tiles)).select("word", "n", "block", *group, "tile.*"))
    found = (spread.repartition(partitions(words), *TILE).sortWithinPartitions("side", "longest", "first", "second", "shared")
             .mapInArrow(_tiles(block), "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct(-F.col("form_n"), F.col("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", (-F.col("best.col1")).alias("form_n"), F.col("best.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form): where following the forms ends.

    Every round doubles the steps taken.  A form is several times as frequent
    as its word, so chains are short and never closed.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(onward, "root", "left"), "forms")
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return reached


def spelling_forms(words: DataFrame, times: float = 5, block: int = 4096) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with counts ``n``.

    ``form`` is the most frequent near word if it is at least ``times`` as
    frequent as the word, else null; ``root`` is the last form reached from the
    word, or the word itself.  An empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("a form has to be more frequent than its word")
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, block)
    frequent = F.col("form_n") >= times * F.col("n")
    chosen = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(chosen.where(F.col("form").isNotNull()))
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
