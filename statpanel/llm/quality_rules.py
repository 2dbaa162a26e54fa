"""Quality rules: base limits, then robust multivariate outliers.

One pass over the texts leaves a few counts per document.  Transformed to
rates on a common scale, they are summed into the cells of a fixed grid, so a
language and source of any size reaches its estimate as a bounded number of
weighted cells with exact moments.  Concentration steps over the cells find
the minimum-covariance-determinant centre and scatter of each group, and a
document is rejected by its Mahalanobis distance to its own group's centre.
Every group's estimate is drawn towards its language's, and that one towards
the whole table's, the more so the fewer documents it rests on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import KEYS, arrow_batch, keyed_texts, sliced, stored, with_edits

BLANKS = b" \t\n\v\f\r"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes inside a UTF-8 character
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
FEATURES = ["word_length", "symbols", "capitals", "marks"]  # repeats have a limit of their own
STEP = 0.1


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    last = {w: i for i, w in enumerate(words)}
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    if n <= 1 << 21:
        keys = ids[:-2] << 42 | ids[1:-1] << 21 | ids[2:]
    else:
        keys = np.unique(ids[:-2] * n + ids[1:-1], return_inverse=True)[1] * n + ids[2:]
    ranked = np.sort(keys)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    start = np.flatnonzero(np.isin(keys, twice))
    covered = np.zeros(n, bool)
    for i in range(3):
        covered[start + i] = True
    return int(covered.sum())


def text_counts(body: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    words = body.split()
    lines = [x for x in body.split(b"\n") if x.strip()]
    without = lambda chars: len(body) - len(body.translate(None, chars))
    return (len(words), len(body.translate(None, BLANKS + CONTINUED)), without(b"#*$%&|<>"),
            len(lines) - len(set(lines)), repeated_words(words),
            without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without(b"!?.,;:"))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_key", pa.int64()), ("text_key", pa.int64()), ("lang", pa.string()),
                        ("source", pa.string()), *((c, pa.int64()) for c in COUNTS)])
    for batch in sliced(batches):
        rows = [text_counts(b) for b in batch["body"].to_pylist()]
        counts = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
        yield arrow_batch(schema, **{c: batch[c] for c in schema.names[:4]}, **dict(zip(COUNTS, counts)))


def _features() -> list[Column]:
    """Rates on an angular scale, where their spread hardly depends on their level."""
    angle = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            angle("n_symbols", "word_chars"), angle("n_capitals", "word_chars"),
            angle("n_marks", "word_chars")]


def chi_square_quantile(p: float, degrees: int) -> float:
    """The Wilson-Hilferty approximation."""
    c = 2 / (9 * degrees)
    return degrees * (1 - c + NormalDist().inv_cdf(p) * math.sqrt(c)) ** 3


def robust_estimate(weight: np.ndarray, centre: np.ndarray, scatter: np.ndarray, share: float,
                    floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the ``share`` of rows with the smallest determinant.

    ``scatter`` holds each cell's mean outer products.  Concentration steps run
    from three fixed starts; the result is scaled to the median distance and
    reweighted once.  ``floor`` is the least standard deviation in any direction.
    """
    size = centre.shape[1]
    total, ridge = weight.sum(), floor ** 2 * np.eye(size)

    def moments(w):
        mean = w @ centre / w.sum()
        return mean, np.einsum("i,ijk->jk", w, scatter) / w.sum() - np.outer(mean, mean) + ridge

    def distances(mean, cov):
        away = centre - mean
        return np.einsum("ij,ij->i", away @ np.linalg.inv(cov), away)

    def middle(values, w):
        order = np.argsort(values)
        return values[order][np.searchsorted(np.cumsum(w[order]), w.sum() / 2)]

    median = np.array([middle(centre[:, i], weight) for i in range(size)])
    spread = np.array([middle(abs(centre[:, i] - median[i]), weight) for i in range(size)]) * 1.4826 + floor
    best = None
    for start in ((median, np.diag(spread ** 2)), moments(weight), (centre[weight.argmax()], np.diag(spread ** 2))):
        state, last = start, math.inf
        for _ in range(50):
            order = np.argsort(distances(*state), kind="stable")
            before = np.cumsum(weight[order]) - weight[order]
            w = np.zeros_like(weight)
            w[order] = np.clip(share * total - before, 0, weight[order])
            state = moments(w)
            now = np.linalg.slogdet(state[1])[1]
            if now >= last - 1e-9:
                break
            last = now
        if best is None or last < best[0]:
            best = last, state
    mean, cov = best[1]
    far = distances(mean, cov)
    scale = max(middle(far, weight) / chi_square_quantile(0.5, size), 1e-9)
    near = far / scale <= chi_square_quantile(0.975, size)
    return moments(weight * near)


def _estimates(share: float, floor: float):
    n = len(FEATURES)

    def group(cells: pd.DataFrame) -> pd.DataFrame:
        weight = cells["n"].to_numpy(float)
        sums = np.array(cells["sums"].tolist()) / weight[:, None]
        mean, cov = robust_estimate(weight, sums[:, :n], sums[:, n:].reshape(-1, n, n), share, floor)
        return pd.DataFrame({"level": cells["level"][:1], "lang": cells["lang"][:1], "source": cells["source"][:1],
                             "n": [int(weight.sum())], "mean": [mean.tolist()], "cov": [cov.ravel().tolist()]})
    return group


def drawn_together(levels: list[tuple[float, np.ndarray, np.ndarray]], prior: float) -> tuple[np.ndarray, np.ndarray]:
    """One centre and scatter from (rows, centre, scatter) of ever narrower groups.

    A group of n rows counts n / (n + ``prior``), the wider group the rest.
    """
    _, mean, cov = levels[0]
    for n, own_mean, own_cov in levels[1:]:
        own = n / (n + prior)
        mean, cov = own * own_mean + (1 - own) * mean, own * own_cov + (1 - own) * cov
    return mean, cov


def _whitened(whole: dict | None, prior: float):
    size = len(FEATURES)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            found = []
            for row in groups.itertuples():
                levels = [(e["n"], np.array(e["mean"]), np.array(e["cov"]).reshape(size, size))
                          for e in (whole, row.e1, row.e2)]
                mean, cov = drawn_together(levels, prior)
                found.append((row.lang, row.source, mean.tolist(), np.linalg.inv(np.linalg.cholesky(cov)).ravel().tolist()))
            yield pd.DataFrame(found, columns=["lang", "source", "mean", "white"])
    return rows


def rule_verdicts(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, share: float = 0.75,
                  tail: float = 1e-12, floor: float = 0.03, prior: float = 50, doc_id: str = "doc_id",
                  text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(doc_key, text_key, the counts, base_failed, distance, kept) for every row.

    ``base_failed``: fewer than ``min_words`` words, or a larger share than
    ``most_repeated`` of them in repeated three-word windows.  Other documents
    are kept unless their squared distance passes the chi-square quantile that
    leaves ``tail`` above it.  ``prior`` is the number of documents at which a
    group counts as much as the wider group around it.  ``distance`` is null in
    groups where no document passes the base limits.  Null languages and sources form groups of their
    own; null and empty texts have no words and fail.
    """
    keyed = keyed_texts(docs, doc_id, text, lang=F.coalesce(F.col(lang), F.lit("")),
                        source=F.coalesce(F.col(source), F.lit("")))
    counts = stored(keyed.mapInArrow(_count_rows, "doc_key long, text_key long, lang string, source string, "
                                     + ", ".join(f"{c} long" for c in COUNTS)), "text-counts")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rated = counts.withColumn("base_failed", failed).withColumn("x", F.array(*_features()))

    n = len(FEATURES)
    parts = [F.col("x")[i] for i in range(n)]
    sums = [F.sum(p) for p in parts] + [F.sum(a * b) for a in parts for b in parts]
    cells = (rated.where("not base_failed")
             .groupBy("lang", "source", F.transform("x", lambda v: F.floor(v / STEP)).alias("cell"))
             .agg(F.count("*").alias("n"), F.array(*sums).alias("sums")))
    add = [F.sum(F.col("sums")[i]) for i in range(n + n * n)]
    levels = [(2, F.col("lang"), F.col("source")), (1, F.col("lang"), F.lit("")), (0, F.lit(""), F.lit(""))]
    cells = stored(cells, "feature-cells")
    grouped = None
    for level, in_lang, in_source in levels:
        part = cells.groupBy(F.lit(level).alias("level"), in_lang.alias("lang"), in_source.alias("source"), "cell") \
            .agg(F.sum("n").alias("n"), F.array(*add).alias("sums"))
        grouped = part if grouped is None else grouped.unionByName(part)
    found = stored(grouped.groupBy("level", "lang", "source").applyInPandas(
        _estimates(share, floor),
        "level int, lang string, source string, n long, mean array<double>, cov array<double>"), "estimates")
    whole = found.where("level = 0").first()  # one row, or none without any passing document
    e1, e2 = (found.where(F.col("level") == level).select(*on, F.struct("n", "mean", "cov").alias(f"e{level}"))
              for level, on in ((1, ["lang"]), (2, ["lang", "source"])))
    centres = e2.join(e1, "lang").mapInPandas(
        _whitened(whole and whole.asDict(), prior), "lang string, source string, mean array<double>, white array<double>")
    rated = rated.join(centres, ["lang", "source"], "left")
    away = [F.col("x")[i] - F.col("mean")[i] for i in range(n)]
    rows = [sum((F.col("white")[n * j + i] * away[i] for i in range(j + 1)), F.lit(0.0)) for j in range(n)]
    distance = sum((r * r for r in rows), F.lit(0.0))
    limit = chi_square_quantile(1 - tail, n)
    return rated.withColumn("distance", distance).select(
        *KEYS, *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    kept = rule_verdicts(docs, doc_id=doc_id, text=text, **rules).where("kept").select(*KEYS, "kept").distinct()
    return with_edits(docs, kept, doc_id, text).where("_edit_kept").select(*docs.columns)
