"""Page, grid and regression jobs checked against independent brute-force
implementations on small inputs built by the tests."""

from __future__ import annotations

import html as html_lib
from html.parser import HTMLParser

import numpy as np
import pytest

from statpanel.operators import grid
from statpanel.plans.retail import ols_no_intercept, pairwise_correlation


class _Cells(HTMLParser):
    """Reference cell extractor: tables, rows and cells in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.t, self.r, self.c, self.cell, self.skip = [], -1, -1, -1, None, 0

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.skip += 1
        elif self.skip:
            return
        elif tag == "table":
            self.t += 1
            self.r = -1
        elif tag == "tr":
            self._close()
            self.r += 1
            self.c = -1
        elif tag in ("td", "th"):
            self._close()
            self.c += 1
            self.cell = [tag == "th", ""]

    def handle_endtag(self, tag):
        if tag == "script":
            self.skip -= 1
        elif tag in ("td", "th", "tr", "table"):
            self._close()

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell[1] += data

    def _close(self):
        if self.cell is not None:
            self.rows.append((self.t, self.r, self.c, self.cell[0], self.cell[1].strip()))
            self.cell = None


# Pages made up for the test: a decoy table inside a script and a comment,
# entities, an unclosed row and an empty cell.
PAGES = [
    (1, "<html><script>var t='<table><tr><td>1</td></tr></table>';</script><!-- <table><tr><td>x"
        "</td></tr></table> --><table><tr><th>A &amp; B</th><th>Mes</th></tr><tr><td> 1.234 </td>"
        "<td><b>7</b></td></tr><tr><td>&lt;x&gt;</td><td></td></tr></table><table><tr><td>z"
        "</td></tr></table></html>"),
    (2, "<table><tr><td>a<td>b<tr><td>c</table>"),
]


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(3):
        x = rng.uniform(1, 100, size=(20, 3))
        y = x @ np.array([1.5, -2.0, 0.5]) + rng.normal(0, 1, 20)
        rows += [(g, float(y[i]), *map(float, x[i])) for i in range(20)]
    rows.append((3, 1.0, 1.0, 2.0, 3.0))  # too few rows
    rows += [(4, float(i), float(i), 2.0 * i, 1.0) for i in range(1, 6)]  # collinear columns
    x = rng.uniform(1, 100, size=(90, 1)) * np.array([[1.0, 2.0, 3.0]]) + rng.normal(0, 1e-5, size=(90, 3))  # nearly collinear
    rows += [(5, float(x[i] @ np.array([1.0, 1.0, 1.0])), *map(float, x[i])) for i in range(90)]
    rows.append((6, None, 1.0, 2.0, 3.0))  # nothing complete
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "t int, g int, y double, a double, b double, c double")
    fits = ols_no_intercept(df, ["g"], "t", "y", ["a", "b", "c"])
    assert "InPandas" not in fits._jdf.queryExecution().executedPlan().toString()
    out = {r.g: r for r in fits.collect()}
    assert [out[5].b_a, out[5].b_b, out[5].b_c] == pytest.approx([1.0, 1.0, 1.0], rel=1e-6)
    assert out[6].n == 0 and out[6].b_a is None and out[6].r2 is None
    for g in range(3):
        sub = [r for r in rows if r[0] == g]
        X = np.array([r[2:] for r in sub])
        y = np.array([r[1] for r in sub])
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        r2 = 1 - ((y - X @ beta) ** 2).sum() / (y @ y)
        assert [out[g].b_a, out[g].b_b, out[g].b_c] == pytest.approx(list(beta), rel=1e-9)
        assert out[g].r2 == pytest.approx(r2, rel=1e-9)
    assert out[3].b_a is None and out[3].n == 1
    assert out[4].b_a is None and out[4].n == 5


def test_correlation_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = 1e9 + rng.normal(0, 1, size=(400, 3)) @ np.array([[1.0, 0.5, 0.0], [0.0, 1.0, 0.2], [0.0, 0.0, 1.0]])
    rows = [[None if rng.random() < 0.2 else float(v) for v in r] + [7.0, None] for r in x]
    got = {(r.measure_a, r.measure_b): r for r in pairwise_correlation(
        spark.createDataFrame(rows, "a double, b double, c double, same double, none double").repartition(7),
        ["a", "b", "c", "same", "none"]).collect()}
    assert len(got) == 10
    for i, j in ((0, 1), (0, 2), (1, 2)):
        both = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None])
        r = got["abc"[i], "abc"[j]]
        assert r.n == len(both) and r.correlation == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-6)
    assert got["a", "same"].n > 0 and got["a", "same"].correlation is None and got["a", "none"].n == 0


def _cells(spark, rows):
    return spark.createDataFrame([("d", 0, r, c, t) for r, c, t in rows],
                                 "doc_id string, sheet int, row int, col int, text string")


def test_grid_operators(spark):
    # A small sheet made up for the test: title, header, two data rows, a blank
    # row with only spaces, then a note.
    rows = [(0, 0, "T"), (1, 0, "H"), (1, 1, "H1"), (2, 0, "a"), (2, 1, "1"), (3, 0, "b"), (3, 1, " "),
            (4, 1, "  "), (5, 0, "nota"), (5, 4, "")]
    cells = _cells(spark, rows)
    kept = sorted((r.row, r.col) for r in grid.cut_at_blank(cells, 2).collect())
    assert kept == [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
    dropped = sorted((r.row, r.col) for r in grid.drop_empty(cells).collect())
    assert (4, 1) not in dropped and (5, 4) not in dropped and (5, 0) in dropped
    t = grid.transpose_grid(grid.transpose_grid(cells))
    assert sorted(t.collect()) == sorted(cells.collect())
    sliced = sorted((r.row, r.col) for r in grid.grid_slice(cells, skip=2, last_col=0, footer=1).collect())
    assert sliced == [(2, 0), (3, 0)]
    hdr = {(r.row, r.col): r.header for r in grid.promote_header(cells, 1).collect()}
    assert hdr[(2, 1)] == "H1" and hdr[(5, 4)] is None
