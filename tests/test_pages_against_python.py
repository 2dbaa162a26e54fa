"""Page jobs over the test tables agree with independent implementations
built on the standard library (html.parser, urllib, re)."""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import duckdb
import pytest

from statpanel.plans import budget


class _Cells(HTMLParser):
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
            self.close()
            self.r += 1
            self.c = -1
        elif tag in ("td", "th"):
            self.close()
            self.c += 1
            self.cell = [tag == "th", ""]

    def handle_endtag(self, tag):
        if tag == "script":
            self.skip -= 1
        elif tag in ("td", "th", "tr", "table"):
            self.close()

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell[1] += data

    def close(self):
        if self.cell is not None:
            self.rows.append((self.t, self.r, self.c, self.cell[0], self.cell[1].strip()))
            self.cell = None


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.skip += 1
        elif tag == "a" and not self.skip:
            href = dict(attrs).get("href")
            if href is not None:
                self.hrefs.append(href.strip())

    def handle_endtag(self, tag):
        if tag == "script":
            self.skip -= 1


def _rows(base: str, sql: str):
    return duckdb.sql(sql.replace("{base}", base)).fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("missing test tables")
    return path


def test_extract_numbers(spark, base):
    pat = re.compile(r"(?<!\d)\d{1,3}(?:\.\d{3})*,\d+(?!\d)")
    want = {}
    for doc, text in _rows(base, "select doc_id, text from '{base}/budget_texts.parquet'"):
        first = re.search(r"\d+", text)
        want[doc] = ([float(x.replace(".", "").replace(",", ".")) for x in pat.findall(text)],
                     int(first.group()) if first else None)
    got = {r.doc_id: (r.numbers, r.first_integer) for r in budget.extract_numbers(spark, base).collect()}
    assert got == want
