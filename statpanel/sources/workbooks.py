"""Spreadsheet workbooks (``.xlsx``) to the cell table.

Spark has no spreadsheet reader, so a folder of workbooks is read with the
``binaryFile`` source and each file is decoded inside the tasks with the
standard library (``zipfile`` and ``xml.etree``): shared strings, inline
strings, numbers, booleans and formula results become one row per non-empty
cell ``(doc_id, sheet, sheet_name, row, col, text)`` with 0-based positions.
Files are spread over tasks by Spark; one workbook is decoded by one task,
and its size is bounded by the spreadsheet format.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "doc_id string, sheet int, sheet_name string, row int, col int, text string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    """Spreadsheet column letters to a 0-based index: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(si: ET.Element) -> str:
    return "".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))


def decode_workbook(doc_id: str, content: bytes) -> Iterator[tuple]:
    """Cells of one workbook as (doc_id, sheet, sheet_name, row, col, text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for index, sh in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            target = targets[sh.get(f"{{{_NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            for _, el in ET.iterparse(io.BytesIO(z.read(path))):
                if el.tag != f"{{{_NS['m']}}}c":
                    continue
                ref = _REF.match(el.get("r", ""))
                kind = el.get("t", "n")
                v = el.find("m:v", _NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    node = el.find("m:is", _NS)
                    text = _text_of(node) if node is not None else None
                elif kind == "b" and v is not None:
                    text = "TRUE" if v.text == "1" else "FALSE"
                else:
                    text = v.text if v is not None else None
                el.clear()
                if ref is None or text is None or text == "":
                    continue
                yield (doc_id, index, sh.get("name"), int(ref.group(2)) - 1,
                       column_index(ref.group(1)), text)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["doc_id", "sheet", "sheet_name", "row", "col", "text"]
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(decode_workbook(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=cols)


def workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``folder`` into one cell table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(folder).select("path", "content")
    return files.mapInPandas(_decode_batches, CELL_SCHEMA)
