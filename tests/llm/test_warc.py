"""Archives are written and read back, whole and after damage.  All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from statpanel.llm.warc import read_archives, record_number, records, write_archives

PAGES = "page_id long, url string, html string, record_type string"


def record(number: int, payload: bytes, extra: str = "") -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{number}>\r\n{extra}"
            f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n")
    return head.encode() + payload + b"\r\n\r\n"


def ids_of(found) -> list[str]:
    return [what if isinstance(what, str) else what.fields["warc-record-id"].strip("<>").rsplit(":")[-1]
            for _, _, what in found]


def test_pages_come_back(spark, scratch_dir):
    texts = ["same page", None, "", "same page", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 3_000_000, "one", "same page"]
    rows = [(i * 7 - 3, f"https://example.org/{i} a\nb" if i else None, t, "clash") for i, t in enumerate(texts)]
    rows += [(None, "n", "one", None), rows[6]]
    folder = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    found = read_archives(spark, folder).withColumn("number", record_number("record_id")) \
        .withColumn("first", record_number("refers_to")).collect()
    assert all(r.fault is None for r in found) and len(found) == len(rows)
    order = lambda n: -2 ** 63 if n is None else n
    first = {}
    for n, _, text, _ in rows:
        first[text or ""] = min(order(n), first.get(text or "", 2 ** 63))
    want = sorted((order(n), len((t or "").encode()), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(),
                   "response" if first[t or ""] == order(n) else "revisit",
                   -1 if first[t or ""] == order(n) else first[t or ""]) for n, _, t, _ in rows)
    assert sorted((r.number, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.first is None else r.first)
                  for r in found) == want
    assert {r.payload.decode() for r in found if r.record_type == "response"} == {t or "" for t in texts}
    assert {r.target_uri for r in found} == {None, "n", *(f"https://example.org/{i}%20a%20b" for i in range(1, 8))}


def test_small_payloads_are_never_revisited(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame([(i, "u", t, None) for i, t in enumerate(["ab", "ab", "long one", "long one"])], PAGES),
                   folder, least_bytes=5)
    found = read_archives(spark, folder, payloads=False).orderBy(record_number("record_id")).collect()
    assert [r.record_type for r in found] == ["response"] * 3 + ["revisit"]
    assert all(r.payload is None for r in found)


def test_no_pages(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame([], PAGES), folder)
    assert read_archives(spark, folder).count() == 0


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_every_damaged_byte_costs_one_record(pack):
    parts = [pack(record(i, f"payload {i} \r\n\r\n WARC/1.0\r\n".encode())) for i in range(4)]
    whole, start = b"".join(parts), len(parts[0])
    assert ids_of(records(whole)) == ["0", "1", "2", "3"]
    for at in range(start, start + len(parts[1])):
        for damaged in (whole[:at] + bytes([whole[at] ^ 21]) + whole[at + 1:], whole[:at] + whole[at + 1:]):
            found = list(records(damaged))
            ids = ids_of(found)
            assert len(ids) == 4 and [ids[0], *ids[2:]] == ["0", "2", "3"]
            gaps = [(a, b) for a, b, what in found if isinstance(what, str)]
            # Some header bytes are under no check, so their damage leaves no gap.
            assert gaps in ([], [(start, start + len(parts[1]) - len(whole) + len(damaged))])


def test_cut_off_and_foreign_bytes():
    whole = record(0, b"a") + record(1, b"b" * 100)
    assert ids_of(records(whole[:-50])) == ["0", "no end mark after the content"]
    assert ids_of(records(b"junk" + whole)) == ["no version line", "0", "1"]
    assert ids_of(records(gzip.compress(whole) + gzip.compress(record(2, b"c"))[:-9])) == ["0", "1", "member without an end"]
    assert list(records(b"")) == []
    assert ids_of(records(record(0, b"a", "WARC-Block-Digest: md5:00\r\n") + record(1, b"b"))) == ["another block digest", "1"]


def test_gaps_of_archives(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "made.warc.gz"), "wb") as file:
        file.write(gzip.compress(record(0, b"a")) + b"\0" * 10 + gzip.compress(record(1, b"b")))
    rows = read_archives(spark, scratch_dir).orderBy("offset").collect()
    assert [(r.record_id, r.length if r.fault else None) for r in rows] == [("urn:test:0", None), (None, 10), ("urn:test:1", None)]

