"""Write web pages as WARC archives, and read archives even where they are damaged.

The writer stores equal payloads once: the record with the smallest id is the
response, later ones revisit it.  The reader checks every record (version line,
header, lengths, digests, end mark).  After a failed check it searches for the
next compressed member or version line from which a whole record can be read,
goes on there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.common import id_key, stored

LINE, END = "\r\n", "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The digits of base 32 as Spark's ``conv`` writes them, and those of RFC 4648.
DIGITS, LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: A payload in more than one of so many rows counts as hot; there are fewer such payloads than this.
HOT_SHARE = 1000

START = re.compile(rb"\x1f\x8b\x08|WARC/\d+\.\d+\r\n")
VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
HEADER = re.compile(rb"([!#$%&'*+.^_`|~\w-]+:[^\r\n]*(\r\n[ \t]+[^\r\n]*)*(\r\n|\Z))*+\Z")
FOUND = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("fault", pa.string()),
                   ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                   ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload", pa.binary())])


# ---------------------------------------------------------------- writing

def sha1_base32(column: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a binary column."""
    digest = F.sha1(column)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), DIGITS, LETTERS)


def record_uri(number: Column, uri: Column) -> Column:
    """A UUID of the free version 8 that holds all digits of ``number`` and some of the URI's hash."""
    digits, other = (F.lower(F.lpad(F.hex(c), 16, "0")) for c in (number, F.xxhash64(F.coalesce(uri, F.lit("")))))
    part = lambda c, a, n: F.substring(c, a, n)
    return F.concat(F.lit("urn:uuid:"), part(digits, 1, 8), F.lit("-"), part(digits, 9, 4), F.lit("-8"), part(digits, 13, 3),
                    F.lit("-8"), part(other, 1, 3), F.lit("-"), part(other, 4, 11), part(digits, 16, 1))


def record_number(uri: Column) -> Column:
    """The number that ``record_uri`` put into a record's id."""
    digits = F.concat(*(F.substring(uri, a, n) for a, n in ((10, 8), (19, 4), (25, 3), (45, 1))))
    return F.conv(digits, 16, -10).cast("long")


def _with_first(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with ``first``, the (number, uri) of the smallest row with the same payload.

    A hot payload's first row is broadcast: fewer than ``HOT_SHARE`` payloads are hot.
    The hot rows go on spread over all tasks, the others meet theirs by digest.
    """
    known = stored(pages.groupBy("digest").agg(F.min(F.struct("number", "uri")).alias("first"), F.count("*").alias("n")),
                   "payloads")
    hot = F.col("n") * HOT_SHARE > known.agg(F.sum("n")).scalar()
    shared = known.where("n > 1")
    spread = F.when(F.col("hot_first").isNotNull(), F.xxhash64("number")).otherwise(0)
    joined = (pages.join(F.broadcast(shared.where(hot).select("digest", F.col("first").alias("hot_first"))), "digest", "left")
              .withColumn("spread", spread)
              .join(shared.where(~hot).select("digest", "first", F.lit(0).cast("long").alias("spread")), ["digest", "spread"], "left"))
    first = F.coalesce("hot_first", "first", F.struct("number", "uri"))
    return joined.withColumn("first", F.when(F.octet_length("payload") >= least_bytes, first).otherwise(F.struct("number", "uri")))


def write_archives(pages: DataFrame, folder: str, number: str = "page_id", uri: str = "url", payload: str = "html",
                   least_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write one record per row into new archives in ``folder``.

    Null payloads are empty.  Of equal payloads of at least ``least_bytes`` the
    smallest ``number`` is the response; rows that repeat its number are responses too.
    A null number sorts first.  Spark commits the files, so a lost executor leaves no half archive.
    """
    rows = pages.select(id_key(F.col(number)).alias("number"), F.regexp_replace(uri, r"\s", "%20").alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", sha1_base32(F.col("payload")))
    rows = _with_first(rows, least_bytes).withColumn("again", F.col("first.number") != F.col("number"))
    body = F.when(F.col("again"), F.lit("")).otherwise(F.col("payload").cast("string"))
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                     F.octet_length("payload"), F.lit(END), body)
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))
    revisit = F.when(F.col("again"), F.concat(
        field("WARC-Refers-To", F.concat(F.lit("<"), record_uri(F.col("first.number"), F.col("first.uri")), F.lit(">"))),
        field("WARC-Refers-To-Target-URI", F.col("first.uri")), field("WARC-Profile", F.lit(REVISIT)))).otherwise("")
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"), field("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), record_uri(F.col("number"), F.col("uri")), F.lit(">"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("uri")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), revisit,
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length("block")), F.lit(LINE), F.col("block"))
    rows.withColumn("block", block).select(record.alias("value")) \
        .write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(folder)


# ---------------------------------------------------------------- reading

class Damaged(Exception):
    """No whole record can be read here."""


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int


def _same_digest(wanted: str, content: bytes) -> bool:
    name, _, value = wanted.partition(":")
    if name.lower() not in hashlib.algorithms_guaranteed or name.startswith("shake"):
        return True  # an algorithm that cannot be checked
    found = hashlib.new(name.lower(), content)
    return value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=") or value.lower() == found.hexdigest()


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", header).decode("utf-8", "replace").split(LINE)
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(data: bytes, at: int) -> tuple[Record, int]:
    """The record that starts at ``at`` and the place after it."""
    version = VERSION.match(data, at)
    head = data.find(b"\r\n\r\n", at)
    if not version or head < 0:
        raise Damaged("no version line" if not version else "header without an end")
    if not HEADER.match(data[version.end():head]):
        raise Damaged("malformed header")
    fields = _fields(data[version.end():head])
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit() and "warc-type" in fields and "warc-record-id" in fields):
        raise Damaged("header without a mandatory field")
    start, end = head + 4, head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("no end mark after the content")
    block = payload = data[start:end]
    whole = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        whole = _fields(http).get("content-length")
    revisit = fields.get("warc-type") == "revisit"
    if not _same_digest(fields.get("warc-block-digest", ""), block):
        raise Damaged("another block digest")
    if not revisit and "warc-truncated" not in fields and not _same_digest(fields.get("warc-payload-digest", ""), payload):
        raise Damaged("another payload digest")
    known = revisit and whole and whole.isascii() and whole.isdigit()
    return Record(fields, payload, int(whole) if known else len(payload)), end + 4


def read_member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the compressed member at ``at`` and the place after it."""
    coder, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while not coder.eof and at < len(data):  # in steps, as the coder copies what follows the member
        step = view[at:at + (1 << 16)]
        at += len(step)
        try:
            parts.append(coder.decompress(step))
        except zlib.error as error:
            raise Damaged("member with a wrong checksum or code") from error
    if not coder.eof:
        raise Damaged("member without an end")
    return b"".join(parts), at - len(coder.unused_data)


def records(data: bytes, members: bool = True) -> Iterator[tuple[int, int, Record | str]]:
    """(start, end, record) of every whole record, and (start, end, fault) of every gap."""
    at, gap, fault = 0, None, ""
    while at < len(data):
        try:
            if members and data.startswith(b"\x1f\x8b\x08", at):
                content, end = read_member(data, at)
                if gap is not None and not VERSION.match(content):
                    raise Damaged(fault)
                found = [(at, end, what) for _, _, what in records(content, members=False)]
            else:
                record, end = read_record(data, at)
                found = [(at, end, record)]
        except Damaged as error:
            if gap is None:
                gap, fault = at, str(error)
            following = (START if members else VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, fault
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, len(data), fault


def _rows(payloads: bool, most_bytes: int):
    def row(path: str, start: int, end: int, what: Record | str) -> tuple:
        if isinstance(what, str):
            return path, start, end - start, what, *[None] * 7
        bare = lambda name: what.fields[name].strip("<>") if name in what.fields else None
        digest = what.fields.get("warc-payload-digest")
        return (path, start, end - start, None, bare("warc-record-id"), what.fields.get("warc-type"), bare("warc-target-uri"),
                bare("warc-refers-to"), digest and digest.partition(":")[2], what.payload_bytes, what.payload if payloads else None)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                out, size = [], 0
                for found in records(content.as_py()):
                    out.append(row(path.as_py(), *found))
                    size += 500 + len(out[-1][-1] or b"")
                    if size > most_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), FOUND)], schema=FOUND)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), FOUND)], schema=FOUND)
    return rows


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap of all archives in ``folder``.

    Records have their place in the file, ids without brackets and the length of
    the full payload, which a revisit names in its HTTP header.  Gaps have
    ``fault``, the first check that failed, and no record columns.  Archives may be
    plain or compressed record by record; a task holds one archive at a time.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_rows(payloads, 8 << 20), """path string, offset long, length long, fault string,
        record_id string, record_type string, target_uri string, refers_to string, payload_digest string,
        payload_bytes long, payload binary""")
