"""The corpus operators applied to whole tables.

Every function takes the session and the folder of the raw tables.  Texts and
files are reduced to lengths and digests, so that results can be compared.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm import (chat_format, line_dedup, packing, passage_dedup, piece_encoding,
                           quality_neighbours, quality_rules, simhash_dedup, substring_dedup,
                           token_alignment, vector_search, warc)
from statpanel.llm.common import id_back, stored, with_edits
from statpanel.session import run_dir, table_file
from statpanel.sinks import write_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(base_dir, name))


def _line_digest(text: pa.Array, keep: pa.Array) -> pa.Array:
    rows = []
    for body, bits in zip(text.to_pylist(), keep.to_pylist()):
        n, kept = line_dedup.kept_lines((body or "").encode(), bits)
        rows.append({"n_lines": n, "n_dropped": n - len(kept),
                     "kept_sha256": hashlib.sha256(b"\n".join(kept)).hexdigest()})
    return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                                     ("kept_sha256", pa.string())]))


def shared_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that five or more documents share, left in the last of them:
    lines before, lines dropped and a digest of what stays, per document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    edits = line_dedup.shared_line_bitmaps(docs, min_chars=40, min_docs=5)
    digest = F.arrow_udf(_line_digest, "n_lines long, n_dropped long, kept_sha256 string")
    return (with_edits(docs, edits).select("doc_id", digest("text", "_edit_keep").alias("d"))
            .select("doc_id", "d.*"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (three-word
    shingles, at most two differing bits)."""
    groups = simhash_dedup.simhash_groups(_table(spark, base_dir, "documents"), shingle=3, radius=2)
    return groups.select(id_back(F.col("doc_key")).alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         id_back(F.col("component")).alias("component_id"))


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, base limits and the outlier verdict of every document."""
    found = quality_rules.rule_verdicts(_table(spark, base_dir, "documents"), min_words=50, most_repeated=0.5)
    return found.select(id_back(F.col("doc_key")).alias("doc_id"), "n_words", "word_chars", "n_symbols",
                        "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def neighbour_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    learned = _table(spark, base_dir, "labels").where(~quality_neighbours.held_out(F.col("doc_id")))
    model = quality_neighbours.fit_neighbours(docs, learned, "quality")
    return quality_neighbours.neighbour_scores(docs, model).select(
        id_back(F.col("doc_key")).alias("doc_id"),
        F.coalesce(quality_neighbours.held_out(id_back(F.col("doc_key"))), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1,024 ids.
    The vocabulary file lies in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, base_dir, "documents"), vocabulary, capacity=1024, end_id=2,
                                  with_ids=True)
    return packing.packed(pieces, capacity=1024).select(
        id_back(F.col("doc_key")).alias("doc_id"), "piece", "start", (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def _passage_digest(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for body, found in zip(text.to_pylist(), spans.to_pylist()):
        n, kept = passage_dedup.kept_words((body or "").encode(), found, 50)
        rows.append({"n_words": n, "n_removed": n - len(kept), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds: words
    before, words removed and a digest of what stays, per document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    digest = F.arrow_udf(_passage_digest, "n_words long, n_removed long, kept_sha256 string")
    return (with_edits(docs, passage_dedup.repeated_passages(docs, width=50))
            .select("doc_id", digest("text", "_edit_spans").alias("d")).select("doc_id", "d.*"))


def _substring_digest(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for body, found in zip(text.to_pylist(), spans.to_pylist()):
        raw = (body or "").encode()
        runs, kept = substring_dedup.kept_bytes(raw, found, 100)
        rows.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": runs,
                     "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept_sha256", pa.string())]))


def repeated_substrings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings of 100 bytes or more that start earlier in the corpus: bytes
    before, bytes and runs removed, and a digest of what stays, per document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    digest = F.arrow_udf(_substring_digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return (with_edits(docs, substring_dedup.repeated_substrings(docs, width=100))
            .select("doc_id", digest("text", "_edit_spans").alias("d")).select("doc_id", "d.*"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = vector_search.usable_vectors(_table(spark, base_dir, "embeddings"))
    return vector_search.nearest_vectors(vector_search.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)


def formatted_chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as (conv_id, turn, role, text) rows and read
    them back: turns, and the texts under the loss mask, as digests.

    Null turns come first; rows with one turn number are ordered by role and text.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text"))))
    records = rows.groupBy("conv_id").agg(turns.alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    text = chat_format.formatted(chat_format.canonical_turns(records, "conv_id"), "conv_id").withColumns({
        "read": chat_format.read_turns(F.col("formatted")),
        "trained": F.array_join(chat_format.read_loss(F.col("formatted"), F.col("loss")), "")})
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return text.select("conv_id", F.size("read").cast("long").alias("n_turns"),
                       digest(F.array_join(lines, "")).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def encoded_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded with a 32,000-piece model and decoded again:
    number and checksum of its ids, and whether the text came back.  The model
    lies in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encoded_texts(_table(spark, base_dir, "documents"), model)
    return piece_encoding.decoded_texts(encoded, model).select(
        id_back(F.col("doc_key")).alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_ids"),
        F.crc32("ids").alias("ids_crc32"), (F.xxhash64("text") == F.col("text_key")).alias("came_back"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all web pages as WARC archives, equal pages once, and read the
    archives back: size, digest, type and response of every page's record.
    Bytes that cannot be read are logged in the table ``archive_gaps``."""
    folder = run_dir(spark, "archives")
    warc.write_archives(_table(spark, base_dir, "pages"), folder)
    found = stored(warc.read_archives(spark, folder, payloads=False).drop("payload"), "archive-records")
    write_table(found.where("fault is not null").select("path", "offset", "length", "fault"), spark, "archive_gaps")
    number = lambda c: id_back(warc.record_number(F.col(c)))
    return found.where("fault is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens under a byte-level and a SentencePiece vocabulary,
    linked where they end together: groups, links, and how the corpus counts
    the linked ids.  The vocabulary files lie in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.aligned_tokens(_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"))
    return found.select(id_back(F.col("doc_key")).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256")
