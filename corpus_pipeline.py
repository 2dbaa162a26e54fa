"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of the raw tables.  Its result is written and read again before the
next stage starts, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.common import id_back, stored
from statpanel.llm.line_dedup import drop_shared_lines
from statpanel.llm.packing import packed, token_pieces
from statpanel.llm.quality_rules import keep_good_documents
from statpanel.llm.simhash_dedup import keep_one_of_each_group
from statpanel.llm.substring_dedup import remove_repeated_substrings
from statpanel.session import table_file


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def reject_by_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the base limits that are no outliers of their language and source."""
    return keep_good_documents(docs, min_words=50, most_repeated=0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines of 40 characters or more that five documents share stay in one of them."""
    return _measured(drop_shared_lines(docs, min_chars=40, min_docs=5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits at most."""
    return keep_one_of_each_group(docs, shingle=3, radius=2)


def cut_repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strings of 100 bytes or more stay where they start first."""
    return _measured(remove_repeated_substrings(docs, width=100))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces, their ids as little-endian 32-bit numbers, and their places in sequences of 1,024 ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, vocabulary, capacity=1024, end_id=2, with_ids=True)
    return packed(pieces, capacity=1024).withColumn("doc_key", id_back(F.col("doc_key"))) \
        .withColumnRenamed("doc_key", "doc_id").drop("text_key")


STAGES = [
    ("quality rules", reject_by_quality_rules),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated substrings", cut_repeated_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_file(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
