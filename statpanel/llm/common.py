"""Helpers shared by the corpus operators: document keys, stored intermediate
tables and Arrow batches of bounded size.

Documents are identified by ``doc_id`` together with a hash of their text, so
rows that repeat an id with other text stay apart and exact repeats of a row
get the same result.  A null text counts as empty and a null id sorts before
every other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.session import run_dir

NULL_ID = -(2 ** 63)
KEYS = ["doc_key", "text_key"]


def id_key(column: Column) -> Column:
    """A never-null long that orders and joins like the id."""
    return F.coalesce(column.cast("long"), F.lit(NULL_ID))


def keyed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **others: Column) -> DataFrame:
    """(doc_key, text_key, body) and the columns named in ``others``."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(id_key(F.col(doc_id)).alias("doc_key"), F.xxhash64(body).alias("text_key"),
                       body.cast("binary").alias("body"), *(c.alias(name) for name, c in others.items()))


def id_back(column: Column) -> Column:
    """The id that ``id_key`` stands for."""
    return F.when(column != NULL_ID, column)


def with_edits(docs: DataFrame, edits: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` beside the edit columns of the row's document.

    Edit columns get the prefix ``_edit_``, so they clash with no other name;
    they are null where a document has no edits.
    """
    keys = {"_edit_doc_key": id_key(F.col(doc_id)),
            "_edit_text_key": F.xxhash64(F.coalesce(F.col(text), F.lit("")))}
    named = edits.select(*(F.col(c).alias(f"_edit_{c}") for c in edits.columns))
    return docs.withColumns(keys).join(named, list(keys), "left")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage and survives lost executors; the table is needed as
    long as the result that reads it, so it is left in its run's folder.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which follows the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sliced(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``; a longer row stands alone."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.nbytes > 4 * most_bytes and part.num_rows > 1:
                yield from sliced(iter([part]), most_bytes)
            else:
                yield part


def arrow_batch(schema: str | pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch with the columns in the schema's order and types."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema],
                                      schema=schema)
