"""Budget execution statements: one record per jurisdiction and month with
the executed amount of each spending group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.parsing import MONTH_NAMES_ES, parse_number_es
from statpanel.functions.text import extract_es_numbers, first_integer
from statpanel.session import input_state_dir
from statpanel.sinks import append_new_keys
from statpanel.sources.ragged import text_lines
from statpanel.sources.tables import read_table

STATEMENT_YEAR = 2023
# Spending groups: leading code of a statement line -> output column.
SPENDING_GROUPS = {"100": "personnel", "200": "consumer_goods", "300": "services",
                   "400": "capital_goods"}
BUDGET_COLUMNS = ["doc_id", "year", "month", "jurisdiction", *SPENDING_GROUPS.values()]


def statement_records(docs: DataFrame, year: int = STATEMENT_YEAR) -> DataFrame:
    """Parse statements: jurisdiction from line 5, month from the first
    'Ministerio' line, the executed amount (second-last token) of each group
    line; the last line of a group wins and an absent group is 0.  Every
    document is parsed on its own, so nothing carries between documents."""
    lines = text_lines(docs)
    tokens = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+")
    month_re = r"(?U)\b(" + "|".join(MONTH_NAMES_ES) + r")\b"
    month_map = F.create_map(*[x for k, v in MONTH_NAMES_ES.items() for x in (F.lit(k), F.lit(v))])
    tagged = lines.select(
        "doc_id", "line_no", "line",
        F.when(F.col("line").contains("Ministerio"), F.col("line_no")).alias("min_line"),
        F.get(tokens, 0).alias("code"),
        parse_number_es(F.try_element_at(tokens, F.lit(-2))).alias("amount"))
    per_doc = tagged.groupBy("doc_id").agg(
        F.max(F.when(F.col("line_no") == 5, F.col("line"))).alias("line5"),
        F.min(F.when(F.col("min_line").isNotNull(), F.struct("min_line", "line")))
        .alias("ministerio"),
        *[F.max(F.when(F.col("code") == c, F.struct("line_no", "amount"))).alias("g" + c)
          for c in SPENDING_GROUPS])
    month_name = F.regexp_extract(F.lower(F.col("ministerio.line")), month_re, 1)
    return per_doc.select(
        "doc_id", F.lit(year).cast("int").alias("year"), month_map[month_name].cast("int").alias("month"),
        first_integer(F.col("line5")).try_cast("int").alias("jurisdiction"),
        *[F.coalesce(F.col(f"g{c}.amount"), F.lit(0.0)).alias(name)
          for c, name in SPENDING_GROUPS.items()])


def budget_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget statements to records, appended to the budget table.

    Documents already in the table are not appended again, so a rerun after a
    stop does not duplicate records.
    """
    out = statement_records(read_table(spark, base_dir, "budget_texts"))
    append_new_keys(out, input_state_dir(spark, "budget_execution", base_dir), ["doc_id"])
    return out


def extract_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Spanish-style decimal number and the first integer of each statement."""
    docs = read_table(spark, base_dir, "budget_texts")
    return docs.select("doc_id", extract_es_numbers("text").alias("numbers"),
                       first_integer("text").alias("first_integer"))
