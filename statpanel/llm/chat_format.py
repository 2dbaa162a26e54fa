"""Turn conversations of different layouts into one training text with a loss mask.

A record's layout is recognised by a hash of its filled nested field paths,
which selects a declarative mapping to canonical turns.  The template marks
turns with control strings; the same strings inside a text are escaped so that
reading the output gives the text back.  Everything is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"

#: Layouts by their field paths: either a list column with its role and text
#: fields, or single columns with the role that each one speaks.
LAYOUTS = [
    {"paths": ["messages[].content", "messages[].role"], "list": ("messages", "role", "content")},
    {"paths": ["conversations[].from", "conversations[].value"], "list": ("conversations", "from", "value")},
    {"paths": ["turns[].role", "turns[].text"], "list": ("turns", "role", "text")},
    {"paths": ["prompt", "response"], "single": [("user", ["prompt"]), ("assistant", ["response"])]},
    {"paths": ["completion", "prompt"], "single": [("user", ["prompt"]), ("assistant", ["completion"])]},
    {"paths": ["instruction", "output"], "single": [("user", ["instruction"]), ("assistant", ["output"])]},
    {"paths": ["input", "instruction", "output"],
     "single": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
]
#: Other names for the speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: StructType, whole_lists: bool = False) -> dict[str, Column]:
    """Every text path of a record, with the condition that this row fills it.

    With ``whole_lists`` a list that is not null fills all its paths, even if it is empty.
    """
    found = {}
    for field in schema:
        kind, name = field.dataType, f"`{field.name}`"
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            for part in kind.elementType.names:
                found[f"{field.name}[].{part}"] = F.col(name).isNotNull() if whole_lists else \
                    F.exists(F.col(f"{name}.`{part}`"), F.isnotnull)
        elif kind.typeName() == "string":
            found[field.name] = F.col(name).isNotNull()
    return found


def fingerprint(paths: list[str]) -> Column:
    """The hash of a layout's paths."""
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def canonical_turns(records: DataFrame, record_id: str, layouts: list[dict] = LAYOUTS) -> DataFrame:
    """(record_id, fingerprint, turns): turns are an array of (role, text), in order.

    Only columns that some layout names count towards a fingerprint.  Where the
    filled fields match no layout, lists count as a whole, so empty lists and
    lists without texts or roles are recognised too.  A record of unknown layout
    has null turns; a null text or role inside a list is empty.
    """
    known = {p for layout in layouts for p in layout["paths"]}
    filled = [p for p in sorted(field_paths(records.schema)) if p in known and p != record_id]

    def seen_as(whole_lists: bool) -> Column:
        found = field_paths(records.schema, whole_lists)
        return F.xxhash64(F.concat_ws("\n", *(F.when(found[p], F.lit(p)) for p in filled)) if filled else F.lit(""))

    matches = seen_as(False).isin([fingerprint(layout["paths"]) for layout in layouts])
    seen = records.withColumn("_fingerprint", F.when(matches, seen_as(False)).otherwise(seen_as(True)))

    def text(column: Column) -> Column:
        return F.coalesce(column.cast("string"), F.lit(""))

    def role(column: Column) -> Column:
        return reduce(lambda c, pair: c.when(column == pair[0], pair[1]), ROLES.items(),
                      F.when(column.isNull(), "")).otherwise(column)

    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if not set(layout["paths"]) <= set(filled):
            continue
        if "list" in layout:
            name, who, what = layout["list"]
            made = F.transform(F.arrays_zip(F.col(f"`{name}`.`{who}`").alias("role"), F.col(f"`{name}`.`{what}`").alias("text")),
                               lambda x: F.struct(role(x["role"]).alias("role"), text(x["text"]).alias("text")))
        else:
            made = F.array(*(F.struct(F.lit(who).alias("role"), F.concat_ws("\n", *(f"`{c}`" for c in parts)).alias("text"))
                             for who, parts in layout["single"]))
        turns = F.when(F.col("_fingerprint") == fingerprint(layout["paths"]), made).otherwise(turns)
    return seen.select(F.col(record_id), F.col("_fingerprint").alias("fingerprint"), turns.alias("turns"))


def escaped(text: Column) -> Column:
    """``text`` with a backslash more between every ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(turns: DataFrame, record_id: str, trained: str = "assistant") -> DataFrame:
    """(record_id, formatted, loss): the training text, and the spans (start,
    length, in code points from 0) of the texts whose role is ``trained``.

    Records without turns give an empty text, those of unknown layout (null turns) a null one.
    """
    one = turns.select(F.col(record_id).alias("id"), F.isnull("turns").alias("unknown"),
                       F.posexplode_outer("turns").alias("at", "turn"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("turn.role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    parts = one.select("id", "unknown", "at", F.col("turn.role").alias("role"), head.alias("head"), escaped(F.col("turn.text")).alias("text"))
    whole = F.concat("head", "text", F.lit(END + "\n"))
    before = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("whole", whole).withColumn(
        "start", F.coalesce(F.sum(F.length("whole").cast("long")).over(before), F.lit(0)) + F.length("head"))
    span = F.when(F.col("role") == trained, F.struct(F.col("start"), F.length("text").cast("long").alias("length")))
    return (placed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "whole"))).alias("parts"),
                                     F.sort_array(F.collect_list(span)).alias("loss"), F.bool_and("unknown").alias("unknown"))
            .select(F.col("id").alias(record_id),
                    F.when(~F.col("unknown"), F.array_join(F.col("parts.whole"), "")).alias("formatted"), "loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(head) + 2, F.length(part) - F.length(head) - len(END) - 2)
        return F.struct(unescaped(F.replace(head, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    parts = F.split(text, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss(text: Column, loss: Column) -> Column:
    """The trained texts in order, as an array."""
    return F.transform(loss, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
