"""Layouts, exact round trips and loss spans of formatted chats; all texts are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from statpanel.llm.chat_format import canonical_turns, formatted, read_loss, read_turns
from statpanel.llm.queries import formatted_chat_digests

SCHEMA = """id long, prompt string, response string, instruction string, input string, output string,
messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>, formatted string"""


def test_layouts(spark):
    rows = [(1, "p", "r") + (None,) * 6, (2, None, None, "i", None, "o", None, None, "clash"),
            (3, None, None, "i", "x", "o", None, None, None), (4,) + (None,) * 5 + ([("user", "a"), ("assistant", None)], None, None),
            (5,) + (None,) * 6 + ([("human", "b"), ("gpt", "c"), (None, "d")], None), (6,) + (None,) * 8,
            (7, "p", None, "i") + (None,) * 5]
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(spark.createDataFrame(rows, SCHEMA), "id").collect()}
    assert got == {1: [("user", "p"), ("assistant", "r")], 2: [("user", "i"), ("assistant", "o")],
                   3: [("user", "i\nx"), ("assistant", "o")], 4: [("user", "a"), ("assistant", "")],
                   5: [("user", "b"), ("assistant", "c"), ("", "d")], 6: None, 7: None}


def test_every_record_is_formatted(spark):
    rows = [(1, "p", "r") + (None,) * 3 + ([("user", "a")], None, None), (2, "p") + (None,) * 7, (3,) + (None,) * 5 + ([], None, None),
            (4,) + (None,) * 5 + ([("user", None), ("assistant", None)], None, None), (5, "p", "r", None, None, None, [], None, None)]
    got = {r.id: r.formatted for r in formatted(canonical_turns(spark.createDataFrame(rows, SCHEMA), "id"), "id").collect()}
    turn = "<|im_start|>{}\n{}<|im_end|>\n".format
    assert got == {1: None, 2: None, 3: "", 4: turn("user", "") + turn("assistant", ""), 5: turn("user", "p") + turn("assistant", "r")}


def test_round_trip_of_control_strings(spark):
    rng = random.Random(4)
    parts = ["<|im_start|>", "<|im_end|>", "<\\|", "<\\\\|br|>", "<", "|", "\\", "\n", "é", "🤗", "$1", "assistant", " ", ""]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
    rows = [(i, [(rng.choice(["user", "assistant", "assistant", text()]), text()) for _ in range(rng.randint(1, 6))]) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, turns array<struct<role: string, text: string>>")
    back = formatted(canonical_turns(table, "id"), "id").select(
        "id", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    assert {r.id: [tuple(t) for t in r.turns] for r in back} == dict(rows)
    assert {r.id: r.loss for r in back} == {i: [t for who, t in turns if who == "assistant"] for i, turns in rows}


def test_digests_of_odd_rows(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (1, None, None, "z"), (1, 2, "assistant", "a"), (None, 1, "user", "q")]
    got = {r.conv_id: r for r in formatted_chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].n_turns == 4 and got[1].loss_chars == 2 and got[None].n_turns == 1
    assert got[1].turns_sha256 == hashlib.sha256(b"\nz\nuser\n\nassistant\na\nassistant\nb\n").hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert formatted_chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
