"""Small made-up corpora with repeats, ties and odd rows for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string"


def odd_documents(spark, words: int = 300, n: int = 60, seed: int = 1):
    """Documents that share passages and lines, with copies, null and empty texts,
    one long text, a null id, a repeated row, and a column named like an edit."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(200)]

    def prose(k):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\n", "\t "]) for _ in range(k))

    passages = [prose(90) for _ in range(4)]
    line = "This made-up line is shared by many of the test's documents"
    texts = []
    for i in range(n):
        parts = [prose(rng.randint(0, words)), rng.choice(passages), prose(rng.randint(0, words // 3))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 3), f"\n \t{line.upper() if i % 2 else line}\r\n")
        texts.append("".join(parts))
    texts[7] = texts[3]
    texts[9] = texts[3].replace(" ", "\n", 1)
    texts[11], texts[12], texts[13], texts[14] = None, "", " \n ", "x"
    texts[15] = passages[0] * 3 + "ab" * 400 + prose(4000)
    rows = [(i * 3 % n if n % 3 else i, t, "en", f"s{i % 3}", 0, "clash") for i, t in enumerate(texts)]
    rows += [(None, texts[4], None, None, None, None), rows[5]]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
