"""Text helpers: comparison keys for labels, tag stripping, entity decoding
and number extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Comparison key of a label: lower case, accents stripped, snake case.

    'San Ámbar  ' -> 'san_ambar'.  Runs of characters other than a-z and 0-9
    become one underscore; leading and trailing underscores are dropped.
    Null stays null; a label without letters or digits gives ''.
    """
    t = F.translate(F.lower(_col(c)), "áéíóúüñ", "aeiouun")
    snake = F.regexp_replace(t, "[^a-z0-9]+", "_")
    return F.regexp_replace(snake, "^_+|_+$", "")


def trim_all(c: Column | str) -> Column:
    """Trim any whitespace, non-breaking spaces included."""
    return F.regexp_replace(_col(c), "^[\\s\u00a0]+|[\\s\u00a0]+$", "")


def strip_tags(c: Column | str) -> Column:
    """Remove every ``<...>`` tag from an HTML fragment."""
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


def decode_entities(c: Column | str) -> Column:
    """Decode the common HTML entities (&lt; &gt; &quot; &#39; &nbsp; &amp;)."""
    x = _col(c)
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&nbsp;", "\u00a0"), ("&amp;", "&")]:
        x = F.replace(x, F.lit(entity), F.lit(char))
    return x


ES_DECIMAL_PATTERN = r"(?<!\d)\d{1,3}(?:\.\d{3})*,\d+(?!\d)"


def extract_es_numbers(c: Column | str) -> Column:
    """Every Spanish-style decimal number in a text, in order, as doubles.

    A number is 1 to 3 digits, dot-separated groups of 3, a decimal comma and
    digits, not touching other digits: 'total 1.234,5 y 7,25' -> [1234.5, 7.25].
    """
    found = F.regexp_extract_all(_col(c), F.lit(ES_DECIMAL_PATTERN), 0)
    return F.transform(found, lambda s: F.regexp_replace(F.regexp_replace(s, r"\.", ""),
                                                         ",", ".").cast("double"))


def first_integer(c: Column | str) -> Column:
    """The first maximal run of digits in a text as a bigint; null if none."""
    run = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(run != "", run.try_cast("bigint"))
