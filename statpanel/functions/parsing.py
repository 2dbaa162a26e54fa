"""Parsing of locale-formatted text into numbers and dates.

Published sheets write numbers the Spanish way (``1.234,56``: dot for
thousands, comma for decimals), percents as ``12,5%``, dates day first and
months as Spanish abbreviations (``sept-22``).  Every parser checks the shape
with a pattern first and returns null for any other text, so junk such as
``///``, ``s`` or words never becomes a number by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month abbreviations as printed in sheets, with their month number.
MONTH_ABBREVIATIONS_ES = {
    "ene": 1, "feb": 2, "mar": 3, "abr": 4, "may": 5, "jun": 6, "jul": 7, "ago": 8,
    "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dic": 12,
}
# Full Spanish month names, lower case, with their month number.
MONTH_NAMES_ES = {
    "enero": 1, "febrero": 2, "marzo": 3, "abril": 4, "mayo": 5, "junio": 6, "julio": 7,
    "agosto": 8, "septiembre": 9, "octubre": 10, "noviembre": 11, "diciembre": 12,
}

_ES_NUMBER = r"(\d{1,3}(\.\d{3})+|\d+)(,\d+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _es_to_double(body: Column) -> Column:
    """``1.234,5`` -> 1234.5 for text already known to have the Spanish shape."""
    return F.regexp_replace(F.regexp_replace(body, r"\.", ""), ",", ".").try_cast("double")


def parse_number_es(c: Column | str) -> Column:
    """Spanish-style number or amount: ``$1.234,56``, ``73,97``, ``12.345``, ``-3,5``.

    The trimmed text may start with ``$`` and spaces, then an optional minus,
    then digits grouped in threes by dots (or plain digits) and an optional
    decimal comma.  Anything else is null.
    """
    t = F.trim(_col(c))
    shape = r"^(\$\s*)?-?" + _ES_NUMBER + r"$"
    body = F.regexp_replace(t, r"^\$\s*", "")
    return F.when(t.rlike(shape), _es_to_double(body))


def parse_number_us(c: Column | str) -> Column:
    """US-style amount ``$ 1,234.5`` (comma thousands, dot decimals); else null."""
    t = F.trim(_col(c))
    shape = r"^(\$\s*)?-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?$"
    body = F.regexp_replace(F.regexp_replace(t, r"^\$\s*", ""), ",", "")
    return F.when(t.rlike(shape), body.try_cast("double"))


def parse_percent_es(c: Column | str) -> Column:
    """``12,5%`` -> 0.125.  A percent sign is required; spaces before it are allowed."""
    t = F.trim(_col(c))
    shape = r"^-?" + _ES_NUMBER + r"\s*%$"
    body = F.regexp_replace(t, r"\s*%$", "")
    return F.when(t.rlike(shape), _es_to_double(body) / 100.0)


def parse_rate_es(c: Column | str, require_percent: bool = False) -> Column:
    """Survey rate cell: ``45,3%`` or ``45,3`` -> 0.453; ``///`` and words -> null."""
    t = F.trim(_col(c))
    shape = r"^-?\d+(,\d+)?%$" if require_percent else r"^-?\d+(,\d+)?%?$"
    body = F.regexp_replace(t, "%$", "")
    return F.when(t.rlike(shape), _es_to_double(body) / 100.0)


def implied_decimals(c: Column | str, divisor: float = 1000.0) -> Column:
    """Legacy reading: drop every ``,`` and ``%`` and divide the integer left.

    Right only when the text has a fixed number of decimals (one decimal with a
    divisor of 1000 for percents), which is how the legacy boards were read.
    """
    t = F.regexp_replace(F.trim(_col(c)), "[,%]", "")
    return F.when(t.rlike(r"^-?\d+$"), t.try_cast("double") / F.lit(divisor))


def parse_day_first(c: Column | str) -> Column:
    """Day-first date ``1/10/2015`` or ``25/03/2016``, or ISO ``2015-10-01``.

    Impossible dates such as ``31/2/2020`` are null.
    """
    t = F.trim(_col(c))
    return (F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy"))
            .when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")))


def _month_map(mapping: dict[str, int]) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def parse_month_es(c: Column | str) -> Column:
    """Spanish month label to the first day of the month.

    Accepts ``sept-2022``, ``sep-22`` (two-digit years are 2000+), ``Jul-21*``
    (one trailing star dropped, any case) and ``Junio 2024``.  Anything else,
    area names included, is null.
    """
    t = F.lower(F.regexp_replace(F.trim(_col(c)), r"\*$", ""))
    abbr = "|".join(sorted(MONTH_ABBREVIATIONS_ES, key=len, reverse=True))
    names = "|".join(MONTH_NAMES_ES)
    short_re = rf"^({abbr})-(\d{{2}}|\d{{4}})$"
    long_re = rf"^({names}) (\d{{4}})$"
    short_year = F.regexp_extract(t, short_re, 2)
    year = F.when(F.length(short_year) == 2, short_year.cast("int") + 2000) \
        .otherwise(short_year.cast("int"))
    short_month = _month_map(MONTH_ABBREVIATIONS_ES)[F.regexp_extract(t, short_re, 1)]
    long_month = _month_map(MONTH_NAMES_ES)[F.regexp_extract(t, long_re, 1)]
    long_year = F.regexp_extract(t, long_re, 2).cast("int")
    return (F.when(t.rlike(short_re), F.make_date(year, short_month, F.lit(1)))
            .when(t.rlike(long_re), F.make_date(long_year, long_month, F.lit(1))))


def excel_serial_date(c: Column | str) -> Column:
    """Spreadsheet serial day number to a date: days since 1899-12-30."""
    t = F.trim(_col(c))
    days = t.try_cast("int")
    return F.when(t.rlike(r"^\d+$") & days.isNotNull(),
                  F.date_add(F.lit("1899-12-30").cast("date"), days))
