"""Printing helpers for bulletins: Spanish month labels, decimal cutting,
money text and trend markers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spanish month names with a capital initial, January first.
MONTH_LABELS_ES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                   "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label_es(c: Column | str, style: str = "long") -> Column:
    """Spanish label of a month date.

    ``long`` 'Junio del 2024', ``short`` 'Junio 2024', ``upper`` 'JUNIO 2024',
    ``numeric`` '6-2024'.
    """
    d = _col(c)
    name = F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS_ES]), F.month(d))
    year = F.year(d).cast("string")
    if style == "long":
        return F.concat(name, F.lit(" del "), year)
    if style == "short":
        return F.concat(name, F.lit(" "), year)
    if style == "upper":
        return F.upper(F.concat(name, F.lit(" "), year))
    if style == "numeric":
        return F.concat(F.month(d).cast("string"), F.lit("-"), year)
    raise ValueError(f"unknown month label style: {style}")


def cut_decimals(c: Column | str, digits: int = 1, mode: str = "trunc") -> Column:
    """Cut a value to ``digits`` decimals the way bulletins print them.

    The value is first rounded to 9 decimals, so binary noise such as
    19.99999999999 does not lose a whole unit; then it is cut toward zero
    (``trunc``) or toward minus infinity (``floor``) in exact decimal
    arithmetic.  -1.25 gives -1.2 with ``trunc`` and -1.3 with ``floor``.
    """
    x = F.round(_col(c), 9).cast("decimal(38,9)")
    down = F.floor(x, F.lit(digits))
    up = F.ceil(x, F.lit(digits))
    if mode == "floor":
        out = down
    elif mode == "trunc":
        out = F.when(x >= 0, down).otherwise(up)
    else:
        raise ValueError(f"unknown cut mode: {mode}")
    return out.cast("double")


@F.pandas_udf(T.StringType())
def _format_amount_es(values: pd.Series) -> pd.Series:
    def fmt(v):
        if v is None or pd.isna(v):
            return None
        text = f"{v:,.2f}"
        return text.replace(",", "\x00").replace(".", ",").replace("\x00", ".")
    return values.map(fmt)


def format_amount_es(c: Column | str, prefix: str = "$ ") -> Column:
    """Money text ``$ 1.234.567,89``: two decimals rounded from the stored
    double (exact halves to even), dots between thousands, decimal comma.

    Exact rounding of the binary value is not available as a Spark
    expression, so this one helper runs as an Arrow-batched pandas function.
    """
    text = _format_amount_es(_col(c))
    return F.when(text.isNotNull(), F.concat(F.lit(prefix), text))


def trend_word(c: Column | str) -> Column:
    """'up', 'down' or 'flat' by the sign of a change; null stays null."""
    x = _col(c)
    return F.when(x > 0, "up").when(x < 0, "down").when(x == 0, "flat")


def trend_label(c: Column | str, two_way: bool = False) -> Column:
    """Marker and signed percent: 1.2345 -> '▲ +1,23%', -0.5 -> '▼ -0,50%', 0 -> '= 0,00%'.

    The percent is rounded half away from zero to 2 decimals; the sign
    follows the rounded value.  The two-way form has no flat marker: 0 counts
    as up.
    """
    x = _col(c)
    r = F.round(x, 2)
    digits = F.regexp_replace(F.format_string("%.2f", F.abs(r)), r"\.", ",")
    sign = F.when(r > 0, "+").when(r < 0, "-").otherwise("")
    if two_way:
        marker = F.when(x < 0, "▼").otherwise("▲")
    else:
        marker = F.when(x > 0, "▲").when(x < 0, "▼").otherwise("=")
    return F.when(x.isNotNull(), F.concat(marker, F.lit(" "), sign, digits, F.lit("%")))
