"""Lenient typing of numbers that arrive as text, as column expressions.

Provider figures come as strings such as ``7,5``, ``87%`` or
``455/524 (87%)``. These expressions type them inside Spark's generated code;
nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INT_TEXT = r"^\s*[+-]?\d+\s*$"


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def _finite(value: Column) -> Column:
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)).otherwise(value)


def to_double(raw: Column) -> Column:
    """Trimmed text as a double; a comma is a decimal point; junk, NaN and infinities give NULL."""
    text = F.regexp_replace(F.trim(raw.cast("string")), ",", ".")
    return _plain_number(text)


def to_int(raw: Column, type_name: str = "int") -> Column:
    """Text as an integer, truncated toward zero through a double; junk gives NULL."""
    return _try_cast(to_double(raw), type_name)


def _strip_pct(c: Column) -> Column:
    return F.regexp_replace(c, r"^[% ]+|[% ]+$", "")


def _plain_number(c: Column) -> Column:
    """Text that is a number as a whole as a double; anything else gives NULL."""
    return _finite(_try_cast(F.regexp_extract(c, _NUMBER_TEXT, 0), "double"))


def stat_value(raw: Column) -> Column:
    """Type one statistic display string.

    Returns a struct ``(kind, number, successful, total, percentage)``:

    * ``ratio`` for text holding ``/`` and ``(`` and ending in ``)``: the two
      integers before the first ``(`` and the stated percentage inside it as a
      fraction to 4 places, replaced by round(s/t, 4) when t > 0 and the stated
      one is absent or off by more than 0.005. Any part that does not parse
      gives a ratio of three NULLs.
    * ``float`` for ``x%``: x/100 to 4 places (no decimal comma here).
    * ``int`` or ``float`` for a plain number, decimal comma accepted.
    * NULL kind for NULL, blank or unparsable input.
    """
    text = F.trim(raw.cast("string"))
    is_blank = text.isNull() | (text == "")
    is_ratio = text.contains("/") & text.contains("(") & text.endswith(")")
    is_pct = text.endswith("%")

    frac = F.substring_index(text, "(", 1)
    halves = F.split(frac, "/")
    s_txt, t_txt = F.get(halves, 0), F.get(halves, 1)
    fraction_ok = (F.size(halves) == 2) & s_txt.rlike(_INT_TEXT) & t_txt.rlike(_INT_TEXT)
    s = _try_cast(F.trim(s_txt), "int")
    t = _try_cast(F.trim(t_txt), "int")
    after = F.substring(text, F.instr(text, "(") + 1, 1 << 30)
    inner = _strip_pct(F.substring_index(F.substring_index(after, "(", 1), ")", 1))
    stated_val = _plain_number(inner)
    stated = F.bround(stated_val / 100.0, 4)
    stated_ok = (inner == "") | stated_val.isNotNull()
    computed = F.bround(F.try_divide(s.cast("double"), F.nullif(t, F.lit(0)).cast("double")), 4)
    pct = (
        F.when((t > 0) & stated.isNull(), computed)
        .when((t > 0) & (F.abs(stated - computed) > 0.005), computed)
        .otherwise(stated)
    )
    ratio_ok = fraction_ok & s.isNotNull() & t.isNotNull() & stated_ok

    pct_num = F.bround(_plain_number(_strip_pct(text)) / 100.0, 4)
    plain = to_double(text)

    number = F.when(is_blank | is_ratio, F.lit(None)).when(is_pct, pct_num).otherwise(plain)
    kind = (
        F.when(is_blank, F.lit(None))
        .when(is_ratio, F.lit("ratio"))
        .when(number.isNull(), F.lit(None))
        .when(is_pct, F.lit("float"))
        .when(number == F.floor(number), F.lit("int"))
        .otherwise(F.lit("float"))
    )
    good = is_ratio & ratio_ok
    return F.struct(
        kind.alias("kind"),
        number.cast("double").alias("number"),
        F.when(good, s).alias("successful"),
        F.when(good, t).alias("total"),
        F.when(good, pct).cast("double").alias("percentage"),
    )
