"""Scalar text functions used by the cleaning recipes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding whitespace, optional sign, digits, optional '.' and
# any digits: the integer part is group 1.
LENIENT_INT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def upper_code(c: Column) -> Column:
    """Unicode upper case, without trimming; null stays null."""
    return F.upper(c)


def title_case(c: Column) -> Column:
    """First character and each character after a space upper-cased, the rest lower.

    Only U+0020 starts a word: ``'GDP per-capita (USD)'`` gives
    ``'Gdp Per-capita (usd)'``.  Idempotent.
    """
    return F.initcap(c)


def lenient_int(c: Column) -> Column:
    """Read text as INT leniently: fractions truncated, junk and overflow null.

    ``'2014.7'`` -> 2014, ``' 2017 '`` -> 2017, ``'YR2014'`` / ``''`` / ``'n/a'``
    -> null, and a value outside the INT range -> null.  Works with ANSI mode
    on, where a plain cast would raise.
    """
    digits = F.regexp_extract(c.cast("string"), LENIENT_INT_PATTERN, 1)
    return digits.try_cast("int")


NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def lenient_number(c: Column) -> Column:
    """Text as DOUBLE if it is a decimal number, surrounding white space aside; else null."""
    return F.when(F.regexp_like(c, F.lit(NUMBER_PATTERN)), F.trim(c).try_cast("double"))
