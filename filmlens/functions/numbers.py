"""Lenient number parsing for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlens.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_double(c: Column) -> Column:
    """The value as double when it is a plain decimal number (outer white space allowed), else NULL.

    Spark's own cast also accepts 'nan', 'inf' and suffixes such as '5d'; the
    pattern check keeps those out.
    """
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))


def int_or_zero(c: Column) -> Column:
    """Whole part of a plain decimal number as bigint, else 0 ('1999.0' gives 1999, a number too large for bigint 0)."""
    return F.coalesce(plain_double(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def money(c: Column) -> Column:
    """Currency text to double: every character but digits and dots is deleted.

    '$31.4M' gives 31.4 and '-$5' gives 5; what is left must be one number, else NULL.
    """
    s = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(s.rlike(UNSIGNED_DECIMAL), s.cast("double"))
