"""Title keys and token handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.split() and str.strip() see it.
WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs, no-break spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def title_key(c: Column) -> Column:
    """Matching key of a title.

    NULL gives ''. Lower-case, delete every character other than a-z, 0-9,
    white space and '-', collapse white space runs to one space, trim, then
    drop a first word 'the' or 'a' when more words follow.
    """
    s = F.lower(F.coalesce(c, F.lit("")))
    s = F.regexp_replace(s, r"(?U)[^a-z0-9\s-]", "")
    s = F.trim(F.regexp_replace(s, r"(?U)\s+", " "))
    return F.regexp_replace(s, r"^(?:the|a) (?=.)", "")


def compact_key(c: Column) -> Column:
    """The matching key without white space and '-', for titles whose word breaks are not known."""
    return F.regexp_replace(title_key(c), r"(?U)[\s-]", "")


def slug_title(c: Column) -> Column:
    """Title text of an RT slug: '-' and '_' become spaces, ends trimmed, NULL gives ''."""
    return strip_ws(F.translate(F.coalesce(c, F.lit("")), "-_", "  "))


def token_sorted(c: Column) -> Column:
    """Split on white space, sort the tokens, join with one space. NULL gives ''."""
    tokens = F.split(F.coalesce(c, F.lit("")), r"(?U)\s+")
    tokens = F.filter(tokens, lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def is_blank(c: Column) -> Column:
    """NULL or '' (no trimming)."""
    return c.isNull() | (c == "")
