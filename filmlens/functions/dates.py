"""Dates in mixed formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-date formats tried in order; the first that reads the whole value wins.
RELEASE_DATE_FORMATS: tuple[str, ...] = (
    "yyyy-M-d", "yyyy-M-d HH:mm:ss", "MMM d, yyyy", "MMMM d, yyyy", "M/d/yyyy", "yyyy",
)


def parse_date(c: Column, formats: Sequence[str] = RELEASE_DATE_FORMATS) -> Column:
    """Date read by the first format that reads the whole value, else NULL."""
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def matched_format(c: Column, formats: Sequence[str] = RELEASE_DATE_FORMATS) -> Column:
    """Pattern of the first format that reads the value, NULL if none does."""
    expr = None
    for f in formats:
        hit = F.try_to_date(c, f).isNotNull()
        expr = F.when(hit, F.lit(f)) if expr is None else expr.when(hit, F.lit(f))
    return expr


def release_year(c: Column, formats: Sequence[str] = RELEASE_DATE_FORMATS) -> Column:
    """Year of a mixed-format date; 0 when unknown or unreadable."""
    return F.coalesce(F.year(parse_date(c, formats)), F.lit(0)).cast("int")


def review_timestamp(c: Column) -> Column:
    """Review creation time as timestamp_ntz.

    Accepts yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and MM/dd/yyyy; anything else
    (including impossible dates such as 0000-00-00) gives NULL. No time zone
    is involved.
    """
    iso_day = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    iso_time = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    us_day = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    us_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"),
                      F.substring(c, 4, 2))
    text = F.when(iso_day | iso_time, c).when(us_day, us_iso)
    return text.try_cast("timestamp_ntz")


def year_of_text(c: Column) -> Column:
    """Integer of characters 1-4 when they are digits, else 0."""
    s = F.substring(c, 1, 4)
    return F.when(s.rlike(r"^[0-9]+$"), s.cast("int")).otherwise(F.lit(0))


def month_of_text(c: Column) -> Column:
    """Integer of characters 6-7 when they are digits, else NULL."""
    s = F.substring(c, 6, 2)
    return F.when(s.rlike(r"^[0-9]+$"), s.cast("int"))
