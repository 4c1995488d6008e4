"""Finance columns: ROI, decade, budget tier and the unicorn rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ROI above this many percent marks a unicorn (exactly this value is not one).
UNICORN_ROI = 10000
# ROI above this many percent marks a winner; below 0 a loser.
WINNER_ROI = 1000
# Budget tiers: upper bounds (exclusive) in dollars, in order; the rest is 'wide'.
BUDGET_TIERS: tuple[tuple[str, int], ...] = (
    ("micro", 1_000_000), ("low", 10_000_000), ("mid", 50_000_000),
)
TOP_TIER = "wide"
TIER_ORDER = ("micro", "low", "mid", "wide")


def roi_cents(budget: Column, revenue: Column) -> Column:
    """ROI in hundredths of a percent, rounded half away from zero; NULL when budget <= 0.

    Integer arithmetic: sign(d) * ((|d| * 20000 + budget) div (2 * budget)) with
    d = revenue - budget, in decimal(38,0) so that no input size can overflow.
    """
    b = budget.cast("decimal(38,0)")
    d = revenue.cast("decimal(38,0)") - b
    n, m = F.abs(d) * 20000 + b, b * 2
    magnitude = (n - n % m) / m  # a decimal quotient is rounded, so only whole ones are taken
    return F.when(budget > 0, (F.signum(d) * magnitude).cast("bigint"))


def roi(budget: Column, revenue: Column) -> Column:
    """ROI in percent to two places: (revenue - budget) x 100 / budget, half away from zero."""
    return roi_cents(budget, revenue) / F.lit(100.0)


def cents_of(roi_col: Column) -> Column:
    """Exact hundredths of a two-place ROI value, for order-independent sums."""
    return F.round(roi_col * 100).cast("bigint")


def mean_roi(roi_col: Column, where: Column | None = None) -> Column:
    """Unweighted mean of two-place ROI values, summed exactly in hundredths.

    With ``where``, only rows meeting it count; NULL when no row does.
    """
    cents = cents_of(roi_col).cast("decimal(38,0)")
    if where is not None:
        cents = F.when(where, cents)
    return F.try_divide(F.sum(cents), F.count(cents) * F.lit(100.0))


def mean_roi_adjusted(roi_col: Column) -> Column:
    """Mean ROI over films that are not unicorns."""
    return mean_roi(roi_col, roi_col <= UNICORN_ROI)


def decade_label(release_date: Column) -> Column:
    """First three characters of the date followed by '0s' ('1999-07-14' gives '1990s')."""
    return F.concat(F.substring(release_date, 1, 3), F.lit("0s"))


def budget_tier(budget: Column) -> Column:
    """micro below 1M, low below 10M, mid below 50M, otherwise wide."""
    expr = None
    for name, bound in BUDGET_TIERS:
        expr = F.when(budget < bound, name) if expr is None else expr.when(budget < bound, name)
    return expr.otherwise(TOP_TIER)


def decade_of_year(year: Column) -> Column:
    """Year minus its last digit."""
    return (year - year % 10).cast("int")
