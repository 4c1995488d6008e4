"""Keep-one-row-per-key operators and key differences.

None of them uses a window over the key: they are aggregations (``min_by`` /
``max_by`` over a struct, or ``min`` of a unique line number followed by a
semi join), which Spark combines map-side before the shuffle, so a hot key
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (a tuple, compared left to right).

    NULL keys count as equal. Columns and their order are kept.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order_key).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*cols)


def first_by_line(df: DataFrame, keys: Sequence[str], line: str = "line_no") -> DataFrame:
    """One row per key, the lowest ``line`` winning, where ``line`` is unique per row.

    Two phases: the winning line numbers come from a hash aggregation over
    (keys, line) only, then a semi join on ``line`` keeps those rows. Columns
    the caller never uses are pruned from the scan, instead of travelling
    through the aggregation. NULL keys count as equal.
    """
    winners = df.groupBy(*keys).agg(F.min(line).alias(line)).select(line)
    return df.join(winners, line, "left_semi")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the largest ``order``."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_key).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*cols)


def unmatched_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str):
    """Whole rows of each side whose key the other side lacks: (left_only, right_only)."""
    lk = left.select(F.col(left_key).alias("_k")).distinct()
    rk = right.select(F.col(right_key).alias("_k")).distinct()
    left_only = left.join(rk, left[left_key] == rk["_k"], "left_anti")
    right_only = right.join(lk, right[right_key] == lk["_k"], "left_anti")
    return left_only, right_only


def union_matches(*frames: DataFrame) -> DataFrame:
    """Union-all aligned by column name; columns missing on one side are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
