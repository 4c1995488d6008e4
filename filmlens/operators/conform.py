"""Schema conformance for delimited sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A source lacks columns a job requires."""


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")


def conform_schema(df: DataFrame, columns: Mapping[str, str], renames: Mapping[str, str] | None = None,
                   required: Sequence[str] = (), source: str = "input") -> DataFrame:
    """Check required columns, rename, pad absent columns with typed NULLs, order and drop extras.

    ``columns`` maps each output column to its Spark type.
    """
    require_columns(df, required, source)
    if renames:
        df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    return df.select(*[F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in columns.items()])
