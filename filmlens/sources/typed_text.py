"""Strict loads from text: every field is typed, and one malformed number fails the whole load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.sources.delimited import read_delimited

# The numbers that each type takes.
NUMBERS = {"bigint": r"^[+-]?[0-9]+$", "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"}


class MalformedNumberError(ValueError):
    """A field that should hold a number holds something else."""


def strict_column(name: str, kind: str, empty: object = None) -> Column:
    """A text column as ``kind``: ``empty`` where there is no text, and an error that names the field where it is no such number."""
    text = F.col(name)
    value = text
    if kind in NUMBERS:
        wrong = F.raise_error(F.concat(F.lit(f"{MalformedNumberError.__name__}: {name} is "), text)).cast(kind)
        value = F.when(text.rlike(NUMBERS[kind]), text.cast(kind)).otherwise(wrong)
    return F.when(text.isNull() | (text == ""), F.lit(empty).cast(kind)).otherwise(value).alias(name)


def read_typed(spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str], empty: Mapping[str, object] | None = None) -> DataFrame:
    """Header delimited files as a typed table; ``columns`` maps names to types, ``empty`` to what an empty field gives, else NULL.

    Text stays as it is, with outer spaces and line breaks. The check runs with the query that uses the rows, so a table
    written from them is either right as a whole or not written.
    """
    text = read_delimited(spark, paths, dict.fromkeys(columns, "string"), null_tokens=())
    return text.select(*[strict_column(c, kind, (empty or {}).get(c)) for c, kind in columns.items()])
