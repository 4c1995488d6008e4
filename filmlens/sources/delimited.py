"""Delimited files: header CSV and TSV, null tokens, per-file encoding fallback, CSV export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values read as NULL, beside the empty field.
NULL_TOKENS: tuple[str, ...] = ("\\N", "NA")


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 header CSV files to the new folder ``path`` (an existing folder is an error).

    Fields holding commas, quotes or line breaks are quoted and quotes doubled;
    leading and trailing spaces are kept. An empty frame still yields a file
    holding the header line. As a file with line breaks in fields is read by one
    task, files have a bounded number of rows.
    """
    (df.write.option("maxRecordsPerFile", 1_000_000)
       .option("header", True).option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", "").option("encoding", "UTF-8")
       .csv(path))


def file_encodings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file, utf8): whether every line of each file is valid UTF-8.

    The text source hands Spark the raw line bytes, so ``is_valid_utf8`` sees
    invalid bytes; the check runs in parallel and yields one row per file.
    Compressed files are judged on their decompressed lines.
    """
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.is_valid_utf8(F.col("value")).alias("ok"))
    return lines.groupBy("file").agg(F.bool_and("ok").alias("utf8"))


def read_delimited(spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str],
                   null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read header delimited files into ``columns`` (name -> type).

    The separator follows each file name: tab for ``.tsv`` and ``.tsv.gz``,
    comma otherwise. A file whose bytes are all valid UTF-8 is read as UTF-8,
    any other file wholly as Latin-1. Empty fields and ``null_tokens`` become
    NULL. Quoted fields may hold separators, doubled quotes and line breaks.
    Only the per-file verdicts (one row per file) reach the driver.
    """
    groups: dict[tuple[str, str], list[str]] = {}
    for row in file_encodings(spark, paths).collect():
        f = unquote(row["file"])  # the metadata column has it as a URI
        sep = "\t" if f.endswith(".tsv") or f.endswith(".tsv.gz") else ","
        groups.setdefault((sep, "UTF-8" if row["utf8"] else "ISO-8859-1"), []).append(f)
    schema = ", ".join(f"`{c}` string" for c in columns)
    tokens = list(null_tokens) + [""]
    out = spark.createDataFrame([], schema)
    for (sep, encoding), files in sorted(groups.items()):
        part = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
                .option("quote", '"').option("escape", '"').option("multiLine", True)
                .option("mode", "FAILFAST").schema(schema).csv(files))
        out = out.unionByName(part)
    return out.select(*[F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).cast(t).alias(c)
                        for c, t in columns.items()])
