"""Results of a job's steps, stored so that later steps don't compute them again."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` and read it back (an existing path is an error).

    Reading back cuts the lineage, so later steps start from the stored rows.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
