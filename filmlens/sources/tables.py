"""Source tables stored as one Parquet dataset per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the same table as a file stream; new files landing beside it become new batches.

    A landing folder (``<folder>/<name>.parquet`` as a directory of files) streams
    file by file; a single-file table streams as one batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob lets a single-file table act as a stream source as well as a folder.
    folder_part, _, leaf = path.rpartition("/")
    return reader.parquet(f"{folder_part}/{leaf.replace('.parquet', '[.]parquet')}")
