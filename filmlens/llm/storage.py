"""Intermediate tables of long jobs, written to the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from filmlens.session import shared_dir


class Scratch:
    """Tables that one run writes, reads back and may drop again.

    A written table cuts the lineage: when an executor is lost, only work after the table is done again.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.home = f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back. The shuffle files behind it are of no more use and go at once."""
        tidy = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(tidy)
        self.spark.conf.set(tidy, "true")
        try:
            frame.write.parquet(f"{self.home}/{name}")
        finally:
            self.spark.conf.set(tidy, before)
        return self.spark.read.schema(frame.schema).parquet(f"{self.home}/{name}")

    def uri(self) -> str:
        """The folder as scheme://authority/path; one without a scheme lies in Spark's default file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.home)
        whole = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
        return f"{whole.getScheme()}://{whole.getAuthority() or ''}{whole.getPath()}"

    def drop(self, name: str) -> None:
        """Delete a table that this object has written."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.home}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
