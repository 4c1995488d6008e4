"""Shared plumbing for the named jobs."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

from filmlens.session import shared_dir
from filmlens.sources.store import TableStore


def table_home(spark: SparkSession, folder: str, job: str) -> str:
    """Stable output folder of a job for one source folder, under the shared folder.

    A rerun works in the same place.
    """
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/filmlens-tables/{digest}/{job}"


def run_home(spark: SparkSession, folder: str, job: str) -> str:
    """A new output folder for one run of a job; nothing already stored is touched.

    Runs sort by start time, so the newest copy of a job's tables is the last folder.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_home(spark, folder, job)}/run={stamp}-{uuid.uuid4().hex[:8]}"


def job_store(spark: SparkSession, folder: str, job: str) -> TableStore:
    """The store of a job's tables for one source folder. Each run replaces the tables of the run before."""
    return TableStore(spark, f"{table_home(spark, folder, job)}/store")
