"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.llm.storage import Scratch


def _stars(pairs: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the smallest of them; pairs: (u, v) with v a neighbour of u."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u")


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that links lead to.

    Runs until nothing changes, which takes about the logarithm of the longest chain in rounds. Only aggregates and
    joins are used, so a component of any size never lies in one task; each round is stored.
    """
    scratch, turn = Scratch(links.sparkSession, "components"), 0
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges = scratch.keep(edges, "edges-0")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _stars(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        turn += 1
        edges = scratch.keep(small.where("u != v").distinct(), f"edges-{turn}")
        scratch.drop(f"edges-{turn - 1}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
