"""Exact search for the highest inner products, term by term.

Vectors are rows of integer weights over terms (their dimensions). Within a block of candidate rows each term has a
posting list; each term of a query scatters its weighted postings into the query's dense score array. The best scores
of a block are found by partial selection, and the blocks' lists are merged. Every query meets every row: queries and
candidates are cut into blocks of bounded size, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmlens.sources.tables import read_table

QUERY_BLOCK = 512
ROW_BLOCK = 8192


def finite_vectors(table: DataFrame, *more: str) -> DataFrame:
    """(vec_id, embedding as doubles) and the columns ``more`` of the rows whose vectors hold only finite numbers and at least one."""
    whole = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *more)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return whole.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)


def _matrix(rows: pd.Series) -> np.ndarray:
    """Integer weights, a row each; shorter vectors lack the last terms."""
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, with ties to earlier places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _searcher(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        ids, asked = rows.vec_id.to_numpy(), queries.vec_id.to_numpy()
        out = []
        if len(ids) and len(asked):
            weights, wanted = _matrix(rows.weights), _matrix(queries.weights)
            scores = np.zeros((len(asked), len(ids)), np.int64)
            for term in range(min(weights.shape[1], wanted.shape[1])):
                postings, users = np.flatnonzero(weights[:, term]), np.flatnonzero(wanted[:, term])
                held = weights[postings, term]
                if len(postings) == len(ids):
                    for user in users:
                        scores[user] += wanted[user, term] * held
                else:
                    for user in users:
                        scores[user, postings] += wanted[user, term] * held
            for query, line in zip(asked, scores):
                others = np.flatnonzero(ids != query)
                best = others[_best(line[others], k)]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": line[best]}))
        return pd.concat(out) if out else pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
    return search


def top_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product with each query, ties to smaller ids.

    Both inputs have vec_id and ``weights``, an array of long. A query doesn't find the row of its own id. With fewer
    than k other rows all are returned; without queries or rows the result is empty.
    """
    sides = []
    for side, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)):
        blocks = max(1, -(-side.count() // size))
        sides.append((side.select("vec_id", "weights"), blocks, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
    (asked, q_blocks, q_own), (held, r_blocks, r_own) = sides

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = asked.withColumn("q", q_own).withColumn("r", every(r_blocks))
    held = held.withColumn("r", r_own).withColumn("q", every(q_blocks))
    found = asked.groupBy("q", "r").cogroup(held.groupBy("q", "r")).applyInPandas(_searcher(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the ``embeddings`` table, on components in steps of 1/256."""
    weights = F.transform("embedding", lambda x: F.floor(x * 256).cast("long"))
    rows = finite_vectors(read_table(spark, folder, "embeddings")).select("vec_id", weights.alias("weights"))
    return top_products(rows.where("vec_id % 50 = 0"), rows, 5)
