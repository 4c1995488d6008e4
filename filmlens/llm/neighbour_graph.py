"""Approximate nearest neighbours by inner product: a neighbour graph and greedy search in it.

The index is cut into shards of bounded size. In every shard each vector is linked to its nearest ones, and they to it. A
query searches each shard greedily: from entry points that lead to every vector of the shard it always moves on from the
nearest ones not yet expanded, until all in its beam are. The shards' findings are merged by exact inner product in double
precision.

The neighbours of a shard come from one matrix product, as do the scores of the entry points, which are many: steps in the
graph then only have to find what lies between them.

Equal vectors are one node, so a vector with any number of copies neither fills its neighbours' lists nor cuts them off.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmlens.llm.storage import Scratch
from filmlens.llm.top_k import finite_vectors
from filmlens.sources.tables import read_table

SHARD_ROWS = 16384  # on average
NEIGHBOURS = 20
LINKS = 3 * NEIGHBOURS  # of a vector at most, in both directions
BEAM = 128  # recall is measured in the tests
STEPS = 64  # vectors expanded at once
ENTRIES = 32  # at least; each part of a graph that these don't lead to has one more
ENTRY_SHARE = 4  # one vector in so many is an entry point
QUERY_BLOCK = 8192  # queries that share a copy of each shard
BATCH = 256  # queries that search together, and rows of a matrix product


def _dense(rows: pd.Series) -> np.ndarray:
    """Vectors as one matrix; shorter ones lack the last components."""
    width = max(map(len, rows), default=0)
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_list()) if len(rows) else np.empty((0, 0))
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows])


def neighbour_lists(x: np.ndarray) -> np.ndarray:
    """A row of linked places for each row of x, in either direction; len(x) stands for none."""
    count = len(x)
    width = min(NEIGHBOURS, count - 1)
    near = np.empty((count, width), np.int64)
    for k in range(0, count, BATCH):
        scores = x[k : k + BATCH] @ x.T
        scores[np.arange(len(scores)), np.arange(k, k + len(scores))] = -np.inf
        near[k : k + BATCH] = np.argpartition(-scores, width - 1, axis=1)[:, :width] if width else 0
    ends = np.repeat(np.arange(count), width), near.ravel()
    a, b = np.divmod(np.unique(np.concatenate([ends[0] * count + ends[1], ends[1] * count + ends[0]])), count)
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < LINKS
    links = np.full((count, LINKS), count, np.int32)
    links[a[kept], place[kept]] = b[kept]
    return links


def _linked(nodes: pd.DataFrame) -> pd.DataFrame:
    """A shard with the links of each node."""
    nodes = nodes.sort_values("node")
    links = neighbour_lists(_dense(nodes.embedding).astype(np.float32))
    return nodes.assign(near=[row[row < len(nodes)] for row in links])


def entry_points(near: np.ndarray) -> np.ndarray:
    """Places from which the neighbour lists lead to every row, most of them evenly spaced."""
    count = len(near)
    entries = np.unique(np.linspace(0, count - 1, min(max(ENTRIES, count // ENTRY_SHARE), count)).astype(int))
    reached = np.zeros(count + 1, bool)
    reached[count] = True  # stands for no neighbour
    fresh, more = entries, []
    while True:
        reached[fresh] = True
        while len(fresh):
            others = np.unique(near[fresh])
            fresh = others[~reached[others]]
            reached[fresh] = True
        if reached.all():
            return np.concatenate([entries, np.array(more, int)])
        more.append(int(reached.argmin()))
        fresh = np.array(more[-1:])


def _beam(beam: int, *tables: np.ndarray) -> list[np.ndarray]:
    """The columns of the highest scores, which are the first table, in each row."""
    best = np.argpartition(-tables[0], beam - 1, axis=1)[:, :beam]
    return [np.take_along_axis(t, best, 1) for t in tables]


def greedy_search(x: np.ndarray, near: np.ndarray, entries: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k nearest found of each query; ``near`` has a row of neighbours for each row of x, len(x) for none.

    All queries move on together, each from its own nearest vectors that are not yet expanded. A score of -inf marks no find.
    """
    count, beam, asked = len(x), max(BEAM, 2 * k), len(queries)
    near = np.vstack([near, np.full((1, near.shape[1]), count, near.dtype)])
    seen = np.zeros((asked, count + 1), bool)
    seen[:, count] = True  # stands for no neighbour
    seen[:, entries] = True
    nothing = np.full((asked, beam), -np.inf, np.float32)
    scores = np.concatenate([nothing, queries @ x[entries].T], 1)
    found = np.concatenate([np.full((asked, beam), count), np.broadcast_to(entries, (asked, len(entries)))], 1)
    scores, found = _beam(beam, scores, found)
    done = found == count
    while not done.all():
        _, steps = _beam(STEPS, np.where(done, -np.inf, scores), np.broadcast_to(np.arange(beam), done.shape))
        nodes = np.where(np.take_along_axis(done, steps, 1), count, np.take_along_axis(found, steps, 1))
        np.put_along_axis(done, steps, True, 1)
        fresh = np.zeros_like(seen)
        fresh[np.arange(asked)[:, None], near[nodes].reshape(asked, -1)] = True
        fresh &= ~seen
        seen |= fresh
        rows, others = np.divmod(np.flatnonzero(fresh), count + 1)
        got = np.einsum("ij,ij->i", x[others], queries[rows])
        better = got > scores.min(1)[rows]
        rows, others, got = rows[better], others[better], got[better]
        if len(rows):
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            more = np.full((asked, place.max() + 1), -np.inf, np.float32), np.full((asked, place.max() + 1), count)
            more[0][rows, place], more[1][rows, place] = got, others
            scores, found, done = _beam(beam, *(np.concatenate(t, 1) for t in ((scores, more[0]), (found, more[1]), (done, more[1] == count))))
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)


def _searcher(k: int):
    def search(queries: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if not len(queries) or not len(nodes):
            return out[0]
        nodes = nodes.sort_values("node")
        count, sizes = len(nodes), nodes.near.map(len).to_numpy()
        near = np.full((count, LINKS), count, np.int32)
        near[np.arange(LINKS) < sizes[:, None]] = np.concatenate(nodes.near.to_list())
        entries, ids = entry_points(near), nodes.vec_id.to_numpy()
        both = _dense(pd.concat([nodes.embedding, queries.embedding]))
        x, asked = both[:count], both[count:]
        rough = x.astype(np.float32)
        for begin in range(0, len(asked), BATCH):
            batch = asked[begin : begin + BATCH]
            found, scores = greedy_search(rough, near, entries, batch.astype(np.float32), k)
            rows, columns = np.nonzero(scores > -np.inf)
            at = found[rows, columns]
            exact = [float(np.dot(batch[r], x[c])) for r, c in zip(rows, at)]
            out.append(pd.DataFrame({"query_id": queries.vec_id.to_numpy()[begin + rows], "vec_id": ids[at], "score": exact}))
        return pd.concat(out)
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found of each query, by inner product, ties to smaller ids.

    Both inputs have vec_id and embedding. Vectors that are null, zero or not finite take no part. A query doesn't find
    the row of its own id. With fewer than k other vectors all are returned.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    nonzero = F.exists("embedding", lambda v: v != 0)
    vectors = scratch.keep(finite_vectors(vectors).where(nonzero), "vectors")
    queries = finite_vectors(queries).where(nonzero)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    # Copies tie, so no query can need more of them than k and its own row.
    members = vectors.withColumn("first_id", F.first("vec_id").over(copies)).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    members = scratch.keep(members, "members")
    heads = members.where("copy = 1").select("vec_id", "embedding")
    shards = max(1, round(heads.count() / SHARD_ROWS))
    heads = heads.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    nodes = heads.withColumn("node", (F.row_number().over(Window.partitionBy("shard").orderBy("vec_id")) - 1).cast("int"))
    # A count of partitions given here is kept; small tables would else be searched by a task or two.
    graph = nodes.repartition(4 * shards, "shard").groupBy("shard").applyInPandas(_linked, "vec_id long, embedding array<double>, shard int, node int, near array<int>")
    graph = scratch.keep(graph, "graph")

    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every)
    held = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked, held = (side.repartition(4 * shards * blocks, "shard", "block").groupBy("shard", "block") for side in (asked, held))
    found = asked.cogroup(held) \
                 .applyInPandas(_searcher(k + 1), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).drop("rank")
    copied = members.select(F.col("first_id").alias("head"), F.col("vec_id").alias("member"))
    return best.join(copied, F.col("vec_id") == F.col("head")).where(F.col("member") != F.col("query_id")) \
               .select("query_id", F.col("member").alias("vec_id"), "score") \
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector of the ``embeddings`` table."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
