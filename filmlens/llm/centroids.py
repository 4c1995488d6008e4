"""Lloyd's clustering of integer vectors, sharded by dimension.

Vectors lie in chunks of rows, and every chunk is cut into blocks of columns, its shards. In each round a task per block
computes exact partial distances to its slice of the centroids; the blocks of a chunk are added up by key, and each vector
goes to the nearest centroid. Then every shard sums its own columns by cluster and so updates its own slice. No task
needs whole vectors, so their width is not bounded by one task's memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.storage import Scratch
from filmlens.llm.top_k import finite_vectors
from filmlens.sources.tables import read_table

SHARD_COLUMNS = 32
CHUNK_ROWS = 4096
Slices = list[np.ndarray]  # the centroids' columns by shard, a row for each cluster


def _cut(matrix: np.ndarray) -> Slices:
    return [matrix[:, a : a + SHARD_COLUMNS] for a in range(0, matrix.shape[1], SHARD_COLUMNS)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of (vec_id, weights) rows, cut into blocks of columns; the first block of a chunk has its ids."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            weights = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            for shard, block in enumerate(_cut(weights)):
                ids = None if shard else part.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([shard], pa.int32()), pa.array([part.num_rows], pa.int32()),
                                                  pa.array([ids], pa.list_(pa.int64())), pa.array([block.tobytes()], pa.binary())],
                                                 ["chunk", "shard", "size", "ids", "block"])
            chunk += 1


def _partial(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances over one shard's columns: a row for each vector, a column for each centroid."""
    return (block**2).sum(1)[:, None] - 2 * (block @ centroids.T) + (centroids**2).sum(1)


def _sums(block: np.ndarray, clusters: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the rows and number of rows of each cluster."""
    out = np.zeros((count, block.shape[1]), np.int64)
    np.add.at(out, clusters, block)
    return out, np.bincount(clusters, minlength=count)


def lloyd_clusters(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for every row of ``vectors`` after ``rounds`` updates, and the final centroids.

    ``vectors`` has vec_id and ``weights``, an array of long without nulls and as long as each of ``starts``, the first
    centroids; these are bounded by the caller and pass through the driver. A vector goes to the centroid of the smallest
    squared distance, ties to the smaller number. A centroid becomes the floor of its vectors' mean; without vectors it
    stays. Repeated rows count and are returned as often as they occur. Without vectors or centroids the result is empty. Weights
    beyond the range in which squared distances fit into 64 bits count as its ends (about 190 million for 64 columns).
    """
    spark = vectors.sparkSession
    context, scratch = spark.sparkContext, Scratch(spark, "clusters")
    if not len(starts):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, 0), np.int64)
    centroids = np.array(starts, np.int64)
    count, width = centroids.shape
    most = math.isqrt(2**61 // max(width, 1))
    centroids = centroids.clip(-most, most)
    held = F.transform("weights", lambda x: F.least(F.greatest(x, F.lit(-most)), F.lit(most)).cast("long"))
    table = scratch.keep(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), held.alias("weights"))
                                .mapInArrow(_blocks, "chunk long, shard int, size int, ids array<long>, block binary"), "blocks")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = table.select("chunk", "shard", "size", "block").rdd \
                  .map(lambda r: ((r.chunk, r.shard), np.frombuffer(r.block, np.int64).reshape(r.size, -1))) \
                  .partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK)
    for turn in range(rounds + 1):
        slices = context.broadcast(_cut(centroids))
        nearest = blocks.map(lambda b: (b[0][0], _partial(b[1], slices.value[b[0][1]]))).reduceByKey(np.add, parts) \
                        .mapValues(lambda far: (far.argmin(1), far.min(1)))
        if turn == rounds:
            break
        shards = range(len(_cut(centroids)))
        chosen = nearest.flatMap(lambda n: [((n[0], shard), n[1][0]) for shard in shards]).partitionBy(blocks.getNumPartitions())
        sums = blocks.join(chosen, blocks.getNumPartitions()).map(lambda b: (b[0][1], _sums(*b[1], count))) \
                     .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), parts).collectAsMap()
        if not sums:
            break
        total, sizes = np.hstack([sums[shard][0] for shard in shards]), sums[0][1]
        centroids = np.where(sizes[:, None] > 0, total // np.maximum(sizes, 1)[:, None], centroids)
    found = spark.createDataFrame(nearest.map(lambda n: (n[0], n[1][0].tolist(), n[1][1].tolist())),
                                  "chunk long, cluster array<int>, distance array<long>", verifySchema=False)
    members = table.where("shard = 0").select("chunk", F.col("ids").alias("vec_id")).join(found, "chunk")
    placed = scratch.keep(members.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance"))), "placed")
    blocks.unpersist()
    return placed, centroids


def embedding_clusters(spark: SparkSession, folder: str, width: int = 64, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Cluster the vectors of ``width`` components of the ``embeddings`` table, in steps of 1/64.

    The first centroids are the vectors whose ids have the smallest digests. Each vector comes with its squared distance,
    the sum of these over its cluster and over all vectors, and a digest of its final centroid.
    """
    weights = F.transform("embedding", lambda x: F.floor(x * 64).cast("long"))
    rows = finite_vectors(read_table(spark, folder, "embeddings")).where(F.size("embedding") == width).select("vec_id", weights.alias("weights"))
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = [r.weights for r in rows.orderBy(digest, "vec_id", "weights").limit(clusters).collect()]
    placed, centroids = lloyd_clusters(rows, starts, rounds)
    digests = [(k, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for k, row in enumerate(centroids.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")  # a row for each cluster
    whole = placed.agg(F.sum("distance")).first()[0]
    return placed.join(F.broadcast(sums), "cluster") \
                 .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256")
