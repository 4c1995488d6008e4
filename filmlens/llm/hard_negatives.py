"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Every row is stored with its norm and its angles to a few reference directions. By the triangle inequality for angles,
the angle between an anchor and a row lies between the difference and the sum of their angles to a reference. The cosines
of these, times both norms, bound the inner product, with a margin for rounding. Only rows whose bounds overlap the window
of wanted scores get their exact integer score. Every anchor meets every row, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmlens.llm.storage import Scratch
from filmlens.llm.top_k import finite_vectors

REFERENCES = 8
ANCHOR_BLOCK = 4096
ROW_BLOCK = 16384
ANGLE_MARGIN = 1e-6  # far above the rounding of arc cosines
SCORE_MARGIN = 1e-9  # of the product of two norms


class Rows:
    """Some rows as arrays: integer weights, norms and a row of angles to the references for each."""

    def __init__(self, table: pd.DataFrame) -> None:
        self.ids, self.labels = table.vec_id.to_numpy(), table.label.to_numpy()
        self.weights = np.stack(table.weights.to_list()).astype(np.int64)
        self.norms, self.angles = table.norm.to_numpy(), np.stack(table.angles.to_list())

    def bounds(self, places: np.ndarray, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that the rows at ``places`` can have with a vector of this norm and these angles."""
        size, own = norm * self.norms[places], self.angles[places]
        apart = np.abs(own - angles).max(1) - ANGLE_MARGIN
        around = np.minimum(own + angles, 2 * np.pi - own - angles).min(1) + ANGLE_MARGIN
        margin = size * SCORE_MARGIN + 1
        return size * np.cos(np.minimum(around, np.pi)) - margin, size * np.cos(np.maximum(apart, 0)) + margin


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, best first, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def _positives(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(anchors: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor_id", "vec_id", "score")})]
        rows = Rows(table) if len(table) and len(anchors) else None
        for a in anchors.itertuples() if rows else ():
            weights = np.asarray(a.weights, np.int64)
            places = np.flatnonzero((rows.labels == a.label) & (rows.ids != a.vec_id))
            if len(places) > 4 * k:
                high = rows.bounds(places, a.norm, a.angles)[1]
                likely = places[np.argpartition(-high, k)[:k]]
                places = places[high >= (rows.weights[likely] @ weights).min()]  # the k best score that much at least
            scores = rows.weights[places] @ weights
            best = _first(rows.ids[places], scores, k)
            out.append(pd.DataFrame({"anchor_id": a.vec_id, "vec_id": rows.ids[places[best]], "score": scores[best]}))
        return pd.concat(out)
    return search


def _negatives(k: int, least: int, most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(anchors: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        names = ("anchor_id", "place", "positive_id", "positive_score", "vec_id", "score")
        out = [pd.DataFrame({c: np.empty(0, np.int64) for c in names})]
        rows = Rows(table) if len(table) and len(anchors) else None
        for a in anchors.itertuples() if rows else ():
            windows = [(*p, -(-least * p[2] // 100), most * p[2] // 100) for p in (tuple(p.values()) for p in a.positives) if p[2] >= 0]
            if not windows:
                continue
            places = np.flatnonzero(rows.labels != a.label)
            low, high = rows.bounds(places, a.norm, a.angles)
            places = places[(high >= min(w[3] for w in windows)) & (low <= max(w[4] for w in windows))]
            scores, ids = rows.weights[places] @ np.asarray(a.weights, np.int64), rows.ids[places]
            for place, positive, score, start, end in windows:
                inside = np.flatnonzero((scores >= start) & (scores <= end))
                best = inside[_first(ids[inside], scores[inside], k)]
                out.append(pd.DataFrame(dict(zip(names, (a.vec_id, place, positive, score, ids[best], scores[best])))))
        return pd.concat(out)
    return search


def _with_angles(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` with the norm of each and its angles to the references, which are some of the rows, stored."""
    nonzero = F.exists("weights", lambda x: x != 0)
    chosen = rows.where(nonzero).orderBy(F.xxhash64("vec_id"), "vec_id", "weights").limit(REFERENCES).collect()
    references = np.array([r.weights for r in chosen] or [[1.0]], float)
    references /= np.linalg.norm(references, axis=1, keepdims=True)

    @F.pandas_udf("struct<norm: double, angles: array<double>>")
    def measure(weights: pd.Series) -> pd.DataFrame:
        x = np.stack(weights.to_list()).astype(float)
        norms = np.linalg.norm(x, axis=1)
        cosines = x @ references.T / np.maximum(norms, 1e-300)[:, None] if x.shape[1] == references.shape[1] else np.zeros((len(x), 1))
        return pd.DataFrame({"norm": norms, "angles": list(np.arccos(cosines.clip(-1, 1)))})

    return scratch.keep(rows.withColumn("m", measure("weights")).select("vec_id", "label", "weights", "m.norm", "m.angles"), "angles")


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    ``rows`` has vec_id, label and ``weights``, an array of long of the same length in every row; other columns are not
    used, and rows with a null in these three take no part. An anchor's positives are the rows of its label with the
    highest inner product. Its negatives for one of them are the highest-scoring rows of another label whose score is
    from ``least`` to ``most`` percent of the positive's. Ties go to smaller ids; where there are fewer rows, all are
    returned. A row is no partner of its own id. Repeated rows count each as a partner; anchors of one id count once.
    Weights beyond the range in which scores fit into 64 bits count as its ends.
    """
    scratch = Scratch(rows.sparkSession, "negatives")
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", lambda x: x.isNull())
    rows = rows.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "weights")
    width = rows.agg(F.max(F.size("weights"))).first()[0] or 1
    end = math.isqrt(2**62 // width)
    held = F.transform("weights", lambda x: F.least(F.greatest(x, F.lit(-end)), F.lit(end)).cast("long"))
    rows = _with_angles(rows.withColumn("weights", held), scratch)
    asked = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "weights", "norm", "angles")).alias("a")).select("vec_id", "a.*")
    asked = scratch.keep(asked, "anchors")
    a_blocks, r_blocks = (max(1, -(-side.count() // size)) for side, size in ((asked, ANCHOR_BLOCK), (rows, ROW_BLOCK)))

    def pairs(left: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
            return side.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")) \
                       .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("a", "r")
        return dealt(left, "a", a_blocks, "r", r_blocks).cogroup(dealt(rows, "r", r_blocks, "a", a_blocks)).applyInPandas(search, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = pairs(asked, _positives(positives), "anchor_id long, vec_id long, score long") \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives) \
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("positives"))
    taught = scratch.keep(asked.join(near, "vec_id"), "positives")
    found = pairs(taught, _negatives(negatives, least, most), "anchor_id long, place int, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives) \
                .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def vector_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of ``vectors`` (vec_id, embedding, label), on components in steps of 1/256.

    Rows with a null label, or whose vector is null, empty or not finite, take no part.
    """
    weights = F.transform("embedding", lambda x: F.floor(x * 256).cast("long"))
    return hard_negatives(finite_vectors(vectors, "label").withColumn("weights", weights), F.col("vec_id") % 100 == 0)
