"""The best fuzzy match of each title, found without scoring most pairs.

Two titles have no more characters in common, in order, than they share by counts of letters. So the counts bound the
score of a pair, and one matrix product gives the bounds of many pairs. A title is scored against others in falling order
of their bounds, and the search stops once no bound reaches the best score found. The result is exact.

Titles are compared within blocks of bounded size: each pair of a block of left titles and a block of right titles is a
group of its own, and the best of all pairs are merged.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmlens.operators.similarity import lcs_with_masks, letter_masks

LETTERS = 64  # characters are counted by code modulo this; shared counts can only make bounds looser
LEVELS = 3  # occurrences of a letter that are told apart in the bounds
LEFT_BLOCK = 4096
RIGHT_BLOCK = 131072
BATCH = 256  # left titles that are searched together
CHUNK = 8192  # right titles whose bounds are found together


def letter_counts(titles: Sequence[str]) -> np.ndarray:
    """A row for each title: how often each letter occurs."""
    letters = np.frombuffer("".join(titles).encode("utf-32-le", "surrogatepass"), np.uint32) % LETTERS
    owner = np.repeat(np.arange(len(titles)), [len(t) for t in titles])
    return np.bincount(owner * LETTERS + letters, minlength=len(titles) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts spelt out, so that the product of two rows is what they share, or more where a letter is in both very often.

    A letter has a column for each of its first occurrences and one for the number of all others.
    """
    steps = [counts > k for k in range(LEVELS)]
    return np.concatenate([*steps, np.maximum(counts - LEVELS, 0)], 1).astype(np.float32)


def _common(lefts: list[str], masks_of: list[dict[str, int]], rights: list[str], left_at: np.ndarray, right_at: np.ndarray) -> np.ndarray:
    """The longest common subsequence of each pair of places, all pairs at once; a left title's bits are one number."""
    out = np.empty(len(left_at), np.int64)
    long = np.array([len(t) > 64 for t in lefts])[left_at]
    for k in np.flatnonzero(long):
        out[k] = lcs_with_masks(lefts[left_at[k]], masks_of[left_at[k]], rights[right_at[k]])
    short = np.flatnonzero(~long)
    if not len(short):
        return out
    used, own = np.unique(right_at[short], return_inverse=True)
    lengths = np.array([len(rights[k]) for k in used])
    letters = np.frombuffer("".join(rights[k] for k in used).encode("utf-32-le", "surrogatepass"), np.uint32)
    alphabet, letters = np.unique(letters, return_inverse=True)
    code = {chr(c): k for k, c in enumerate(alphabet)}
    masks = np.zeros((len(lefts), len(alphabet)), np.uint64)
    for row in np.unique(left_at[short]):
        for letter, mask in masks_of[row].items():
            if letter in code:
                masks[row, code[letter]] = mask
    order = np.argsort(-lengths[own], kind="stable")  # pairs whose right title has ended are a tail that drops off
    short, own = short[order], own[order]
    rows, begins, left = left_at[short], (np.cumsum(lengths) - lengths)[own], -lengths[own]
    bits = np.full(len(short), ~np.uint64(0))
    for k in range(lengths.max()):
        going = np.searchsorted(left, -k)
        v = bits[:going]
        u = v & masks[rows[:going], letters[begins[:going] + k]]
        bits[:going] = (v + u) | (v - u)
    # Bits beyond the title are never cleared, so each cleared one is a common letter.
    out[short] = np.bitwise_count(~bits)
    return out


class TitleIndex:
    """Titles with the letter counts that bound what each can score."""

    def __init__(self, titles: Sequence[str]) -> None:
        self.titles = titles
        self.sizes = np.array([len(t) for t in titles])
        self.chunks = []
        for k in range(0, len(titles), CHUNK):
            levels = _levels(letter_counts(titles[k : k + CHUNK]))
            used = levels.any(0)
            self.chunks.append((k, used, np.ascontiguousarray(levels[:, used].T)))
        self.scored = 0  # pairs, for measurements

    def best(self, title: str, counts: np.ndarray, least: float) -> tuple[float, list[str]]:
        """The highest score of ``title`` that is above 0 and not below ``least``, and all titles that reach it."""
        scores, _, found = self.best_of_all([title], counts[None], least)
        return float(scores[0]), [self.titles[k] for k in found]

    def best_of_all(self, titles: list[str], counts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best score of each title, ``least`` where none reaches that, and the places of all pairs with the best score."""
        sizes, levels = np.array([len(t) for t in titles]), _levels(counts)
        top, masks = np.full(len(titles), float(least)), [letter_masks(t) for t in titles]
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

        def score(a: np.ndarray, b: np.ndarray) -> None:
            scores = 200.0 * _common(titles, masks, self.titles, a, b) / (sizes[a] + self.sizes[b])
            self.scored += len(a)
            np.maximum.at(top, a, scores)
            kept = (scores >= top[a]) & (scores > 0)
            found.append((a[kept], b[kept], scores[kept]))

        for begin, used, shared in self.chunks:
            own = self.sizes[begin : begin + CHUNK].astype(np.float32)
            bounds = levels[:, used] @ shared
            bounds *= 200.001  # a little more than 200, as these are single precision
            bounds /= sizes[:, None].astype(np.float32) + own
            first = bounds.argmax(1)
            able = np.flatnonzero(bounds[np.arange(len(titles)), first] >= top)
            score(able, begin + first[able])
            bounds[able, first[able]] = -1
            a, b = np.divmod(np.flatnonzero(bounds >= top[:, None].astype(np.float32)), bounds.shape[1])
            order = np.lexsort((-bounds[a, b], a))
            a, b = a[order], b[order]
            hopes, place, done = bounds[a, b], np.arange(len(a)) - np.searchsorted(a, a), 0
            while len(a):  # the highest bounds of each title first, as their scores rule out most others
                done = 4 * done + 4
                now = place < done
                score(a[now], begin + b[now])
                rest = ~now & (hopes >= top[a])
                a, b, hopes, place = a[rest], b[rest], hopes[rest], place[rest]
        lefts, rights, scores = (np.concatenate(t) for t in zip(*found))
        kept = scores == top[lefts]
        return top, lefts[kept], rights[kept]


def _searcher(least: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            index, titles = TitleIndex(right.s.to_list()), left.s.to_list()
            for k in range(0, len(titles), BATCH):
                batch = titles[k : k + BATCH]
                scores, a, b = index.best_of_all(batch, letter_counts(batch), least)
                rows += [(batch[i], left.blk.iloc[0], index.titles[j], scores[i]) for i, j in zip(a, b)]
        return pd.DataFrame(rows, columns=["ls", "blk", "rs", "score"]).astype({"score": float})
    return search


# Ship the helpers above by value, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_scores(left: DataFrame, right: DataFrame, least: float = 0) -> DataFrame:
    """(ls, blk, rs, score): the right strings that reach the best score of each left string.

    Both inputs have a string ``s`` and a blocking column ``blk``, an int; only strings of equal ``blk`` are compared, and
    a constant compares all. Left strings whose best score is below ``least`` or 0 are absent. Empty strings and nulls
    match nothing, and repeated ones count once.
    """
    sides = [side.select("s", F.col("blk").cast("int").alias("blk")).where("s != '' and blk is not null").distinct() for side in (left, right)]
    sizes = [side.groupBy("blk").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name)) for side, size, name in zip(sides, (LEFT_BLOCK, RIGHT_BLOCK), ("lefts", "rights"))]
    blocks = sizes[0].join(sizes[1], "blk")
    tasks = 4 * left.sparkSession.sparkContext.defaultParallelism  # a count given here is kept, though the rows are few

    def dealt(side: DataFrame, own: str, parts: str, other: str, others: str):
        return side.join(blocks, "blk").withColumn(own, F.pmod(F.xxhash64("s"), F.col(parts)).cast("int")) \
                   .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).select("s", "blk", "l", "r") \
                   .repartition(tasks, "blk", "l", "r").groupBy("blk", "l", "r")

    found = dealt(sides[0], "l", "lefts", "r", "rights").cogroup(dealt(sides[1], "r", "rights", "l", "lefts")) \
        .applyInPandas(_searcher(float(least)), "ls string, blk int, rs string, score double")
    best = F.max("score").over(Window.partitionBy("ls", "blk"))
    return found.withColumn("best", best).where("score = best").drop("best")
