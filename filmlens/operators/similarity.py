"""Title similarity join: token-sort Indel similarity with exact candidate generation.

Score of two titles: split each on white space, sort the tokens, join them
with one space, then ``200 * LCS(a, b) / (len(a) + len(b))`` where LCS is the
longest common subsequence (case and punctuation count).

Finding every pair at or above a threshold ``t`` never compares all pairs.
Each string is viewed as the set of its character occurrences ('a' first,
'a' second, ...); the size of the overlap of two such sets bounds the LCS from
above. A pair scoring at least ``t`` needs an overlap of at least
``t * (la + lb) / 200``, and by the prefix-filter lemma (Chaudhuri, Ganti and
Kaushik 2006; Bayardo, Ma and Srikant 2007) the pair then shares k elements
among the rarest ``l - ceil(t * l / (200 - t)) + k`` elements of each string.
Candidates come from an equi-join on the subsets of k prefix elements, which
are far rarer than single characters; only candidates are scored. The method is exact: no qualifying pair is missed.

The LCS itself is computed in an Arrow-batched pandas UDF with the
bit-parallel algorithm (Allison and Dix 1986; Hyyrö 2004): one pass over the
shorter string with big-integer words, a few microseconds per pair.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from filmlens.functions.text import token_sorted


def letter_masks(a: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_with_masks(a: str, masks: dict[str, int], b: str) -> int:
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def lcs_length_py(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (bit-parallel)."""
    if not a or not b:
        return 0
    return lcs_with_masks(a, letter_masks(a), b)


@F.pandas_udf(IntegerType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """LCS length of each pair of strings (NULL counts as ''); bitmasks are built once per left string."""
    cache: dict[str, dict[str, int]] = {}
    out = np.zeros(len(a), dtype=np.int32)
    for k, (x, y) in enumerate(zip(a, b)):
        if not x or not y:
            continue
        m = cache.get(x)
        if m is None:
            m = cache[x] = letter_masks(x)
        out[k] = lcs_with_masks(x, m, y)
    return pd.Series(out)


# Elements in a join key, by threshold: more make fewer candidates, but more keys where prefixes are long.
SHARED_ELEMENTS = ((90, 3), (80, 2), (0, 1))

# Ship the helpers above by value, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_of(lcs: Column, la: Column, lb: Column) -> Column:
    """200 * LCS / (la + lb); 0 when both strings are empty."""
    return F.when(la + lb > 0, F.lit(200.0) * lcs / (la + lb)).otherwise(F.lit(0.0))


def similarity(a: Column, b: Column) -> Column:
    """Token-sort similarity of two raw title columns (NULL counts as '')."""
    sa, sb = token_sorted(a), token_sorted(b)
    return score_of(lcs_length(sa, sb), F.length(sa), F.length(sb))


def _elements(strings: DataFrame) -> DataFrame:
    """(s, blk, n, e): one row per character occurrence 'c' + '#' + k of each string."""
    chars = F.split(F.col("s"), "")
    occ = F.transform(chars, lambda c, i: F.concat(
        c, F.lit("\u0000"),
        F.size(F.filter(F.slice(chars, F.lit(1), i + 1), lambda x: x == c)).cast("string")))
    return strings.select("s", "blk", F.length("s").alias("n"), F.explode(occ).alias("e"))


def _keys(elems: DataFrame, freq: DataFrame, threshold: int, shared: int) -> DataFrame:
    """(s, blk, n, e, r): a key ``e`` for each subset of ``shared`` elements of a string's prefix; r is the first one's rank.

    ``least`` is the smallest overlap with any string that reaches the threshold. Strings so short that it lies below
    ``shared`` are padded with blanks, so that their smaller subsets are keys as well.
    """
    n, least = F.col("n"), F.col("least")
    rows = elems.join(F.broadcast(freq), "e").groupBy("s", "blk").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "e"))).alias("all")) \
                .withColumn("least", F.greatest(F.ceil(n * threshold / (200 - threshold)), F.lit(1)).cast("int"))
    prefix = F.slice(F.col("all.e"), F.lit(1), n - least + shared)
    rows = rows.select("s", "blk", "n", F.concat(prefix, F.array_repeat(F.lit(""), F.greatest(shared - least, F.lit(0)))).alias("order"),
                       F.lit("").alias("e"), F.lit(0).alias("r"), F.lit(0).alias("used"))
    for step in range(shared):
        rest = F.slice("order", F.col("used") + 1, F.size("order"))
        rows = rows.select("*", F.posexplode(rest).alias("skipped", "next")) \
                   .select("s", "blk", "n", "order", F.concat("e", "next").alias("e"),
                           (F.col("r") if step else F.col("skipped") + 1).alias("r"), (F.col("used") + F.col("skipped") + 1).alias("used"))
    return rows.where("e != ''").select("s", "blk", "n", "e", "r")


def similar_pairs(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """Every distinct (ls, rs) pair of token-sorted strings scoring at least ``threshold``.

    ``left`` and ``right`` hold a string column ``s`` and a blocking column
    ``blk``; only strings with equal ``blk`` are compared (use a constant for
    no blocking, or explode a left row into several blocks). Threshold 0 asks
    for every pair scoring above 0. Output: ls, rs, blk, lcs, score.
    """
    lstr = left.select("s", "blk").where(F.col("s") != "").distinct()
    rstr = right.select("s", "blk").where(F.col("s") != "").distinct()
    le, re_ = _elements(lstr), _elements(rstr)
    # Element frequency over both sides: rare elements make selective prefixes.
    freq = le.select("e").unionByName(re_.select("e")).groupBy("e").agg(F.count(F.lit(1)).alias("df"))
    shared = next(k for least, k in SHARED_ELEMENTS if threshold >= least)
    lp = _keys(le, freq, threshold, shared).select(F.col("s").alias("ls"), "blk", F.col("n").alias("la"), "e",
                                                F.col("r").alias("ra"))
    rp = _keys(re_, freq, threshold, shared).select(F.col("s").alias("rs"), "blk", F.col("n").alias("lb"), "e",
                                                 F.col("r").alias("rb"))
    # Spark expects no more keys than titles, and would collect all keys of one side to broadcast them.
    joined = lp.join(rp.hint("merge"), ["e", "blk"])
    if threshold > 0:
        # Length filter: a pair can only reach t when the shorter side is long enough.
        joined = joined.where((F.col("la") * threshold <= F.col("lb") * (200 - threshold))
                              & (F.col("lb") * threshold <= F.col("la") * (200 - threshold)))
    # One row per pair, keeping the ranks of its first shared element (the same element is
    # first in both strings, since ranks follow one global order).
    cand = joined.groupBy("ls", "rs", "blk").agg(F.first("la").alias("la"), F.first("lb").alias("lb"),
                                                 F.min("ra").alias("ra"), F.min("rb").alias("rb"))
    if threshold > 0:
        # Positional filter: every shared element sits at or after the first one in both strings,
        # so the overlap (an upper bound of the LCS) is at most min(la - ra, lb - rb) + 1.
        bound = F.least(F.col("la") - F.col("ra"), F.col("lb") - F.col("rb")) + 1
        cand = cand.where(bound * 200 >= (F.col("la") + F.col("lb")) * threshold)
    scored = cand.withColumn("lcs", lcs_length(F.col("ls"), F.col("rs")))
    keep = (F.col("lcs") * 200 >= (F.col("la") + F.col("lb")) * threshold) if threshold > 0 else (F.col("lcs") > 0)
    return scored.where(keep).select("ls", "rs", "blk", "lcs", score_of(F.col("lcs"), F.col("la"), F.col("lb")).alias("score"))
