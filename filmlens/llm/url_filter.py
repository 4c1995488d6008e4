"""URL filtering: rules first, then a character language-model ratio.

URLs that a rule decides train two variable-order Markov models, one of accepted and one of rejected URLs. Both have the
counts of all n-grams, in a table that Spark joins with the n-grams of the URLs to be judged, and mix each order with the
shorter ones (Witten-Bell smoothing). The other URLs are judged by the difference of the two log-likelihoods
per character; its threshold is calibrated on a fifth of the decided URLs, which the models don't see.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table

ORDERS = 6  # the longest n-grams; a character is predicted from up to five before it
SIGNS = 129  # that a model tells apart
BLOCK_URLS = 5_000  # judged in one task, about
SCORE_STEP = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both are empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule (host and path as one string) that fits and its verdict; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _characters(url: str, domains: tuple[str, ...]) -> str:
    """A URL as the models see it: host, path and query in lower case, one sign for all characters beyond ASCII.

    The longest of ``domains`` that the host ends with is left out: rules name these, so in what rules decide they tell
    too much.
    """
    address = url.partition("://")[2] or url
    host = re.match("[^/?#]*", address)[0]
    named = max((d for d in domains if f".{host.lower()}".endswith(f".{d}")), key=len, default="")
    seen = host[: len(host) - len(named)].removesuffix("." if named else "") + address[len(host) :]
    return "".join(c if c < "\x80" else "\x80" for c in seen.lower()) + "\n"


def _longest(url: str | None, domains: tuple[str, ...]) -> list[str]:
    """The n-gram of the highest order that ends at each character of a URL."""
    text = "\n" * (ORDERS - 1) + _characters(url or "", domains)
    return [text[k - ORDERS : k] for k in range(ORDERS, len(text) + 1)]


def _count(domains: tuple[str, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for url, verdict in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for gram in _longest(url, domains):
                counts.update((verdict, gram[k:]) for k in range(ORDERS))
        yield pa.RecordBatch.from_pydict({
            "verdict": pa.array([k[0] for k in counts], pa.string()), "gram": pa.array([k[1] for k in counts], pa.string()),
            "n": pa.array(list(counts.values()), pa.int64())})


def _asked(domains: tuple[str, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of the URLs of each block, once for a batch."""
    for batch in batches:
        found = {(block, gram) for block, url in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for gram in _longest(url, domains)}
        yield pa.RecordBatch.from_pydict({"block": pa.array([x for x, _ in found], pa.int64()), "gram": pa.array([x for _, x in found], pa.string())})


def _followers(counts: DataFrame) -> DataFrame:
    """What follows each context in accepted (good) and in rejected (bad) URLs, from (verdict, gram, n)."""
    both = counts.groupBy("gram").agg(*[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(name) for v, name in (("allow", "good"), ("block", "bad"))])
    return both.groupBy(F.substring("gram", F.lit(1), F.length("gram") - 1).alias("context")) \
               .agg(F.map_from_entries(F.collect_list(F.struct(F.substring("gram", F.length("gram"), F.lit(1)), F.struct("good", "bad")))).alias("next"),
                    F.sum("good").alias("good"), F.count_if(F.col("good") > 0).alias("good_kinds"),
                    F.sum("bad").alias("bad"), F.count_if(F.col("bad") > 0).alias("bad_kinds"))


def _leads(grams: DataFrame, followers: DataFrame) -> DataFrame:
    """(gram, lead): by how much the accepted model's log-probability of the last character exceeds the rejected one's."""
    order = F.col("order")
    parts = grams.select("gram", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("order")) \
                 .withColumn("context", F.substring("gram", ORDERS + 1 - order, order - 1))
    # Contexts of up to two characters are few, and each belongs to many n-grams.
    short = F.length("context") < 3
    met = parts.where(short).join(F.broadcast(followers.where(short)), "context").unionByName(parts.where(~short).join(followers.where(~short), "context"))
    seen = F.element_at("next", F.substring("gram", F.lit(ORDERS), F.lit(1)))
    step = F.struct("order", "good", "good_kinds", "bad", "bad_kinds", *[F.coalesce(seen[x], F.lit(0)).alias(f"{x}_n") for x in ("good", "bad")])
    steps = met.groupBy("gram").agg(F.sort_array(F.collect_list(step)).alias("steps"))

    def chance(side: str) -> Column:
        def longer(p: Column, s: Column) -> Column:
            kinds = s[f"{side}_kinds"]
            return F.when(s[side] > 0, (s[f"{side}_n"] + kinds * p) / (s[side] + kinds)).otherwise(p)
        return F.aggregate("steps", F.lit(1 / SIGNS), longer)

    return steps.select("gram", (F.log(chance("good")) - F.log(chance("bad"))).alias("lead"))


def _judge(domains: tuple[str, ...]):
    def run(urls: pa.Table, leads: pa.Table) -> pa.Table:
        known = dict(zip(leads.column("gram").to_pylist(), leads.column("lead").to_pylist()))
        scores = []
        for url in urls.column("url").to_pylist():
            parts = _longest(url, domains)
            scores.append(sum(known[x] for x in parts) / len(parts))
        return urls.select(["page_id", "url", "given"]).append_column("score", pa.array(scores, pa.float64()))
    return run


def _scored(urls: DataFrame, counts: DataFrame, domains: tuple[str, ...], scratch: Scratch) -> DataFrame:
    """``urls`` (page_id, url, given) with the accepted model's lead in log-likelihood per character as ``score``."""
    followers = scratch.keep(_followers(counts), "followers")
    blocks = max(1, -(-urls.count() // BLOCK_URLS))
    urls = urls.select("page_id", "url", "given", F.pmod(F.xxhash64("page_id", "url"), F.lit(blocks)).alias("block"))
    asked = scratch.keep(urls.select("block", "url").mapInArrow(partial(_asked, domains), "block long, gram string").distinct(), "asked")
    leads = asked.join(_leads(asked.select("gram").distinct(), followers), "gram")
    scored = urls.groupBy("block").cogroup(leads.groupBy("block")).applyInArrow(_judge(domains), "page_id long, url string, given string, score double")
    return scratch.keep(scored, "scored")


def _threshold(scored: DataFrame) -> float:
    """The score at which accepted and rejected URLs are told apart best, each kind with half of the weight."""
    bins = scored.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("bin")) \
                 .agg(F.count_if(F.col("given") == "allow").alias("good"), F.count_if(F.col("given") == "block").alias("bad")) \
                 .orderBy("bin").collect()  # scores lie between -5 and 5
    good, bad = max(sum(b.good for b in bins), 1), max(sum(b.bad for b in bins), 1)
    gain, best = 0.0, (0.0, 0.0)
    for b in bins:  # gain: rejected less accepted URLs below this bin, as shares
        best = max(best, (gain, b.bin * SCORE_STEP))
        gain += b.bad / bad - b.good / good
    return best[1]


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    ``score`` is null where a rule decides. If the rules leave only one kind of URL, or none, to learn from, what they
    don't decide is allowed. Null URLs, and those without a host, are judged as empty text.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    judged = pages.select("*", host.alias("host"), path.alias("path"))
    rule, given = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), given.alias("given"))
    tested = F.pmod(F.crc32("url"), F.lit(5)) == 0
    domains = tuple({text.partition("/")[0] for _, text in rules})
    training = judged.where(F.col("given").isNotNull() & ~tested)
    if training.select("given").distinct().count() == 2:
        counts = training.select("url", "given").mapInArrow(partial(_count, domains), "verdict string, gram string, n long")
        scored = _scored(judged.where(F.col("given").isNull() | tested), counts, domains, Scratch(pages.sparkSession, "url-filter"))
        limit, scores = _threshold(scored.where("given is not null")), scored.where("given is null")
    else:
        limit, scores = 0.0, judged.where("given is null").select("page_id", "url", "given", F.lit(0.0).alias("score"))
    columns = ["page_id", "host", "path", "rule", "verdict", "score"]
    ruled = judged.where("rule is not null").select("page_id", "host", "path", "rule", F.col("given").alias("verdict"), F.lit(None).cast("double").alias("score"))
    learned = scores.select("page_id", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
                            F.when(F.col("score") >= limit, "allow").otherwise("block").alias("verdict"), "score")
    return ruled.select(columns).union(learned.select(columns))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page of the ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"))
