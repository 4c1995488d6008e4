"""Personal data in whole texts: addresses and numbers of known form, and others that appear in the same contexts.

Identifiers of known form (e-mail and IP addresses, payment cards, phone numbers) are the seeds. The two words before a seed
are a lexical pattern for its kind. Patterns and everything that follows them form a graph, on which trust spreads in
rounds: a pattern is as good as the share of trusted identifiers among all that it leads to, ordinary words included, and an
identifier of unknown form is as good as the patterns before it. What follows a pattern of high confidence is personal
data too, such as a phone number without its country code.

All steps are DataFrame operations. Java's regular expressions run on them; possessive loops and the condition on where a
match may begin keep them linear in the text and change no match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table

LEAST_SEEDS = 3  # different identifiers that make their context a pattern
ROUNDS = 4
CONFIDENCE = 0.5
CONTEXT_SIGNS = 100  # before an identifier; longer pairs of words are no context
PUNCTUATION = "\"'()[]{}<>,;:!?.*"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


# The form of each kind, and what a match must fulfil.
FORMS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: m.isNotNull()),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
}
KINDS = tuple(FORMS)
# Words with a digit or an @, joined by single blanks.
MENTION = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"


def _known_kind(text: Column) -> Column:
    """Number of the first kind that ``text`` holds an identifier of; null if there is none."""
    return F.coalesce(*[F.when(F.exists(F.regexp_extract_all(text, F.lit(form), F.lit(0)), fits), F.lit(k)) for k, (form, fits) in enumerate(FORMS.values())])


def _context(before: Column) -> Column:
    """Key of the last two words of the text before an identifier; null if there are fewer."""
    end = F.lower(F.right(F.concat(F.lit(" "), before), F.lit(CONTEXT_SIGNS)))
    words = [F.regexp_extract(end, r"\s(\S+)\s+(\S+)\s*$", k) for k in (1, 2)]
    return F.when(words[0] != "", F.xxhash64(*words))


def _matches(text: Column, form: str, row: Callable[[Column, Column], Column], sign: str) -> Column:
    """An array of ``row`` (match, text between it and the match before) for all matches; these hold a ``sign``."""
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1), row)
    return F.when(text.rlike(sign), F.filter(pairs, lambda x: x["size"].isNotNull())).otherwise(F.array().cast(_ROWS))


_ROWS = "array<struct<kind: int, gap: int, size: int, valid: boolean, lead: int, core: int, context: bigint, item: bigint>>"


def _found(documents: DataFrame) -> DataFrame:
    """(row, doc_id, kind, start, end, context, item) for each identifier; ``kind`` is null where the form is unknown.

    A document without any has one row of nulls. ``row`` tells repeated documents apart. Only lengths and hashes are
    shuffled, to add up where the matches lie.
    """
    def known(k: int, fits: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
        return lambda m, before: F.struct(F.lit(k).alias("kind"), F.length(before).alias("gap"), F.length(m).alias("size"), fits(m).alias("valid"),
                                          F.lit(0).alias("lead"), F.length(m).alias("core"), F.lit(None).cast("bigint").alias("context"),
                                          F.lit(None).cast("bigint").alias("item"))

    def mention(m: Column, before: Column) -> Column:
        core = F.trim(m, F.lit(PUNCTUATION))
        return F.struct((F.lit(len(KINDS)) + F.coalesce(_known_kind(m) + 1, F.lit(0))).alias("kind"), F.length(before).alias("gap"), F.length(m).alias("size"),
                        (F.length(core) > 0).alias("valid"), (F.length(m) - F.length(F.ltrim(m, F.lit(PUNCTUATION)))).alias("lead"),
                        F.length(core).alias("core"), _context(before).alias("context"), F.xxhash64(F.lower(core)).alias("item"))

    text = F.col("text")
    signs = {"email": "@", "phone": r"\+[0-9]"}
    every = [_matches(text, form, known(k, fits), signs.get(kind, "[0-9]")) for k, (kind, (form, fits)) in enumerate(FORMS.items())]
    every.append(_matches(text, MENTION, mention, "[0-9@]"))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    matches = rows.select("row", "doc_id", F.posexplode_outer(F.concat(*[a.cast(_ROWS) for a in every])).alias("place", "m")).select("row", "doc_id", "place", "m.*")
    so_far = Window.partitionBy("row", F.least("kind", F.lit(len(KINDS)))).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("gap") + F.col("size")).over(so_far) - F.col("size") + F.col("lead")
    return matches.withColumn("start", start).where("valid or place is null") \
                  .select("row", "doc_id", "kind", "start", (F.col("start") + F.col("core")).alias("end"), "context", "item")


def _followers(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """(context, words): how many different ordinary words follow each pattern in the texts of ``documents``."""
    words = F.split(F.lower(F.col("text").cast("string")), r"\s+")
    after = [F.slice(words, k, F.greatest(F.size(words), F.lit(1))).alias(f"w{k}") for k in (1, 2, 3)]
    threes = documents.where("text is not null").select(F.explode(F.arrays_zip(*after)).alias("w")) \
                      .select(F.xxhash64("w.w1", "w.w2").alias("context"), F.col("w.w3").alias("word")).where("word != '' and not word rlike '[0-9@]'")
    return threes.join(patterns.select("context").distinct(), "context", "left_semi").select("context", F.xxhash64("word").alias("word")).distinct() \
                 .groupBy("context").agg(F.count(F.lit(1)).alias("words"))


def trusted_patterns(documents: DataFrame, mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """(context, kind, trust) of every pattern, from ``mentions`` (context, item, kind), where kind is null if unknown."""
    edges = scratch.keep(mentions.where("context is not null").groupBy("context", "item").agg(F.min("kind").alias("kind")), "edges")
    led = edges.groupBy("context").agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("kind").isNull()).alias("unknown"))
    seeds = edges.where("kind is not null").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("seeds")).join(led, "context")
    # What follows most contexts is of several kinds, which no further word can mend.
    likely = (F.col("seeds") >= LEAST_SEEDS) & (F.col("seeds") + F.col("unknown") >= CONFIDENCE * F.col("items"))
    seeds = scratch.keep(seeds.where(likely), "seeds")
    every = F.col("items") + F.coalesce("words", F.lit(0))
    patterns = seeds.join(_followers(documents, seeds), "context", "left").select("context", "kind", "seeds", every.alias("all"))
    patterns = scratch.keep(patterns, "patterns")
    unknown = edges.where("kind is null")
    degrees = unknown.groupBy("item").agg(F.count(F.lit(1)).alias("contexts"))
    links = scratch.keep(unknown.join(patterns.select("context").distinct(), "context", "left_semi").join(degrees, "item").select("context", "item", "contexts"), "links")
    trust = patterns.select("context", "kind", (F.col("seeds") / F.col("all")).alias("trust"))
    for turn in range(ROUNDS):
        items = links.join(trust, "context").groupBy("item", "kind").agg((F.sum("trust") / F.first("contexts")).alias("score"))
        gained = links.join(items, "item").groupBy("context", "kind").agg(F.sum("score").alias("gained"))
        now = (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("all")
        trust = scratch.keep(patterns.join(gained, ["context", "kind"], "left").select("context", "kind", now.alias("trust")), f"trust-{turn}")
    return trust


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, found) for every row of ``documents`` (doc_id, text); other columns are not used.

    ``found`` is an array of (kind, start, end, learned) by kind, then place, in code points with exclusive ends; ``learned``
    ones have no known form and were found by their context. A null text counts as empty. Repeated documents are returned
    as often as they occur; as patterns count different identifiers and words, copies don't strengthen them.
    """
    scratch = Scratch(documents.sparkSession, "personal-data")
    found = scratch.keep(_found(documents), "found")
    kind = F.col("kind")
    own = F.when(kind > len(KINDS), kind - len(KINDS) - 1)
    trust = trusted_patterns(documents, found.where(kind >= len(KINDS)).select("context", "item", own.alias("kind")), scratch)
    best = trust.where(F.col("trust") >= CONFIDENCE).groupBy("context").agg(F.max_by("kind", F.struct("trust", -kind)).alias("kind"))
    learned = found.where(kind == len(KINDS)).drop("kind").join(best, "context")
    known = found.select("row", "doc_id", F.when(kind < len(KINDS), F.struct("kind", "start", "end", F.lit(False).alias("learned"))).alias("span"))
    spans = known.union(learned.select("row", "doc_id", F.struct("kind", "start", "end", F.lit(True).alias("learned"))))
    names = F.array(*map(F.lit, KINDS))
    return spans.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list("span")).alias("found")) \
                .select("doc_id", F.transform("found", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"),
                                                                          s["end"].alias("end"), s["learned"].alias("learned"))).alias("found"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of the ``documents`` table: counts and digest of known forms, spans of all."""
    found = personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("found", lambda x: ~x["learned"])

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
