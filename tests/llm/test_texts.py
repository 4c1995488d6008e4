"""Tokenizing, secret scans, URL filters and learned models."""

from __future__ import annotations

import base64
import gzip
import math
import random
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmlens.llm.bpe import decode_texts, encode_texts, tokenizer_text
from filmlens.llm.language_id import document_languages, predict, train
from filmlens.llm.mixing import mix_documents
from filmlens.llm.quality import score_quality
from filmlens.llm.secrets import MASK, find_secrets, mask_secrets
from filmlens.llm.token_files import read_token_files, write_token_files
from filmlens.llm.url_filter import judge_urls

TEXTS = [None, "", "   ", "aaaaaaaaa aaaa", "it's 'twas 'sab <|endoftext|> x", "a\x1cb \x1c c", "½ ²x\x85y", "é a\n\n b\r\n", "日本語 🙂🙂", "b" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


def test_bpe_equals_the_tokenizers_library(docs):
    model = Tokenizer.from_str(tokenizer_text())
    for row in decode_texts(encode_texts(docs, tokenizer_text()), tokenizer_text()).collect():
        assert row.ids == model.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.text == model.decode(row.ids, skip_special_tokens=False)


def test_token_files_read_back(spark, docs, tmp_path):
    model, folder = Tokenizer.from_str(tokenizer_text()), f"file://{tmp_path}/tokens"
    found = read_token_files(write_token_files(docs, folder, tokenizer_text()), folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), folder, tokenizer_text()), folder).count() == 0


# All credentials below are made up for the test.
PLAIN = 'password = "hunter22x"'


@pytest.mark.parametrize("hidden", [
    urllib.parse.quote(PLAIN), base64.b64encode(PLAIN.encode()).decode(), base64.b64encode(gzip.compress(PLAIN.encode())).decode(),
    urllib.parse.quote(base64.b64encode(base64.b64encode(PLAIN.encode())).decode()), "".join(f"\\u{ord(c):04x}" for c in PLAIN)])
def test_secrets_under_encodings(hidden):
    (kind, start, end, deep), = find_secrets(f"é {hidden} z")
    assert (kind, start, deep) == ("assign", 2, True) and 2 + len(hidden) - 8 <= end <= 2 + len(hidden)


def test_secrets_in_plain_sight():
    assert find_secrets(None) == find_secrets("") == []
    assert find_secrets("token=short") == [] and find_secrets("ſecret=abcdefgh") == []
    text = f"API_KEY: abcdef AKIA{'Q' * 16} {'0f' * 12}"
    assert [m[0] for m in find_secrets(text)] == ["assign", "access", "hex"]


def test_masking_leaves_other_text(spark):
    rows = spark.createDataFrame([(1, f"a {PLAIN} b"), (2, "clean"), (3, None)], "doc_id long, text string")
    assert [r.text for r in mask_secrets(rows).orderBy("doc_id").collect()] == [f'a {MASK}" b', "clean", None]


def test_url_rules_and_model(spark):
    urls = ["https://a.example.org/es/1", "http://Example.org/en/17", "http://example.org/en/2?x=/en/1", "http://x.com/fr/1", "http://x.com/de/1#a",
            "http://x.com/pt/1", "http://notorg/", None, "org/es", ""]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[k].rule for k in range(10)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None, None]
    assert [found[k].verdict for k in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (found[1].host, found[2].path, found[7].host, found[8].path) == ("example.org", "/en/2", "", "")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def _log_chance(gram: str, counts: Counter) -> float:
    p = 1 / 129
    for k in range(5, -1, -1):
        after = [n for x, n in counts.items() if len(x) == 6 - k and x[:-1] == gram[k:-1]]
        p = (counts[gram[k:]] + len(after) * p) / (sum(after) + len(after)) if after else p
    return math.log(p)


def test_url_models_count_every_ngram(spark):
    rng = random.Random(2)
    paths = [f"/{kind}/{''.join(rng.choices('abcdefgh', k=20))}" for kind in ("es", "fr") for _ in range(1500)]
    urls = [f"http://example.org{p}" for p in paths] + ["http://com/abcdefgh"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).where("rule is null").first()
    good, bad = Counter(), Counter()
    for url, path in zip(urls, paths):
        text = "\n" * 5 + path + "\n"
        if zlib.crc32(url.encode()) % 5:
            (bad if path.startswith("/es/") else good).update(text[k - n : k] for n in range(1, 7) for k in range(6, len(text) + 1))
    text = "\n" * 5 + "/abcdefgh\n"
    leads = [_log_chance(text[k - 6 : k], good) - _log_chance(text[k - 6 : k], bad) for k in range(6, len(text) + 1)]
    assert found.score == pytest.approx(sum(leads) / len(leads))


def test_url_models_see_the_name_of_a_site(spark):
    urls = [f"http://{name}-{k}.{end}/" for k in range(40) for name, end in (("city-library", "org"), ("cheap-pills", "com"))]
    urls += ["https://cheap-pills.net/", "https://city-library.net/"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), (("allow", "org/"), ("block", "com/")))
    pills, library = found.where("rule is null").orderBy("page_id").collect()
    assert pills.score < 0 < library.score


def test_languages_of_held_out_texts(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_rare_languages_are_learned(spark):
    common = spark.range(12_000).select(F.concat(F.lit("the weather of this week number "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.range(9).select(F.concat(F.lit("zakwi bodzu kyrra "), "id").alias("text"), F.lit("qx").alias("lang"))
    asked = spark.createDataFrame([(1, "bodzu kyrra zakwi"), (2, "this week the weather")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predict(asked, *train(common.union(rare))).collect()} == {1: "qx", 2: "en"}


def test_languages_without_letters_or_labels(spark, docs):
    found = predict(docs, *train(spark.createDataFrame([], "text string, lang string"))).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    one = spark.createDataFrame([("some words", "en")] * 3, "text string, lang string")
    assert {r.doc_id: r.lang_pred for r in predict(docs, *train(one)).collect()}[2] == "und"


def test_quality_of_unseen_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    found = score_quality(docs, labels.where(seen), F.col("source"), F.col("lang")).join(labels.where(~seen), "doc_id")
    assert found.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_quality_without_labels_keeps_all(spark, docs):
    found = score_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(None), F.lit(None))
    assert found.where("keep").count() == len(TEXTS)


def test_mix_moves_towards_equal_shares(spark, sf001):
    found = mix_documents(spark.read.parquet(f"{sf001}/documents.parquet"))
    sums = found.groupBy("lang").agg(F.sum("tokens").alias("all"), F.sum(F.col("tokens") * F.col("probability")).alias("drawn")).toPandas().set_index("lang")
    natural, drawn = sums["all"] / sums["all"].sum(), sums.drawn / sums.drawn.sum()
    assert sums.drawn.sum() == pytest.approx(0.5 * sums["all"].sum(), rel=0.01)
    assert drawn["en"] < natural["en"] and drawn["es"] > natural["es"]


def test_mix_of_nothing(spark):
    schema = "doc_id long, text string, source string, lang string"
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0
    assert [r.sampled for r in mix_documents(spark.createDataFrame([(1, None, None, None)], schema)).collect()] == [False]
