"""The corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from filmlens.llm.bpe import decode_texts, tokenizer_text
from filmlens.llm.secrets import MASK

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tokens int, found int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(400)]
    texts = {k: f"{' '.join(rng.choices(words, k=60)).capitalize()}." for k in range(160)}
    texts |= {k: "$$ 99 %% " * rng.randrange(5, 20) + str(k) for k in range(160, 220)}  # junk
    texts |= {300: texts[5], 301: texts[5], 302: f"{texts[6]} more", 303: f"{texts[7]} password = hunter22x", 304: None, 305: "", 306: None}
    rows = [(k, t, (None, "en", "de")[k % 3], f"s{k % 2}", len(t or ""), 1, 1) for k, t in texts.items()]
    home = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{home}/documents.parquet")
    spark.createDataFrame([(k, int(k < 160), 0) for k in range(0, 220, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{home}/labels.parquet")
    return home


def test_each_stage_works_on_what_the_last_one_kept(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, tables)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        docs = result.checkpoint()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, masked, drawn, encoded = kept
    assert set(range(160)) <= good and not good & set(range(160, 220))
    assert not {300, 301, 302} & single and {5, 6} <= single
    assert masked == single and drawn <= masked and encoded == drawn and drawn
    if 303 in drawn:
        text = decode_texts(docs, tokenizer_text()).where("doc_id = 303").first().text
        assert MASK in text and "hunter" not in text


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
