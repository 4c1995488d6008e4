"""Tables with more columns than needed, named like those that the operators make themselves, and with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlens.llm.bpe import tokenizer_text
from filmlens.llm.centroids import embedding_clusters
from filmlens.llm.language_id import document_languages
from filmlens.llm.mixing import document_mix
from filmlens.llm.neighbour_graph import embedding_neighbours
from filmlens.llm.ngram_join import document_near_duplicates
from filmlens.llm.personal_data import document_personal_data
from filmlens.llm.quality import document_quality
from filmlens.llm.secrets import document_secrets
from filmlens.llm.token_files import document_token_files
from filmlens.llm.top_k import embedding_top_products
from filmlens.llm.url_filter import page_url_verdicts

NAMES = ("share", "n", "label", "features", "tokens", "topic", "rate", "found", "kind", "row", "place", "start", "chunk", "shard", "node", "near", "weights",
         "host", "path", "rule", "section", "shape", "ids", "family", "component_id", "copy", "rank", "score", "q", "r", "a", "b", "probability", "context", "item", "word")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with clashing columns, a null, an empty and a repeated text, and copies of vectors."""
    home = tmp_path_factory.mktemp("clashes")
    assert tokenizer_text()
    texts = [None, "", "the same words in the same order here", "the same words in the same order here", "les mots de la langue", "la langue de ces mots", "x"] * 4
    langs = [None, "en", "en", "en", "fr", "fr", "en"] * 4
    tables = {
        "documents": spark.createDataFrame([(k, t, x, "s") for k, (t, x) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, source string"),
        "labels": spark.createDataFrame([(k, k % 2, 0) for k in range(28)], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(k, u) for k, u in enumerate([None, "", "http://a.org/x", "http://a.com/de/", "http://b.net/"])], "page_id long, url string"),
        "embeddings": spark.createDataFrame([(k, [float(k % 7 + j % 3) for j in range(64)]) for k in range(60)] + [(60, None)], "vec_id long, embedding array<float>"),
    }
    for name, table in tables.items():
        table.select("*", *[F.lit(1).alias(c) for c in NAMES if c not in table.columns]).write.parquet(f"{home}/{name}.parquet")
    return str(home)


@pytest.mark.parametrize(("query", "rows"), [
    (document_languages, 28), (document_mix, 28), (document_near_duplicates, 28), (document_personal_data, 28), (document_quality, 28), (document_secrets, 28),
    (document_token_files, 28), (page_url_verdicts, 5), (embedding_clusters, 60), (embedding_neighbours, 60), (embedding_top_products, 10)])
def test_clashing_columns(spark, folder, query, rows):
    assert query(spark, folder).count() == rows
