"""From raw documents to token ids: the stages of preparing a training corpus, each on what the one before has kept.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")  # a folder with documents.parquet and labels.parquet

A stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns of ``documents``. Each
result is stored before the next stage starts, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.bpe import encode_texts, tokenizer_text
from filmlens.llm.mixing import mix_documents
from filmlens.llm.ngram_join import ngram_components
from filmlens.llm.quality import score_quality
from filmlens.llm.secrets import mask_secrets
from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents that ``kept`` lists; hashing its ids spares a sort of all texts."""
    return docs.join(kept.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = score_quality(docs, read_table(spark, folder, "labels"), F.col("source"), F.col("lang"))
    return _only(docs, scores.where("keep"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id of each group of copies and near duplicates."""
    return _only(docs, ngram_components(docs).where("component_id = doc_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens, also encoded ones, by a mask; all documents stay."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target weights."""
    return _only(docs, mix_documents(docs).where("sampled"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the token ids of each document."""
    return encode_texts(docs, tokenizer_text()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", hide_secrets),
    ("source mixing", draw_mix),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the last result."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
