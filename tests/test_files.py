"""Delimited files: encoding fallback per file, gzip TSV by name, null tokens, header-only exports."""

from __future__ import annotations

import gzip
import os
import tempfile

from filmlens.plans.files import IMDB_BASICS_COLUMNS, imdb_dump_to_csv
from filmlens.sources.delimited import export_csv, read_delimited
from filmlens.sources.tables import read_table
from pyspark.sql import functions as F


def test_mixed_encodings_and_separators(spark):
    d = tempfile.mkdtemp(prefix="filmlens-delim-")
    # Made-up rows for the test: a Latin-1 byte, doubled quotes, an embedded line break, null tokens.
    with open(f"{d}/a.csv", "wb") as f:
        f.write('id,title,note\n1,"Amélie","say ""boo"""\n2,"two\nlines",\\N\n'.encode("utf-8"))
    with open(f"{d}/b.csv", "wb") as f:
        f.write('id,title,note\n3,Café Noir,NA\n'.encode("latin-1"))
    with gzip.open(f"{d}/c.tsv.gz", "wb") as f:
        f.write('id\ttitle\tnote\n4\tTab, Comma\t\n'.encode("utf-8"))
    df = read_delimited(spark, [f"{d}/a.csv", f"{d}/b.csv", f"{d}/c.tsv.gz"],
                        {"id": "bigint", "title": "string", "note": "string"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "Amélie", 'say "boo"'), (2, "two\nlines", None), (3, "Café Noir", None),
                    (4, "Tab, Comma", None)]


def test_empty_export_keeps_header(spark):
    d = tempfile.mkdtemp(prefix="filmlens-empty-")
    export_csv(spark.createDataFrame([], "a string, b double"), f"{d}/out")
    texts = [open(os.path.join(f"{d}/out", n)).read() for n in os.listdir(f"{d}/out") if n.endswith(".csv")]
    assert any(t.startswith("a,b") for t in texts)


def test_imdb_dump_round_trip(spark, sf0001):
    back = imdb_dump_to_csv(spark, sf0001)
    orig = read_table(spark, sf0001, "imdb_basics").select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in IMDB_BASICS_COLUMNS])
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert back.where(F.col("endYear") == "\\N").count() > 0


def test_landed_json_round_trip(spark, sf0001):
    from filmlens.sources.landing import read_discovery_pages, read_film_details
    d = tempfile.mkdtemp(prefix="filmlens-json-")
    for name, reader in (("discovery_pages", read_discovery_pages), ("film_details", read_film_details)):
        src = read_table(spark, sf0001, name)
        src.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{d}/{name}")
        back = reader(spark, f"{d}/{name}")
        assert back.schema.simpleString() == src.schema.simpleString()
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_command_line_runner_resolves_jobs():
    from filmlens.plans import catalog
    from filmlens.run import resolve
    assert resolve("plans.catalog.roi_by_budget_tier") is catalog.roi_by_budget_tier
