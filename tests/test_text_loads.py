"""Loads from text, refreshed details and exports against plain expectations. All rows are made up for the test."""

from __future__ import annotations

import csv
import glob
import json

import pytest
from pyspark.sql import functions as F

from filmlens.operators import crawl
from filmlens.operators.catalog import FILM_COLUMNS
from filmlens.plans import files
from filmlens.sources.landing import FILM_DETAIL

HEADER = ["line_no", *FILM_COLUMNS]


def _line(number, film, **fields):
    row = dict.fromkeys(HEADER, "") | {"line_no": number, "id": film} | fields
    return [row[c] for c in HEADER]


def _written(path, rows) -> str:
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([HEADER, *rows])
    return str(path)


def test_details_repair_and_update_rows(spark):
    columns = "line_no long, id long, budget long, revenue long, runtime double, production_companies string, production_countries string, spoken_languages string, status string"
    rows = [(1, 1, None, None, None, "", "", "", ""), (2, 2, 5, 6, 7.0, "A|B", "US", "en", "Released"), (3, 1, 9, 9, 9.0, "", "", "", ""), (4, 3, 1, None, None, "x", "", "", "")]
    catalog = spark.createDataFrame(rows, columns)
    day = "timestamp_ntz'2024-01-0{} 00:00:00'"
    details = spark.createDataFrame([(1, 1, 100, 0, 0.0, "Released"), (1, 2, 0, 50, None, "Post"), (2, 1, 0, None, 7.0, "Released"), (8, 1, 1, 1, 1.0, "x")],
                                    "id long, day int, budget long, revenue long, runtime double, status string")
    details = details.withColumn("fetched_at", F.when(F.col("day") == 1, F.expr(day.format(1))).otherwise(F.expr(day.format(2)))) \
        .withColumn("production_companies", F.expr("array(named_struct('name', 'A'), named_struct('name', 'B'))")) \
        .withColumn("production_countries", F.expr("array(named_struct('iso_3166_1', 'US'))")) \
        .withColumn("spoken_languages", F.expr("array(named_struct('iso_639_1', ''), named_struct('iso_639_1', 'en'), named_struct('iso_639_1', null))"))
    details = details.select(*FILM_DETAIL.fieldNames())
    found = crawl.refresh_details(catalog, details)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 0, 50, None, "A|B", "US", "en", "Post", True), (2, 2, 5, 6, 7.0, "A|B", "US", "en", "Released", False),
        (3, 1, 9, 50, 9.0, "A|B", "US", "en", "Post", True), (4, 3, 1, None, None, "x", "", "", "", False)]
    again = crawl.refresh_details(found.drop("changed"), details)
    assert again.where("changed").isEmpty() and again.drop("changed").exceptAll(found.drop("changed")).isEmpty()


def test_exported_tables_hold_every_row(spark, tmp_path):
    table = spark.sql("""select 'a, "b"\n c' as title, array(named_struct('id', 27, 'name', 'Horror'), named_struct('id', 53, 'name', 'Thriller')) as genre_ids,
                         timestamp_ntz'2020-01-02 03:04:05' as at, true as flag, 1.5D as score union all select null, array(), null, null, null""")
    files.export_tables({"t": table, "none": table.limit(0)}, str(tmp_path))
    records = []
    for path in glob.glob(f"{tmp_path}/t/*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            head, *rows = csv.reader(file)
            assert head == ["title", "genre_ids", "at", "flag", "score"]
            records += rows
    assert sorted(records) == [["", "[]", "", "", ""], ['a, "b"\n c', "[{'id': 27, 'name': 'Horror'}, {'id': 53, 'name': 'Thriller'}]", "2020-01-02 03:04:05", "true", "1.5"]]
    assert open(glob.glob(f"{tmp_path}/none/*.csv")[0]).read() == "title,genre_ids,at,flag,score\n"
