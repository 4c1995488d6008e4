"""Named jobs over a folder of source tables.

Every job is a function ``job(spark, folder)`` returning a DataFrame; the
folder holds one Parquet dataset per source table (``catalog_raw.parquet``,
``rt_reviews.parquet`` and so on). Jobs that store
tables write them under the session's shared checkpoint folder.
"""
