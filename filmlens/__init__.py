"""filmlens: film-data integration and analytics on Spark.

The package cleans a film catalogue, IMDb dumps and Rotten Tomatoes (RT)
dumps, links them by title and year, and answers finance, reception and
trend questions as lazy DataFrame plans.

Layout:
    functions  column expressions (titles, genres, numbers, scores, dates, money)
    sources    readers and writers for landed files and tables
    operators  DataFrame -> DataFrame jobs (cleaning, linking, reports, analytics)
    plans      named jobs over a folder of source tables: ``job(spark, folder)``
    streaming  incremental versions of the review and catalogue jobs
"""

__version__ = "0.1.0"
