"""changeflow: change-data-capture pipelines on Apache Spark.

Change logs (snapshot rows, inserts, updates and deletes) are ordinary
DataFrames.  The library turns them into current tables, keeps joined views
of those tables up to date as either side changes, and delivers the results
as keyed upserts, flat JSON change feeds or key-value store contents.  Every
operator is a DataFrame-to-DataFrame function, so the same code serves batch
backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
