"""ratewise: recommendation analytics on Spark DataFrames.

Operators clean and profile raw rating, profile and catalog tables, build
user and title features, train and serve matrix-factorisation models,
summarise recommendation lists and ingest rating writes as a stream.
Every operator takes and returns DataFrames; jobs in ``ratewise.plans``
compose them over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
