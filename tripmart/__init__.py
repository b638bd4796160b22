"""tripmart: monthly trip deliveries into analysis-ready Parquet tables, on Spark.

Layers: ``sources`` (landing folders, delivered tables, partitioned storage),
``functions`` (column expressions), ``operators`` (DataFrame operators),
``plans`` (bronze, silver, gold, refresh and backfill jobs, and the named
query catalog) and ``streaming`` (continuous versions of the jobs).
"""

__version__ = "0.1.0"
