"""End-to-end jobs: each reads a folder of review tables and returns a DataFrame.

Every job takes ``(spark, folder)``; ``folder`` holds ``reviews.parquet`` and
the other review tables.  Parameters beyond that are keyword arguments with
the defaults of the batch jobs (k=5, max_iter=20, seed 20181031 for the
seeded runs; k=8, seed 42, 2^20 hash buckets for the library runs).
"""
