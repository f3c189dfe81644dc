"""fanlens: relate a game catalogue to the fan fiction written about it, on Spark.

Subpackages:
  sources    readers and writers of the raw tables and file formats
  functions  column expressions (parsing, derived measures, title keys)
  operators  distributed statistics and graph operators
  plans      the cleaning, roll-up, matching, labelling and profiling steps
  streaming  incremental and streaming variants of the ingest and roll-up
  jobs       runnable jobs over a folder of raw tables
"""
