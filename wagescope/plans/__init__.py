"""Runnable jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds
one ``<table>.parquet`` per raw table, builds the plan from the raw tables and
returns the result as a DataFrame. Jobs that must persist tables write them
under ``spark.checkpoint.dir`` unless given an explicit folder.
"""
