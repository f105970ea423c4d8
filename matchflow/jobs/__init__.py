"""Runnable jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet`` (``match_results``, ``live_matches``,
``fixture_pages``, ``quarantined_fixtures``, ``scenarios``), and returns a
DataFrame.  Jobs that publish tables write them to fresh folders under the
session's shared folder (``spark.checkpoint.dir``) and return what they
read back.  Many modules also hold the DuckDB SQL that states what a job
returns, used by the test suite as an independent check.
"""
