"""Whole queries and jobs.

Every query function takes ``(spark, tables_dir, ...)``, where ``tables_dir``
is a folder of ``<name>.parquet`` tables, and returns a DataFrame.  Jobs that
write files also take their input and output paths.  SQL constants beside
the queries state the same results for DuckDB over the same tables and serve
as test references.
"""
