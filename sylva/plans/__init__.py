"""End-to-end jobs.

Each job is a function ``job(spark, source_dir, ...)`` that reads the input
tables it needs from ``source_dir`` (one ``<name>.parquet`` per table), runs
its plan, writes what it publishes below ``out_dir`` (by default a fresh
folder under the session's shared work folder) and returns the result as a
DataFrame.  Where a job's result can be stated in plain SQL, the SQL sits
beside it as a module constant; the tests run it in DuckDB and compare.
"""
