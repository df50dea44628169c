"""Report jobs.  Each public job takes ``(spark, folder)``, where ``folder`` holds
the input tables as ``<name>.parquet``, and returns a DataFrame.

Jobs with a fixed expected result carry a DuckDB statement of that result
as a module constant named ``<JOB>_SQL``; the tests compare the two.
"""
