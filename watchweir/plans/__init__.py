"""Named queries: functions of ``(spark, data_dir)`` that run an analysis or job on the stored tables.

A query that writes files does so in a new directory under ``spark.checkpoint.dir`` and returns the
data read back from it. Where a query can be expressed in SQL, a ``..._SQL`` constant next to it holds
the DuckDB equivalent, and the tests compare the two results.
"""
