"""Ready-to-run jobs.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
extract tables from ``folder`` (one ``<name>.parquet`` per table) and returns
its result lazily.  Jobs that write tables do so below the shared folder named
by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
