"""Named queries and jobs over a folder of landing tables.

Each query takes ``(spark, root)``, where ``root`` is the folder (any Hadoop
URI) holding the tables as ``<name>.parquet``, and returns a DataFrame. Jobs
that write stage their outputs under the session's ``spark.checkpoint.dir``.
"""
