"""Ready-made jobs over the trip tables, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the Parquet tables by name
(``trip_records.parquet``, ``start_messages.parquet`` and so on). Jobs that
write topics, reports or tables put them in a fresh run folder under the
session's ``spark.checkpoint.dir`` and return the result as a DataFrame.

Where a job's result can be stated in SQL, the module holds that statement
beside the job (``*_SQL`` constants, DuckDB dialect over views named after
the tables); the tests compare both.
"""
